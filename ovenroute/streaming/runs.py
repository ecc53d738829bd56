"""Streaming jobs for dispatch records and their corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ovenroute.plans.corrections import CorrectedRuns
from ovenroute.plans.totals import RunTotals
from ovenroute.sources.namespace import Namespace
from ovenroute.streaming.job import StreamingJob
from ovenroute.streaming.logs import RunLog


class CleanRuns(StreamingJob):
    """Cleans dispatch records and deduplicates them by order ID, however late duplicates arrive."""

    def __init__(self, namespace: Namespace):
        super().__init__(namespace)
        self.runs = RunLog(namespace)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.runs.add_unseen(
            batch_df, batch_id, self.runs.table.partitions_of(batch_df)
        )

    def read(self) -> DataFrame:
        return self.runs.table.read().drop("batch_id")


class CorrectedTotals(StreamingJob):
    """Applies a stream of corrections to ``runs`` and refreshes ``totals`` after each micro-batch."""

    def __init__(self, namespace: Namespace, runs: CorrectedRuns, totals: RunTotals):
        super().__init__(namespace)
        self.runs, self.totals = runs, totals

    def start(self, *streams: DataFrame, **trigger_options) -> StreamingQuery:
        self.totals.refresh(self.runs)
        return super().start(*streams, **trigger_options)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.runs.apply(batch_df)
        self.totals.refresh(self.runs)

    def read(self) -> DataFrame:
        return self.totals.read()

"""Append-only tables for streaming jobs."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ovenroute.operators.cleaning import clean_runs
from ovenroute.operators.joins import hint_sort_merge
from ovenroute.sources.namespace import Namespace
from ovenroute.sources.schemas import BIGINT, CLEAN_RUNS_SCHEMA, build_schema
from ovenroute.sources.stored import MOST_FOLDERS


class BatchLog:
    """An append-only table partitioned by order ID range, with each row tagged by ``batch_id``."""

    def __init__(self, namespace: Namespace, name: str, schema: StructType):
        log_schema = StructType([*schema, *build_schema(batch_id=BIGINT)])
        self.table = namespace.table(name, log_schema, namespace.by_id("order_id"))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch, unless it was already committed before a restart."""
        if self.table.notes.get("batch_id") != batch_id:
            tagged_df = rows.withColumn("batch_id", F.expr(f"{batch_id:d}L"))
            self.table.append(tagged_df, batch_id=batch_id)
        self.table.compact(MOST_FOLDERS)


class RunLog(BatchLog):
    """A log of cleaned runs, deduplicated by order ID."""

    def __init__(self, namespace: Namespace):
        super().__init__(namespace, "runs", CLEAN_RUNS_SCHEMA)

    def add_unseen(
        self, raw_runs: DataFrame, batch_id: int, batch_partitions: Collection[str]
    ) -> None:
        """Append runs for new orders, checking ``batch_partitions`` for existing order IDs."""
        new_runs = clean_runs(raw_runs).join(
            hint_sort_merge(self.table.read(batch_partitions)), "order_id", "left_anti"
        )
        self.add(new_runs, batch_id)

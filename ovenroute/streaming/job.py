"""Shared logic for starting and resuming streaming jobs and reading their output."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ovenroute.sources.namespace import Namespace


class StreamingJob(ABC):
    """Base class for jobs that store their tables and checkpoint in a dedicated namespace.

    Restarting with the same namespace resumes from the checkpoint. Spark replays the last
    micro-batch if it was not committed, so :meth:`apply` must be idempotent after any failure.
    """

    output_mode = "append"

    def __init__(self, namespace: Namespace):
        self.namespace = namespace

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output of the micro-batches processed so far."""

    def start(self, *streams: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the query on raw ``streams``, passing any options to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.namespace.folder}/progress")
            .foreachBatch(self.apply)
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the stored output."""
        self.start(*streams, availableNow=True).awaitTermination()
        return self.read()


def union_streams(raw_lines: DataFrame, raw_runs: DataFrame) -> DataFrame:
    """Union two streams so they share micro-batches, with ``is_run`` marking each row's source."""
    return raw_lines.withColumn("is_run", F.lit(False)).unionByName(
        raw_runs.withColumn("is_run", F.lit(True)), allowMissingColumns=True
    )

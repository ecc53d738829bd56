"""Streaming join of order lines and pickups, regardless of which arrives first."""

from functools import partial

from pyspark.sql import DataFrame

from ovenroute.functions.times import seconds_between
from ovenroute.operators.joins import busy_keys, join_lookup
from ovenroute.plans.parallel import run_concurrently
from ovenroute.sources.namespace import Namespace
from ovenroute.sources.schemas import BIGINT, TIMESTAMP_NTZ, build_schema
from ovenroute.streaming.job import StreamingJob, union_streams
from ovenroute.streaming.logs import BatchLog, RunLog

_LINES_SCHEMA = build_schema(order_id=BIGINT, pizza_id=BIGINT, order_time=TIMESTAMP_NTZ)
_MATCHES_SCHEMA = build_schema(
    order_id=BIGINT,
    pizza_id=BIGINT,
    order_time=TIMESTAMP_NTZ,
    runner_id=BIGINT,
    pickup_time=TIMESTAMP_NTZ,
    wait_seconds=BIGINT,
)


class OrderPickups(StreamingJob):
    """Appends a row for each order line picked up within ``max_minutes`` of its order time.

    Consumes and stores an order line stream and a dispatch record stream. A line and its run are
    joined exactly once, in the micro-batch where the later of the two arrives.
    """

    def __init__(self, namespace: Namespace, max_minutes: int = 120):
        super().__init__(namespace)
        self.lines = BatchLog(namespace, "lines", _LINES_SCHEMA)
        self.runs = RunLog(namespace)
        self.matches = BatchLog(namespace, "order_pickups", _MATCHES_SCHEMA)
        self.max_minutes = max_minutes

    def prepare(self, raw_lines: DataFrame, raw_runs: DataFrame) -> DataFrame:
        valid_lines = raw_lines.filter(
            "order_id IS NOT NULL AND order_time IS NOT NULL"
        )
        return union_streams(valid_lines.select(_LINES_SCHEMA.names), raw_runs)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_partitions = self.lines.table.partitions_of(batch_df)
        append_lines = partial(self.lines.add, batch_df.filter("NOT is_run"), batch_id)
        append_runs = partial(
            self.runs.add_unseen, batch_df.filter("is_run"), batch_id, batch_partitions
        )
        run_concurrently(self.namespace.spark, [append_lines, append_runs])
        self.matches.add(self.new_matches(batch_partitions, batch_id), batch_id)

    def new_matches(self, partitions: set[str], batch_id: int) -> DataFrame:
        """Join this batch's lines to all stored runs, and earlier lines to this batch's runs."""
        lines = self.lines.table.read(partitions)
        runs = self.runs.table.read(partitions)
        is_new = f"batch_id = {batch_id:d}"
        is_earlier = f"batch_id < {batch_id:d}"
        join_on_order = partial(
            join_lookup, key="order_id", busy=busy_keys(lines, "order_id")
        )
        return (
            join_on_order(lines.filter(is_new), runs)
            .union(join_on_order(lines.filter(is_earlier), runs.filter(is_new)))
            .drop("batch_id")
            .withColumn("wait_seconds", seconds_between("order_time", "pickup_time"))
            .filter(f"wait_seconds BETWEEN 0 AND {60 * self.max_minutes:d}")
        )

    def read(self) -> DataFrame:
        return self.matches.table.read().drop("batch_id")

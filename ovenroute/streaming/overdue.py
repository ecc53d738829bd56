"""Streaming detection of orders that were not picked up on time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.functions.constants import time_literal
from ovenroute.functions.runs import IS_PICKED_UP, IS_NOT_CANCELLED
from ovenroute.operators.cleaning import parse_run_fields
from ovenroute.operators.grouping import summarise
from ovenroute.sources.namespace import Namespace
from ovenroute.sources.schemas import BIGINT, BOOLEAN, TEXT, TIMESTAMP_NTZ, build_schema
from ovenroute.sources.stored import MOST_FOLDERS
from ovenroute.streaming.job import StreamingJob, union_streams

_ORDER_FIELDS = dict(
    order_id=BIGINT,
    order_time=TIMESTAMP_NTZ,
    runner_id=BIGINT,
    pickup_time=TIMESTAMP_NTZ,
)
# ``uncancelled`` is null until the order's run has arrived.
_ORDER_STATE_SCHEMA = build_schema(**_ORDER_FIELDS, uncancelled=BOOLEAN)
_OVERDUE_SCHEMA = build_schema(**_ORDER_FIELDS, reason=TEXT)


def _merge_order_state(state_df: DataFrame) -> DataFrame:
    """Aggregate to one row per order. An order has one run, so ``min`` returns that run's values."""
    return summarise(
        state_df,
        "order_id",
        **{name: f"min({name})" for name in _ORDER_STATE_SCHEMA.names[1:]},
    )


class OverdueOrders(StreamingJob):
    """Tracks uncancelled orders with no run, no pickup, or a pickup after ``allowed_minutes``.

    Consumes an order line stream and a dispatch record stream. A late line can move the order time
    earlier and a late run can clear the overdue status, so each micro-batch appends its state
    updates and re-evaluates the affected orders. Reprocessing a row is idempotent.
    """

    def __init__(self, namespace: Namespace, allowed_minutes: int = 30):
        super().__init__(namespace)
        partitioning = namespace.by_id("order_id")
        self.known = namespace.table("known_orders", _ORDER_STATE_SCHEMA, partitioning)
        self.overdue = namespace.table("overdue_orders", _OVERDUE_SCHEMA, partitioning)
        self._deadline = f"order_time + INTERVAL {allowed_minutes:d} MINUTES"

    def prepare(self, raw_lines: DataFrame, raw_runs: DataFrame) -> DataFrame:
        order_times = raw_lines.filter("order_id IS NOT NULL").select(
            "order_id", "order_time"
        )
        return union_streams(order_times, raw_runs)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_partitions = self.known.partitions_of(batch_df)
        updates_df = parse_run_fields(batch_df).selectExpr(
            *_ORDER_FIELDS, f"IF(is_run, {IS_NOT_CANCELLED}, NULL) AS uncancelled"
        )
        self.known.append(_merge_order_state(updates_df))
        order_ids = batch_df.select("order_id").distinct()
        overdue_df = self._with_reasons(
            _merge_order_state(
                self.known.read(batch_partitions).join(order_ids, "order_id")
            )
        )
        unchanged_df = self.overdue.read(batch_partitions).join(
            order_ids, "order_id", "left_anti"
        )
        self.overdue.replace_partitions(
            batch_partitions,
            unchanged_df.union(overdue_df.select(_OVERDUE_SCHEMA.names)),
        )
        if fragmented := self.known.scattered(MOST_FOLDERS):
            self.known.replace_partitions(
                fragmented, _merge_order_state(self.known.read(fragmented))
            )

    def read(self, now: datetime | None = None) -> DataFrame:
        """Return the overdue orders whose deadline is before the wall-clock time ``now``.

        If ``now`` is omitted, the input is treated as complete and every open order is overdue.
        """
        overdue_df = self.overdue.read()
        if now is None:
            return overdue_df
        return overdue_df.filter(f"{self._deadline} < {time_literal(now)}")

    def _with_reasons(self, state_df: DataFrame) -> DataFrame:
        reason = f"""CASE WHEN order_time IS NULL OR NOT uncancelled THEN NULL
                          WHEN uncancelled IS NULL THEN 'no_run'
                          WHEN NOT {IS_PICKED_UP} THEN 'no_pickup'
                          WHEN pickup_time > {self._deadline} THEN 'late_pickup' END"""
        return state_df.withColumn("reason", F.expr(reason)).filter(
            "reason IS NOT NULL"
        )

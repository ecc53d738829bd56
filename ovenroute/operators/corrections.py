"""Apply late-arriving corrections to dispatch records using change data capture (CDC).

A corrected table stores the latest change for each order and retains deleted orders as tombstones.
This makes the result independent of batching, arrival order and replays.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ovenroute.functions.decimals import TOTAL_KM_TYPE
from ovenroute.functions.runs import KM_RATE, courier_pay
from ovenroute.operators.cleaning import parse_run_fields
from ovenroute.operators.grouping import summarise
from ovenroute.operators.joins import busy_keys, hint_sort_merge
from ovenroute.sources.schemas import (
    BIGINT,
    BOOLEAN,
    CLEAN_RUNS_SCHEMA,
    TIMESTAMP_NTZ,
    build_schema,
)
from ovenroute.sources.scratch import materialize

CDC_RUNS_SCHEMA = StructType(
    [
        *CLEAN_RUNS_SCHEMA,
        *build_schema(changed_at=TIMESTAMP_NTZ, last_change_id=BIGINT, deleted=BOOLEAN),
    ]
)

# Select an order's latest version by change time, breaking ties by highest change id. Unchanged
# rows have nulls in both columns, which sort first, so any change supersedes them.
_LATEST_VERSION_SQL = f"max(struct(changed_at, last_change_id, deleted, {', '.join(CLEAN_RUNS_SCHEMA.names[1:])}))"


def runs_to_cdc_records(runs: DataFrame) -> DataFrame:
    """Convert cleaned runs to initial CDC records with no changes applied."""
    return runs.selectExpr(
        *CLEAN_RUNS_SCHEMA.names,
        "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        "CAST(NULL AS BIGINT) AS last_change_id",
        "false AS deleted",
    )


def changes_to_cdc_records(changes: DataFrame) -> DataFrame:
    """Convert raw changes to CDC records, each of which upserts or deletes an entire run."""
    return parse_run_fields(changes).selectExpr(
        *CLEAN_RUNS_SCHEMA.names,
        "changed_at",
        "change_id AS last_change_id",
        "change_type = 'delete' AS deleted",
    )


def _latest(records: DataFrame) -> DataFrame:
    return summarise(records, "order_id", latest=_LATEST_VERSION_SQL).select(
        "order_id", "latest.*"
    )


def compute_upsert_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute the signed deltas that upsert ``incoming`` CDC records into ``existing``.

    A row that is new or supersedes an existing one has ``weight`` 1, and the row it replaces has
    -1. Replayed and stale changes produce no rows.
    """
    matched = existing.join(incoming, "order_id", "left_semi").select(
        CDC_RUNS_SCHEMA.names
    )
    combined = matched.withColumn("is_new", F.lit(False)).unionByName(
        incoming.withColumn("is_new", F.lit(True))
    )
    upserts = summarise(
        combined,
        "order_id",
        old=f"{_LATEST_VERSION_SQL} FILTER (WHERE NOT is_new)",
        new=f"{_LATEST_VERSION_SQL} FILTER (WHERE is_new)",
    ).filter("old IS NULL OR new.changed_at IS NOT NULL AND new > old")
    deltas = upserts.selectExpr(
        "order_id", "stack(2, new, 1L, old, -1L) AS (run, weight)"
    )
    return deltas.filter("run IS NOT NULL").select("order_id", "run.*", "weight")


def filter_active_runs(records: DataFrame) -> DataFrame:
    """Return the non-deleted runs, each with its ``last_change_id``."""
    return records.filter("NOT deleted").drop("changed_at", "deleted")


def correction_impact(
    runs: DataFrame, changes: DataFrame, km_rate: Decimal = KM_RATE
) -> DataFrame:
    """Preview the impact of ``changes`` on orders, kilometres and pay, grouped by ``effect``.

    Use this to review a batch of corrections before it affects courier pay. Each order is counted
    once, under the first effect that matches its latest change.
    """
    effect_sql = """CASE
        WHEN new.deleted THEN IF(old.order_id IS NULL, 'none', 'deleted')
        WHEN old.order_id IS NULL THEN 'added'
        WHEN old.cancellation = '' AND new.cancellation <> '' THEN 'cancelled'
        WHEN old.cancellation <> '' AND new.cancellation = '' THEN 'reinstated'
        WHEN old.runner_id IS DISTINCT FROM new.runner_id THEN 'reassigned'
        WHEN old.pickup_time <=> new.pickup_time AND old.distance <=> new.distance
             AND old.duration <=> new.duration THEN 'none'
        ELSE 'remeasured' END"""
    new = _latest(changes_to_cdc_records(changes)).alias("new")
    old = hint_sort_merge(runs).alias("old")
    joined = new.join(old, F.expr("old.order_id = new.order_id"), "left")
    km_change_sql = (
        "IF(new.deleted, 0, coalesce(new.distance, 0)) - coalesce(old.distance, 0)"
    )
    return summarise(
        joined,
        F.expr(f"{effect_sql} AS effect"),
        orders="count(*)",
        km_change=f"CAST(sum({km_change_sql}) AS {TOTAL_KM_TYPE})",
    ).withColumn("pay_change", courier_pay("km_change", km_rate))


def build_version_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history in which each ``version`` of an order is valid until the next."""
    skewed_keys = busy_keys(records, "order_id")
    is_skewed = F.col("order_id").isin(skewed_keys)
    window = "OVER (PARTITION BY order_id ORDER BY changed_at, last_change_id)"
    versions = records.filter(~is_skewed).selectExpr(
        "*",
        f"row_number() {window} AS version",
        f"lead(changed_at) {window} AS valid_to",
    )
    if skewed_keys:
        versions = versions.union(_number_skewed_versions(records.filter(is_skewed)))
    return versions.selectExpr(
        *("order_id", "version", "last_change_id AS change_id"),
        *("changed_at AS valid_from", "valid_to", "deleted"),
        *(
            f"IF(deleted, NULL, {name}) AS {name}"
            for name in CLEAN_RUNS_SCHEMA.names[1:]
        ),
    )


def _number_skewed_versions(records: DataFrame) -> DataFrame:
    """Number versions of orders too large for one task, using range partitions and offsets."""
    partitioned = materialize(
        records.repartitionByRange(
            "order_id", "changed_at", "last_change_id"
        ).withColumn("range", F.spark_partition_id())
    )
    order_window = "OVER (PARTITION BY order_id ORDER BY range)"
    ranges = summarise(
        partitioned, "order_id", "range", rows="count(*)", opens="min(changed_at)"
    )
    offsets = ranges.selectExpr(
        "order_id",
        "range",
        f"sum(rows) {order_window} - rows AS before",
        f"lead(opens) {order_window} AS next",
    )
    range_window = (
        "OVER (PARTITION BY order_id, range ORDER BY changed_at, last_change_id)"
    )
    return partitioned.join(offsets, ["order_id", "range"]).selectExpr(
        *records.columns,
        f"int(before + row_number() {range_window}) AS version",
        f"coalesce(lead(changed_at) {range_window}, next) AS valid_to",
    )

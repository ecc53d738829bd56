"""Sessionization of courier pickups into shifts separated by long breaks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenroute.functions.decimals import TOTAL_KM_TYPE
from ovenroute.functions.runs import IS_PICKED_UP
from ovenroute.functions.times import epoch_seconds, seconds_between
from ovenroute.operators.grouping import summarise

BREAK_MINUTES = 120


def build_partial_shifts(
    runs: DataFrame, break_minutes: int = BREAK_MINUTES
) -> DataFrame:
    """Pre-aggregate each courier's pickups into time buckets too short to contain a break.

    Partial shifts have the same columns as shifts. Each courier has only a few buckets per day,
    regardless of pickup volume.
    """
    pickups = runs.filter(f"runner_id IS NOT NULL AND {IS_PICKED_UP}")
    return summarise(
        pickups.withColumn("second", epoch_seconds("pickup_time")),
        "runner_id",
        F.expr(f"floor(second / {60 * break_minutes:d}) AS slot"),
        first_pickup="min(pickup_time)",
        last_pickup="max(pickup_time)",
        runs="count(*)",
        total_km="sum(distance)",
    ).drop("slot")


def merge_shifts(
    partial_shifts: DataFrame, break_minutes: int = BREAK_MINUTES
) -> DataFrame:
    """Merge a courier's partial or full shifts that overlap or are within ``break_minutes``."""
    runner_window = Window.partitionBy("runner_id").orderBy("first_pickup")
    previous_end = F.max("last_pickup").over(
        runner_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_shift = f"first_pickup > worked_until + INTERVAL {break_minutes:d} MINUTES"
    sessionized = partial_shifts.withColumn("worked_until", previous_end).withColumn(
        "shift", F.expr(f"count_if({is_new_shift})").over(runner_window)
    )
    return summarise(
        sessionized,
        "runner_id",
        "shift",
        first_pickup="min(first_pickup)",
        last_pickup="max(last_pickup)",
        runs="sum(runs)",
        total_km=f"CAST(coalesce(sum(total_km), 0) AS {TOTAL_KM_TYPE})",
    ).drop("shift")


def runner_shift_summary(
    runs: DataFrame, break_minutes: int = BREAK_MINUTES
) -> DataFrame:
    """Return each courier's shift count, mean runs per shift, and total and longest shift hours.

    A shift lasts from its first pickup to its last. A multi-day shift suggests a shared account.
    """
    shifts = merge_shifts(build_partial_shifts(runs, break_minutes), break_minutes)
    return summarise(
        shifts.withColumn("seconds", seconds_between("first_pickup", "last_pickup")),
        "runner_id",
        shifts="count(*)",
        runs_per_shift="avg(runs)",
        shift_hours="sum(seconds) / 3600",
        longest_shift_hours="max(seconds) / 3600",
    )

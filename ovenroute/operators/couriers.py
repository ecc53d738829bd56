"""Courier sign-up, workload and performance metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.functions.decimals import TOTAL_KM_TYPE, percentage
from ovenroute.functions.runs import HAS_DISTANCE, IS_PICKED_UP, IS_NOT_CANCELLED
from ovenroute.functions.times import WEEK_ANCHOR, epoch_seconds, week_start
from ovenroute.operators.grouping import with_running_totals, summarise
from ovenroute.operators.joins import hint_sort_merge
from ovenroute.operators.ratings import aggregate_ratings_by_order


def weekly_signups(runners: DataFrame, anchor: date = WEEK_ANCHOR) -> DataFrame:
    """Count courier registrations per week, with weeks aligned to ``anchor``."""
    week = week_start("registration_date", anchor).alias("week_start")
    return summarise(runners, week, num_runners_signed_up="count(*)").orderBy(
        "week_start"
    )


def runner_success_rate(runs: DataFrame) -> DataFrame:
    """Return the percentage of each courier's runs that were not cancelled."""
    rate = percentage(f"count_if({IS_NOT_CANCELLED})", "count(*)")
    return summarise(runs, "runner_id", successful_delivery_percentage=rate)


def runner_scorecard(
    runners: DataFrame, runs: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return run count, success rate, distance, speed and rating for all couriers, even if idle."""
    moving_filter = f"FILTER (WHERE {HAS_DISTANCE} AND duration > 0)"
    totals = summarise(
        runs.join(
            hint_sort_merge(aggregate_ratings_by_order(ratings)), "order_id", "left"
        ),
        "runner_id",
        all_runs="count(*)",
        uncancelled_runs=f"count_if({IS_NOT_CANCELLED})",
        km="sum(distance)",
        moving_km=f"sum(distance) {moving_filter}",
        moving_minutes=f"sum(duration) {moving_filter}",
        marks=f"sum(marks) FILTER (WHERE {IS_NOT_CANCELLED})",
        mark_total=f"sum(mark_total) FILTER (WHERE {IS_NOT_CANCELLED})",
    )
    return runners.join(totals, "runner_id", "left").selectExpr(
        "runner_id",
        "coalesce(all_runs, 0) AS runs",
        "try_divide(100 * uncancelled_runs, all_runs) AS success_percentage",
        f"CAST(coalesce(km, 0) AS {TOTAL_KM_TYPE}) AS total_km",
        "try_divide(double(60 * moving_km), double(moving_minutes)) AS speed_kmh",
        "try_divide(mark_total, marks) AS mean_rating",
    )


def runner_activation(
    runners: DataFrame, runs: DataFrame, anchor: date = WEEK_ANCHOR
) -> DataFrame:
    """Return courier activation counts and mean days to first pickup for each sign-up week.

    ``active_before`` counts couriers whose first pickup precedes their registration.
    """
    first_pickups = summarise(runs, "runner_id", first_day="date(min(pickup_time))")
    couriers = (
        runners.filter("registration_date IS NOT NULL")
        .join(first_pickups, "runner_id", "left")
        .withColumn("days", F.expr("datediff(first_day, registration_date)"))
    )
    return summarise(
        couriers,
        week_start("registration_date", anchor).alias("week_start"),
        signed_up="count(*)",
        never_active="count_if(days IS NULL)",
        active_before="count_if(days < 0)",
        activated="count_if(days >= 0)",
        mean_days_to_first="avg(days) FILTER (WHERE days >= 0)",
    )


def runner_speed_trend(runs: DataFrame, max_kmh: int = 120) -> DataFrame:
    """Return each courier's mean speed and its trend per 30 days.

    The trend is the least-squares slope over uncancelled runs, or null if they all fall on one day.
    Runs above ``max_kmh`` are excluded as data entry errors, since one would dominate the fit.
    """
    speeds = (
        runs.filter(f"runner_id IS NOT NULL AND {IS_NOT_CANCELLED} AND {IS_PICKED_UP}")
        .filter(f"distance > 0 AND distance * 60 <= {max_kmh:d} * duration")
        .selectExpr(
            "runner_id",
            "unix_date(date(pickup_time)) AS day",
            "60 * double(distance) / double(duration) AS speed",
        )
    )
    return summarise(
        speeds,
        "runner_id",
        runs="count(*)",
        mean_kmh="avg(speed)",
        kmh_per_30_days="IF(min(day) < max(day), 30 * regr_slope(speed, day), NULL)",
    )


def runner_overlapping_deliveries(runs: DataFrame) -> DataFrame:
    """For each run, count the other runs by the same courier that overlap it in time.

    A sweep line avoids a self-join. The count is the number of runs that start before this one
    ends, minus those that have ended by its start, minus itself. Both terms are running totals over
    start and end events sorted by courier and time, in which preceding couriers' runs cancel out.
    """
    # Runs start on whole seconds, so rounding end times up does not affect comparisons with starts.
    intervals = (
        runs.filter(f"runner_id IS NOT NULL AND {IS_PICKED_UP} AND duration > 0")
        .withColumn("start", epoch_seconds("pickup_time"))
        .withColumn("stop", F.expr("start + bigint(ceil(duration * 60))"))
    )
    events = intervals.selectExpr(
        "order_id",
        "runner_id",
        "stack(2, start, 1, 0, stop, 0, 1) AS (second, begun, ended)",
    )
    # End events sort first within a second, so back-to-back runs do not overlap.
    sort_keys = ["runner_id", "second", "begun", "order_id"]
    return summarise(
        with_running_totals(events, sort_keys, ["begun", "ended"]),
        "order_id",
        "runner_id",
        overlapping_runs="sum(IF(ended = 1, begun_so_far, -ended_so_far)) - 1",
    )

"""Delivery time, distance and cancellation metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenroute.functions.constants import decimal_literal
from ovenroute.functions.decimals import rounded_ratio, format_with_unit
from ovenroute.functions.runs import (
    HAS_DISTANCE,
    IS_PICKED_UP,
    HAS_DURATION,
    IS_NOT_CANCELLED,
    speed_kmh,
)
from ovenroute.functions.text import ascii_lower
from ovenroute.functions.times import epoch_seconds
from ovenroute.operators.grouping import aggregate_to_orders, summarise
from ovenroute.operators.joins import SMALL_ROWS, join_lookup, hint_sort_merge
from ovenroute.sources.scratch import materialize_with_metrics


def runner_pickup_time(
    lines: DataFrame, runs: DataFrame, formatted: bool = True
) -> DataFrame:
    """Return each courier's mean minutes from order to pickup, weighted by pizza and by order.

    If ``formatted``, the first is a string like ``14.50 Minutes``. Early pickups count as negative.
    """
    # The total wait of n lines is n * pickup time - sum(order times), so lines can be aggregated
    # before the join to runs. Days and seconds are summed separately to avoid bigint overflow.
    orders = aggregate_to_orders(
        lines.withColumn("placed", epoch_seconds("order_time")),
        timed="count(placed)",
        days="sum(placed div 86400)",
        seconds="sum(mod(placed, 86400))",
        placed_first="min(placed)",
    )
    joined = orders.join(hint_sort_merge(runs), "order_id").withColumn(
        "picked", epoch_seconds("pickup_time")
    )
    wait_sql = "86400 * (timed * (picked div 86400) - days) + timed * mod(picked, 86400) - seconds"
    wait_totals = summarise(
        joined,
        "runner_id",
        line_seconds=f"CAST(sum({wait_sql}) AS DECIMAL(20,0))",
        line_waits=f"sum(IF({IS_PICKED_UP}, timed, 0))",
        order_seconds="CAST(sum(picked - placed_first) AS DECIMAL(20,0))",
        order_waits="count(picked - placed_first)",
    )
    per_line = (
        format_with_unit("minutes_per_line", "Minutes")
        if formatted
        else F.col("minutes_per_line")
    )
    return (
        wait_totals.withColumn(
            "minutes_per_line", rounded_ratio("line_seconds", "60 * line_waits")
        )
        .select(
            "runner_id",
            per_line.alias("average_time_to_pickup"),
            rounded_ratio("order_seconds", "60 * order_waits").alias(
                "minutes_per_order"
            ),
        )
        .orderBy("runner_id")
    )


def customer_avg_distance(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each customer's mean km over picked-up orders, weighted by pizza and by order."""
    picked_up = join_lookup(
        lines.select("order_id", "customer_id"),
        runs.filter(IS_PICKED_UP).select("order_id", "distance"),
        "order_id",
    )
    per_order = summarise(
        picked_up, "order_id", "customer_id", "distance", pizzas="count(*)"
    )
    return summarise(
        per_order,
        "customer_id",
        average_distance=rounded_ratio(
            "sum(distance * pizzas)",
            f"sum(IF({HAS_DISTANCE}, pizzas, 0))",
            precision=10,
        ),
        distance_per_order=rounded_ratio(
            "sum(distance)", "count(distance)", precision=10
        ),
    ).orderBy("customer_id")


def delivery_time_spread(runs: DataFrame, formatted: bool = True) -> DataFrame:
    """Return max minus min duration, as a string like ``12.5 Minutes`` if ``formatted``."""
    trim_zeros_sql = r"regexp_replace(CAST(minutes AS STRING), r'\.00$|0$', '')"
    spread_col = (
        format_with_unit(trim_zeros_sql, "Minutes") if formatted else F.col("minutes")
    )
    spread = summarise(runs, minutes="max(duration) - min(duration)")
    return spread.select(spread_col.alias("delivery_time_difference"))


def delivery_speed(runs: DataFrame, formatted: bool = True) -> DataFrame:
    """Return the speed of each run with a duration, as text (``37.50 km/h``) if ``formatted``."""
    speed_col = format_with_unit("speed", "km/h") if formatted else F.col("speed")
    sorted_runs = (
        runs.filter(HAS_DURATION)
        .orderBy("runner_id", "order_id")
        .withColumn("speed", speed_kmh())
    )
    return sorted_runs.select("runner_id", "order_id", speed_col.alias("average_speed"))


def speed_outliers(runs: DataFrame, factor: float = 3) -> DataFrame:
    """Find runs more than ``factor`` times faster or slower than their courier's median speed.

    Outliers usually have a mistyped distance or duration. The median is exact (the lower median for
    even counts). It uses a histogram of speeds at two decimal places, so a fleet account's window
    partition has only a few thousand rows. Runs are not shuffled if there are few outlier speeds.
    """
    speeds = runs.filter(
        f"runner_id IS NOT NULL AND {HAS_DISTANCE} AND duration > 0"
    ).select("order_id", "runner_id", speed_kmh().alias("speed"))
    histogram = summarise(speeds, "runner_id", "speed", runs="count(*)")
    window = Window.partitionBy("runner_id")
    reaches_median = 2 * F.sum("runs").over(window.orderBy("speed")) >= F.sum(
        "runs"
    ).over(window)
    medians = histogram.withColumn("half_reached", reaches_median).withColumn(
        "median_speed", F.expr("min(IF(half_reached, speed, NULL))").over(window)
    )
    factor_sql = decimal_literal(factor)
    outliers = medians.selectExpr(
        "runner_id",
        "speed",
        "median_speed",
        f"""CASE WHEN speed > {factor_sql} * median_speed THEN 'fast'
                 WHEN {factor_sql} * speed < median_speed THEN 'slow' END AS direction""",
    ).filter("direction IS NOT NULL")
    outliers, metrics = materialize_with_metrics(outliers, rows="count(*)")
    outliers = (
        F.broadcast(outliers)
        if metrics["rows"] <= SMALL_ROWS
        else hint_sort_merge(outliers)
    )
    return speeds.join(outliers, ["runner_id", "speed"]).select(
        "order_id", "runner_id", "speed", "median_speed", "direction"
    )


def cancellations_by_party(runs: DataFrame) -> DataFrame:
    """Count cancelled runs by reason, with the party it names and its share of all cancellations.

    Reasons are free text with unbounded cardinality, so the total is collected as a metric while
    materializing the counts, rather than with an unpartitioned window.
    """
    reasons = summarise(
        runs.filter(f"NOT {IS_NOT_CANCELLED}"),
        ascii_lower("trim(cancellation)").alias("reason"),
        runs="count(*)",
        after_pickup="count(pickup_time)",
    )
    reasons, metrics = materialize_with_metrics(reasons, runs="coalesce(sum(runs), 0)")
    return reasons.selectExpr(
        "reason",
        """CASE WHEN contains(reason, 'restaurant') THEN 'restaurant'
                WHEN contains(reason, 'customer') THEN 'customer'
                ELSE 'other' END AS party""",
        "runs",
        "after_pickup",
        f"try_divide(runs, {metrics['runs']}) AS share",
    )

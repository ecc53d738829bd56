"""Approximate aggregations that merge fixed-size sketches instead of shuffling rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.functions.runs import IS_PICKED_UP, HAS_DURATION, IS_NOT_CANCELLED
from ovenroute.functions.times import month_start
from ovenroute.operators.grouping import summarise

# Per-task sketches are pre-merged in this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def approx_distinct_customers(lines: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct customers and orders per day, per month and overall using HyperLogLog.

    The standard error is about ``1.04 / 2 ** (precision_bits / 2)``: 0.8% by default. The lines
    are scanned once; monthly and overall estimates come from unions of the daily sketches.
    """
    daily_sketches = summarise(
        lines.filter("order_time IS NOT NULL"),
        F.expr("date(order_time) AS day"),
        customer_sketch=f"hll_sketch_agg(customer_id, {precision_bits:d})",
        order_sketch=f"hll_sketch_agg(order_id, {precision_bits:d})",
    )
    period_estimates = (
        daily_sketches.withColumn("month", month_start("day"))
        .rollup("month", "day")
        .agg(
            F.expr("array('day', 'month', 'all')[bit_count(grouping_id())] AS level"),
            F.expr("hll_sketch_estimate(hll_union_agg(customer_sketch)) AS customers"),
            F.expr("hll_sketch_estimate(hll_union_agg(order_sketch)) AS orders"),
        )
    )
    return period_estimates.selectExpr(
        "level", "coalesce(day, month) AS period_start", "customers", "orders"
    )


def approx_duration_quantiles(runs: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Estimate the p50, p90 and p99 duration of non-cancelled runs by pickup hour.

    Each quantile is an observed duration with a rank error of at most ``runs / accuracy``.
    """
    hourly_quantiles = summarise(
        runs.filter(f"{IS_NOT_CANCELLED} AND {IS_PICKED_UP} AND {HAS_DURATION}"),
        F.expr("hour(pickup_time) AS pickup_hour"),
        runs="count(*)",
        quantiles=f"percentile_approx(duration, array(0.5, 0.9, 0.99), {accuracy:d})",
    )
    return hourly_quantiles.selectExpr(
        "pickup_hour",
        "runs",
        "quantiles[0] AS p50",
        "quantiles[1] AS p90",
        "quantiles[2] AS p99",
    )


def approx_popular_variants(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the variants that make up at least ``min_share`` of all customised pizzas.

    A variant is a pizza with its set of exclusions and its set of extras. Counts come from a
    frequent-items sketch, sized to keep the error below ``min_share / 4``. Filtering at
    ``0.75 * min_share`` therefore returns every variant above ``min_share`` and none below
    ``min_share / 2``.
    """
    exclusions_sql, extras_sql = (
        f"array_join(CAST(sort_array(array_distinct({ids_col})) AS ARRAY<STRING>), ',')"
        for ids_col in ("exclusion_ids", "extra_ids")
    )
    # Exploding a single-element array stops the filter below from parsing the lists again.
    variants = (
        lines.filter("pizza_id IS NOT NULL AND (exclusions <> '' OR extras <> '')")
        .selectExpr(
            f"explode(array(concat(pizza_id, '/', {exclusions_sql}, '/', {extras_sql}))) AS variant"
        )
        .filter("NOT endswith(variant, '//')")
    )
    max_items_tracked = math.ceil(16 / min_share)
    partial_sketches = summarise(
        variants.withColumn(
            "merge_group", F.expr(f"spark_partition_id() % {_MERGE_GROUPS}")
        ),
        "merge_group",
        sketch=f"approx_top_k_accumulate(variant, {max_items_tracked})",
        customised="count(*)",
    )
    # Group by a constant so that empty input yields no rows; an empty sketch cannot be merged.
    merged_sketch = summarise(
        partial_sketches,
        F.lit(True),
        sketch=f"approx_top_k_combine(sketch, {max_items_tracked})",
        customised="sum(customised)",
    )
    return (
        merged_sketch.selectExpr(
            "customised", f"inline(approx_top_k_estimate(sketch, {max_items_tracked}))"
        )
        .filter(f"count >= {0.75 * min_share!r}D * customised")
        .selectExpr(
            "bigint(split_part(item, '/', 1)) AS pizza_id",
            "split_part(item, '/', 2) AS excluded",
            "split_part(item, '/', 3) AS added",
            "count AS pizzas",
        )
    )

"""Customer purchase history, order frequency and retention metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.functions.runs import HAS_DISTANCE
from ovenroute.functions.times import epoch_seconds, month_start
from ovenroute.operators.grouping import summarise
from ovenroute.operators.joins import hint_sort_merge
from ovenroute.operators.pricing import cents_to_amount_sql, with_prices

_BLOCK_SECONDS = 14 * 24 * 3600


def customer_summary(lines: DataFrame, runs: DataFrame, prices: DataFrame) -> DataFrame:
    """Return orders, pizzas, spend, first and last order, longest gap and favourite per customer.

    An order and all its lines are attributed to the lowest customer id on those lines. A single
    scan of the lines produces rows at two grains, which share the downstream shuffles: one row per
    order, and one per distinct pizza in that order.
    """
    order_items = summarise(
        lines.filter("order_id IS NOT NULL"),
        "order_id",
        "pizza_id",
        lines="count(*)",
        customer_id="min(customer_id)",
        order_time="min(order_time)",
    )
    order_window = "OVER (PARTITION BY order_id)"
    joined = with_prices(order_items, prices).join(
        hint_sort_merge(runs), "order_id", "left"
    )
    enriched = joined.selectExpr(
        "pizza_id",
        "lines",
        f"pizza_id <=> min(pizza_id) {order_window} AS is_first",
        f"min(customer_id) {order_window} AS customer_id",
        f"min(order_time) {order_window} AS time",
        f"sum(lines) {order_window} AS size",
        f"sum(IF({HAS_DISTANCE}, lines * cents, 0)) {order_window} AS value",
    )
    stacked = enriched.filter("customer_id IS NOT NULL").selectExpr(
        "customer_id",
        """stack(2, is_first, NULL, time, 1, size, value, pizza_id IS NOT NULL, pizza_id, NULL, 0,
                 lines, 0L) AS (counts, pizza_id, order_time, orders, pizzas, cents)""",
    )
    return _aggregate_order_history(stacked.filter("counts"))


def _aggregate_order_history(df: DataFrame) -> DataFrame:
    """Compute totals and the longest order gap, aggregating by second, time block, then customer.

    A marketplace account has too many orders to sort in one task. Gaps within a block need only
    that block's timestamps, and gaps between blocks need only each block's first and last.
    The favourite is the pizza on the most lines, with ties broken by lowest id.
    """
    aggregates = {name: f"sum({name})" for name in ("orders", "pizzas", "cents")}
    per_second = summarise(
        df, "customer_id", "pizza_id", "order_time", **aggregates
    ).withColumn("second", epoch_seconds("order_time"))
    previous_in_block = (
        "lag(second) OVER (PARTITION BY customer_id, block ORDER BY second)"
    )
    tie_gap = "IF(orders > 1 AND second IS NOT NULL, 0, NULL)"
    bucketed = per_second.withColumn(
        "block", F.expr(f"floor(second / {_BLOCK_SECONDS})")
    )
    per_block = summarise(
        bucketed.withColumn(
            "pause", F.expr(f"coalesce(second - {previous_in_block}, {tie_gap})")
        ),
        "customer_id",
        "block",
        "pizza_id",
        **aggregates,
        first_order="min(order_time)",
        last_order="max(order_time)",
        opens="min(second)",
        closes="max(second)",
        pause_inside="max(pause)",
    )
    gap_between_blocks = (
        "opens - lag(closes) OVER (PARTITION BY customer_id ORDER BY block)"
    )
    return summarise(
        per_block.withColumn("pause_before", F.expr(gap_between_blocks)),
        "customer_id",
        orders="sum(orders)",
        pizzas="sum(pizzas) FILTER (WHERE pizza_id IS NULL)",
        spent=cents_to_amount_sql("sum(cents)"),
        first_order="min(first_order)",
        last_order="max(last_order)",
        longest_gap_seconds="max(greatest(pause_inside, pause_before))",
        favourite_pizza_id="min(IF(pizza_id IS NULL, NULL, struct(-pizzas, pizza_id))).pizza_id",
    )


def customer_cohort_retention(lines: DataFrame) -> DataFrame:
    """Return monthly retention for customer cohorts defined by first order month."""
    active_months = (
        lines.filter("customer_id IS NOT NULL AND order_time IS NOT NULL")
        .select("customer_id", month_start("order_time").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.expr("min(month) OVER (PARTITION BY customer_id)")
        )
    )
    cohort_counts = summarise(
        active_months, "cohort_month", "month", active_customers="count(*)"
    )
    # Every customer is active in their cohort's first month, so the max count is the cohort size.
    return cohort_counts.selectExpr(
        "cohort_month",
        "CAST(months_between(month, cohort_month) AS INT) AS months_since",
        "active_customers",
        "max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size",
    ).withColumn("retention", F.expr("active_customers / cohort_size"))

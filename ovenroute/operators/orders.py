"""Order volume metrics by product, customer and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenroute.functions.runs import IS_PICKED_UP, IS_NOT_CANCELLED
from ovenroute.functions.times import add_seconds
from ovenroute.operators.grouping import explode_range, aggregate_to_orders, summarise
from ovenroute.operators.joins import (
    join_lookup,
    join_with_auto_broadcast,
    hint_sort_merge,
)

_WEEKDAYS = (
    "'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'"
)
_HAS_EXCLUSION = "size(exclusion_ids) > 0"
_HAS_EXTRA = "size(extra_ids) > 0"


def items_ordered(lines: DataFrame) -> DataFrame:
    """Count the pizzas that have an order id, including cancelled orders."""
    return summarise(lines, pizzas_ordered="count(order_id)")


def unique_orders(lines: DataFrame) -> DataFrame:
    """Return the exact count of distinct orders, including cancelled ones."""
    return summarise(lines, unique_orders="count(DISTINCT order_id)")


def successful_orders(runs: DataFrame, by_runner: bool = False) -> DataFrame:
    """Count picked-up orders, overall or per courier."""
    keys = ["runner_id"] if by_runner else []
    return summarise(runs.filter(IS_PICKED_UP), *keys, successful_orders="count(*)")


def delivered_by_product(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Count pizzas per pizza id in orders with an uncancelled run."""
    delivered_lines = join_lookup(lines, runs.filter(IS_NOT_CANCELLED), "order_id")
    return summarise(delivered_lines, "pizza_id", pizzas_delivered="count(*)")


def customer_product_mix(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Count pizzas ordered per customer and pizza name, including cancelled orders."""
    joined = join_with_auto_broadcast(lines, names, "pizza_id")
    product_mix = summarise(
        joined, "customer_id", "pizza_name", total_pizzas_ordered="count(*)"
    )
    return product_mix.orderBy("customer_id", "pizza_name")


def largest_delivered_order(
    lines: DataFrame, runs: DataFrame, top: int = 1
) -> DataFrame:
    """Return the ``top`` picked-up orders by pizza count, breaking ties by lowest order id."""
    picked_up_orders = aggregate_to_orders(lines).join(
        hint_sort_merge(runs.filter(IS_PICKED_UP)), "order_id"
    )
    return (
        picked_up_orders.selectExpr("order_id", "pizza_count AS pizzas_count")
        .orderBy(F.desc("pizzas_count"), "order_id")
        .limit(top)
    )


def _get_picked_up_lines(
    lines: DataFrame, runs: DataFrame, changed_sql: str
) -> DataFrame:
    """Return picked-up order lines, projected to ids and a ``changed`` flag before the shuffle."""
    flagged_lines = lines.selectExpr(
        "order_id", "customer_id", f"{changed_sql} AS changed"
    )
    return join_lookup(
        flagged_lines, runs.filter(IS_PICKED_UP).select("order_id"), "order_id"
    )


def customer_change_counts(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Count each customer's picked-up pizzas with and without changes (exclusions or extras)."""
    return summarise(
        _get_picked_up_lines(lines, runs, f"{_HAS_EXCLUSION} OR {_HAS_EXTRA}"),
        "customer_id",
        no_change="count_if(NOT changed)",
        pizzas_changed="count_if(changed)",
    )


def customer_double_changes(
    lines: DataFrame, runs: DataFrame, total: bool = False
) -> DataFrame:
    """Count picked-up pizzas with both an exclusion and an extra, per customer or in ``total``."""
    keys = [] if total else ["customer_id"]
    picked_up_lines = _get_picked_up_lines(
        lines, runs, f"{_HAS_EXCLUSION} AND {_HAS_EXTRA}"
    )
    return summarise(picked_up_lines, *keys, pizzas_changed="count_if(changed)")


def volume_by_hour(lines: DataFrame) -> DataFrame:
    """Count pizzas ordered per hour of day, labelled like ``9:00`` and sorted lexicographically."""
    hourly_counts = summarise(
        lines, F.expr("hour(order_time) AS hour"), total_volume="count(pizza_id)"
    )
    labelled = hourly_counts.selectExpr(
        "concat(hour, ':00') AS order_hour", "total_volume"
    )
    return labelled.orderBy("order_hour")


def volume_by_weekday(lines: DataFrame) -> DataFrame:
    """Count pizzas ordered per day of the week, sorted alphabetically by English day name."""
    weekday_counts = summarise(
        lines, F.expr("weekday(order_time) AS day"), total_volume="count(pizza_id)"
    )
    labelled = weekday_counts.selectExpr(
        f"elt(day + 1, {_WEEKDAYS}) AS order_day", "total_volume"
    )
    return labelled.orderBy("order_day")


def daily_volume_calendar(lines: DataFrame) -> DataFrame:
    """Return daily pizza and order counts, with a 7-day moving average of pizzas.

    Missing dates between the first and last order are zero-filled. The windows run over one row
    per date, regardless of the number of lines.
    """
    daily_counts = summarise(
        lines.filter("order_time IS NOT NULL"),
        F.expr("unix_date(date(order_time)) AS active_day"),
        pizzas="count(*)",
        orders="count(DISTINCT order_id)",
    )
    next_active_day_sql = "lead(active_day) OVER (ORDER BY active_day)"
    date_ranges = daily_counts.withColumn(
        "quiet_until", F.expr(f"coalesce({next_active_day_sql} - 1, active_day)")
    )
    calendar = explode_range(
        date_ranges, "active_day", "quiet_until", "day"
    ).selectExpr(
        "date_from_unix_date(day) AS order_date",
        "IF(day = active_day, pizzas, 0) AS pizzas",
        "IF(day = active_day, orders, 0) AS orders",
    )
    date_window = Window.orderBy("order_date")
    return calendar.select(
        "order_date",
        F.row_number().over(date_window).alias("day_number"),
        "pizzas",
        "orders",
        F.avg("pizzas").over(date_window.rowsBetween(-6, 0)).alias("pizzas_7day_mean"),
    )


def order_event_log(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one timestamped row per order event: ``placed``, ``picked_up`` or ``delivered``.

    Delivery time is not recorded, so it is derived as pickup plus duration for uncancelled runs.
    """
    placed_events = aggregate_to_orders(lines).selectExpr(
        "order_id", "'placed' AS event", "order_time AS event_time"
    )
    delivery_time = add_seconds(
        "pickup_time", f"IF({IS_NOT_CANCELLED}, floor(duration * 60), NULL)"
    )
    run_events = runs.withColumns(
        {"picked_up": F.expr("pickup_time"), "delivered": delivery_time}
    ).unpivot(
        ["order_id", "runner_id"], ["picked_up", "delivered"], "event", "event_time"
    )
    return placed_events.unionByName(run_events, allowMissingColumns=True).filter(
        "event_time IS NOT NULL"
    )

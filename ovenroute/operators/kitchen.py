"""Kitchen preparation time and backlog, measured from order placement to pickup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.functions.decimals import rounded_ratio
from ovenroute.functions.times import epoch_seconds, from_epoch_seconds, minutes_between
from ovenroute.operators.grouping import explode_range, aggregate_to_orders, summarise
from ovenroute.operators.joins import hint_sort_merge


def _get_orders_with_valid_pickup(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Return orders picked up after they were placed; any other pickup time is a data error."""
    return (
        aggregate_to_orders(lines)
        .join(hint_sort_merge(runs), "order_id")
        .filter("pickup_time > order_time")
        .withColumnRenamed("pizza_count", "num_pizzas")
        .withColumn("prep_time", minutes_between("order_time", "pickup_time"))
    )


def order_prep_time(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each order's pizza count and preparation time in whole minutes."""
    valid_orders = _get_orders_with_valid_pickup(lines, runs)
    return valid_orders.select("order_id", "num_pizzas", "prep_time").orderBy(
        "order_id"
    )


def prep_time_by_size(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Average the whole-minute preparation times by number of pizzas in the order."""
    return summarise(
        _get_orders_with_valid_pickup(lines, runs),
        "num_pizzas",
        avg_prep_time=rounded_ratio("sum(prep_time)", "count(*)"),
    ).orderBy("num_pizzas")


def prep_time_regression(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the least-squares fit of preparation time on order size, and their correlation."""
    # Detect constant columns with min and max, since a nonzero variance may be just rounding noise.
    sizes_vary, times_vary = (
        f"min({name}) < max({name})" for name in ("num_pizzas", "prep_time")
    )
    pearson_sql = "covar_pop(prep_time, num_pizzas) / (stddev_pop(prep_time) * stddev_pop(num_pizzas))"
    return summarise(
        _get_orders_with_valid_pickup(lines, runs),
        orders="count(*)",
        base_minutes=f"IF({sizes_vary}, regr_intercept(prep_time, num_pizzas), NULL)",
        minutes_per_pizza=f"IF({sizes_vary}, regr_slope(prep_time, num_pizzas), NULL)",
        correlation=f"IF({sizes_vary} AND {times_vary}, {pearson_sql}, NULL)",
    )


def kitchen_backlog(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the peak number of orders concurrently awaiting pickup in each hour with a backlog.

    Placements and pickups are netted per second, so an order picked up just as another is placed
    does not overlap with it. The running sum is partitioned by hour (at most 3,600 rows each), and
    carrying the backlog forward needs only one row per hour.
    """
    events = (
        _get_orders_with_valid_pickup(lines, runs)
        .withColumns(
            {"came": epoch_seconds("order_time"), "went": epoch_seconds("pickup_time")}
        )
        .selectExpr("stack(2, came, 1, went, -1) AS (second, step)")
    )
    deltas = summarise(events, "second", step="sum(step)", placed="count_if(step > 0)")
    cumulative_deltas = deltas.withColumn(
        "active_hour", F.expr("floor(second / 3600)")
    ).withColumn(
        "rise", F.expr("sum(step) OVER (PARTITION BY active_hour ORDER BY second)")
    )
    hourly_stats = summarise(
        cumulative_deltas,
        "active_hour",
        placed="sum(placed)",
        step="sum(step)",
        # The opening backlog can also be the peak, unless it changes in the hour's first second.
        top_rise="IF(min(second) = active_hour * 3600, max(rise), greatest(max(rise), 0))",
    )
    hourly_backlog = hourly_stats.selectExpr(
        "*",
        "sum(step) OVER (ORDER BY active_hour) AS left_waiting",
        "lead(active_hour) OVER (ORDER BY active_hour) AS next_active_hour",
    )
    last_hour_sql = "IF(left_waiting > 0, next_active_hour - 1, active_hour)"
    return (
        explode_range(hourly_backlog, "active_hour", last_hour_sql, "hour")
        .select(
            from_epoch_seconds("hour * 3600").alias("hour_start"),
            F.expr("IF(hour = active_hour, placed, 0) AS orders_placed"),
            F.expr(
                "left_waiting + IF(hour = active_hour, top_rise - step, 0) AS peak_waiting"
            ),
        )
        .filter("peak_waiting > 0")
    )

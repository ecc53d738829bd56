"""Weekly demand forecasting for topping portions.

The weekly total is extrapolated from a linear trend over earlier weeks, then allocated to toppings
by their recent share. A single pooled trend is far less noisy than one trend per topping.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.operators.grouping import summarise
from ovenroute.sources.scratch import materialize

_HALF_LIFE_WEEKS = 3
# Ridge-style penalty that shrinks the slope towards zero when the history is short.
_SLOPE_PENALTY = 20


def forecast_portions(
    usage: DataFrame, toppings: DataFrame, next_week: date, backtest_weeks: int = 4
) -> DataFrame:
    """Forecast portions per topping for the week starting ``next_week`` and the backtest weeks.

    ``usage`` holds ``portions`` by ``week_start`` and ``topping_id``. Each forecast uses only
    earlier weeks, so accuracy can be measured by comparing the backtest weeks with their
    ``actual_portions``.
    """
    weeks = F.explode(
        F.lit([next_week - timedelta(weeks=n) for n in range(backtest_weeks + 1)])
    )
    usage = materialize(
        usage.filter(F.col("week_start") < next_week).drop("topping_name")
    )
    history = (
        usage.withColumn("target", weeks)
        .filter("week_start < target")
        .selectExpr(
            "target",
            "topping_id",
            "portions",
            "datediff(target, week_start) / 7 AS age",
        )
        .withColumn("weight", F.expr(f"pow(0.5, age / {_HALF_LIFE_WEEKS})"))
    )
    moments = summarise(
        summarise(history, "target", "age", "weight", portions="sum(portions)"),
        "target",
        weeks="sum(weight)",
        total="sum(weight * portions)",
        middle="try_divide(sum(weight * age), sum(weight))",
        ages_squared="sum(weight * age * age)",
        ages_portions="sum(weight * age * portions)",
    )
    denom_sql = f"(ages_squared - weeks * middle * middle + {_SLOPE_PENALTY})"
    level_sql = f"try_divide(total, weeks) - middle * (ages_portions - middle * total) / {denom_sql}"
    levels = moments.selectExpr("target", "total", f"{level_sql} AS level")
    recent_usage = summarise(
        history, "target", "topping_id", recent="sum(weight * portions)"
    )
    forecasts = recent_usage.join(levels, "target").withColumnRenamed(
        "target", "week_start"
    )
    join_keys = ["week_start", "topping_id"]
    return (
        toppings.withColumn("week_start", weeks)
        .join(usage, join_keys, "left")
        .join(forecasts, join_keys, "left")
        .selectExpr(
            *join_keys,
            "topping_name",
            f"IF(week_start < DATE'{next_week}', coalesce(portions, 0), NULL) AS actual_portions",
            "greatest(level * try_divide(recent, total), 0) AS forecast_portions",
        )
    )

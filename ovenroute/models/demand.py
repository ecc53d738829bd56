"""Forecast hourly pizza demand for staffing.

Demand is modelled as a seasonal hour-of-week rate multiplied by a linear trend. Both are fitted in
closed form, since an iterative Poisson fit diverges on a large spike in orders. Sample weights
decay exponentially with age, so the empty years after a mistyped order date have little effect.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.functions.times import epoch_seconds, from_epoch_seconds
from ovenroute.operators.grouping import summarise
from ovenroute.sources.scratch import materialize_with_metrics

_HALF_LIFE_HOURS = 4 * 7 * 24
# A trend fitted to a short history would mostly extrapolate noise. The slope is halved when the
# historical hour offsets have this standard deviation, and the shrinkage fades quickly above it.
_TREND_SPREAD_HOURS = 7 * 24
_HOUR_OF_WEEK_KEYS = ["hour_of_day", "day_of_week"]


def forecast_hourly_demand(lines: DataFrame, cutoff: date, days: int = 28) -> DataFrame:
    """Return actual and forecast hourly pizza counts for ``days`` days starting at ``cutoff``.

    The model is fitted on every hour from the first order to ``cutoff``, including empty hours.
    """
    cutoff_hour = (cutoff - date(1970, 1, 1)).days * 24
    timestamped_lines = lines.filter("order_time IS NOT NULL").withColumn(
        "second", epoch_seconds("order_time")
    )
    demand, metrics = materialize_with_metrics(
        summarise(
            timestamped_lines,
            F.expr(f"floor(second / 3600) - {cutoff_hour} AS t"),
            pizzas="count(*)",
        ),
        hours="greatest(-min(t), 0)",
    )

    def build_hourly_series(start: int, end: int) -> DataFrame:
        """Return zero-filled demand for each hour ``t`` in ``[start, end)``, relative to the cutoff."""
        hourly_df = (
            demand.sparkSession.range(start, end)
            .toDF("t")
            .join(demand, "t", "left")
            .fillna(0)
        )
        timestamped_df = hourly_df.withColumn(
            "hour_start", from_epoch_seconds(f"(t + {cutoff_hour}) * 3600")
        )
        return timestamped_df.selectExpr(
            "*", "hour(hour_start) AS hour_of_day", "weekday(hour_start) AS day_of_week"
        )

    future_df = build_hourly_series(0, 24 * days)
    model = _fit_hourly_rates(build_hourly_series(-metrics["hours"], 0), future_df)
    return future_df.join(model, _HOUR_OF_WEEK_KEYS).selectExpr(
        "hour_start",
        "pizzas AS actual_pizzas",
        "greatest(rate * (level + coalesce(slope * (t - middle), 0)), 0) AS forecast_pizzas",
    )


def _fit_hourly_rates(history_df: DataFrame, future_df: DataFrame) -> DataFrame:
    """Return one row per hour of the week, with its seasonal ``rate`` and the shared linear trend.

    Each rate is an hour-of-day factor times a weekday factor, which is far less noisy than 168
    separate means. The trend is defined by its ``slope`` and its ``level`` at ``middle``, the
    weighted mean time of the history.
    """
    # Future hours contribute no values; they only add the groups missing from a short history.
    weighted_df = history_df.withColumn(
        "weight", F.expr(f"pow(2, t / {_HALF_LIFE_HOURS})")
    )
    grouped_df = summarise(
        weighted_df.unionByName(
            future_df.select(_HOUR_OF_WEEK_KEYS), allowMissingColumns=True
        ),
        *_HOUR_OF_WEEK_KEYS,
        hours="sum(weight)",
        pizzas="sum(weight * pizzas)",
        t="sum(weight * t)",
        t_squared="sum(weight * t * t)",
        t_pizzas="sum(weight * t * pizzas)",
    )
    hourly_rate_sql = f"coalesce({_ratio_of_sums_sql('pizzas', 'hours', 'hour_of_day')}, {_ratio_of_sums_sql('pizzas', 'hours')})"
    weekday_factor_sql = f"coalesce({_ratio_of_sums_sql('pizzas', 'per_hour * hours', 'day_of_week')}, 1)"
    rates_df = grouped_df.withColumn("per_hour", F.expr(hourly_rate_sql)).withColumn(
        "rate", F.expr(f"per_hour * {weekday_factor_sql}")
    )
    centred_df = rates_df.selectExpr(
        "*",
        f"{_ratio_of_sums_sql('pizzas', 'rate * hours')} AS level",
        f"{_ratio_of_sums_sql('rate * t', 'rate * hours')} AS middle",
    )
    sum_squares_sql = "rate * (t_squared - middle * t)"
    trend_weight_sql = f"pow({_ratio_of_sums_sql(sum_squares_sql, 'rate * hours')} / {_TREND_SPREAD_HOURS**2}, 2)"
    slope_sql = f"{_ratio_of_sums_sql('t_pizzas - middle * pizzas', sum_squares_sql)} * (1 - 1 / (1 + {trend_weight_sql}))"
    return centred_df.selectExpr(
        *_HOUR_OF_WEEK_KEYS, "rate", "level", "middle", f"{slope_sql} AS slope"
    )


def _ratio_of_sums_sql(
    numerator: str, denominator: str, partition_col: str | None = None
) -> str:
    """Build SQL for the ratio of two window sums, optionally partitioned by ``partition_col``."""
    window = f"OVER (PARTITION BY {partition_col})" if partition_col else "OVER ()"
    return f"try_divide(sum({numerator}) {window}, sum({denominator}) {window})"

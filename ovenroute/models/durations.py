"""Predict delivery duration at pickup time."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.functions.runs import IS_PICKED_UP, IS_NOT_CANCELLED
from ovenroute.models.fitting import (
    clip_sql,
    fit_glm_as_sql,
    estimate_group_effects,
    log_spline_features,
    one_hot,
    train_test_split_by_time,
)
from ovenroute.models.saving import SavedModel
from ovenroute.operators.grouping import summarise
from ovenroute.operators.joins import join_with_auto_broadcast

# Longer distances are data entry errors, such as metres for kilometres, and are treated as unknown.
MAX_PLAUSIBLE_KM = 100

_FEATURES = [
    "km = 0",
    *log_spline_features("km", knots=(0.5, 2, 5, 12)),
    *one_hot("hour", range(24)),
]
_PRIOR_RUNS = 3
# Predictions are clipped because a spline fitted to few runs can extrapolate to extreme values.
_PLAUSIBLE_MINUTES_RANGE = (1, 24 * 60)


def _with_model_inputs(runs: DataFrame) -> DataFrame:
    return runs.selectExpr(
        "*",
        f"IF(distance > {MAX_PLAUSIBLE_KM}, 0, double(distance)) AS km",
        "hour(pickup_time) AS hour",
    )


@dataclass(frozen=True)
class DurationModel(SavedModel):
    """Additive model of log duration: a distance spline plus hour-of-day and courier effects."""

    log_minutes: str
    paces: DataFrame

    @classmethod
    def fit(cls, runs: DataFrame) -> "DurationModel":
        """Fit the model on runs with a pickup time and a positive distance and duration."""
        train_df = _with_model_inputs(runs)
        grouped_df = summarise(
            train_df, "km", "hour", weight="count(*)", label="avg(ln(duration))"
        )
        log_minutes_sql = fit_glm_as_sql(grouped_df, _FEATURES)
        # Clip residuals so that one mistyped duration cannot dominate a courier's effect.
        residuals = train_df.withColumn(
            "residual", F.expr(clip_sql(f"ln(duration) - {log_minutes_sql}", -1, 1))
        )
        return cls(
            log_minutes_sql,
            estimate_group_effects(residuals, "runner_id", "pace", _PRIOR_RUNS),
        )

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``. New or unknown couriers get an effect of 0."""
        minutes_sql = f"exp({self.log_minutes} + coalesce(pace, 0))"
        return _with_model_inputs(
            join_with_auto_broadcast(runs, self.paces, "runner_id", "left")
        ).selectExpr(
            *runs.columns,
            f"{clip_sql(minutes_sql, *_PLAUSIBLE_MINUTES_RANGE)} AS predicted_minutes",
        )


def predict_durations(runs: DataFrame, cutoff: date) -> DataFrame:
    """Train on the deliveries picked up before ``cutoff``, and score each later one."""
    deliveries = runs.filter(
        f"{IS_NOT_CANCELLED} AND {IS_PICKED_UP} AND distance > 0 AND duration > 0"
    )
    train_df, test_df, train_count = train_test_split_by_time(
        deliveries.drop("cancellation"), "pickup_time", cutoff
    )
    if train_count:
        predictions = DurationModel.fit(train_df).predict(test_df)
    else:
        predictions = test_df.filter("false").withColumn(
            "predicted_minutes", F.expr("double(NULL)")
        )
    return predictions.select("order_id", "duration", "predicted_minutes")

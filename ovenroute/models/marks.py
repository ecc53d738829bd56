"""Predict customer ratings for both rated and unrated deliveries."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.functions.runs import HAS_DURATION, IS_NOT_CANCELLED
from ovenroute.functions.times import seconds_between
from ovenroute.models.fitting import (
    clip_sql,
    fit_glm_as_sql,
    estimate_group_effects,
    log_spline_features,
    train_test_split_by_time,
)
from ovenroute.models.saving import SavedModel
from ovenroute.operators.grouping import aggregate_to_orders, summarise
from ovenroute.operators.joins import join_with_auto_broadcast, hint_sort_merge
from ovenroute.operators.ratings import (
    MAX_RATING,
    MIN_RATING,
    aggregate_ratings_by_order,
)

# Wait times are capped because waits of many hours usually come from incorrect pickup times.
_MAX_WAIT_MINUTES = 120
_FEATURES = log_spline_features("minutes", knots=(5, 20, 35, 60))
_PRIOR_WEIGHT = 8


def _with_capped_wait_minutes(deliveries: DataFrame) -> DataFrame:
    return deliveries.withColumn(
        "minutes", F.expr(f"least(rint(wait_minutes), {_MAX_WAIT_MINUTES})")
    )


@dataclass(frozen=True)
class RatingModel(SavedModel):
    """Additive rating model: a wait-time spline plus courier service and customer leniency effects."""

    usual_mark: str
    service: DataFrame
    leniency: DataFrame

    @classmethod
    def fit(cls, deliveries: DataFrame) -> "RatingModel":
        """Fit the model on ``runner_id``, ``customer_id``, ``wait_minutes`` and ``actual_rating``."""
        train_df = _with_capped_wait_minutes(deliveries)
        grouped_df = summarise(
            train_df, "minutes", weight="count(*)", label="avg(actual_rating)"
        )
        baseline_rating_sql = fit_glm_as_sql(grouped_df, _FEATURES)
        residuals = train_df.selectExpr(
            "runner_id",
            "customer_id",
            f"actual_rating - {baseline_rating_sql} AS residual",
        )
        courier_effects = estimate_group_effects(
            residuals, "runner_id", "service", _PRIOR_WEIGHT
        )
        adjusted_residuals = join_with_auto_broadcast(
            residuals, courier_effects, "runner_id", "left"
        ).withColumn("residual", F.expr("residual - coalesce(service, 0)"))
        customer_effects = estimate_group_effects(
            adjusted_residuals, "customer_id", "leniency", _PRIOR_WEIGHT
        )
        return cls(baseline_rating_sql, courier_effects, customer_effects)

    def predict(self, deliveries: DataFrame) -> DataFrame:
        """Add ``predicted_rating``. New or unknown couriers and customers get an effect of 0."""
        joined_df = join_with_auto_broadcast(
            deliveries, self.service, "runner_id", "left"
        )
        joined_df = join_with_auto_broadcast(
            joined_df, self.leniency, "customer_id", "left"
        )
        rating_sql = f"{self.usual_mark} + coalesce(service, 0) + coalesce(leniency, 0)"
        return _with_capped_wait_minutes(joined_df).selectExpr(
            *deliveries.columns,
            f"{clip_sql(rating_sql, MIN_RATING, MAX_RATING)} AS predicted_rating",
        )


def predict_ratings(
    lines: DataFrame, runs: DataFrame, ratings: DataFrame, cutoff: date
) -> DataFrame:
    """Train on rated deliveries ordered before ``cutoff``, and score each later one, rated or not."""
    deliveries = (
        aggregate_to_orders(lines)
        .join(
            hint_sort_merge(runs.filter(f"{IS_NOT_CANCELLED} AND {HAS_DURATION}")),
            "order_id",
        )
        .filter("pickup_time > order_time")
        .join(hint_sort_merge(aggregate_ratings_by_order(ratings)), "order_id", "left")
        .withColumn("prep_seconds", seconds_between("order_time", "pickup_time"))
        .selectExpr(
            "order_id",
            "order_time",
            "runner_id",
            "customer_id",
            "prep_seconds / 60 + duration AS wait_minutes",
            "mark_total / marks AS actual_rating",
        )
    )
    train_df, test_df, train_count = train_test_split_by_time(
        deliveries, "order_time", cutoff, teaches="actual_rating IS NOT NULL"
    )
    if train_count:
        predictions = RatingModel.fit(train_df).predict(test_df)
    else:
        predictions = test_df.filter("false").withColumn(
            "predicted_rating", F.expr("double(NULL)")
        )
    return predictions.select("order_id", "actual_rating", "predicted_rating")

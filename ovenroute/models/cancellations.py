"""Predict an order's cancellation probability from features available when it is placed."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.functions.constants import double_literal
from ovenroute.functions.runs import IS_NOT_CANCELLED
from ovenroute.models.fitting import (
    fit_glm_as_sql,
    log_spline_features,
    one_hot,
    train_test_split_by_time,
)
from ovenroute.models.saving import SavedModel
from ovenroute.operators.grouping import aggregate_to_orders, summarise
from ovenroute.operators.joins import join_with_auto_broadcast, hint_sort_merge
from ovenroute.sources.scratch import materialize_with_metrics

# Overlapping four-hour windows smooth the estimates for low-volume hours toward their neighbours.
_FEATURES = [
    *log_spline_features("line_count", knots=(1, 4)),
    *one_hot("hour", range(24)),
    *(f"pmod(hour - {start}, 24) < 4" for start in range(0, 24, 2)),
]
# Prior strength: at this many expected cancellations, customer history and prior have equal weight.
_PRIOR_DUE = 4


def _with_hour(orders: DataFrame) -> DataFrame:
    return orders.withColumn("hour", F.expr("hour(order_time)"))


@dataclass(frozen=True)
class CancellationModel(SavedModel):
    """Logistic regression on order hour and size, scaled by the customer's cancellation history."""

    general_risk: str
    records: DataFrame
    typical_factor: float

    @classmethod
    def fit(cls, orders: DataFrame) -> "CancellationModel":
        """Fit the model on ``customer_id``, ``order_time``, ``line_count`` and ``cancelled``."""
        train_df = _with_hour(orders)
        # Additive smoothing keeps the fit finite if no order, or every order, was cancelled.
        grouped_df = summarise(
            train_df,
            "hour",
            "line_count",
            weight="count(*)",
            label="(count_if(cancelled) + 0.001D) / (count(*) + 0.002D)",
        )
        baseline_risk_sql = (
            f"1 / (1 + exp(-{fit_glm_as_sql(grouped_df, _FEATURES, 'binomial')}))"
        )
        customer_stats = summarise(
            train_df.filter("customer_id IS NOT NULL"),
            "customer_id",
            observed="count_if(cancelled)",
            due=f"sum({baseline_risk_sql})",
        )
        # Give each customer a credibility weight of at most 1. A plain mean would let one
        # marketplace account dominate the rate for all customers with no history.
        observed_sql, expected_sql = (
            f"sum({name} / (due + {_PRIOR_DUE}))" for name in ("observed", "due")
        )
        customer_stats, metrics = materialize_with_metrics(
            customer_stats,
            typical=f"coalesce(try_divide({observed_sql}, {expected_sql}), 1)",
        )
        return cls(baseline_risk_sql, customer_stats, metrics["typical"])

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add the cancellation probability as ``risk``. New or unknown customers use the prior."""
        prior_observed = double_literal(_PRIOR_DUE * self.typical_factor)
        factor_sql = f"(coalesce(observed, 0) + {prior_observed}) / (coalesce(due, 0) + {_PRIOR_DUE})"
        return _with_hour(
            join_with_auto_broadcast(orders, self.records, "customer_id", "left")
        ).selectExpr(
            *orders.columns, f"least(({self.general_risk}) * {factor_sql}, 1) AS risk"
        )


def predict_cancellations(lines: DataFrame, runs: DataFrame, cutoff: date) -> DataFrame:
    """Train on the dispatched orders placed before ``cutoff``, and score each later one."""
    orders = (
        aggregate_to_orders(lines)
        .join(hint_sort_merge(runs), "order_id")
        .selectExpr(
            "order_id",
            "customer_id",
            "order_time",
            "line_count",
            f"NOT {IS_NOT_CANCELLED} AS cancelled",
        )
    )
    train_df, test_df, train_count = train_test_split_by_time(
        orders, "order_time", cutoff
    )
    if train_count:
        predictions = CancellationModel.fit(train_df).predict(test_df)
    else:
        predictions = test_df.filter("false").withColumn("risk", F.expr("double(NULL)"))
    return predictions.select("order_id", "cancelled", "risk")

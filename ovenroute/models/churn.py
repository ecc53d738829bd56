"""Predict churn: the probability that a customer places no order in the coming weeks.

The model is trained on a snapshot taken one horizon earlier, whose labels are known by the cutoff.
Features depend only on the days a customer ordered, so account size has no effect.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.models.fitting import fit_glm_as_sql, log_spline_features
from ovenroute.operators.grouping import summarise
from ovenroute.sources.scratch import materialize, materialize_with_metrics

_FEATURES = [
    *log_spline_features("idle", knots=(1, 14, 42)),
    *log_spline_features("days", knots=(1, 4)),
    *log_spline_features("recent_days + 1", knots=(1, 3)),
    *log_spline_features("span", knots=(1, 28)),
    # Expected orders during the idle period, given the customer's historical order frequency.
    *log_spline_features("1 + idle * (days - 1) / span", knots=(1, 3)),
]


def predict_churn(lines: DataFrame, cutoff: date, horizon_days: int = 28) -> DataFrame:
    """Return each customer seen before ``cutoff`` with their ``last_order``, a ``churned`` label
    (no orders in the next ``horizon_days``), and the predicted churn ``risk`` as of the cutoff.
    """
    order_days = summarise(
        lines.filter("customer_id IS NOT NULL AND order_time IS NOT NULL"),
        "customer_id",
        F.expr(f"datediff(date(order_time), DATE'{cutoff}') AS day"),
        last_order="max(order_time)",
    )
    customers, metrics = materialize_with_metrics(
        summarise(
            order_days,
            "customer_id",
            last_order="max(last_order) FILTER (WHERE day < 0)",
            now=_standing(0, horizon_days),
            earlier=_standing(-horizon_days, horizon_days),
        ).filter("last_order IS NOT NULL"),
        examples="count(earlier.idle)",
    )
    risk_sql = "0.5D"
    if metrics["examples"]:
        # Additive smoothing keeps the fit finite if no customer, or every customer, has churned.
        grouped_df = summarise(
            customers.select("earlier.*").filter("idle IS NOT NULL"),
            *("idle", "days", "recent_days", "span"),
            weight="count(*)",
            label="(count_if(churned) + 0.001D) / (count(*) + 0.002D)",
        )
        risk_sql = f"1 / (1 + exp(-{fit_glm_as_sql(materialize(grouped_df), _FEATURES, 'binomial')}))"
    return customers.select("customer_id", "last_order", "now.*").selectExpr(
        "customer_id", "last_order", "churned", f"{risk_sql} AS risk"
    )


def _standing(as_of_day: int, horizon_days: int) -> str:
    """Build a SQL aggregate of a customer's features at ``as_of_day`` and subsequent churn label.

    Features are bucketed on a log scale to reduce the number of distinct training rows.
    """
    history_filter = f"FILTER (WHERE day < {as_of_day})"
    features = {
        "idle": f"{as_of_day} - max(day) {history_filter}",
        "days": f"count(*) {history_filter}",
        "recent_days": f"count_if(day >= {as_of_day - 2 * horizon_days}) {history_filter}",
        "span": f"max(day) {history_filter} - min(day) {history_filter} + 1",
    }
    bucketed_features = [
        f"IF({sql} = 0, 0, exp(round(4 * ln({sql})) / 4)) AS {name}"
        for name, sql in features.items()
    ]
    label_sql = f"count_if(day BETWEEN {as_of_day} AND {as_of_day + horizon_days - 1}) = 0 AS churned"
    return f"struct({', '.join(bucketed_features)}, {label_sql})"

"""Shared helpers for feature engineering, time-based train/test splits and model fitting."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.functions.constants import double_literal, time_literal
from ovenroute.operators.grouping import summarise
from ovenroute.sources.scratch import materialize, materialize_with_metrics


def one_hot(value: str, categories: Iterable[int]) -> list[str]:
    """One-hot encode ``value`` as one boolean SQL expression per category."""
    return [f"{value} = {category}" for category in categories]


def log_spline_features(value: str, knots: Iterable[float]) -> list[str]:
    """Build SQL features for a spline that is piecewise linear between ``knots`` on a log scale."""
    return [f"ln(greatest(double({value}) / {knot}, 1))" for knot in knots]


def clip_sql(value: str, lower: float, upper: float) -> str:
    """Build SQL that clips ``value`` to ``[lower, upper]``."""
    return f"greatest({double_literal(lower)}, least({value}, {double_literal(upper)}))"


def train_test_split_by_time(
    df: DataFrame, time_col: str, cutoff: date, teaches: str = "true"
) -> tuple[DataFrame, DataFrame, int]:
    """Split at ``cutoff`` and return the training set, the test set and the training row count.

    Training rows precede ``cutoff`` and match the SQL predicate ``teaches``. Test rows fall on or
    after ``cutoff``. The input is materialized because fitting reads it several times.
    """
    is_test = f"{time_col} >= {time_literal(cutoff)}"
    is_train = f"NOT ({is_test}) AND {teaches}"
    df, metrics = materialize_with_metrics(df, training=f"count_if({is_train})")
    return df.filter(is_train), df.filter(is_test), metrics["training"]


def fit_glm_as_sql(
    grouped_df: DataFrame,
    features: Sequence[str],
    family: str = "gaussian",
    ridge: float = 1e-3,
) -> str:
    """Fit a generalised linear model, and return its linear predictor as a SQL expression.

    ``features`` are non-null SQL expressions. Each row of ``grouped_df`` aggregates ``weight``
    examples with identical features and holds their mean ``label``. This gives the same fit as the
    raw examples, while the solver iterates over a table that barely grows with the data. The
    small ``ridge`` penalty allows constant or collinear features.
    """
    feature_exprs = [f"double({feature})" for feature in features]
    train_df = grouped_df.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    )
    model = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=ridge, tol=1e-3
    ).fit(train_df)
    terms = [
        f"{double_literal(coef)} * {expr}"
        for coef, expr in zip(model.coefficients, feature_exprs)
    ]
    return f"({' + '.join([double_literal(model.intercept), *terms])})"


def estimate_group_effects(
    residuals: DataFrame, key: str, output_col: str, prior_weight: float
) -> DataFrame:
    """Return the mean ``residual`` per key, shrunk toward 0 by ``prior_weight`` pseudo-observations."""
    effect_sql = f"sum(residual) / (count(*) + {prior_weight})"
    return materialize(
        summarise(
            residuals.filter(f"{key} IS NOT NULL"), key, **{output_col: effect_sql}
        )
    )

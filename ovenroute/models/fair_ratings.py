"""Courier ratings adjusted for customer rating bias.

Each rating is modelled as the global mean plus a courier effect and a customer effect, estimated
by ridge regression. Given the courier effects, each customer effect is a shrunken mean.
Substituting it leaves one equation per courier, and this system is solved by conjugate gradients.
All vectors are stored in DataFrames, and each iteration collects only three scalars to the driver.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.functions.constants import double_literal
from ovenroute.functions.runs import IS_NOT_CANCELLED
from ovenroute.operators.grouping import aggregate_to_orders, summarise
from ovenroute.operators.joins import (
    SMALL_ROWS,
    busy_keys,
    join_lookup,
    hint_sort_merge,
    with_group_totals,
)
from ovenroute.operators.ratings import aggregate_ratings_by_order
from ovenroute.sources.scratch import Workspace, materialize_with_metrics

_MAX_ITERATIONS = 1_000


def adjusted_runner_ratings(
    lines: DataFrame,
    runs: DataFrame,
    ratings: DataFrame,
    penalty: float = 5.0,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return each rated courier's rating count and adjusted rating (global mean + courier effect).

    Every adjusted rating is within ``tolerance`` of the exact solution.
    """
    if penalty <= 0:
        raise ValueError("without a penalty above 0 the effects are not unique")
    pair_ratings, rating_metrics = materialize_with_metrics(
        _aggregate_ratings_by_pair(lines, runs, ratings),
        rows="count(*)",
        mean="coalesce(sum(mark_total) / sum(marks), 0)",
    )
    mean_sql = double_literal(rating_metrics["mean"])
    penalty_sql = double_literal(penalty)
    hot_customer_keys = busy_keys(pair_ratings, "customer_id", rating_metrics["rows"])

    def with_customer_effect(df: DataFrame, value_sql: str) -> DataFrame:
        """Add each customer's ``weight`` and ``effect``, the shrunken mean of ``value_sql``."""
        totals_df = with_group_totals(
            df,
            "customer_id",
            hot_customer_keys,
            given="sum(marks)",
            amount=f"sum({value_sql})",
        )
        return totals_df.selectExpr(
            "*", f"given + {penalty_sql} AS weight", "amount / weight AS effect"
        )

    equations, equation_metrics = materialize_with_metrics(
        summarise(
            with_customer_effect(pair_ratings, f"mark_total - marks * {mean_sql}"),
            "runner_id",
            marks="sum(marks)",
            diagonal=f"{penalty_sql} + sum(marks * (1 - marks / weight))",
            row_sum=f"{penalty_sql} * (1 + sum(marks / weight))",
            residual=f"sum(mark_total - marks * ({mean_sql} + effect))",
        ),
        couriers="count(*)",
    )
    can_broadcast = equation_metrics["couriers"] <= SMALL_ROWS
    hot_courier_keys = [] if can_broadcast else busy_keys(pair_ratings, "runner_id")

    def matvec(couriers: DataFrame) -> DataFrame:
        """Add the ``product`` of ``trial`` and the system matrix, with customer effects eliminated."""
        trial_vector = couriers.select("runner_id", "trial")
        if can_broadcast:
            pairs_with_trial = pair_ratings.join(F.broadcast(trial_vector), "runner_id")
        else:
            pairs_with_trial = join_lookup(
                pair_ratings, trial_vector, "runner_id", busy=hot_courier_keys
            )
        corrections = summarise(
            with_customer_effect(pairs_with_trial, "marks * trial"),
            "runner_id",
            absorbed="sum(marks * effect)",
        )
        product = F.expr(f"(marks + {penalty_sql}) * trial - absorbed")
        joined_df = couriers.join(hint_sort_merge(corrections), "runner_id")
        return joined_df.withColumn("product", product).drop("absorbed")

    solution_df = _solve_linear_system(equations, matvec, tolerance)
    return solution_df.selectExpr(
        "runner_id", "marks", f"{mean_sql} + solution AS adjusted_rating"
    )


def _aggregate_ratings_by_pair(
    lines: DataFrame, runs: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return the count and sum of valid ratings for each customer-courier pair."""
    rated_deliveries = (
        runs.filter(f"{IS_NOT_CANCELLED} AND runner_id IS NOT NULL")
        .join(hint_sort_merge(aggregate_ratings_by_order(ratings)), "order_id")
        .join(
            hint_sort_merge(
                aggregate_to_orders(lines).filter("customer_id IS NOT NULL")
            ),
            "order_id",
        )
    )
    return summarise(
        rated_deliveries,
        "customer_id",
        "runner_id",
        marks="sum(marks)",
        mark_total="sum(mark_total)",
    )


def _solve_linear_system(
    equations: DataFrame, matvec: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    """Solve a symmetric positive definite system with one row per unknown, adding ``solution``.

    ``equations`` holds the matrix's ``diagonal`` and ``row_sum``, and the right-hand side as
    ``residual``. ``matvec`` adds the ``product`` of the matrix and the ``trial`` column. Uses the
    Chronopoulos-Gear variant of conjugate gradients, which needs one reduction pass per iteration.

    Off-diagonal entries are non-positive and row sums are positive, so the error in each unknown
    is bounded by ``max(abs(residual) / row_sum)``. This bound is the stopping criterion.
    """
    state = equations.selectExpr(
        "*", "0D AS solution", "0D AS direction", "0D AS response"
    )
    prev_rho = alpha = None
    workspace = Workspace(equations.sparkSession)
    for _ in range(_MAX_ITERATIONS):
        state, metrics = workspace.store_measuring(
            matvec(state.withColumn("trial", F.expr("residual / diagonal"))),
            size="sum(residual * trial)",
            curvature="sum(product * trial)",
            error_bound="coalesce(max(abs(residual) / row_sum), 0)",
        )
        workspace.release(keep_latest=1)
        if metrics["error_bound"] <= tolerance:
            return state
        rho = metrics["size"]
        curvature = metrics["curvature"]
        beta = 0.0
        if alpha:
            beta = rho / prev_rho
            curvature -= beta * rho / alpha
        alpha, prev_rho = rho / curvature, rho
        state = state.withColumns(
            {
                "direction": F.expr(f"trial + {double_literal(beta)} * direction"),
                "response": F.expr(f"product + {double_literal(beta)} * response"),
            }
        ).withColumns(
            {
                "solution": F.expr(f"solution + {double_literal(alpha)} * direction"),
                "residual": F.expr(f"residual - {double_literal(alpha)} * response"),
            }
        )
    raise RuntimeError(f"the ratings did not settle within {_MAX_ITERATIONS} steps")

"""Data quality checks for the unenforced key, foreign key and format constraints analyses assume."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.functions.runs import IS_NOT_CANCELLED
from ovenroute.operators.cleaning import clean_lines, parse_run_fields
from ovenroute.operators.grouping import aggregate_to_orders, summarise
from ovenroute.operators.joins import join_lookup, join_with_auto_broadcast
from ovenroute.operators.menu import ToppingMap
from ovenroute.operators.ratings import MAX_RATING, MIN_RATING
from ovenroute.sources.scratch import materialize

_LISTED_TOPPING_IDS_SQL = "concat(exclusion_ids, extra_ids)"
_LINE_CHECKS = {
    "line_incomplete": (
        "order_id IS NULL OR customer_id IS NULL OR pizza_id IS NULL OR order_time IS NULL"
    ),
    "line_unknown_pizza": "pizza_id IS NOT NULL AND on_menu IS NULL",
    "line_unknown_topping": f"exists({_LISTED_TOPPING_IDS_SQL}, id -> NOT map_contains_key(topping_map, id))",
}
_ORDER_CHECKS = {
    "order_conflict": "conflicting",
    "order_without_run": "copies IS NULL",
    "run_without_lines": "line_count IS NULL",
    "run_copied": "copies > 1",
    "run_unreadable": "unreadable",
    "run_early_pickup": "pickup_time < order_time",
}
CHECKS = (*_LINE_CHECKS, *_ORDER_CHECKS, "run_unknown_runner", "rating_invalid")

_TYPED_FIELDS = ("pickup_time", "distance", "duration")


def find_failures(
    raw_lines: DataFrame,
    raw_runs: DataFrame,
    runners: DataFrame,
    ratings: DataFrame,
    names: DataFrame,
    toppings: DataFrame,
) -> DataFrame:
    """Return one row per check failure, with ``check_name``, ``order_id`` and ``record``.

    ``record`` is JSON holding the failing line or rating, or a summary of the failing order.
    """
    run_quality = materialize(_summarize_run_quality(raw_runs))
    failure_dfs = [
        _find_line_failures(raw_lines, names, toppings),
        _find_order_failures(raw_lines, run_quality),
        _find_unknown_runners(run_quality, runners),
        _find_invalid_ratings(ratings, run_quality),
    ]
    return reduce(DataFrame.unionByName, failure_dfs)


def count_failures(failures: DataFrame) -> DataFrame:
    """Count the failures per check, including checks with no failures."""
    counts = summarise(
        failures, **{name: f"count_if(check_name = '{name}')" for name in CHECKS}
    )
    return counts.unpivot([], list(CHECKS), "check_name", "failures")


def _apply_checks(
    df: DataFrame, checks: dict[str, str], record_columns: list[str]
) -> DataFrame:
    """Run several checks in one pass; each is a SQL predicate that is true for failing rows."""
    checks_sql = ", ".join(
        f"IF({predicate}, '{name}', NULL)" for name, predicate in checks.items()
    )
    return (
        df.selectExpr(*record_columns, f"explode(array({checks_sql})) AS check_name")
        .filter("check_name IS NOT NULL")
        .selectExpr(
            "check_name",
            "order_id",
            f"to_json(struct({', '.join(record_columns)})) AS record",
        )
    )


def _find_line_failures(
    raw_lines: DataFrame, names: DataFrame, toppings: DataFrame
) -> DataFrame:
    menu = names.selectExpr("pizza_id", "true AS on_menu")
    lines = join_with_auto_broadcast(clean_lines(raw_lines), menu, "pizza_id", "left")
    enriched_lines = ToppingMap(toppings).attach(lines, _LISTED_TOPPING_IDS_SQL)
    return _apply_checks(enriched_lines, _LINE_CHECKS, raw_lines.columns)


def _summarize_run_quality(raw_runs: DataFrame) -> DataFrame:
    """Aggregate each order's dispatch records into the columns the checks need, in one pass."""
    presence_flags = {f"has_{name}": F.expr(f"{name} <> ''") for name in _TYPED_FIELDS}
    has_parse_error = " OR ".join(
        f"has_{name} AND {name} IS NULL" for name in _TYPED_FIELDS
    )
    return summarise(
        parse_run_fields(raw_runs.withColumns(presence_flags)),
        "order_id",
        runner_id="min(runner_id)",
        copies="count(*)",
        unreadable=f"bool_or({has_parse_error})",
        pickup_time="min(pickup_time)",
        ratable=f"bool_or({IS_NOT_CANCELLED})",
    )


def _find_order_failures(raw_lines: DataFrame, run_quality: DataFrame) -> DataFrame:
    orders = aggregate_to_orders(
        raw_lines,
        conflicting="min(customer_id) < max(customer_id) OR min(order_time) < max(order_time)",
    )
    record_columns = ["order_id", "line_count", "order_time", "copies", "pickup_time"]
    return _apply_checks(
        orders.join(run_quality, "order_id", "full"), _ORDER_CHECKS, record_columns
    )


def _find_unknown_runners(run_quality: DataFrame, runners: DataFrame) -> DataFrame:
    record_columns = ["order_id", "runner_id"]
    unmatched_runs = join_with_auto_broadcast(
        run_quality.select(record_columns),
        runners.select("runner_id"),
        "runner_id",
        "left_anti",
    )
    return _apply_checks(unmatched_runs, {"run_unknown_runner": "true"}, record_columns)


def _find_invalid_ratings(ratings: DataFrame, run_quality: DataFrame) -> DataFrame:
    joined = join_lookup(
        ratings, run_quality.select("order_id", "ratable"), "order_id", "left"
    )
    is_invalid = (
        f"(ratable AND rating BETWEEN {MIN_RATING} AND {MAX_RATING}) IS NOT TRUE"
    )
    return _apply_checks(joined, {"rating_invalid": is_invalid}, ratings.columns)

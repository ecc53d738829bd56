"""Source data profiling, and audits that measure the error from common query shortcuts."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.functions.runs import (
    HAS_DISTANCE,
    IS_PICKED_UP,
    HAS_DURATION,
    IS_NOT_CANCELLED,
)
from ovenroute.functions.text import id_list, leading_number
from ovenroute.operators.grouping import aggregate_to_orders, summarise
from ovenroute.operators.joins import hint_sort_merge

# The widths, in characters, that the order system declares for its text columns.
LINE_COLUMN_WIDTHS = {"exclusions": 4, "extras": 4}
RUN_COLUMN_WIDTHS = {
    "pickup_time": 19,
    "distance": 7,
    "duration": 10,
    "cancellation": 23,
}


def _aggregate_per_column(
    df: DataFrame, metrics: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Return one row per column in a single pass; ``metrics`` maps columns to SQL aggregates."""
    structs = []
    for column, aggregates in metrics.items():
        fields = ", ".join(f"{sql} AS {name}" for name, sql in aggregates.items())
        structs.append(f"struct('{column}' AS column_name, {fields})")
    return summarise(df, measured=f"array({', '.join(structs)})").selectExpr(
        "inline(measured)"
    )


def union_with_table_name(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union results with the same schema, adding each name as a leading ``table_name`` column."""
    tagged = [
        df.select(F.lit(name).alias("table_name"), "*") for name, df in results.items()
    ]
    return reduce(DataFrame.unionByName, tagged)


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` and ``null_count`` for each of ``columns``."""
    metrics = {
        name: {"row_count": "count(*)", "null_count": f"count_if({name} IS NULL)"}
        for name in columns
    }
    return _aggregate_per_column(df, metrics)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact row, null, empty-string and distinct counts for each column."""
    metrics = {
        name: {
            "row_count": "count(*)",
            "null_count": f"count(*) - count({name})",
            "empty_count": f"count_if({name} = '')" if data_type == "string" else "0L",
            "distinct_count": f"count(DISTINCT {name})",
        }
        for name, data_type in df.dtypes
    }
    return _aggregate_per_column(df, metrics)


def profile_text_widths(df: DataFrame, declared_widths: Mapping[str, int]) -> DataFrame:
    """Return each text column's maximum length and its counts of oversized and non-ASCII values."""
    metrics = {
        name: {
            "declared_width": f"{width:d}",
            "max_chars": f"max(length({name}))",
            "max_bytes": f"max(octet_length({name}))",
            "too_long": f"count_if(length({name}) > {width:d})",
            "non_ascii": f"count_if(octet_length({name}) > length({name}))",
        }
        for name, width in declared_widths.items()
    }
    return _aggregate_per_column(df, metrics)


def text_width_profile(raw_lines: DataFrame, raw_runs: DataFrame) -> DataFrame:
    """Profile manually entered columns for values that their declared widths would truncate."""
    return profile_text_widths(raw_lines, LINE_COLUMN_WIDTHS).unionByName(
        profile_text_widths(raw_runs, RUN_COLUMN_WIDTHS)
    )


def delivered_test_matrix(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Count runs and pizzas for each combination of the four checks for a delivered order."""
    checks = {
        "picked": IS_PICKED_UP,
        "uncancelled": IS_NOT_CANCELLED,
        "driven": HAS_DISTANCE,
        "timed": HAS_DURATION,
    }
    flags = runs.selectExpr(
        "order_id", *(f"{check} AS {name}" for name, check in checks.items())
    )
    return summarise(
        flags.join(hint_sort_merge(aggregate_to_orders(lines)), "order_id", "left"),
        *checks,
        runs="count(*)",
        pizzas="coalesce(sum(line_count), 0)",
    )


def list_match_audit(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """Compare two naive matches on the extras string with the parsed list, for each topping.

    In a database that coerces strings to numbers, ``extras = 4`` reads only the leading number and
    misses ``'1, 4'``. ``extras LIKE '%4%'`` also matches ``'14'``. To avoid a cross join with
    toppings, each distinct string is exploded into the ids it could match, which are then counted.
    """
    id_strings = toppings.selectExpr(
        "topping_id", "CAST(topping_id AS STRING) AS digits"
    )
    # A bigint has at most 20 characters, so at most 20 lengths are collected to the driver.
    (lengths,) = summarise(id_strings, lengths="collect_set(length(digits))").first()
    substrings_sql = ", ".join(
        f"regexp_extract_all(extras, '(?=([-0-9]{{{length}}}))', 1)"
        for length in lengths or [1]
    )
    parsed_extras = (
        summarise(lines, "extras", line_count="count(*)")
        .withColumns({"ids": id_list("extras"), "number": leading_number("extras")})
        .selectExpr(
            "line_count",
            "CAST(ids AS ARRAY<STRING>) AS ids",
            "IF(number > floor(number), NULL, string(bigint(coalesce(number, 0)))) AS prefix",
            f"array_distinct(concat({substrings_sql})) AS stretches",
        )
    )
    matches = parsed_extras.withColumn(
        "digits", F.expr("explode(array_union(stretches, array(prefix)))")
    ).selectExpr(
        "digits",
        "line_count",
        "array_contains(ids, digits) AS in_list",
        "prefix <=> digits AS is_prefix",
        "array_contains(stretches, digits) AS in_text",
    )
    checks = {
        "listed": "in_list",
        "by_prefix": "is_prefix",
        "by_substring": "in_text",
        "prefix_missed": "in_list AND NOT is_prefix",
        "substring_false": "in_text AND NOT in_list",
    }
    aggregates = {
        name: f"sum(line_count) FILTER (WHERE {check})"
        for name, check in checks.items()
    }
    counts = summarise(matches, "digits", **aggregates)
    return id_strings.join(counts, "digits", "left").drop("digits").fillna(0)

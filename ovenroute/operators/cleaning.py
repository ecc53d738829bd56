"""Parse manually entered source rows into the typed lines and runs used by every analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.functions.text import (
    id_list,
    leading_number,
    parse_id_token,
    wall_clock_time,
)


def clean_lines(raw_lines: DataFrame) -> DataFrame:
    """Replace null lists with empty strings and add the parsed ``exclusion_ids`` and ``extra_ids``.

    This is idempotent, and no rows are dropped or merged.
    """
    return raw_lines.withColumns(
        {
            "exclusions": F.expr("coalesce(exclusions, '')"),
            "extras": F.expr("coalesce(extras, '')"),
            "exclusion_ids": id_list("exclusions"),
            "extra_ids": id_list("extras"),
        }
    )


def parse_run_fields(records: DataFrame) -> DataFrame:
    """Parse the four manually entered fields of dispatch records or their corrections.

    Unparseable timestamps and numbers become null. ``cancellation`` is never null in the output:
    it is empty for an uncancelled run, and any other text, even whitespace, counts as a reason.
    """
    return records.withColumns(
        {
            "pickup_time": wall_clock_time("trim(pickup_time)"),
            "distance": leading_number("distance"),
            "duration": leading_number("duration"),
            "cancellation": F.expr("coalesce(cancellation, '')"),
        }
    )


def clean_runs(raw_runs: DataFrame) -> DataFrame:
    """Parse dispatch records and deduplicate them to one run per order.

    Records with the same order id are exact duplicates, so any one can be kept. Partial
    deduplication happens before the shuffle, and a later join on ``order_id`` reuses that shuffle.
    """
    return parse_run_fields(raw_runs).dropDuplicates(["order_id"])


def brief_runs(raw_runs: DataFrame) -> DataFrame:
    """Clean runs like :func:`clean_runs`, replacing every cancellation reason with ``cancelled``.

    This is sufficient for most analyses. Without string columns, Spark deduplicates with a hash
    aggregate instead of a sort aggregate, which is about a third faster.
    """
    flagged = parse_run_fields(raw_runs).withColumn(
        "cancellation", F.expr("cancellation <> ''")
    )
    return flagged.dropDuplicates(["order_id"]).withColumn(
        "cancellation", F.expr("IF(cancellation, 'cancelled', '')")
    )


def normalize_unit_text(raw_runs: DataFrame) -> DataFrame:
    """Normalize the unit suffixes of distance and duration, e.g. ``11.3 km``, ``24 minutes``."""
    trimmed = raw_runs.selectExpr(
        "order_id",
        "nullif(trim(distance), '') AS distance",
        "nullif(trim(regexp_replace(duration, '(?i)min(?:ute)?s?', '')), '') AS duration_bare",
    ).distinct()
    return trimmed.selectExpr(
        "order_id",
        r"IF(distance RLIKE r'(?i)km\z', distance, concat(distance, ' km')) AS distance_text",
        "duration_bare",
        "concat(duration_bare, ' minutes') AS duration_text",
    )


def explode_list_tokens(lines: DataFrame) -> DataFrame:
    """Explode comma-separated lists into one numbered row per token, including unparseable ones."""
    lists = lines.unpivot(
        ["order_id", "pizza_id"], ["exclusions", "extras"], "list_name", "text"
    )
    raw_tokens = lists.filter("text <> ''").selectExpr(
        "order_id",
        "pizza_id",
        "list_name",
        "posexplode(split(text, ',')) AS (index, piece)",
    )
    tokens = raw_tokens.selectExpr(
        "order_id", "pizza_id", "list_name", "index + 1 AS num", "trim(piece) AS token"
    )
    return tokens.withColumn("topping_id", parse_id_token("token"))

"""Parse numbers, timestamps and id lists from manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Eighteen digits always fit in a bigint.
_ID_PATTERN = "[0-9]{1,18}+"
_LIST_ID_PATTERN = rf"(?:^|,) *+({_ID_PATTERN}) *+(?=,|\z)"
# Digits after the third decimal place cannot affect rounding to two places.
_LEADING_NUMBER_PATTERN = r"^\s*+([0-9]++(?:\.[0-9]{1,3})?)"
# A plain Spark cast would also accept bare dates, time zones, fractional seconds and year zero.
_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_SIGNED_INTEGER_PATTERN = r"^[+-]?[0-9]++\z"


def _cast_if_matches(text: str, pattern: str, data_type: str) -> Column:
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({text} AS {data_type}) END"
    )


def leading_number(text: str) -> Column:
    """The number that ``text`` starts with, as decimal(10,2): ``' 4.6km'`` is 4.60.

    Whatever follows the number is ignored, so units are not converted.
    """
    number_sql = f"regexp_extract({text}, r'{_LEADING_NUMBER_PATTERN}', 1)"
    return F.expr(f"try_cast(nullif({number_sql}, '') AS DECIMAL(10,2))")


def wall_clock_time(text: str) -> Column:
    """``text`` as a zoneless timestamp, if it is a real time written ``yyyy-MM-dd HH:mm:ss``."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "TIMESTAMP_NTZ")


def signed_integer(text: str) -> Column:
    """Parse ``text`` as a bigint if it contains only ASCII digits after an optional sign."""
    return _cast_if_matches(text, _SIGNED_INTEGER_PATTERN, "BIGINT")


def parse_id_token(token: str) -> Column:
    """Parse a trimmed list entry as an id if it contains only ASCII digits."""
    return _cast_if_matches(token, rf"^{_ID_PATTERN}\z", "BIGINT")


def id_list(text: str) -> Column:
    """Parse comma-separated ids, preserving order and duplicates: ``'4, x,07'`` becomes [4, 7].

    The array is never null. Using a single regular expression instead of ``split`` and ``filter``
    keeps the parsing inside whole-stage code generation.
    """
    ids_sql = (
        f"CAST(regexp_extract_all({text}, r'{_LIST_ID_PATTERN}', 1) AS ARRAY<BIGINT>)"
    )
    return F.expr(f"CASE WHEN {text} <> '' THEN {ids_sql} ELSE array() END")


def ascii_lower(text: str) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return F.expr(
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )

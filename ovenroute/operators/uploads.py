"""Parse order lines from uploaded CSV records.

Spark's CSV parser is lenient: it closes unterminated quotes and ignores stray ones. Malformed
orders should be rejected rather than repaired, so records are validated against a strict regex.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.functions.text import signed_integer, wall_clock_time
from ovenroute.sources.schemas import BIGINT, SOURCE_SCHEMAS, TIMESTAMP_NTZ

_LINE_SCHEMA = SOURCE_SCHEMAS["customer_orders"]
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'

# Maps each data type to its parser and the error message used when parsing fails.
_FIELD_PARSERS = {
    BIGINT: (signed_integer, "is not a 64-bit integer"),
    TIMESTAMP_NTZ: (wall_clock_time, "is not a real time written yyyy-MM-dd HH:mm:ss"),
}


def _with_fields(uploads: DataFrame) -> DataFrame:
    """Add ``fields``: the record split into an array of strings, or null if its quoting is invalid.

    Unquoted empty fields become null.
    """
    terminated_sql = "concat(record_text, ',')"
    is_well_formed = rf"{terminated_sql} RLIKE r'^(?:(?:{_CSV_FIELD_PATTERN}),)*+\z'"
    unquoted_sql = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    value_sql = f"""CASE WHEN startswith(field, '"') THEN {unquoted_sql} WHEN field <> '' THEN field END"""
    fields_sql = f"transform(regexp_extract_all({terminated_sql}, r'({_CSV_FIELD_PATTERN}),', 1), field -> {value_sql})"
    # Without the explode, the split would be inlined into a downstream filter once per reference.
    exploded_sql = f"explode(array(IF({is_well_formed}, {fields_sql}, NULL)))"
    return uploads.withColumn("fields", F.expr(exploded_sql))


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Add ``accepted``, the six typed order line columns and ``reject_reason`` to each upload.

    All six columns are null for rejected records. Values are not trimmed, and each record is
    parsed independently.
    """
    raw_fields = _with_fields(uploads).selectExpr(
        "*",
        *(
            f"get(fields, {index}) AS {name}_text"
            for index, name in enumerate(_LINE_SCHEMA.names)
        ),
    )
    reject_clauses = [
        "WHEN coalesce(record_text, '') = '' THEN 'the record is empty'",
        "WHEN fields IS NULL THEN 'a quote is misplaced or left open'",
        f"""WHEN size(fields) <> {len(_LINE_SCHEMA)}
            THEN concat('{len(_LINE_SCHEMA)} fields are needed, found ', size(fields))""",
    ]
    typed_columns = {}
    for field in _LINE_SCHEMA:
        text_col = f"{field.name}_text"
        if field.dataType in _FIELD_PARSERS:
            parser, error_message = _FIELD_PARSERS[field.dataType]
            typed_columns[field.name] = parser(text_col)
            reject_clauses.append(
                f"WHEN {text_col} <> '' AND {field.name} IS NULL THEN '{field.name} {error_message}'"
            )
        else:
            typed_columns[field.name] = F.expr(text_col)
    validated = raw_fields.withColumns(typed_columns).withColumn(
        "reject_reason", F.expr(f"CASE {' '.join(reject_clauses)} END")
    )
    return validated.selectExpr(
        *uploads.columns,
        "reject_reason IS NULL AS accepted",
        *(
            f"IF(reject_reason IS NULL, {name}, NULL) AS {name}"
            for name in _LINE_SCHEMA.names
        ),
        "reject_reason",
    )

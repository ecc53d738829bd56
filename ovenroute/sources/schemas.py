"""Schemas for the raw and cleaned source tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
ID_ARRAY = ArrayType(BIGINT)
MEASURE_DECIMAL = DecimalType(10, 2)
TEXT = StringType()
TIMESTAMP_NTZ = TimestampNTZType()
TOTAL_DECIMAL = DecimalType(18, 2)


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_FREE_TEXT_FIELDS = dict(
    pickup_time=TEXT, distance=TEXT, duration=TEXT, cancellation=TEXT
)

SOURCE_SCHEMAS = {
    "customer_orders": build_schema(
        order_id=BIGINT,
        customer_id=BIGINT,
        pizza_id=BIGINT,
        exclusions=TEXT,
        extras=TEXT,
        order_time=TIMESTAMP_NTZ,
    ),
    "runner_orders": build_schema(
        order_id=BIGINT, runner_id=BIGINT, **_FREE_TEXT_FIELDS
    ),
    "runner_order_changes": build_schema(
        change_id=BIGINT,
        order_id=BIGINT,
        change_type=TEXT,
        changed_at=TIMESTAMP_NTZ,
        runner_id=BIGINT,
        **_FREE_TEXT_FIELDS,
    ),
    "order_uploads": build_schema(record_id=BIGINT, file_name=TEXT, record_text=TEXT),
    "ratings": build_schema(order_id=BIGINT, rating=IntegerType()),
    "runners": build_schema(runner_id=BIGINT, registration_date=DATE),
    "pizza_names": build_schema(pizza_id=BIGINT, pizza_name=TEXT),
    "pizza_prices": build_schema(pizza_id=BIGINT, label=TEXT, price=MEASURE_DECIMAL),
    "pizza_recipes": build_schema(pizza_id=BIGINT, toppings=TEXT),
    "pizza_toppings": build_schema(topping_id=BIGINT, topping_name=TEXT),
}

CLEAN_LINES_SCHEMA = StructType(
    [
        *SOURCE_SCHEMAS["customer_orders"],
        *build_schema(exclusion_ids=ID_ARRAY, extra_ids=ID_ARRAY),
    ]
)
CLEAN_RUNS_SCHEMA = build_schema(
    order_id=BIGINT,
    runner_id=BIGINT,
    pickup_time=TIMESTAMP_NTZ,
    distance=MEASURE_DECIMAL,
    duration=MEASURE_DECIMAL,
    cancellation=TEXT,
)


def enforce_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Validate ``df`` against ``schema`` by column name and select the columns in schema order.

    Raises :class:`SchemaError` listing all mismatches. Without this check, Spark would read a
    missing Parquet column as nulls and only fail on a type mismatch partway through a job.
    """
    actual_types = dict(df.dtypes)
    errors = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df if df.columns == schema.names else df.select(schema.names)

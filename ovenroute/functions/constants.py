"""Convert Python values to Spark SQL literals."""

import json
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_literal(value: Decimal | int | float) -> str:
    """Return an exact SQL decimal literal for ``value``."""
    return f"({Decimal(str(value)):f}BD)"


def double_literal(value: float) -> str:
    """Return a bit-exact SQL double literal for a finite ``value``."""
    return f"({float(value)!r}D)"


def time_literal(value: date | datetime) -> str:
    """Return a SQL ``TIMESTAMP_NTZ`` literal. A date maps to midnight at the start of that day."""
    return f"TIMESTAMP_NTZ'{value.isoformat()}'"


def list_constant(value: list, data_type: str) -> Column:
    """Return a nested list as a single literal of ``data_type``.

    ``lit`` needs one expression and one JVM call per element. This builds a single expression,
    which Spark constant-folds.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)

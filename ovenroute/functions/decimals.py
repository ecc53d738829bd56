"""Exact decimal arithmetic for metrics that are rounded for reporting."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ovenroute.functions.constants import decimal_literal

MONEY_TYPE = "DECIMAL(18,2)"
# Multiplying a rate by a scale-2 distance needs scale 3 to stay exact.
PAY_TYPE = "DECIMAL(20,3)"
TOTAL_KM_TYPE = "DECIMAL(18,2)"


def rounded_ratio(
    numerator: str, denominator: str, places: int = 2, precision: int = 18
) -> Column:
    """Round the exact quotient to ``places``, half away from zero. Division by zero returns null.

    Both operands must be integers or decimals, and the denominator non-negative. Uses integer
    division because ``/`` rounds a quotient of sums to six places, which can create a false tie.
    """
    num_sql = f"({numerator})"
    denom_sql = f"({denominator})"
    rounding_offset = f"IF({num_sql} < 0, -{denom_sql}, {denom_sql})"
    unscaled = f"({2 * 10**places} * {num_sql} + {rounding_offset}) div nullif(2 * {denom_sql}, 0)"
    scale_factor = decimal_literal(Decimal(1).scaleb(-places))
    return F.expr(
        f"CAST(({unscaled}) * {scale_factor} AS DECIMAL({precision},{places}))"
    )


def percentage(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up to decimal(5,2)."""
    return rounded_ratio(f"100 * ({part})", total, precision=5)


def format_with_unit(value: str, unit: str) -> Column:
    """Format a decimal at its full scale with a unit suffix, e.g. ``37.50 km/h``."""
    return F.concat(F.expr(f"CAST({value} AS STRING)"), F.lit(f" {unit}"))

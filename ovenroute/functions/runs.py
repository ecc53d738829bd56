"""Delivery predicates and metrics for cleaned dispatch records.

The four definitions of "delivered" can disagree on dirty records, so each report states which one
it uses. They are SQL predicates that can be passed to ``where`` or embedded in a larger expression.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ovenroute.functions.constants import decimal_literal
from ovenroute.functions.decimals import PAY_TYPE

IS_PICKED_UP = "(pickup_time IS NOT NULL)"
IS_NOT_CANCELLED = "(cancellation = '')"
HAS_DISTANCE = "(distance IS NOT NULL)"
HAS_DURATION = "(duration IS NOT NULL)"

# Courier pay per kilometre.
KM_RATE = Decimal("0.30")


def speed_kmh(places: int = 2) -> Column:
    """Return a run's speed in km/h, rounded half up; null if distance is null or duration is zero.

    Spark divides these narrow decimals at scale 13, which is enough to avoid false rounding ties.
    """
    speed_sql = f"round(try_divide(distance * 60, duration), {places:d})"
    return F.expr(f"CAST({speed_sql} AS DECIMAL(18,{places:d}))")


def courier_pay(distance_km: str, km_rate: Decimal = KM_RATE) -> Column:
    """Return the courier pay for a distance, to three decimal places; 0 if the distance is null."""
    return F.expr(
        f"CAST(coalesce({distance_km}, 0) * {decimal_literal(km_rate)} AS {PAY_TYPE})"
    )

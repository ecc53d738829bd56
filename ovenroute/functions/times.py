"""Date and time arithmetic on wall-clock (``TIMESTAMP_NTZ``) values.

``timestampdiff``, ``date_trunc`` and ``unix_timestamp`` first convert such values to the session
time zone, which shifts them around daylight-saving transitions. These helpers avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Business weeks are counted from this day, a Friday.
WEEK_ANCHOR = date(2021, 1, 1)

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def seconds_between(start: str, end: str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.expr(f"CAST(({end}) - ({start}) AS BIGINT)")


def minutes_between(start: str, end: str) -> Column:
    """Return the whole minutes from ``start`` to ``end``, truncated toward zero."""
    return F.expr(f"CAST(({end}) - ({start}) AS BIGINT) div 60")


def epoch_seconds(time: str) -> Column:
    """Return the whole wall-clock seconds since 1970-01-01 00:00:00."""
    return seconds_between(_EPOCH, time)


def add_seconds(time: str, seconds: str) -> Column:
    """Add a whole number of seconds to ``time``."""
    return F.expr(f"timestampadd(SECOND, CAST({seconds} AS BIGINT), {time})")


def from_epoch_seconds(seconds: str) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of :func:`epoch_seconds`."""
    return add_seconds(_EPOCH, seconds)


def hour_start(time: str) -> Column:
    """Truncate ``time`` to the start of the hour."""
    return F.expr(
        f"timestampadd(HOUR, hour({time}), CAST(date({time}) AS TIMESTAMP_NTZ))"
    )


def week_start(time: str, anchor: date = WEEK_ANCHOR) -> Column:
    """Return the week start date of a date or timestamp. Weeks start on ``anchor``'s weekday."""
    date_sql = f"date({time})"
    return F.expr(
        f"date_sub({date_sql}, pmod(datediff({date_sql}, DATE'{anchor.isoformat()}'), 7))"
    )


def month_start(time: str) -> Column:
    """Return the first day of the month containing a date or timestamp."""
    return F.expr(f"trunc(date({time}), 'MONTH')")

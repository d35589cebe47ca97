"""Date and time arithmetic on ``timestamp_ntz`` columns, independent of the session time zone.

``timestampdiff`` and ``date_trunc`` convert through the session time zone and lose an hour at a
daylight-saving transition, and ``datediff`` counts date boundaries rather than elapsed time.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    make_dt_interval,
    trunc,
    weekday,
)

SECONDS_PER_DAY = 86_400
SATURDAY = 5


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def days(count: int) -> Column:
    """Return an interval of ``count`` 24-hour days."""
    return make_dt_interval(lit(count))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return fractional seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)").cast("double")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return fractional minutes from ``start`` to ``end``; negative if ``end`` is earlier."""
    return seconds_between(start, end) / 60


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed 24-hour days, rounded down: five minutes before ``start`` is day -1."""
    return floor(seconds_between(start, end) / SECONDS_PER_DAY)


def day_of(timestamp: Column | str) -> Column:
    """Cast a timestamp to its calendar date."""
    return _to_column(timestamp).cast("date")


def month_of(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return trunc(day_of(timestamp), "month")


def end_of_day(day: Column | str) -> Column:
    """Return the timestamp of the last microsecond of a date."""
    return _to_column(day).cast("timestamp_ntz") + expr(
        "INTERVAL '23:59:59.999999' HOUR TO SECOND"
    )


def is_weekend(timestamp: Column | str) -> Column:
    """Return whether the timestamp falls on a Saturday or Sunday."""
    return weekday(timestamp) >= SATURDAY

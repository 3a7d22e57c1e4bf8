"""Date, period and report window expressions for timezone-naive timestamps.

Nothing here converts through a timezone-aware timestamp, so the session time zone and its
daylight-saving gaps never move a row from one period to another.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    get,
    lit,
    month,
    trunc,
    unix_micros,
    weekday,
    year,
)

from wardledger.functions import ColumnOrName, as_column
from wardledger.settings import ReportSettings

# English names are hardcoded so that the system locale cannot change a label or a backup slot.
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def timestamp_ntz_literal(value: date) -> Column:
    """Create a ``timestamp_ntz`` literal. A plain date is treated as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_utc_timestamp_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to ``timestamp_ntz`` in UTC, regardless of the session time zone."""
    return timestamp_ntz_literal(date(1970, 1, 1)) + unix_micros(timestamp) * lit(
        timedelta(microseconds=1)
    )


def day_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def period_start(timestamp: ColumnOrName, unit: str) -> Column:
    """Truncate a timestamp to the first date of its ``year``, ``month`` or ``week`` (starting Monday)."""
    return trunc(day_of(timestamp), unit)


def month_index(timestamp: ColumnOrName) -> Column:
    """Return the number of calendar months since year 0, so that consecutive months differ by one."""
    return year(day_of(timestamp)) * 12 + month(day_of(timestamp))


def month_name(timestamp: ColumnOrName) -> Column:
    """Return the full English name of the month."""
    return get(lit(list(MONTH_NAMES)), month(day_of(timestamp)) - 1)


def weekday_name(timestamp: ColumnOrName) -> Column:
    """Return the full English name of the weekday."""
    return get(lit(list(WEEKDAY_NAMES)), weekday(day_of(timestamp)))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from ``start`` to ``end``, truncating any fraction."""
    return (as_column(end) - as_column(start)).cast("long")


def time_bucket(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Return the index of the fixed-width bucket of size ``interval`` that contains a timestamp."""
    if interval.microseconds or interval <= timedelta(0):
        raise ValueError(
            f"a slot must be a positive number of whole seconds, got {interval}"
        )
    return floor(
        seconds_between(timestamp_ntz_literal(date.min), timestamp)
        / interval.total_seconds()
    )


def in_date_range(timestamp: ColumnOrName, start: date, end: date) -> Column:
    """Check whether a timestamp's date is from ``start`` to ``end`` inclusive, allowing predicate pushdown."""
    timestamp = as_column(timestamp)
    return (timestamp >= timestamp_ntz_literal(start)) & (
        timestamp < timestamp_ntz_literal(end + timedelta(days=1))
    )


def same_day(timestamp: ColumnOrName, settings: ReportSettings) -> Column:
    """Check whether a timestamp falls on the report date."""
    return in_date_range(timestamp, settings.today, settings.today)


def since_period_start(
    timestamp: ColumnOrName, settings: ReportSettings, unit: str
) -> Column:
    """Check whether a timestamp is in or after the report's year, month or week. Future timestamps match."""
    return as_column(timestamp) >= period_start(
        timestamp_ntz_literal(settings.as_of), unit
    ).cast("timestamp_ntz")


def calendar_window(timestamp: ColumnOrName, settings: ReportSettings) -> Column:
    """Check whether a timestamp is between midnight on the window's start date and 23:59:59 on the report date.

    Both bounds are inclusive, so a 30-day window spans 31 dates.
    """
    window_end = datetime.combine(settings.today, time(23, 59, 59))
    return as_column(timestamp).between(
        timestamp_ntz_literal(settings.window_start), timestamp_ntz_literal(window_end)
    )


def rolling_window(timestamp: ColumnOrName, settings: ReportSettings) -> Column:
    """Check whether a timestamp is in the ``window_days`` full days ending at the report time, inclusive."""
    window_start = settings.as_of - timedelta(days=settings.window_days)
    return as_column(timestamp).between(
        timestamp_ntz_literal(window_start), timestamp_ntz_literal(settings.as_of)
    )

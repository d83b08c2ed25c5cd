"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    floor,
    from_utc_timestamp,
    last_day,
    lit,
    make_date,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from wellbook.settings import MonthWindow

_SECONDS_PER_DAY = 86_400


def month_index(day: Column | str) -> Column:
    """Return the months since January of year 0, so that differences are in calendar months."""
    return F.year(day) * 12 + F.month(day) - 1


def month_from_index(index: Column) -> Column:
    """Return the first day of the month with the given :func:`month_index`."""
    return make_date((index / 12).cast("int"), (index % 12 + 1).cast("int"), lit(1))


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of the given month, or null if the year or month is invalid."""
    is_valid = year.between(1, 9999) & month.between(1, 12)
    return when(
        is_valid, make_date(year.try_cast("int"), month.try_cast("int"), lit(1))
    )


def days_in_month(day: Column | str) -> Column:
    """Return the number of days in the month containing ``day``."""
    return dayofmonth(last_day(day))


def in_window(period: Column, window: MonthWindow) -> Column:
    """Check whether ``period`` is between the window's start and cutoff, inclusive."""
    return period.between(window.start, window.cutoff)


def utc_date(timestamp: Column | str) -> Column:
    """Return the date of a timestamp in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def local_date(timestamp: Column | str, time_zone: str) -> Column:
    """Return the date of a timestamp in the given time zone."""
    return utc_date(from_utc_timestamp(timestamp, time_zone))


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp; a day is always 24 hours."""
    return timestamp_micros(
        unix_micros(timestamp) + duration // timedelta(microseconds=1)
    )

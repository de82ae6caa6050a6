"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    floor,
    lit,
    month,
    trunc,
    unix_micros,
    unix_seconds,
    year,
)

MICROS_PER_HOUR = 3_600_000_000


def period_index(timestamp: Column | str, hours: int) -> Column:
    """Return the index of the `hours`-hour bucket containing the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / (hours * 3600))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_index(timestamp, 24).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / MICROS_PER_HOUR


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return the months since year 0, so that subtracting two indexes gives the difference in calendar months."""
    return year(date_col) * 12 + month(date_col) - 1


def last_month_before(as_of: date) -> date:
    """Return the first day of the month containing the day before `as_of`."""
    return (as_of - timedelta(days=1)).replace(day=1)


def days_since(date_col: Column | str, as_of: date) -> Column:
    return datediff(lit(as_of), date_col)


def calendar_age(birth_date: Column | str, as_of: date) -> Column:
    """Return the age reached during the year of `as_of`, whether or not the birthday has passed."""
    return as_of.year - year(birth_date)


def elapsed_age(birth_date: Column | str, as_of: date) -> Column:
    """Return the age on `as_of` in completed 365-day years."""
    return floor(days_since(birth_date, as_of) / 365).cast("int")

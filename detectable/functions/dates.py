"""Calendar helpers that do not depend on the session time zone.

Activity months are dates; purchase and load times are instants. All month
and day boundaries are taken in UTC by integer arithmetic on epoch days and
microseconds, so results are the same whatever ``spark.sql.session.timeZone``
a cluster runs with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date (UTC) of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_midnight(day: Column) -> Column:
    """Instant of 00:00 UTC on a date."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * F.lit(MICROS_PER_DAY))


def next_month(day: Column) -> Column:
    """First day of the month after the month of ``day``."""
    return F.add_months(F.trunc(day, "month"), 1)


def days_in_month(day: Column) -> Column:
    """Number of days of the month of ``day`` (29 for February 2024)."""
    return F.dayofmonth(F.last_day(day))


def per_day(value: Column, period: Column) -> Column:
    """A monthly value divided by the number of days in its month."""
    return value / days_in_month(period)


def as_date(value) -> dt.date:
    """Accept a ``date``, a ``datetime`` or ISO text for a month parameter."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_utc_instant(value) -> dt.datetime:
    """Accept a ``datetime`` (naive means UTC), a ``date`` or ISO text."""
    if isinstance(value, dt.datetime):
        stamp = value
    elif isinstance(value, dt.date):
        stamp = dt.datetime(value.year, value.month, value.day)
    else:
        stamp = dt.datetime.fromisoformat(str(value))
    if stamp.tzinfo is None:
        stamp = stamp.replace(tzinfo=dt.timezone.utc)
    return stamp


def month_of(value) -> dt.date:
    day = as_date(value)
    return day.replace(day=1)


def previous_month(value) -> dt.date:
    first = month_of(value)
    return (first - dt.timedelta(days=1)).replace(day=1)


def next_month_of(value) -> dt.date:
    first = month_of(value)
    return (first + dt.timedelta(days=32)).replace(day=1)

"""Calendar arithmetic.

Months and weeks are represented as consecutive integer indexes starting in January 1970, so offsets
and differences are plain integer arithmetic. Nothing here depends on the session time zone.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = date(1970, 1, 1)
FIRST_MONDAY = date(1970, 1, 5)


def month_of(day: date) -> int:
    """Return the month index of a date."""
    return (day.year - EPOCH.year) * 12 + day.month - 1


def first_day_of(month: int) -> date:
    """Return the first day of the month with the given index."""
    years, months = divmod(month, 12)
    return date(EPOCH.year + years, months + 1, 1)


def last_day_of(month: int) -> date:
    """Return the last day of the month with the given index."""
    return first_day_of(month + 1) - timedelta(days=1)


def week_of(day: date) -> int:
    """Return the week index of a date. Weeks run Monday to Sunday."""
    return (day - FIRST_MONDAY).days // 7


def month_number(day: Column | str) -> Column:
    """Column equivalent of :func:`month_of`."""
    return (F.year(day) - EPOCH.year) * 12 + F.month(day) - 1


def month_start(month: Column | str) -> Column:
    """Column equivalent of :func:`first_day_of`."""
    return F.add_months(F.lit(EPOCH), month)


def week_number(day: Column | str) -> Column:
    """Column equivalent of :func:`week_of`."""
    return F.floor(F.datediff(day, F.lit(FIRST_MONDAY)) / 7).cast("int")


def week_start(week: Column) -> Column:
    """Return the Monday of the week with the given index."""
    return F.date_add(F.lit(FIRST_MONDAY), week * 7)


def days_inclusive(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from ``start`` through ``end``, inclusive."""
    return F.datediff(end, start).cast("long") + 1


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days strictly between two dates (0 for consecutive days)."""
    return F.datediff(end, start).cast("long") - 1

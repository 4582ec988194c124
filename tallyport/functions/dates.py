"""Calendar periods computed from timestamps as stored, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_add, trunc


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(timestamp.cast("date"), "week")


def next_week(week_start_date: Column) -> Column:
    return date_add(week_start_date, 7)

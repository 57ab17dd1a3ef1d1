"""Timestamps as text in UTC, whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as a zone-less timestamp."""
    return F.convert_timezone(None, F.lit("UTC"), ts)


def utc_text(ts: Column, pattern: str) -> Column:
    """``ts`` formatted with a datetime ``pattern`` in UTC (no zone letters)."""
    return F.date_format(utc_wall_clock(ts), pattern)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(ts))

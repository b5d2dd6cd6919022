"""Timestamp parsing and calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted layouts: 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DD', read without a zone.
_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"


def is_valid_timestamp_text(c: Column) -> Column:
    """TRUE when the text has an accepted layout and names a real calendar time."""
    return c.rlike(_TIMESTAMP_TEXT) & c.try_cast("timestamp_ntz").isNotNull()


def parse_timestamp(c: Column) -> Column:
    """Parse timestamp text; anything that is not a valid accepted layout becomes NULL.

    ``try_cast`` alone is lenient ('2017' would become 1 January), so the layout is
    checked first.
    """
    return F.when(c.rlike(_TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def calendar_days(start: Column, end: Column) -> Column:
    """Date boundaries crossed from start to end (23:00 to 01:00 next day is 1); may be negative."""
    return F.datediff(F.to_date(end), F.to_date(start)).cast("long")


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from start to end (23:00 to 01:00 next day is 0)."""
    return F.timestamp_diff("DAY", start, end).cast("long")


def calendar_month(ts: Column) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(ts), "month")


def calendar_quarter(ts: Column) -> Column:
    """First day of the quarter of a timestamp, as a date."""
    return F.trunc(F.to_date(ts), "quarter")


def month_index(start: Column, end: Column) -> Column:
    """12 x year difference + month difference from start to end."""
    return ((F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))).cast("long")

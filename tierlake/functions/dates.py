"""Conversions for date keys (yyyymmdd) and mainframe ordinal dates (yyyyddd).

These functions use date arithmetic because Spark's date parser and formatter are several times slower,
and their results depend on the session time zone and parser policy.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    dayofmonth,
    dayofyear,
    lit,
    make_date,
    month,
    replace,
    trim,
    when,
)

from tierlake.functions.columns import ColumnOrName, as_column

# Date range of the warehouse calendar, and sentinel keys for dates outside it.
FIRST_CALENDAR_DAY = date(1997, 1, 1)
LAST_CALENDAR_DAY = date(2049, 12, 31)
FAR_FUTURE_KEY = 29990101
UNKNOWN_DATE_KEY = 19000101


def date_key(date_col: ColumnOrName) -> Column:
    """Convert a date to an integer yyyymmdd key."""
    return F.year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def date_key_text(date_col: ColumnOrName) -> Column:
    """Format a date as an eight-digit yyyymmdd string."""
    return replace(as_column(date_col).cast("string"), lit("-"))


def key_date(key: ColumnOrName) -> Column:
    """Convert a yyyymmdd key to a date, returning null for ``UNKNOWN_DATE_KEY``."""
    key = as_column(key)
    date_col = make_date(
        (key / 10_000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )
    return when(key != UNKNOWN_DATE_KEY, date_col)


def in_calendar(date_col: ColumnOrName) -> Column:
    """Return true for dates within the warehouse calendar range."""
    return as_column(date_col).between(FIRST_CALENDAR_DAY, LAST_CALENDAR_DAY)


def _ordinal_date_with_rollover(ordinal: Column, first_day: int = 1) -> Column:
    """Add the ordinal's day offset to January 1 of its year, allowing rollover into another year."""
    year = when(ordinal.between(1000, 9_999_999), (ordinal / 1000).cast("int"))
    return date_add(
        make_date(year, lit(1), lit(1)), (ordinal % 1000 - first_day).cast("int")
    )


def ordinal_date_key(
    ordinal: ColumnOrName, default: int, day_late: bool = False
) -> Column:
    """Convert a yyyyddd number to a yyyymmdd key, or ``default`` if the date is not in the warehouse calendar.

    Days past the end of the year roll over into the next. With ``day_late``, day 1 maps to January 2, to
    match fact table keys that were computed by adding the full day number to January 1.
    """
    date_col = _ordinal_date_with_rollover(
        as_column(ordinal), first_day=0 if day_late else 1
    )
    return when(in_calendar(date_col), date_key(date_col)).otherwise(default)


def ordinal_date(ordinal: ColumnOrName) -> Column:
    """Convert a yyyyddd number to a date, returning null if the day is invalid for that year."""
    ordinal = as_column(ordinal)
    date_col = _ordinal_date_with_rollover(ordinal)
    return when(dayofyear(date_col) == ordinal % 1000, date_col)


def parse_ordinal_number(col: ColumnOrName) -> Column:
    """Parse a space-padded string as a yyyyddd number, returning null unless it is exactly seven digits."""
    trimmed = trim(col)
    return when(trimmed.rlike(r"\A[0-9]{7}\z"), trimmed).cast("int")

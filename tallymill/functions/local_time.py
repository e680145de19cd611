"""Derive local dates and months from UTC timestamps.

Timestamps stay ``timestamp_ntz`` and strings are formatted from dates, so results don't depend on
the system or session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.clock import LOCAL_OFFSET, LOCAL_ZONE, OFFSET_FIXED_SINCE, as_utc
from tallymill.functions.columns import ColumnOrName, as_column


def utc_timestamp_lit(timestamp: datetime) -> Column:
    """Convert a datetime to a UTC ``timestamp_ntz`` literal."""
    return F.lit(as_utc(timestamp).isoformat()).cast("timestamp_ntz")


def to_local(utc: ColumnOrName) -> Column:
    """Convert a UTC timestamp to local time."""
    return _convert_timezone(as_column(utc), "UTC", LOCAL_ZONE, LOCAL_OFFSET)


def to_utc(local: ColumnOrName) -> Column:
    """Convert a local timestamp to UTC. A date is treated as the start of that local day."""
    return _convert_timezone(
        as_column(local).cast("timestamp_ntz"), LOCAL_ZONE, "UTC", -LOCAL_OFFSET
    )


def _convert_timezone(
    timestamp: Column, from_zone: str, to_zone: str, offset: timedelta
) -> Column:
    # convert_timezone looks up both zones per row, costing several times more than adding an offset.
    converted = F.convert_timezone(F.lit(from_zone), F.lit(to_zone), timestamp)
    has_fixed_offset = timestamp >= utc_timestamp_lit(OFFSET_FIXED_SINCE)
    return F.when(has_fixed_offset, timestamp + F.lit(offset)).otherwise(converted)


def local_date(utc: ColumnOrName) -> Column:
    """Return the local date of a UTC timestamp."""
    return to_local(utc).cast("date")


def format_date(date_col: ColumnOrName) -> Column:
    """Format a date or ``timestamp_ntz`` as YYYY-MM-DD."""
    return as_column(date_col).cast("date").cast("string")


def format_month(date_col: ColumnOrName) -> Column:
    """Format a date or ``timestamp_ntz`` as YYYY-MM."""
    return F.substring_index(format_date(date_col), "-", 2)


def month_start(date_col: ColumnOrName) -> Column:
    """Return the first day of the month for a date, ``timestamp_ntz`` or YYYY-MM string."""
    return F.trunc(as_column(date_col).cast("date"), "month")


def shift_month(month: ColumnOrName, num_months: int) -> Column:
    """Add ``num_months`` to a YYYY-MM string or a date, and format the result as YYYY-MM."""
    return format_month(F.add_months(month_start(month), num_months))


def month_range(first_month: ColumnOrName, last_month: ColumnOrName) -> Column:
    """Return an array of month start dates in an inclusive range, or null if the range is empty."""
    start = month_start(first_month)
    stop = month_start(last_month)
    return F.when(start <= stop, F.sequence(start, stop, F.expr("interval 1 month")))


def month_number(date_col: ColumnOrName) -> Column:
    """Return the number of months since year 0, for computing calendar month differences."""
    return F.year(date_col) * 12 + F.month(date_col) - 1

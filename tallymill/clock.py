"""Helpers for run time and accounting month job parameters.

Timestamps are naive UTC datetimes, matching those stored in the tables. Months are ``YYYY-MM``
strings in the business's local time zone.
"""

from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

# The business's time zone and its UTC offset, which has been constant since OFFSET_FIXED_SINCE.
LOCAL_ZONE = "Asia/Ho_Chi_Minh"
LOCAL_OFFSET = timedelta(hours=7)
OFFSET_FIXED_SINCE = datetime(1976, 1, 1)

ONE_MICROSECOND = timedelta(microseconds=1)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    if timestamp.tzinfo is None:
        return timestamp
    return timestamp.astimezone(timezone.utc).replace(tzinfo=None)


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(timezone.utc))


def parse_instant(text: str | None) -> datetime:
    """Parse an ISO 8601 date or timestamp (offset optional) to UTC; raise ValueError if invalid."""
    if not text:
        raise ValueError("a date or time is required")
    try:
        return as_utc(datetime.fromisoformat(text))
    except ValueError:
        raise ValueError(f"{text!r} is not an ISO 8601 date or time") from None


def first_day(month: str) -> date:
    """Return the first day of a YYYY-MM month; raise ValueError for any other format."""
    try:
        return date.fromisoformat(f"{month}-01")
    except ValueError:
        raise ValueError(f"{month!r} is not a month written as YYYY-MM") from None


def add_months(month: str, num_months: int) -> str:
    """Add ``num_months``, which may be negative, to a YYYY-MM month."""
    start_date = first_day(month)
    year, month_index = divmod(
        start_date.year * 12 + start_date.month - 1 + num_months, 12
    )
    return f"{year:04d}-{month_index + 1:02d}"


def local_midnight_utc(day: date) -> datetime:
    """Return the start of a local day as a UTC timestamp."""
    return as_utc(datetime.combine(day, time(), ZoneInfo(LOCAL_ZONE)))


def month_close_utc(month: str) -> datetime:
    """Return the month-end cutoff in UTC: local midnight after the month's last day."""
    return local_midnight_utc(first_day(add_months(month, 1)))


def local_month(timestamp: datetime) -> str:
    """Return the local calendar month that contains the timestamp."""
    local_ts = (
        as_utc(timestamp).replace(tzinfo=timezone.utc).astimezone(ZoneInfo(LOCAL_ZONE))
    )
    return f"{local_ts.year:04d}-{local_ts.month:02d}"


def last_closed_month(as_of: datetime) -> str:
    """Return the latest month that closed at or before ``as_of``."""
    return add_months(local_month(as_of), -1)

"""Tests for the run timestamps and months used as job parameters."""

from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

import pytest

from tallymill import clock
from tests.support import at


@pytest.mark.parametrize(
    ("text", "utc"),
    [
        ("2024-06-01T00:00:00+07:00", "2024-05-31T17:00"),
        ("2024-06-01T00:00:00Z", "2024-06-01T00:00"),
        ("2024-06-01 08:30", "2024-06-01T08:30"),
        ("2024-06-01", "2024-06-01T00:00"),
    ],
)
def test_parse_instant_returns_naive_utc(text, utc):
    assert clock.parse_instant(text) == at(utc)


@pytest.mark.parametrize("text", [None, "", "yesterday", "2024-02-30"])
def test_parse_instant_rejects_missing_and_invalid_input(text):
    with pytest.raises(ValueError):
        clock.parse_instant(text)


@pytest.mark.parametrize("month", ["2024-13", "2024-1", "01-2024", "2024-01-01"])
def test_first_day_rejects_malformed_months(month):
    with pytest.raises(ValueError, match="YYYY-MM"):
        clock.first_day(month)


def test_add_months_crosses_year_boundaries():
    assert [clock.add_months("2024-01", n) for n in (-13, -1, 12)] == [
        "2022-12",
        "2023-12",
        "2025-01",
    ]


@pytest.mark.parametrize(
    "last_day", ["2023-02-28", "2024-02-29", "2024-04-30", "2023-12-31"]
)
def test_month_of_any_length_closes_at_local_midnight(last_day):
    month = last_day[:7]
    close_time = at(f"{last_day}T17:00")
    assert clock.month_close_utc(month) == close_time
    assert clock.last_closed_month(close_time) == month
    assert clock.last_closed_month(
        close_time - clock.ONE_MICROSECOND
    ) == clock.add_months(month, -1)


def test_fixed_local_offset_matches_tz_database():
    zone = ZoneInfo(clock.LOCAL_ZONE)
    start = clock.OFFSET_FIXED_SINCE - timedelta(days=1)
    days = (
        start + timedelta(days=n) for n in range((datetime(2100, 1, 1) - start).days)
    )
    assert {zone.utcoffset(day) for day in days} == {clock.LOCAL_OFFSET}

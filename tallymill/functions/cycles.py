"""Billing cycle helpers. Cycles are ``01-MM-YYYY`` strings, so they don't sort chronologically."""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, as_column
from tallymill.functions.local_time import format_date

CYCLE_PATTERN = "01-(0[1-9]|1[0-2])-([0-9]{4})"

# Partitions a table by cycle. Null and malformed values share a partition to limit partition count.
CYCLE_PARTITIONS = f"coalesce(nullif(regexp_extract(billing_cycle, '^{CYCLE_PATTERN}$', 0), ''), 'other')"


def parse_cycle(cycle: str) -> date:
    """Parse a billing cycle parameter into its start date; raise ValueError if malformed."""
    match = re.fullmatch(CYCLE_PATTERN, cycle)
    if not match:
        raise ValueError(f"{cycle!r} is not a billing cycle written as 01-MM-YYYY")
    return date(int(match[2]), int(match[1]), 1)


def is_valid_cycle(cycle: ColumnOrName) -> Column:
    """Check for an exact match of the cycle format, with no surrounding spaces or newlines."""
    return as_column(cycle).rlike(rf"\A{CYCLE_PATTERN}\z")


def cycle_month(cycle: ColumnOrName) -> Column:
    """Return the cycle's month as YYYY-MM, or null if the cycle is malformed."""
    month = F.concat(F.substring(cycle, 7, 4), F.lit("-"), F.substring(cycle, 4, 2))
    return F.when(is_valid_cycle(cycle), month)


def cycle_start(cycle: ColumnOrName) -> Column:
    """Return the cycle's start date, or null if the cycle is malformed."""
    return cycle_month(cycle).try_cast("date")


def cycle_key(day: ColumnOrName) -> Column:
    """Return the billing cycle that contains a date."""
    iso_date = format_date(day)
    return F.concat(
        F.lit("01-"),
        F.substring(iso_date, 6, 2),
        F.lit("-"),
        F.substring(iso_date, 1, 4),
    )

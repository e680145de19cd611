"""Exact decimal arithmetic for monetary amounts, with consistent null handling across reports."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(28,4)"

# Reconciliation tolerance: the largest difference between two amounts that accounting accepts.
TOLERANCE = Decimal("0.1")


def zero_if_null(amount: ColumnOrName) -> Column:
    """Replace a null amount with 0."""
    return F.coalesce(amount, F.lit(0))


def amount_if(condition: Column, amount: ColumnOrName) -> Column:
    """Return the amount (even if null) when the condition is true, otherwise 0."""
    return F.when(condition, as_column(amount)).otherwise(0)


def total_of(amount: ColumnOrName) -> Column:
    """Sum amounts as ``TOTAL_TYPE``, ignoring nulls; return null if all amounts are null."""
    return F.sum(amount).cast(TOTAL_TYPE)


def null_safe_add(left: Column, right: Column) -> Column:
    """Add two amounts with SQL SUM semantics: ignore nulls, but return null if both are null."""
    return F.coalesce(left + right, left, right).cast(TOTAL_TYPE)


def subtract_amounts(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return ``left - right`` as ``TOTAL_TYPE``, or null if either operand is null."""
    return (as_column(left) - as_column(right)).cast(TOTAL_TYPE)


def exceeds_tolerance(difference: ColumnOrName) -> Column:
    """Check whether the absolute difference is strictly greater than ``TOLERANCE``."""
    return F.abs(difference) > F.lit(TOLERANCE)

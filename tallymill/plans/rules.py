"""Business rules shared by several models. All string comparisons are exact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import is_false, is_not_true

# Services with metered usage, which is sourced from bills rather than invoices.
METERED_SERVICES = (
    "cloud_server",
    "dbaas",
    "container_registry",
    "kubernetes_engine",
    "api_gateway",
    "ddos",
    "vod",
    "kas",
    "app_engine",
    "lms",
    "traffic_manager",
)

# The two adjustment types that change a balance.
INCREASE = "increase"
DECREASE = "decrease"

# The balance type for customer-paid funds; every other type is promotional credit.
PRIMARY = "primary"


def is_issued() -> Column:
    """Match open or paid invoices, excluding draft and void ones."""
    return F.col("status").isin("open", "paid")


def is_revenue() -> Column:
    """Match issued invoices whose trial flag is false or null."""
    return is_issued() & is_not_true("is_trial")


def is_usage_bill() -> Column:
    """Match active or closed usage bills, excluding draft and cancelled ones."""
    return (F.col("bill_type") == "usage") & F.col("status").isin("active", "closed")


def filter_sales_accounts(accounts: DataFrame, *columns: str) -> DataFrame:
    """Return ``account_id`` and the given columns for accounts whose test flag is false or null."""
    return accounts.filter(is_not_true("is_test")).select(
        F.col("id").alias("account_id"), *columns
    )


def filter_accounting_accounts(accounts: DataFrame) -> DataFrame:
    """Return ``account_id`` and ``email`` for accounts whose test flag is false.

    Accounting is stricter than sales: accounts with a null test flag are excluded.
    """
    return accounts.filter(is_false("is_test")).select(
        F.col("id").alias("account_id"), "email"
    )

"""Month-end close reports: local month boundaries and receivables aging."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.clock import add_months, month_close_utc, first_day
from tallymill.functions.local_time import (
    utc_timestamp_lit,
    local_date,
    format_month,
    month_start,
    to_utc,
)
from tallymill.functions.money import zero_if_null, total_of
from tallymill.periods import AGING_MONTH
from tallymill.plans.rules import filter_accounting_accounts, is_revenue
from tallymill.sources.catalog import Catalog


def compute_local_month_bounds(adjustments: DataFrame) -> DataFrame:
    """Return each local month's UTC bounds, adjustment count, and count in another UTC month."""
    return (
        adjustments.filter(F.col("_created").isNotNull())
        .withColumn("first_day", month_start(local_date("_created")))
        .groupBy("first_day")
        .agg(
            F.count("*").alias("adjustments"),
            F.count_if(month_start("_created") != F.col("first_day")).alias("shifted"),
        )
        .select(
            format_month("first_day").alias("month"),
            to_utc("first_day").alias("start_utc"),
            to_utc(F.add_months("first_day", 1)).alias("end_utc"),
            "adjustments",
            "shifted",
        )
    )


def receivables_aging(
    invoices: DataFrame, accounts: DataFrame, month: str
) -> DataFrame:
    """Sum each account's open invoices at month-end close, bucketed by age in local days.

    Both inputs must contain the rows that were current as of that close.
    """
    last_day = first_day(add_months(month, 1)) - timedelta(days=1)
    age = F.col("age")
    aging_buckets = {
        "days_0_30": age <= 30,
        "days_31_60": age.between(31, 60),
        "days_61_90": age.between(61, 90),
        "days_over_90": age > 90,
    }
    bucket_totals = [
        zero_if_null(total_of(F.when(condition, F.col("total")))).alias(name)
        for name, condition in aging_buckets.items()
    ]
    return (
        invoices.filter(is_revenue() & (F.col("status") == "open"))
        .filter(F.col("_created") < utc_timestamp_lit(month_close_utc(month)))
        .withColumn("age", F.datediff(F.lit(last_day), local_date("_created")))
        .groupBy("account_id")
        .agg(F.count("*").alias("invoice_count"), *bucket_totals)
        .join(filter_accounting_accounts(accounts), "account_id")
        .select("account_id", "email", "invoice_count", *aging_buckets)
    )


def query_local_month_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the bounds of every local month that has adjustments."""
    return compute_local_month_bounds(
        Catalog(spark, source_dir).current("balance_adjustments")
    )


def query_receivables_aging(
    spark: SparkSession, source_dir: str, month: str = AGING_MONTH
) -> DataFrame:
    """Compute receivables aging as of month-end close, ignoring later payments."""
    catalog_at_close = Catalog(spark, source_dir).before(month_close_utc(month))
    return receivables_aging(
        catalog_at_close.current("invoices"),
        catalog_at_close.current("accounts"),
        month,
    )

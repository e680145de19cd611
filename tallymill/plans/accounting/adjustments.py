"""The balance adjustment fact table and its top-up and charge detail reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.clock import first_day, local_midnight_utc
from tallymill.functions.local_time import (
    format_date,
    utc_timestamp_lit,
    format_month,
    to_local,
)
from tallymill.functions.money import amount_if, total_of
from tallymill.operators.joins import broadcast_if_small, lookup_join
from tallymill.plans.accounting.dimensions import dim_invoices, dim_payments
from tallymill.plans.rules import (
    DECREASE,
    INCREASE,
    PRIMARY,
    filter_accounting_accounts,
)
from tallymill.sources.catalog import Catalog
from tallymill.sources.warehouse import sort_nulls_last, publish

INCREASE_ORDER = ("created_at",)
DECREASE_ORDER = ("email", "service_type", "created_at")

_ADJUSTMENT_COLUMNS = ("is_primary", "amount", "created_at")


def fact_balance_adjustments(adjustments: DataFrame) -> DataFrame:
    """Build the adjustment fact table in local time. A null balance type defaults to primary."""
    return adjustments.withColumn("created_at", to_local("_created")).select(
        "id",
        "account_id",
        "invoice_id",
        "payment_id",
        format_date("created_at").alias("date_id"),
        format_month("created_at").alias("month"),
        "created_at",
        to_local("_updated").alias("updated_at"),
        "account_balance",
        "amount",
        F.coalesce("balance_type", F.lit(PRIMARY)).alias("balance_type"),
        "type",
    )


def amounts_by_bucket(is_primary: Column | None = None) -> dict[str, Column]:
    """Return primary and promotion amount expressions, each 0 for rows in the other bucket."""
    is_primary = F.col("balance_type") == PRIMARY if is_primary is None else is_primary
    return {
        "primary": amount_if(is_primary, "amount"),
        "promotion": amount_if(~is_primary, "amount"),
    }


def build_adjustment_details(
    fact: DataFrame, accounts: DataFrame, adjustment_type: str
) -> DataFrame:
    """Build detail report rows with email and amounts, without joining payments or invoices."""
    return _with_amounts(_with_email(_filter_by_type(fact, adjustment_type), accounts))


def _filter_by_type(fact: DataFrame, adjustment_type: str) -> DataFrame:
    filtered = fact.filter(F.col("type") == adjustment_type)
    return filtered.withColumn("is_primary", F.col("balance_type") == PRIMARY)


def _with_email(df: DataFrame, accounts: DataFrame) -> DataFrame:
    return lookup_join(
        df, broadcast_if_small(filter_accounting_accounts(accounts)), "account_id"
    )


def _with_amounts(df: DataFrame) -> DataFrame:
    """Split the amount by bucket. Reports apply this last to avoid shuffling the extra columns."""
    buckets = amounts_by_bucket(F.col("is_primary"))
    amount_cols = {f"{bucket}_amount": amount for bucket, amount in buckets.items()}
    return df.withColumns(amount_cols).withColumnRenamed("amount", "total_amount")


def report_increase_balance_adjustments(
    fact: DataFrame, accounts: DataFrame, payments: DataFrame, ordered: bool = False
) -> DataFrame:
    """Return top-ups and grants with the method and notes of the associated payment, if any."""
    payments = payments.select(F.col("id").alias("payment_id"), "method", "notes")
    increases = lookup_join(
        _filter_by_type(fact, INCREASE), payments, "payment_id", "left"
    )
    increases = _with_email(increases, accounts).select(
        "email", "method", "notes", *_ADJUSTMENT_COLUMNS
    )
    return _with_amounts(
        sort_nulls_last(increases, INCREASE_ORDER if ordered else ())
    ).select(
        "email",
        format_month("created_at").alias("month"),
        "created_at",
        "method",
        "total_amount",
        F.col("primary_amount").cast("double"),
        F.col("promotion_amount").cast("double"),
        "notes",
    )


def report_decrease_balance_adjustments(
    fact: DataFrame, accounts: DataFrame, invoices: DataFrame, ordered: bool = False
) -> DataFrame:
    """Return charges. Invoice ID, service and cycle are null without a match in ``invoices``."""
    invoices = invoices.select(
        F.col("id").alias("invoice_id"),
        F.lit(True).alias("is_issued"),
        "service_type",
        "billing_cycle",
    )
    decreases = lookup_join(
        _filter_by_type(fact, DECREASE), invoices, "invoice_id", "left"
    )
    decreases = _with_email(decreases, accounts).select(
        "email", *invoices.columns, *_ADJUSTMENT_COLUMNS, "id"
    )
    return _with_amounts(
        sort_nulls_last(decreases, DECREASE_ORDER if ordered else ())
    ).select(
        F.col("id").alias("balance_adjustment_id"),
        "email",
        format_month("created_at").alias("month"),
        "created_at",
        "service_type",
        "billing_cycle",
        "total_amount",
        "primary_amount",
        "promotion_amount",
        F.when(F.col("is_issued"), F.col("invoice_id")).alias("invoice_id"),
    )


def report_customer_usages(charges: DataFrame) -> DataFrame:
    """Select the charges report columns shown on a customer statement."""
    return charges.select(
        "balance_adjustment_id",
        "billing_cycle",
        "email",
        "service_type",
        "invoice_id",
        "created_at",
        F.col("total_amount").alias("total"),
    )


def report_monthly_customer_usages(charges: DataFrame) -> DataFrame:
    """Sum charges by billing cycle and email. A null billing cycle forms its own group."""
    return charges.groupBy("billing_cycle", "email").agg(
        total_of("total_amount").alias("total"),
        total_of("promotion_amount").alias("promotion_amount"),
        total_of("primary_amount").alias("primary_amount"),
    )


def derive_fact_balance_adjustments(
    catalog: Catalog, from_month: str | None = None
) -> DataFrame:
    """Build the adjustment fact table from raw data, optionally starting at ``from_month``."""
    if from_month is None:
        return fact_balance_adjustments(catalog.current("balance_adjustments"))
    is_recent = F.col("_created") >= utc_timestamp_lit(
        local_midnight_utc(first_day(from_month))
    )
    return fact_balance_adjustments(
        catalog.current_where("balance_adjustments", is_recent)
    )


def derive_increase_report(
    catalog: Catalog, fact: DataFrame | None = None, ordered: bool = False
) -> DataFrame:
    """Build the top-ups and grants report from raw data, reusing ``fact`` if provided."""
    return report_increase_balance_adjustments(
        derive_fact_balance_adjustments(catalog) if fact is None else fact,
        catalog.current("accounts"),
        dim_payments(catalog.current("payments")),
        ordered,
    )


def derive_decrease_report(
    catalog: Catalog, fact: DataFrame | None = None, ordered: bool = False
) -> DataFrame:
    """Build the charges report from raw data, reusing ``fact`` if provided."""
    return report_decrease_balance_adjustments(
        derive_fact_balance_adjustments(catalog) if fact is None else fact,
        catalog.current("accounts"),
        dim_invoices(catalog.current("invoices")),
        ordered,
    )


def publish_fact_balance_adjustments(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the adjustment fact table."""
    fact = derive_fact_balance_adjustments(Catalog(spark, source_dir))
    return publish(fact, "fact_balance_adjustments", warehouse_dir)


def publish_increase_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the top-ups and grants report, ordered by creation time."""
    report = derive_increase_report(Catalog(spark, source_dir), ordered=True)
    return publish(report, "report_increase_balance_adjustments", warehouse_dir)


def publish_decrease_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the charges report, ordered by email, service type and creation time."""
    report = derive_decrease_report(Catalog(spark, source_dir), ordered=True)
    return publish(report, "report_decrease_balance_adjustments", warehouse_dir)


def publish_report_customer_usages(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the report of itemized customer charges."""
    report = report_customer_usages(derive_decrease_report(Catalog(spark, source_dir)))
    return publish(report, "report_customer_usages", warehouse_dir)


def publish_report_monthly_customer_usages(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the report of total charges per billing cycle and customer."""
    report = report_monthly_customer_usages(
        derive_decrease_report(Catalog(spark, source_dir))
    )
    return publish(report, "report_monthly_customer_usages", warehouse_dir)

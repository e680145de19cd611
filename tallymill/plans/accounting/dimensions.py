"""Dimension tables for the accounting reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.plans.rules import is_issued
from tallymill.sources.catalog import Catalog
from tallymill.sources.warehouse import publish


def dim_accounts(accounts: DataFrame) -> DataFrame:
    """Build the accounts dimension, including test accounts."""
    return accounts.select("id", "email", "payment_type", "is_test")


def dim_payments(payments: DataFrame) -> DataFrame:
    """Build the payments dimension (method and notes), including uncredited payments."""
    return payments.select("id", "method", "notes")


def dim_invoices(invoices: DataFrame) -> DataFrame:
    """Return currently open or paid invoices, including trials. Timestamps remain in UTC."""
    return invoices.filter(is_issued()).select(
        "account_id",
        "id",
        "service_type",
        "status",
        "billing_cycle",
        "is_trial",
        "billing_version",
        F.col("_created").alias("created_at"),
        F.col("_updated").alias("updated_at"),
    )


def publish_dim_accounts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the accounts dimension table."""
    accounts = Catalog(spark, source_dir).current("accounts")
    return publish(dim_accounts(accounts), "dim_accounts", warehouse_dir)


def publish_dim_payments(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the payments dimension table."""
    payments = Catalog(spark, source_dir).current("payments")
    return publish(dim_payments(payments), "dim_payments", warehouse_dir)


def publish_dim_invoices(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the invoices dimension table."""
    invoices = Catalog(spark, source_dir).current("invoices")
    return publish(dim_invoices(invoices), "dim_invoices", warehouse_dir)

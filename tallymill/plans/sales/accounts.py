"""Account dimensions with each account's first billing cycle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.cycles import cycle_key
from tallymill.functions.local_time import local_date
from tallymill.operators.ranking import first_per_group
from tallymill.plans.rules import is_revenue
from tallymill.sources.catalog import Catalog
from tallymill.sources.warehouse import publish


def dim_first_cycle(invoices: DataFrame) -> DataFrame:
    """Return the billing cycle of each account's earliest issued, non-trial invoice.

    A null cycle falls back to the month the invoice was created, in local time. Null creation
    times sort last, and ties are broken by the lowest ID.
    """
    revenue_invoices = invoices.filter(is_revenue() & F.col("account_id").isNotNull())
    first_invoices = first_per_group(
        revenue_invoices, ["account_id"], [F.asc_nulls_last("_created"), "id"]
    )
    first_cycle = F.coalesce("billing_cycle", cycle_key(local_date("_created")))
    return first_invoices.select("account_id", first_cycle.alias("first_cycle"))


def dim_sale_account(accounts: DataFrame, first_cycles: DataFrame) -> DataFrame:
    """Return every account, including test accounts, with its first billing cycle or null."""
    first_cycles = first_cycles.select(F.col("account_id").alias("id"), "first_cycle")
    return accounts.join(first_cycles, "id", "left").select(
        "id", "email", "tenant_id", "payment_type", "first_cycle", "is_test"
    )


def derive_dim_sale_account(catalog: Catalog) -> DataFrame:
    """Build the sales account dimension from raw source data."""
    first_cycles = dim_first_cycle(catalog.current("invoices"))
    return dim_sale_account(catalog.current("accounts"), first_cycles)


def publish_dim_first_cycle(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fully refresh the first-cycle dimension. The daily job only inserts new accounts."""
    invoices = Catalog(spark, source_dir).current("invoices")
    return publish(dim_first_cycle(invoices), "dim_first_cycle", warehouse_dir)


def publish_dim_sale_account(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the account dimension used by the sales reports."""
    accounts = derive_dim_sale_account(Catalog(spark, source_dir))
    return publish(accounts, "dim_sale_account", warehouse_dir)

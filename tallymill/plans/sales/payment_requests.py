"""Payment request fact table and follow-up reports for sales and collections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import is_not_true
from tallymill.functions.local_time import to_local
from tallymill.operators.fan_out import spread_join
from tallymill.operators.joins import lookup_join
from tallymill.operators.merge import without_deleted
from tallymill.plans.rules import filter_sales_accounts
from tallymill.plans.sales.customers import derive_dim_customer
from tallymill.sources.catalog import Catalog
from tallymill.sources.warehouse import publish

_DUE_COLUMNS = ("billing_cycle", "month", "due_date", "balance")
_BALANCE_COLUMNS = ("primary_balance", "promotion_balance")
_DEBT_COLUMNS = ("topup", "this_month_debt", "other_month_debt")


def get_active_requests(requests: DataFrame) -> DataFrame:
    """Return non-deleted requests with ``due_date`` converted to local time."""
    return without_deleted(requests).withColumn("due_date", to_local("due_date"))


def get_tenant_accounts(accounts: DataFrame, whitelist: DataFrame) -> DataFrame:
    """Return each account with its tenant and whitelist status (``is_listed``, ``exempt_from``)."""
    exemptions = whitelist.groupBy("email").agg(
        F.lit(True).alias("is_listed"),
        F.min("date").cast("timestamp_ntz").alias("exempt_from"),
    )
    tenant_accounts = accounts.select(
        F.col("id").alias("account_id"), "tenant_id", "email"
    )
    return lookup_join(tenant_accounts, exemptions, "email", "left").fillna(
        {"is_listed": False}
    )


def is_exempt() -> Column:
    """Match requests for whitelisted emails, unless due before the start of the email's earliest
    whitelist date. If either date is null, a whitelisted email's request is exempt."""
    return F.col("is_listed") & is_not_true(F.col("due_date") < F.col("exempt_from"))


def fact_payment_requests(
    requests: DataFrame, accounts: DataFrame, whitelist: DataFrame
) -> DataFrame:
    """Fan out each active request to its tenant's accounts, excluding whitelist exemptions."""
    return (
        spread_join(
            get_active_requests(requests),
            get_tenant_accounts(accounts, whitelist),
            "tenant_id",
        )
        .filter(~is_exempt())
        .select("account_id", *_DUE_COLUMNS, *_BALANCE_COLUMNS, *_DEBT_COLUMNS)
    )


def report_churn_customers(
    requests: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return payment request facts with the assigned salesperson, excluding test accounts.

    Rows are not filtered or ranked by churn risk; ``tallymill.learning.churn`` does that scoring.
    """
    owners = customers.select("email", F.col("sale").alias("sale_name"), "sale_team")
    accounts_with_owner = lookup_join(
        filter_sales_accounts(accounts, "email", "payment_type"),
        owners,
        "email",
        "left",
    )
    return lookup_join(
        requests, accounts_with_owner.withColumn("type", F.lit("")), "account_id"
    ).select(
        "email",
        "payment_type",
        "type",
        *_DUE_COLUMNS,
        *_DEBT_COLUMNS,
        "sale_name",
        "sale_team",
        *_BALANCE_COLUMNS
    )


def report_overdue_payment_request(
    requests: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return payment request facts, excluding test accounts. Requests not yet due are included."""
    return lookup_join(
        requests, filter_sales_accounts(accounts, "email"), "account_id"
    ).select("email", *_DUE_COLUMNS, *_DEBT_COLUMNS, "primary_balance")


def derive_fact_payment_requests(catalog: Catalog) -> DataFrame:
    """Build the payment request fact table from raw source data."""
    return fact_payment_requests(
        catalog.current("payment_requests"),
        catalog.current("accounts"),
        catalog.current("whitelist_users"),
    )


def publish_fact_payment_requests(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the payment request fact table."""
    requests = derive_fact_payment_requests(Catalog(spark, source_dir))
    return publish(requests, "fact_payment_requests", warehouse_dir)


def publish_report_churn_customers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the sales team's churn follow-up report."""
    catalog = Catalog(spark, source_dir)
    report = report_churn_customers(
        derive_fact_payment_requests(catalog),
        catalog.current("accounts"),
        derive_dim_customer(catalog),
    )
    return publish(report, "report_churn_customers", warehouse_dir)


def publish_report_overdue_payment_request(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the collections report."""
    catalog = Catalog(spark, source_dir)
    report = report_overdue_payment_request(
        derive_fact_payment_requests(catalog), catalog.current("accounts")
    )
    return publish(report, "report_overdue_payment_request", warehouse_dir)

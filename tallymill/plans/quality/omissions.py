"""Completeness checks for amounts present in the sources but silently omitted from the reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.clock import local_month, utc_now
from tallymill.functions.columns import is_absent, spelling
from tallymill.functions.local_time import shift_month
from tallymill.functions.money import (
    exceeds_tolerance,
    subtract_amounts,
    zero_if_null,
    total_of,
)
from tallymill.operators.joins import lookup_join
from tallymill.plans.accounting.adjustments import derive_fact_balance_adjustments
from tallymill.plans.accounting.balances import BUCKETS, aggregate_monthly_movements
from tallymill.plans.accounting.snapshots import build_month_end_snapshots
from tallymill.plans.rules import filter_accounting_accounts, filter_sales_accounts
from tallymill.plans.sales.customers import derive_dim_customer
from tallymill.plans.sales.payment_requests import (
    is_exempt,
    get_active_requests,
    get_tenant_accounts,
)
from tallymill.plans.sales.usage import derive_fact_usages
from tallymill.sources.catalog import Catalog


def recon_unposted_balance_changes(
    adjustment_fact: DataFrame, snapshots: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Find months in which an account's balance changed without any posted adjustment.

    The balance report has no row for these months, so neither of its checks detects the change.
    """
    window = Window.partitionBy("account_id").orderBy("month")
    balances = {
        f"{bucket}_change": zero_if_null(f"{bucket}_balance") for bucket in BUCKETS
    }
    changes = {
        name: subtract_amounts(balance, F.lag(balance).over(window))
        for name, balance in balances.items()
    }
    return (
        snapshots.withColumns({**changes, "month_before": F.lag("month").over(window)})
        .filter(
            exceeds_tolerance("primary_change") | exceeds_tolerance("promotion_change")
        )
        .filter(F.col("month_before") == shift_month("month", -1))
        .join(filter_accounting_accounts(accounts), "account_id")
        .join(
            aggregate_monthly_movements(adjustment_fact),
            ["account_id", "month"],
            "left_anti",
        )
        .select("account_id", "email", "month", *changes)
    )


def recon_dropped_payment_requests(
    requests: DataFrame, accounts: DataFrame, whitelist: DataFrame
) -> DataFrame:
    """Find active requests that are missing from the request fact and so get no follow-up.

    The ``reason`` is no_tenant, unknown_tenant or whitelisted (all of the tenant's accounts are
    exempt). Checking the latest exemption is sufficient, so each tenant is aggregated to a single
    row before the join.
    """
    tenants = (
        get_tenant_accounts(accounts, whitelist)
        .groupBy("tenant_id")
        .agg(
            F.bool_and("is_listed").alias("is_listed"),
            F.max("exempt_from").alias("exempt_from"),
        )
    )
    reason = (
        F.when(F.col("tenant_id").isNull(), "no_tenant")
        .when(F.col("is_listed").isNull(), "unknown_tenant")
        .when(is_exempt(), "whitelisted")
    )
    return (
        lookup_join(get_active_requests(requests), tenants, "tenant_id", "left")
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(
            F.col("id").alias("request_id"),
            "tenant_id",
            "billing_cycle",
            "topup",
            "reason",
        )
    )


def recon_unowned_revenue(
    usages: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Find accounts whose revenue is not attributed to a salesperson in the revenue report.

    The ``reason`` is no_email, no_salesperson (the CRM record has none), email_differs (a CRM email
    differs only in case or whitespace, returned as ``crm_email``) or not_in_crm.
    """
    exact_lookup = customers.select(
        "email", F.col("email").alias("exact_email"), "sale"
    )
    normalized_lookup = customers.groupBy(spelling("email").alias("spelling")).agg(
        F.min("email").alias("similar_email")
    )
    reason = (
        F.when(is_absent("email"), "no_email")
        .when(F.col("exact_email").isNotNull(), "no_salesperson")
        .when(F.col("similar_email").isNotNull(), "email_differs")
        .otherwise("not_in_crm")
    )
    account_revenue = (
        usages.groupBy("account_id")
        .agg(total_of("total").alias("total"))
        .join(filter_sales_accounts(accounts, "email"), "account_id")
    )
    unowned_revenue = (
        lookup_join(account_revenue, exact_lookup, "email", "left")
        .filter(F.col("sale").isNull())
        .withColumn("spelling", spelling("email"))
    )
    return lookup_join(unowned_revenue, normalized_lookup, "spelling", "left").select(
        "account_id",
        "email",
        reason.alias("reason"),
        F.coalesce("exact_email", "similar_email").alias("crm_email"),
        "total",
    )


def query_recon_unposted_balance_changes(
    spark: SparkSession,
    source_dir: str,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Find the balances that changed between two month ends without any adjustment.

    By default, every month with a wallet change is checked, including the current month.
    """
    catalog = Catalog(spark, source_dir)
    wallets = catalog.delivered("balances")
    updated_range = wallets.agg(F.min("_updated"), F.max("_updated")).first()
    earliest, latest = (
        local_month(timestamp or utc_now()) for timestamp in updated_range
    )
    last_month = last_month or latest
    return recon_unposted_balance_changes(
        derive_fact_balance_adjustments(catalog),
        build_month_end_snapshots(
            wallets, min(first_month or earliest, last_month), last_month
        ),
        catalog.current("accounts"),
    )


def query_recon_dropped_payment_requests(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Find the payment requests that are not on any account's follow-up list."""
    tables = ("payment_requests", "accounts", "whitelist_users")
    return recon_dropped_payment_requests(
        *map(Catalog(spark, source_dir).current, tables)
    )


def query_recon_unowned_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find revenue that is not attributed to a salesperson, with the reason."""
    catalog = Catalog(spark, source_dir)
    return recon_unowned_revenue(
        derive_fact_usages(catalog),
        catalog.current("accounts"),
        derive_dim_customer(catalog),
    )

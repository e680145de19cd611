"""Revenue attribution by customer, sales team and point-in-time sales owner."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.clock import ONE_MICROSECOND
from tallymill.functions.cycles import cycle_month, is_valid_cycle
from tallymill.functions.local_time import local_date, format_month
from tallymill.functions.money import total_of
from tallymill.operators.joins import as_of_join, broadcast_if_small, lookup_join
from tallymill.operators.ranking import get_latest_records, top_n_per_group
from tallymill.plans.rules import filter_sales_accounts
from tallymill.plans.sales.accounts import dim_first_cycle, dim_sale_account
from tallymill.plans.sales.customers import customer_history, derive_dim_customer
from tallymill.plans.sales.usage import AMOUNTS, derive_fact_usages
from tallymill.sources.catalog import Catalog
from tallymill.sources.warehouse import publish


def report_revenue(
    usages: DataFrame,
    sale_accounts: DataFrame,
    customers: DataFrame,
    measure_accounts: bool = False,
) -> DataFrame:
    """Enrich usage with first cycle, salesperson and team, excluding test accounts.

    Rows are filtered on the account's test flag, but the output ``is_test`` comes from the CRM and
    can be true. Accounts and customers are joined first, so the usage fact is joined only once.
    ``measure_accounts`` checks the size of that lookup and broadcasts it if small, which is
    worthwhile when both inputs are materialized.
    """
    crm = customers.select(
        "email",
        F.col("sale").alias("sale_name"),
        "customer_type",
        "sale_team",
        "is_test",
    )
    accounts = filter_sales_accounts(
        sale_accounts, "email", "payment_type", "first_cycle"
    )
    accounts = lookup_join(accounts, crm, "email", "left")
    if measure_accounts:
        accounts = broadcast_if_small(accounts)
    return lookup_join(usages, accounts, "account_id").select(
        "email",
        "payment_type",
        F.lit("").alias("type"),
        "billing_cycle",
        "service_type",
        *AMOUNTS,
        "first_cycle",
        *crm.drop("email").columns,
    )


def revenue_by_sales_team(revenue: DataFrame) -> DataFrame:
    """Roll up revenue and distinct customers to salesperson, team, cycle and grand total levels.

    ``level`` distinguishes subtotals from groups with null keys. Every level is pre-aggregated by
    customer, so even the grand total's distinct count is distributed across the cluster.
    """
    group_cols = ("billing_cycle", "sale_team", "sale_name")
    amount_cols = ("total", "total_paid", "total_open", "discount")
    sum_exprs = [total_of(name).alias(name) for name in amount_cols]
    level = (
        F.when(F.grouping("billing_cycle") == 1, "all")
        .when(F.grouping("sale_team") == 1, "cycle")
        .when(F.grouping("sale_name") == 1, "team")
        .otherwise("sale")
    )
    per_customer = revenue.groupingSets(
        [[*group_cols[:depth], "email"] for depth in range(len(group_cols) + 1)],
        *group_cols,
        "email",
    ).agg(level.alias("level"), *sum_exprs)
    return per_customer.groupBy("level", *group_cols).agg(
        F.count("email").alias("customers"), *sum_exprs
    )


def with_usage_month(usages: DataFrame) -> DataFrame:
    """Keep usage rows with a valid billing cycle and add the cycle's ``month``."""
    return usages.filter(is_valid_cycle("billing_cycle")).withColumn(
        "month", cycle_month("billing_cycle")
    )


def aggregate_monthly_account_totals(usages: DataFrame) -> DataFrame:
    """Sum ``total`` across all services by account and ``month``."""
    return (
        with_usage_month(usages)
        .groupBy("account_id", "month")
        .agg(total_of("total").alias("total"))
    )


def attribute_revenue_to_owner_at_cycle(
    usages: DataFrame, accounts: DataFrame, history: DataFrame
) -> DataFrame:
    """Attribute each month's revenue to the customer's sales owner as of month end."""
    per_email = (
        aggregate_monthly_account_totals(usages)
        .join(filter_sales_accounts(accounts, "email"), "account_id")
        .groupBy("email", "month")
        .agg(F.count("*").alias("account_count"), total_of("total").alias("total"))
    )
    # A version that takes effect exactly on a month boundary also applies to the month ending then.
    effective_month = format_month(
        local_date(F.col("valid_from") - F.lit(ONE_MICROSECOND))
    )
    owner_assignments = get_latest_records(
        history.withColumn("month", effective_month), ["email", "month"], "valid_from"
    ).select("email", "month", "sale_team", F.col("sale").alias("sale_name"))
    return (
        as_of_join(per_email, owner_assignments, "email", "month")
        .groupBy("month", "sale_team", "sale_name")
        .agg(
            F.sum("account_count").alias("account_count"),
            total_of("total").alias("total"),
        )
    )


def get_top_accounts_by_service(
    usages: DataFrame, accounts: DataFrame, count: int
) -> DataFrame:
    """Return the top accounts by spend per cycle and service, with their share of its total."""
    group_cols = ["billing_cycle", "service_type"]
    spending = lookup_join(
        with_usage_month(usages).filter(
            F.col("service_type").isNotNull() & (F.col("total") > 0)
        ),
        filter_sales_accounts(accounts),
        "account_id",
    )
    group_totals = spending.groupBy(*group_cols).agg(
        F.sum("total").cast("double").alias("group_total")
    )
    share = F.col("total").cast("double") / F.col("group_total")
    return (
        top_n_per_group(
            spending, group_cols, [F.desc("total"), "account_id"], count, "position"
        )
        .join(group_totals, group_cols)
        .select(*group_cols, "position", "account_id", "total", share.alias("share"))
    )


def derive_report_revenue(catalog: Catalog) -> DataFrame:
    """Build the revenue report from raw source data, scanning the invoices only once."""
    first_cycles = dim_first_cycle(catalog.current_shared("invoices"))
    accounts = dim_sale_account(catalog.current("accounts"), first_cycles)
    return report_revenue(
        derive_fact_usages(catalog), accounts, derive_dim_customer(catalog)
    )


def publish_report_revenue(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the revenue report."""
    report = derive_report_revenue(Catalog(spark, source_dir))
    return publish(report, "report_revenue", warehouse_dir)


def query_revenue_by_sales_team(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum revenue by each customer's current salesperson and team."""
    return revenue_by_sales_team(derive_report_revenue(Catalog(spark, source_dir)))


def query_revenue_by_owner_at_cycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum revenue by each customer's salesperson and team as of month end."""
    catalog = Catalog(spark, source_dir)
    return attribute_revenue_to_owner_at_cycle(
        derive_fact_usages(catalog),
        catalog.current("accounts"),
        customer_history(catalog.delivered("crm_customers")),
    )


def query_top_accounts_by_service(
    spark: SparkSession, source_dir: str, count: int = 10
) -> DataFrame:
    """List the ``count`` highest-spending accounts for every cycle and service."""
    catalog = Catalog(spark, source_dir)
    return get_top_accounts_by_service(
        derive_fact_usages(catalog), catalog.current("accounts"), count
    )

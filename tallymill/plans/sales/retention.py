"""Account acquisition, retention and churn. An account is active in months with revenue above 0."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.cycles import cycle_month, is_valid_cycle
from tallymill.functions.local_time import month_number, month_start, shift_month
from tallymill.functions.money import amount_if, subtract_amounts, total_of
from tallymill.periods import FIRST_MONTH, LAST_MONTH
from tallymill.plans.rules import filter_sales_accounts
from tallymill.plans.sales.accounts import derive_dim_sale_account
from tallymill.plans.sales.revenue import aggregate_monthly_account_totals
from tallymill.plans.sales.usage import derive_fact_usages
from tallymill.sources.catalog import Catalog


def _get_active_months(usages: DataFrame) -> DataFrame:
    return aggregate_monthly_account_totals(usages).filter(F.col("total") > 0)


def revenue_movements(
    usages: DataFrame, accounts: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Split each month's revenue change into new, returned, grown, shrunk, flat and lost accounts.

    To avoid a cross join of accounts and months, each active month is classified against the
    account's previous active month, and also emits a ``lost`` row if the next month is inactive.
    """
    account_window = Window.partitionBy("account_id").orderBy("month")
    active_months = (
        _get_active_months(usages)
        .join(filter_sales_accounts(accounts), "account_id")
        .withColumns(
            {
                "active_before": F.lag("month").over(account_window),
                "total_before": F.lag("total").over(account_window),
                "active_next": F.lead("month").over(account_window),
                "next_month": shift_month("month", 1),
            }
        )
    )
    is_consecutive = F.col("active_before") == shift_month("month", -1)
    change = subtract_amounts("total", amount_if(is_consecutive, "total_before"))
    movement_type = (
        F.when(F.col("active_before").isNull(), "new")
        .when(~is_consecutive, "returned")
        .when(change > 0, "grown")
        .when(change < 0, "shrunk")
        .otherwise("flat")
    )
    churn_movement = F.when(
        ~F.col("active_next").eqNullSafe(F.col("next_month")),
        _movement_struct(F.col("next_month"), F.lit("lost"), -F.col("total")),
    )
    return (
        active_months.select(
            F.inline(
                F.array(
                    _movement_struct(F.col("month"), movement_type, change),
                    churn_movement,
                )
            )
        )
        .filter(F.col("month").between(first_month, last_month))
        .groupBy("month", "movement")
        .agg(F.count("*").alias("account_count"), total_of("change").alias("change"))
    )


def _movement_struct(month: Column, movement_type: Column, change: Column) -> Column:
    return F.struct(
        month.alias("month"), movement_type.alias("movement"), change.alias("change")
    )


def cohort_retention(usages: DataFrame, sale_accounts: DataFrame) -> DataFrame:
    """Compute monthly active accounts, revenue and retention rate for each first-cycle cohort."""
    cohort_accounts = (
        filter_sales_accounts(sale_accounts, "first_cycle")
        .filter(is_valid_cycle("first_cycle"))
        .select("account_id", cycle_month("first_cycle").alias("cohort_month"))
    )
    cohort_sizes = cohort_accounts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    months_since = month_number(month_start("month")) - month_number(
        month_start("cohort_month")
    )
    return (
        _get_active_months(usages)
        .join(cohort_accounts, "account_id")
        .filter(F.col("month") >= F.col("cohort_month"))
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_accounts"), total_of("total").alias("total"))
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month", "months_since", "cohort_size", "active_accounts", "total"
        )
        .withColumn("retention", F.col("active_accounts") / F.col("cohort_size"))
    )


def query_revenue_movements(
    spark: SparkSession,
    source_dir: str,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> DataFrame:
    """Break down the revenue change by movement type for every month in a range."""
    catalog = Catalog(spark, source_dir)
    return revenue_movements(
        derive_fact_usages(catalog),
        catalog.current("accounts"),
        first_month,
        last_month,
    )


def query_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention for every account cohort."""
    catalog = Catalog(spark, source_dir)
    return cohort_retention(
        derive_fact_usages(catalog), derive_dim_sale_account(catalog)
    )

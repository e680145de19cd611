"""Approximate distinct account counts per service, using mergeable HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.plans.rules import is_usage_bill
from tallymill.sources.catalog import Catalog

# A HyperLogLog sketch of 2 ** 14 registers has a standard error of 0.8% and takes 16 kB.
HLL_LG_CONFIG_K = 14

# Level names, indexed by Spark's grouping ID for a cube of cycle and service.
GROUPING_LEVELS = ("cycle_service", "cycle", "service", "all")


def approx_active_accounts(bills: DataFrame) -> DataFrame:
    """Count usage bills and estimate distinct accounts over a cube of cycle and service.

    Sketches are built once, at the finest grain, then merged for the subtotals and grand total.
    """
    group_cols = ("billing_cycle", "service_name")
    return (
        bills.filter(is_usage_bill())
        .dropna(subset=[*group_cols, "account_id"])
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("bill_count"),
            F.hll_sketch_agg("account_id", HLL_LG_CONFIG_K).alias("accounts"),
        )
        .cube(*group_cols)
        .agg(
            F.lit(list(GROUPING_LEVELS))[F.grouping_id()].alias("level"),
            F.sum("bill_count").alias("bill_count"),
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("active_accounts"),
        )
        .select("level", *group_cols, "bill_count", "active_accounts")
    )


def query_approx_active_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of active accounts for every service and cycle."""
    return approx_active_accounts(Catalog(spark, source_dir).current("bills"))

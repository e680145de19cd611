"""Approximate quantiles of charge amounts, using mergeable sketches to avoid sorting each month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.money import AMOUNT_TYPE
from tallymill.plans.accounting.adjustments import derive_fact_balance_adjustments
from tallymill.plans.rules import DECREASE, PRIMARY
from tallymill.sources.catalog import Catalog

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size has a rank error below 0.1% and stays near 100 kB for any row count.
SKETCH_SIZE = 4096
UNITS_PER_AMOUNT = 10_000


def approx_charge_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 charge amounts per month and bucket (primary or promotion).

    Amounts are scaled to integers in their smallest unit before sketching, so each estimate is
    exactly an amount that was charged. Casting to double could lose precision for large amounts.
    """
    bucket = F.when(F.col("balance_type") == PRIMARY, "primary").otherwise("promotion")
    scaled_amount = (F.col("amount") * UNITS_PER_AMOUNT).cast("bigint")
    sketches = (
        fact.filter(F.col("type") == DECREASE)
        .dropna(subset=["amount", "month"])
        .groupBy("month", bucket.alias("bucket"))
        .agg(
            F.count("*").alias("charge_count"),
            F.kll_sketch_agg_bigint(scaled_amount, SKETCH_SIZE).alias("sketch"),
        )
    )
    estimates = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).cast(
            "decimal(19,0)"
        )
        for name, rank in QUANTILES.items()
    }
    return sketches.withColumns(
        {
            name: (estimate / UNITS_PER_AMOUNT).cast(AMOUNT_TYPE)
            for name, estimate in estimates.items()
        }
    ).drop("sketch")


def query_approx_charge_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the percentiles of charge amounts for every month."""
    return approx_charge_quantiles(
        derive_fact_balance_adjustments(Catalog(spark, source_dir))
    )

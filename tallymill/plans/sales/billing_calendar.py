"""Billing cycle dimension, mapping each cycle key to its month and the previous and next months."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.cycles import cycle_key, cycle_start
from tallymill.functions.local_time import format_month, shift_month
from tallymill.operators.months import build_month_spine
from tallymill.sources.catalog import Catalog
from tallymill.sources.warehouse import publish


def dim_billing_cycle(invoices: DataFrame) -> DataFrame:
    """Return one row per month from the earliest to the latest valid invoice cycle, without gaps.

    This table is for analysts. The models compute the same values inline to avoid a join.
    """
    return build_month_spine(invoices, cycle_start("billing_cycle")).select(
        cycle_key("first_day").alias("billing_cycle_key"),
        format_month("first_day").alias("month"),
        shift_month("first_day", -1).alias("previous_month"),
        shift_month("first_day", 1).alias("next_month"),
    )


def publish_dim_billing_cycle(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the billing cycle dimension."""
    invoices = Catalog(spark, source_dir).current("invoices")
    return publish(dim_billing_cycle(invoices), "dim_billing_cycle", warehouse_dir)

"""Maintain a usage fact table partitioned by billing cycle and report restated cycles."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.cycles import CYCLE_PARTITIONS
from tallymill.operators.merge import diff_snapshots
from tallymill.periods import END_OF_MAY
from tallymill.plans.sales.usage import AMOUNTS, KEY, derive_fact_usages
from tallymill.sources.catalog import Catalog
from tallymill.sources.scratch import materialize, scratch_folder
from tallymill.sources.warehouse import Warehouse

TABLE = "fact_usages_by_cycle"
CHANGES_TABLE = "fact_usage_changes"


def diff_usage(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return keys that were inserted, deleted or had any amount updated, with old and new totals."""
    return (
        diff_snapshots(before_df, after_df, KEY, AMOUNTS)
        .filter(F.col("change") != "unchanged")
        .select(
            *KEY,
            "change",
            F.col("before.total").alias("total_before"),
            F.col("after.total").alias("total_after"),
        )
    )


def refresh_usage_fact(catalog: Catalog, warehouse: Warehouse) -> DataFrame:
    """Overwrite only the cycle partitions that differ from the source and return the changes.

    All cycles are recomputed, because invoice lines and their links have no version column to
    identify the affected cycles. Changed partitions are replaced in a single commit.
    """
    table = warehouse.table(TABLE, CYCLE_PARTITIONS)
    snapshot_df = derive_fact_usages(catalog)
    if not table.exists:
        stored_df = table.replace(snapshot_df)
        return diff_usage(stored_df.limit(0), stored_df)
    with scratch_folder(warehouse.spark) as scratch_dir:
        snapshot_df = materialize(snapshot_df, scratch_dir)
        changes_df = warehouse.table(CHANGES_TABLE).replace(
            diff_usage(table.read(), snapshot_df)
        )
        if cycles := table.partitions_of(changes_df):
            table.replace_partitions(
                cycles, snapshot_df.filter(table.partition_label.isin(cycles))
            )
    return changes_df


def run_usage_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    run_at: datetime | None = None,
) -> DataFrame:
    """Refresh the fact table as of ``run_at`` and return the changes."""
    catalog = Catalog(spark, source_dir).through(run_at)
    return refresh_usage_fact(catalog, Warehouse(spark, warehouse_dir))


def replay_usage_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    since: datetime = END_OF_MAY,
) -> DataFrame:
    """Build the fact table as of ``since``, refresh it with all data and return the changes."""
    catalog = Catalog(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    refresh_usage_fact(catalog.through(since), warehouse)
    return refresh_usage_fact(catalog, warehouse)

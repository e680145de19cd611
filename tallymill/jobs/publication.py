"""Publication of warehouse tables as plain Parquet directories that any tool can read by path."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs.daily import PUBLISHED_TABLES, run_daily_revenue
from tallymill.operators.joins import union_all
from tallymill.session import map_concurrently
from tallymill.sources.location import Location
from tallymill.sources.scratch import get_shared_folder
from tallymill.sources.warehouse import Table, Warehouse

# Marker file that distinguishes a published table from unrelated directories and records its source.
ORIGIN_FILE = "_published_from"


def publish_table(table: Table, target: Location) -> None:
    """Publish a table's current version to a directory named after it, unless already published.

    Data is written to a staging directory and moved into place once complete, so readers never see
    a mix of versions. The previous version is archived under ``_replaced``. A failure between the
    two moves leaves the output directory missing until the next run.
    """
    table_name = table.location.name
    origin = f"{table.location.path} version {table.version}"
    output_dir = target / table_name
    if output_dir.exists():
        if not (output_dir / ORIGIN_FILE).exists():
            raise FileExistsError(
                f"{output_dir.path} is no earlier publication and is left alone"
            )
        if (output_dir / ORIGIN_FILE).read_text() == origin:
            return
    staging_dir = (target / "_drafts").unique_child(table_name)
    table.read().write.parquet(staging_dir.path)
    (staging_dir / ORIGIN_FILE).create_text(origin)
    if output_dir.exists():
        output_dir.move_to((target / "_replaced").unique_child(table_name))
    staging_dir.move_to(output_dir)


def describe_publication(target: Location, table_names: Sequence[str]) -> DataFrame:
    """Profile the published Parquet files: data type, row count and null count per table column."""

    def profile_table(table_name: str) -> DataFrame:
        df = target.spark.read.parquet((target / table_name).path)
        non_null_counts = F.array(*map(F.count, df.columns)).alias("filled")
        counts_df = df.agg(F.count("*").alias("rows"), non_null_counts)
        column_name, data_type = (
            F.lit(list(values))[F.col("pos")] for values in zip(*df.dtypes)
        )
        return counts_df.select("rows", F.posexplode("filled")).select(
            F.lit(table_name).alias("table_name"),
            column_name.alias("column_name"),
            data_type.alias("data_type"),
            F.col("rows").alias("row_count"),
            (F.col("rows") - F.col("col")).alias("null_count"),
        )

    return union_all(map_concurrently(target.spark, profile_table, table_names))


def run_publication(
    spark: SparkSession,
    warehouse_dir: str,
    target_dir: str,
    tables: Sequence[str] = PUBLISHED_TABLES,
) -> DataFrame:
    """Publish warehouse tables (the daily pipeline's by default) and return their column profile."""
    warehouse = Warehouse(spark, warehouse_dir)
    target = Location(spark, target_dir)
    _publish_tables(warehouse, target, tables)
    return describe_publication(target, tables)


def run_daily_publication(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Run the daily pipeline on all source data, publish its tables and return their column profile.

    A second pass republishes any table that changed during the first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    target_dir = target_dir or get_shared_folder(spark).unique_child("published").path
    run_daily_revenue(spark, source_dir, warehouse.location.path)
    _publish_tables(warehouse, Location(spark, target_dir), PUBLISHED_TABLES)
    return run_publication(spark, warehouse.location.path, target_dir)


def _publish_tables(
    warehouse: Warehouse, target: Location, table_names: Sequence[str]
) -> None:
    tables = map(warehouse.table, table_names)
    map_concurrently(
        warehouse.spark, lambda table: publish_table(table, target), tables
    )

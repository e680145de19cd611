"""Audit synced tables for late-arriving rows that a bookmark-based sync misses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.local_time import utc_timestamp_lit
from tallymill.jobs.sync import (
    BILLING_STREAMS,
    PAYMENT_REQUESTS,
    SyncState,
    read_from,
    sync_stream,
    synced_tables,
)
from tallymill.operators.joins import union_all
from tallymill.operators.merge import DELETED_AT
from tallymill.periods import END_OF_MAY
from tallymill.session import map_concurrently
from tallymill.sources.catalog import Catalog
from tallymill.sources.warehouse import Table, Warehouse


def audit_stream(catalog: Catalog, target: Table) -> DataFrame:
    """Return one row counting the source ids that are missing or stale in a synced table.

    The next sync picks up ``rows_pending``. ``rows_missed`` are older than the bookmark and need
    a bookmark reset; ``reset_cursor`` is the latest cursor that recovers all of them.
    """
    stream = SyncState.of(target).stream
    source_df = catalog.current(stream.name)
    version_col = stream.version
    applies_hard_deletes = stream.hard_delete and DELETED_AT in source_df.columns
    is_live = F.col(DELETED_AT).isNull() if applies_hard_deletes else F.lit(True)
    target_df = target.read().select("id", F.col(version_col).alias("stored"))
    needs_sync = F.coalesce(F.col("stored") < F.col(version_col), is_live)
    cursor = read_from(target, stream)
    is_before_cursor = (
        F.col(version_col) < utc_timestamp_lit(cursor) if cursor else F.lit(False)
    )
    return source_df.join(target_df, "id", "left").agg(
        F.lit(stream.name).alias("stream"),
        F.count_if(is_live).alias("source_rows"),
        F.count_if(needs_sync & ~is_before_cursor).alias("rows_pending"),
        F.count_if(needs_sync & is_before_cursor).alias("rows_missed"),
        F.min(F.when(needs_sync & is_before_cursor, F.col(version_col))).alias(
            "reset_cursor"
        ),
    )


def run_sync_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str
) -> DataFrame:
    """Compare each synced table's ids and versions against all source deliveries (read-only)."""
    catalog = Catalog(spark, source_dir)
    tables = synced_tables(Warehouse(spark, warehouse_dir))
    if not tables:
        raise FileNotFoundError(f"nothing has been synced into {warehouse_dir}")
    return union_all(audit_stream(catalog, table) for table in tables)


def replay_sync_audit(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    since: datetime = END_OF_MAY,
) -> DataFrame:
    """Sync the daily streams as delivered by ``since``, then audit against the current source."""
    past_catalog = Catalog(spark, source_dir).as_arrived(since)
    warehouse = Warehouse(spark, warehouse_dir)
    streams = (*BILLING_STREAMS, PAYMENT_REQUESTS)
    map_concurrently(
        spark, lambda stream: sync_stream(past_catalog, warehouse, stream), streams
    )
    return run_sync_audit(spark, source_dir, warehouse.location.path)

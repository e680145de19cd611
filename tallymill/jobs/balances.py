"""Daily wallet sync and month-end account balance snapshots."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.clock import (
    as_utc,
    month_close_utc,
    last_closed_month,
    local_midnight_utc,
)
from tallymill.jobs.cursors import reset_bookmark
from tallymill.jobs.sync import BALANCES, SyncState, sync_stream
from tallymill.operators.history import extend_history, get_current_versions
from tallymill.periods import EARLY_JUNE, FIRST_MONTH, LAST_MONTH, SNAPSHOT_RUNS
from tallymill.plans.accounting import snapshots
from tallymill.sources.catalog import Catalog
from tallymill.sources.warehouse import Warehouse

HISTORY_TABLE = "monthly_snapshot_balances"


def daily_cursor(run_at: datetime) -> datetime:
    """Return a scheduled sync's cursor: local midnight of the day before the run's UTC date."""
    return local_midnight_utc(as_utc(run_at).date() - timedelta(days=1))


def run_balance_sync(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    run_at: datetime,
    cursor: datetime | None,
) -> DataFrame:
    """Reset the bookmark to ``cursor``, if given, and sync the wallets up to ``run_at``.

    The lookback window picks up late-arriving rows. If missed runs leave the cursor past the
    high-water mark, the sync resumes from the high-water mark to avoid a gap. Returns the stored
    wallets with their ``action``: inserted, updated, reread or kept.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    wallets_table = warehouse.table(BALANCES.name)
    if cursor and (state := SyncState.of(wallets_table)):
        reset_bookmark(wallets_table, min(as_utc(cursor), state.synced_through))
    result = sync_stream(
        Catalog(spark, source_dir).through(run_at), warehouse, BALANCES
    )
    return (
        result.target.read()
        .join(result.actions, "id", "left")
        .fillna({"action": "kept"})
    )


def replay_balance_sync(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_at: datetime = EARLY_JUNE,
) -> DataFrame:
    """Load the wallets as of the previous day, then run the scheduled sync for ``run_at``."""
    warehouse_path = Warehouse(spark, warehouse_dir).location.path
    run_balance_sync(
        spark, source_dir, warehouse_path, run_at - timedelta(days=1), cursor=None
    )
    return run_balance_sync(
        spark, source_dir, warehouse_path, run_at, daily_cursor(run_at)
    )


def _merge_snapshots(
    warehouse: Warehouse, snapshots_df: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Merge snapshots into the history table, reading only the partitions in the month range."""
    history_table = warehouse.table(HISTORY_TABLE, partition_by="month")

    def list_partitions_in_range() -> list[str]:
        return [
            month
            for month in history_table.partitions
            if first_month <= month <= last_month
        ]

    if months := list_partitions_in_range():
        versions_df = extend_history(
            history_table.read(months), snapshots_df, snapshots.KEY, snapshots.BALANCES
        )
    else:
        versions_df = snapshots_df.withColumn(
            "valid_to", F.lit(None).cast("timestamp_ntz")
        )
    history_table.replace_partitions(months, versions_df, rebalance=False)
    return history_table.read(list_partitions_in_range())


def snapshot_month_ends(
    catalog: Catalog, warehouse: Warehouse, first_month: str, last_month: str
) -> DataFrame:
    """Take month-end snapshots for a range of months in one batch and return their versions."""
    snapshots_df = snapshots.build_month_end_snapshots(
        catalog.delivered(BALANCES.name), first_month, last_month
    )
    return _merge_snapshots(warehouse, snapshots_df, first_month, last_month)


def run_balance_snapshot(
    spark: SparkSession, source_dir: str, warehouse_dir: str, run_at: datetime
) -> DataFrame:
    """Sync the wallets up to ``run_at`` (exclusive) and snapshot the last closed month's balances.

    A rerun later in the month adds a new version only for accounts whose balances have changed.
    Returns the month's versions.
    """
    catalog = Catalog(spark, source_dir).before(run_at)
    warehouse = Warehouse(spark, warehouse_dir)
    result = sync_stream(catalog, warehouse, BALANCES)
    # If a later sync has advanced the stored wallets, they no longer show the state as of run_at.
    is_target_ahead = result.state.synced_through >= as_utc(run_at)
    wallets_df = (
        catalog.current(BALANCES.name) if is_target_ahead else result.target.read()
    )
    month = last_closed_month(run_at)
    return _merge_snapshots(
        warehouse, snapshots.balance_snapshot(wallets_df, run_at), month, month
    )


def replay_balance_snapshots(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_times: Sequence[datetime] = SNAPSHOT_RUNS,
) -> DataFrame:
    """Take a snapshot at each run time, including manual reruns, and return the full history."""
    warehouse = Warehouse(spark, warehouse_dir)
    for run_at in run_times:
        run_balance_snapshot(spark, source_dir, warehouse.location.path, run_at)
    return warehouse.read(HISTORY_TABLE)


def run_month_end_catch_up(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> DataFrame:
    """Backfill wallets and history as if run at each month-end close, and return the snapshots."""
    catalog = Catalog(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    sync_stream(catalog.before(month_close_utc(last_month)), warehouse, BALANCES)
    versions_df = snapshot_month_ends(catalog, warehouse, first_month, last_month)
    return get_current_versions(versions_df).drop("valid_from", "valid_to")

"""Incremental customer balance report for accounting. Closed months are not restated."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.clock import last_closed_month, utc_now
from tallymill.functions.local_time import utc_timestamp_lit
from tallymill.jobs import daily
from tallymill.jobs.balances import HISTORY_TABLE, snapshot_month_ends
from tallymill.operators.history import get_current_versions, get_versions_as_of
from tallymill.operators.merge import replace_by_key
from tallymill.periods import FIRST_MONTH, REPORT_RUNS
from tallymill.plans.accounting.adjustments import derive_fact_balance_adjustments
from tallymill.plans.accounting.balances import (
    find_balance_report_restatements,
    report_customer_balances,
)
from tallymill.sources.catalog import Catalog
from tallymill.sources.warehouse import Table, Warehouse

REPORT_TABLE = "report_customer_balances"
INPUT_TABLES = ("fact_balance_adjustments", "dim_accounts", HISTORY_TABLE)


def _read_snapshots_since(history_table: Table, month: str) -> DataFrame:
    """Read snapshot partitions from ``month`` onward, plus the latest partition before it."""
    earlier_partitions = [
        partition for partition in history_table.partitions if partition < month
    ]
    return history_table.read(
        set(history_table.partitions) - set(earlier_partitions[:-1])
    )


def _merge_report(
    warehouse: Warehouse,
    run_at: datetime,
    load_adjustments: Callable[[str | None], DataFrame],
    accounts_df: DataFrame,
) -> DataFrame:
    """Upsert the report. ``load_adjustments`` takes a start month, or None to load all rows."""
    report_table = warehouse.table(REPORT_TABLE, partition_by="month")
    history_table = warehouse.table(HISTORY_TABLE)

    def build_report(
        snapshots_df: DataFrame, from_month: str | None = None
    ) -> DataFrame:
        current_df = get_versions_as_of(snapshots_df, run_at)
        report_df = report_customer_balances(
            load_adjustments(from_month), current_df, accounts_df
        )
        return report_df.withColumn("run_at", utc_timestamp_lit(run_at))

    if not report_table.partitions:
        return report_table.replace(build_report(history_table.read()), rebalance=False)
    last_month = report_table.partitions[-1]
    updates_df = build_report(
        _read_snapshots_since(history_table, last_month), last_month
    )
    merged_df = replace_by_key(
        report_table.read([last_month]), updates_df, ["report_key"]
    )
    report_table.replace_partitions([last_month], merged_df, rebalance=False)
    return report_table.read()


def merge_from_stored(
    warehouse: Warehouse, run_at: datetime | None = None
) -> DataFrame:
    """Run the ``run_monthly_report`` merge on stored accounts and the fact table's open months."""
    fact_table = warehouse.table("fact_balance_adjustments")

    def load_adjustments(from_month: str | None) -> DataFrame:
        if from_month is None:
            return fact_table.read()
        partitions = [
            partition for partition in fact_table.partitions if partition >= from_month
        ]
        return fact_table.read(partitions).filter(F.col("month") >= from_month)

    return _merge_report(
        warehouse, run_at or utc_now(), load_adjustments, warehouse.read("dim_accounts")
    )


def run_monthly_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str, run_at: datetime
) -> DataFrame:
    """Recompute from the last stored month onward, upsert by report key and return the full report.

    Balances use the snapshot versions current as of ``run_at``, so a repeated snapshot doesn't
    create duplicate rows. Earlier months are neither read nor rewritten, so their late-arriving
    adjustments are excluded. The ``run_at`` column records which run last wrote each row. After a
    daily run with the same run time, its stored fact table is read instead of the source data.
    """
    catalog = Catalog(spark, source_dir).through(run_at)
    warehouse = Warehouse(spark, warehouse_dir)
    if daily.is_run_current(warehouse, run_at):
        return merge_from_stored(warehouse, run_at)
    load_adjustments = partial(derive_fact_balance_adjustments, catalog)
    return _merge_report(
        warehouse, run_at, load_adjustments, catalog.current("accounts")
    )


def replay_monthly_reports(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_times: Sequence[datetime] = REPORT_RUNS,
    first_month: str = FIRST_MONTH,
) -> DataFrame:
    """Backfill the month-end snapshots, build the report at each run time and return it."""
    warehouse = Warehouse(spark, warehouse_dir)
    last_month = last_closed_month(max(run_times))
    snapshot_month_ends(Catalog(spark, source_dir), warehouse, first_month, last_month)
    for run_at in run_times:
        run_monthly_report(spark, source_dir, warehouse.location.path, run_at)
    return warehouse.read(REPORT_TABLE)


def run_restatement_check(
    spark: SparkSession, source_dir: str, warehouse_dir: str
) -> DataFrame:
    """Return rows where the stored report differs from a full rebuild on all source data."""
    catalog = Catalog(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    rebuilt_df = report_customer_balances(
        derive_fact_balance_adjustments(catalog),
        get_current_versions(warehouse.read(HISTORY_TABLE)),
        catalog.current("accounts"),
    )
    return find_balance_report_restatements(warehouse.read(REPORT_TABLE), rebuilt_df)


def replay_restatement_check(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_times: Sequence[datetime] = REPORT_RUNS,
) -> DataFrame:
    """Replay the report runs and return restatements caused by late-arriving or revised rows."""
    warehouse_path = Warehouse(spark, warehouse_dir).location.path
    replay_monthly_reports(spark, source_dir, warehouse_path, run_times)
    return run_restatement_check(spark, source_dir, warehouse_path)

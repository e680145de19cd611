"""Month-end close on the warehouse tables and reconciliation of the stored reports."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymill.clock import add_months, as_utc, last_closed_month
from tallymill.jobs import accountant, balances
from tallymill.jobs.models import build_model_stages
from tallymill.jobs.reconciliation import (
    reconcile_exports,
    export_reports,
    write_findings,
)
from tallymill.jobs.stages import run_resumable_stages
from tallymill.jobs.sync import BALANCES, BILLING_STREAMS, sync_stream
from tallymill.periods import FIRST_MONTH, REPORT_RUNS
from tallymill.sources.catalog import Catalog
from tallymill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

FINDINGS_TABLE = "month_end_findings"
SOURCES = ("accounts", "payments", "balance_adjustments", "invoices", "balances")
DETAIL_REPORTS = (
    "report_increase_balance_adjustments",
    "report_decrease_balance_adjustments",
)
REPORT_INPUTS = (
    "fact_balance_adjustments",
    "dim_accounts",
    "dim_payments",
    "dim_invoices",
)


def close_month(
    catalog: Catalog, warehouse: Warehouse, run_at: datetime, first_month: str
) -> None:
    """Sync up to ``run_at``, backfill missing snapshots and refresh the three reports.

    The close is skipped if a later one has already started, since the tables hold newer data.
    """
    findings_table = warehouse.table(FINDINGS_TABLE)
    run_at_iso = as_utc(run_at).isoformat()
    if run_at_iso < findings_table.notes.get("last_close", run_at_iso):
        logger.warning(
            "skipped the close at %s, which a later one has overtaken", run_at_iso
        )
        return
    findings_table.annotate({"last_close": run_at_iso})
    catalog, closed_month = catalog.through(run_at), last_closed_month(run_at)

    def backfill_snapshots() -> None:
        existing_months = warehouse.table(balances.HISTORY_TABLE).partitions
        month = min(first_month, closed_month)
        while month in existing_months:
            month = add_months(month, 1)
        if month <= closed_month:
            balances.snapshot_month_ends(catalog, warehouse, month, closed_month)

    sync_stage = {
        stream.name: partial(sync_stream, catalog, warehouse, stream)
        for stream in (*BILLING_STREAMS, BALANCES)
        if stream.name in SOURCES
    }
    input_stage, report_stage = filter(
        None, build_model_stages(warehouse, REPORT_INPUTS + DETAIL_REPORTS)
    )
    merge_report = partial(accountant.merge_from_stored, warehouse, run_at)
    stages = [
        {**sync_stage, balances.HISTORY_TABLE: backfill_snapshots},
        input_stage,
        {**report_stage, accountant.REPORT_TABLE: merge_report},
    ]
    run_resumable_stages(
        warehouse, "month_end_close", run_at, catalog.fingerprint(SOURCES), stages
    )


def run_stored_reconciliation(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Export the three stored reports by month, reconcile the files, and save and return findings.

    Nothing is rebuilt, so a month is flagged if its detail rows have changed since it was closed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    export_dir = warehouse.new_export("month_ends")
    report_tables = map(warehouse.table, (accountant.REPORT_TABLE, *DETAIL_REPORTS))
    export_reports(
        [table.read_by_file() for table in report_tables], export_dir, split_by="month"
    )
    return write_findings(
        warehouse.table(FINDINGS_TABLE), reconcile_exports(export_dir), export_dir
    )


def run_month_end_close(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    run_at: datetime,
    first_month: str = FIRST_MONTH,
) -> DataFrame:
    """Close the most recently ended month and return the findings for all stored months."""
    return replay_month_end_closes(
        spark, source_dir, warehouse_dir, [run_at], first_month
    )


def replay_month_end_closes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_times: Sequence[datetime] = REPORT_RUNS,
    first_month: str = FIRST_MONTH,
) -> DataFrame:
    """Run the close at each run time, then reconcile the stored reports across all months."""
    warehouse = Warehouse(spark, warehouse_dir)
    for run_at in run_times:
        close_month(Catalog(spark, source_dir), warehouse, run_at, first_month)
    return run_stored_reconciliation(spark, warehouse.location.path)

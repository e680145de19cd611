"""Daily pipeline from raw source data to the sales and accounting tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.clock import as_utc
from tallymill.jobs import customers, v4_sync
from tallymill.jobs.models import MODEL_NAMES, build_model_stages
from tallymill.jobs.stages import Stage, has_finished, run_resumable_stages, run_steps
from tallymill.jobs.sync import (
    BILLING_STREAMS,
    PAYMENT_REQUESTS,
    SyncState,
    sync_stream,
)
from tallymill.jobs.undeclared import run_undeclared_sync
from tallymill.operators.joins import union_all
from tallymill.sources.catalog import Catalog
from tallymill.sources.schemas import BILLING_TABLES
from tallymill.sources.selection import BILLING_SELECTION, selected_tables
from tallymill.sources.warehouse import Warehouse

JOB = "daily_revenue"
PUBLISHED_TABLES = (v4_sync.TABLE, customers.HISTORY_TABLE, *MODEL_NAMES)


def _build_sync_stages(catalog: Catalog, warehouse: Warehouse) -> list[Stage]:
    """Build the source sync stage, followed by the v4 invoice extract stage.

    Like the usage fact, the extract reads its headers from the synced invoices. If it saw a late
    correction that the sync had missed, the two could double-count an invoice.
    """

    def reload_whitelist() -> None:
        warehouse.table("whitelist_users").replace(catalog.current("whitelist_users"))

    def extract_v4_invoices() -> None:
        v4_sync.sync_v4_invoices(
            catalog, warehouse, invoices=warehouse.read("invoices")
        )

    sync_stage = {
        customers.HISTORY_TABLE: partial(
            customers.snapshot_customers, catalog, warehouse
        ),
        **{
            stream.name: partial(sync_stream, catalog, warehouse, stream)
            for stream in (*BILLING_STREAMS, PAYMENT_REQUESTS)
        },
        "whitelist_users": reload_whitelist,
        "undeclared_tables": partial(
            run_undeclared_sync, catalog.spark, catalog.folder, warehouse.location.path
        ),
    }
    return [sync_stage, {v4_sync.TABLE: extract_v4_invoices}]


def is_run_current(warehouse: Warehouse, run_at: datetime) -> bool:
    """Return whether the run for ``run_at`` has finished and no sync has advanced past it."""
    states = (SyncState.of(warehouse.table(stream.name)) for stream in BILLING_STREAMS)
    return has_finished(warehouse, JOB, run_at) and all(
        state.synced_through == as_utc(run_at) for state in states
    )


def run_source_sync(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    run_at: datetime | None = None,
) -> None:
    """Sync the models' source tables up to ``run_at`` without rebuilding the models."""
    catalog = Catalog(spark, source_dir).through(run_at)
    run_steps(spark, _build_sync_stages(catalog, Warehouse(spark, warehouse_dir)))


def run_daily_revenue(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Sync source data up to ``run_at`` (all data if None) and rebuild the models.

    The customer balance report is built by the monthly job instead. Rerunning an interrupted run
    with the same ``run_at`` resumes from the unfinished steps, unless new source data has arrived.
    Returns the row count of each table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    catalog = Catalog(spark, source_dir).through(run_at)
    (sync_stage, extract_stage), (first_layer, *later_layers) = _build_sync_stages(
        catalog, warehouse
    ), build_model_stages(warehouse)
    selected_names = selected_tables(BILLING_SELECTION, catalog.names())
    fingerprint = catalog.fingerprint({*BILLING_TABLES, *selected_names})
    run_resumable_stages(
        warehouse,
        JOB,
        run_at,
        fingerprint,
        [sync_stage, {**extract_stage, **first_layer}, *later_layers],
    )
    return union_all(
        warehouse.read(name).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in PUBLISHED_TABLES
    )

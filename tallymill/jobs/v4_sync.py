"""Sync v4 invoices from a source that hard-deletes rows without leaving tombstones."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.clock import utc_now
from tallymill.operators.merge import apply_change_feed, build_change_feed
from tallymill.periods import END_OF_JULY, END_OF_MARCH
from tallymill.plans.extract.v4_invoices import (
    KEY,
    START_CYCLE,
    VALUE_COLUMNS,
    billing_cycles,
    derive_rolled_up_lines,
    derive_v4_invoice_rollup,
    v4_changeset,
    v4_invoice_rollup,
    v4_rejected_rows,
)
from tallymill.sources.catalog import Catalog
from tallymill.sources.location import Location
from tallymill.sources.scratch import materialize, scratch_folder
from tallymill.sources.text_files import read_json_lines, write_json_lines
from tallymill.sources.warehouse import Warehouse

TABLE = "v4_invoices"
CHANGES_TABLE = "v4_invoice_changes"
QUARANTINE_TABLE = "v4_rejected_rows"


def _collect_billing_cycles(invoices: DataFrame, start_cycle: str) -> list[str]:
    return [
        row.billing_cycle for row in billing_cycles(invoices, start_cycle).collect()
    ]


def sync_v4_invoices(
    catalog: Catalog,
    warehouse: Warehouse,
    start_cycle: str = START_CYCLE,
    invoices: DataFrame | None = None,
) -> None:
    """Extract all listed cycles, quarantine rows with incomplete keys and load the changes.

    Invoice lines are unversioned, so every run does a full extract. After the initial load, the
    extract is diffed against the target. Changed rows and tombstones are written to
    ``v4_invoice_changes``, and only the affected cycle partitions are rewritten. Cycles no longer
    listed in the source are retained. ``invoices`` supplies the invoice headers and defaults to
    the latest delivered versions.
    """
    invoices = catalog.current("invoices") if invoices is None else invoices
    target = warehouse.table(TABLE, partition_by="billing_cycle")
    with scratch_folder(warehouse.spark) as scratch_dir:
        rollup_df = materialize(
            derive_rolled_up_lines(catalog, start_cycle, invoices), scratch_dir
        )
        warehouse.table(QUARANTINE_TABLE).replace(v4_rejected_rows(rollup_df))
        snapshot_df = v4_invoice_rollup(rollup_df)
        if not target.exists:
            target.replace(snapshot_df, rebalance=False)
            return
        existing_df = target.read(_collect_billing_cycles(invoices, start_cycle))
        changes_df = warehouse.table(CHANGES_TABLE).replace(
            build_change_feed(
                existing_df,
                snapshot_df,
                KEY,
                VALUE_COLUMNS,
                deleted_at=catalog.horizon or utc_now(),
            )
        )
    if cycles := target.partitions_of(changes_df):
        merged_df = apply_change_feed(target.read(cycles), changes_df, KEY)
        target.replace_partitions(cycles, merged_df, rebalance=False)


def export_v4_changeset(
    catalog: Catalog,
    destination_df: DataFrame,
    export_dir: Location,
    run_at: datetime,
    start_cycle: str = START_CYCLE,
) -> DataFrame:
    """Export the change feed for ``destination_df`` as JSON Lines for an external loader."""
    snapshot_df = derive_v4_invoice_rollup(catalog, start_cycle)
    cycles = _collect_billing_cycles(catalog.current("invoices"), start_cycle)
    with scratch_folder(catalog.spark) as scratch_dir:
        changes_df = v4_changeset(
            destination_df, materialize(snapshot_df, scratch_dir), cycles, run_at
        )
        write_json_lines(changes_df, export_dir)
    return read_json_lines(export_dir)


def run_v4_invoice_sync(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    run_at: datetime | None = None,
) -> DataFrame:
    """Sync v4 invoices as of ``run_at`` and return the stored rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    sync_v4_invoices(Catalog(spark, source_dir).through(run_at), warehouse)
    return warehouse.read(TABLE)


def replay_v4_invoice_sync(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    since: datetime = END_OF_MARCH,
) -> DataFrame:
    """Sync as of ``since``, then sync again with all data.

    Returns the stored rows with the last run's ``action``: inserted, updated or unchanged.
    """
    catalog = Catalog(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    for run_at in (since, None):
        sync_v4_invoices(catalog.through(run_at), warehouse)
    actions_df = warehouse.read(CHANGES_TABLE).select(
        *KEY, F.col("change").alias("action")
    )
    return (
        warehouse.read(TABLE)
        .join(actions_df, list(KEY), "left")
        .fillna({"action": "unchanged"})
    )


def replay_v4_changeset(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    last_loaded_at: datetime = END_OF_MARCH,
    run_at: datetime = END_OF_JULY,
) -> DataFrame:
    """Export and return the change feed for a destination last loaded at ``last_loaded_at``."""
    catalog = Catalog(spark, source_dir)
    destination_df = derive_v4_invoice_rollup(catalog.through(last_loaded_at))
    export_dir = Warehouse(spark, warehouse_dir).new_export("v4_changeset")
    return export_v4_changeset(catalog, destination_df, export_dir, run_at)

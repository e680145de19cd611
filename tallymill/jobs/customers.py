"""Incremental load of the CRM customer history (SCD Type 2)."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.local_time import utc_timestamp_lit
from tallymill.operators.joins import union_all
from tallymill.plans.sales.customers import (
    customer_history,
    deduplicate_customer_records,
    repair_history,
)
from tallymill.sources.catalog import Catalog
from tallymill.sources.scratch import materialize, scratch_folder
from tallymill.sources.warehouse import Table, Warehouse

HISTORY_TABLE = "snapshot_customers"

# Open versions share one partition; closed versions are partitioned by the year of valid_to.
_OPEN_PARTITION = "open"
HISTORY_PARTITIONS = f"coalesce(cast(year(valid_to) as string), '{_OPEN_PARTITION}')"


def snapshot_customers(catalog: Catalog, warehouse: Warehouse) -> DataFrame:
    """Merge new CRM records into the history table and return the full history.

    The result matches a single full load regardless of arrival order or batching. Loaded records
    are retained because a late-arriving record can split a version, which the next unchanged record
    must then reopen. Only emails with new records are replayed, from the earliest new record on.
    """
    history_table = warehouse.table(HISTORY_TABLE, HISTORY_PARTITIONS)
    records_table = warehouse.table(f"_{HISTORY_TABLE}_records")
    new_df, metadata = _find_unloaded_records(
        catalog.delivered("crm_customers"), records_table
    )
    if not history_table.exists:
        records_table.append(new_df, metadata)
        return history_table.replace(customer_history(records_table.read()))

    with scratch_folder(warehouse.spark) as scratch_dir:
        new_df = materialize(new_df, scratch_dir)
        _repair_history(
            history_table,
            (
                union_all([records_table.read(), new_df])
                if records_table.exists
                else new_df
            ),
            new_df,
        )
        # Mark records as loaded last, so a failure before this point retries their repair.
        records_table.append(new_df, metadata)
    return history_table.read()


def _repair_history(
    history_table: Table, all_records_df: DataFrame, new_df: DataFrame
) -> None:
    """Rebuild history for emails with new records, pruning partitions closed in earlier years."""
    (since,) = new_df.agg(F.min("extracted_at")).first()
    if since:
        partitions = [
            year
            for year in history_table.partitions
            if year == _OPEN_PARTITION or int(year) >= since.year
        ]
        emails_df = new_df.select("email").distinct()
        history_table.replace_partitions(
            partitions,
            repair_history(
                history_table.read(partitions), all_records_df, emails_df, since
            ),
        )


def _find_unloaded_records(
    extracts_df: DataFrame, records_table: Table
) -> tuple[DataFrame, dict]:
    """Return deduplicated records missing from the table, and the checksums to commit with them.

    A checksum per extraction date detects which days have new rows, so only those are compared.
    """
    extract_date = F.col("extracted_at").cast("date").cast("string")
    checksum = F.sum(F.xxhash64("id", "extracted_at").cast("decimal(20)")).cast(
        "string"
    )
    new_checksums = dict(extracts_df.groupBy(extract_date).agg(checksum).collect())
    old_checksums = records_table.notes.get("days", {})
    metadata = {"days": old_checksums | new_checksums}
    if not records_table.exists:
        return deduplicate_customer_records(extracts_df), metadata
    changed_days = [
        day for day in new_checksums if new_checksums[day] != old_checksums.get(day)
    ]
    # The lower bound is redundant with the date list, but lets the scans skip files.
    lower_bound = min(map(datetime.fromisoformat, changed_days), default=datetime.max)
    is_changed_day = extract_date.isin(changed_days) & (
        F.col("extracted_at") >= utc_timestamp_lit(lower_bound)
    )
    records_df = deduplicate_customer_records(extracts_df.filter(is_changed_day))
    records_df = records_df.join(
        records_table.read().filter(is_changed_day), ["id", "extracted_at"], "left_anti"
    )
    return records_df.select(extracts_df.columns), metadata


def run_customer_snapshot(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Load the CRM extracts up to ``run_at`` and return the full customer history."""
    catalog = Catalog(spark, source_dir).through(run_at)
    return snapshot_customers(catalog, Warehouse(spark, warehouse_dir))

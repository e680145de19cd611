"""Replicate selected tables that have no declared schema, inferring it from the source."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, IntegralType

from tallymill.operators.joins import union_all
from tallymill.operators.merge import replace_by_key
from tallymill.operators.ranking import first_per_group
from tallymill.session import map_concurrently
from tallymill.sources.catalog import Catalog
from tallymill.sources.loading import IdRanges, write_bucketed
from tallymill.sources.schemas import SOURCE_TABLES
from tallymill.sources.selection import (
    BILLING_SELECTION,
    selected_columns,
    selected_tables,
)
from tallymill.sources.warehouse import RUN_NUMBER, CommitMetadata, Table, Warehouse

logger = logging.getLogger(__name__)

# Primary key and last-modified columns used by every table in the billing database.
BILLING_KEYS = ("*.id",)
BILLING_REPLICATION_KEYS = ("*._updated",)

# Bookmarks can be of any type and are stored as JSON, whose default formats truncate timestamps.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def sync_tables(
    source_dfs: Mapping[str, DataFrame],
    warehouse: Warehouse,
    selection: Sequence[str],
    keys: Sequence[str],
    replication_keys: Sequence[str],
    run_number: int | None = None,
) -> None:
    """Sync the selected tables, skipping any that are missing from the source.

    ``selection``, ``keys`` and ``replication_keys`` hold ``table.column`` patterns. Primary keys
    and replication keys are always replicated. A table without a replication key is read in full
    on every run, and a table without a primary key raises ``ValueError``.
    """

    def sync_selected_table(name: str) -> None:
        columns = source_dfs[name].columns
        key_cols = selected_columns(keys, name, columns)
        if not key_cols:
            raise ValueError(
                f"{name} has no column that {', '.join(keys)} names as its key"
            )
        replicated_cols = selected_columns(
            [*selection, *keys, *replication_keys], name, columns
        )
        replication_key = next(
            iter(selected_columns(replication_keys, name, columns)), None
        )
        sync_table(
            source_dfs[name].select(replicated_cols),
            warehouse.table(name),
            key_cols,
            replication_key,
            run_number,
        )

    map_concurrently(
        warehouse.spark, sync_selected_table, selected_tables(selection, source_dfs)
    )


def sync_table(
    df: DataFrame,
    target: Table,
    key_cols: Sequence[str],
    replication_key: str | None,
    run_number: int | None = None,
) -> None:
    """Upsert rows at or after the bookmark and store the new bookmark in the same commit.

    Rows are deduplicated by key, keeping the highest replication key. New columns are added and
    stay null in rows that aren't re-read. Each row records the number of the run that last read
    it. ``run_number`` defaults to the next number; a run superseded by a later one is a no-op.
    """
    last_run = target.notes.get("runs", 0)
    metadata = {"runs": run_number or last_run + 1}
    if metadata["runs"] < last_run:
        logger.warning(
            "skipped the overtaken run %s of %s", run_number, target.location.name
        )
        return
    sort_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    if replication_key:
        sort_cols, schema = [replication_key, *sort_cols], df.select(
            replication_key
        ).schema
        bookmark = F.from_json(F.lit(target.notes.get("bookmark", "{}")), schema)[
            replication_key
        ]
        df = df.filter(bookmark.isNull() | (F.col(replication_key) >= bookmark))
        new_bookmark = F.coalesce(F.max(replication_key), bookmark).alias(
            replication_key
        )
        (metadata["bookmark"],) = df.agg(
            F.to_json(F.struct(new_bookmark), _TIMESTAMP_FORMAT_OPTIONS)
        ).first()
    batch_df = first_per_group(df, key_cols, [F.desc(name) for name in sort_cols])
    _upsert(
        target,
        batch_df.withColumn(RUN_NUMBER, F.lit(metadata["runs"])),
        key_cols,
        metadata,
    )


def _upsert(
    target: Table,
    batch_df: DataFrame,
    key_cols: Sequence[str],
    metadata: CommitMetadata,
) -> None:
    """Upsert a batch by rewriting the affected partitions, or all if a column type changed."""
    if target.exists:
        existing_df = target.read(bookkeeping=True)
        types_unchanged = set(existing_df.dtypes) <= set(
            union_all([existing_df, batch_df]).dtypes
        )
        partitions = (
            target.partitions_of(batch_df) if types_unchanged else target.partitions
        )
        merged_df = replace_by_key(
            target.read(partitions, bookkeeping=True), batch_df, key_cols
        )
        target.replace_partitions(partitions, merged_df, metadata)
    elif len(key_cols) == 1 and isinstance(
        batch_df.schema[key_cols[0]].dataType, IntegralType
    ):
        id_ranges = IdRanges.fitting(batch_df, key_cols[0])
        target.replace_with_layout(
            batch_df, id_ranges.of(f"coalesce(`{key_cols[0]}`, 0)"), metadata
        )
    else:
        bucket_key_sql = ", ".join(f"string(`{name}`)" for name in key_cols)
        write_bucketed(target, batch_df, bucket_key_sql, batch_df.count(), metadata)


def run_undeclared_sync(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    selection: Sequence[str] = BILLING_SELECTION,
    keys: Sequence[str] = BILLING_KEYS,
    replication_keys: Sequence[str] = BILLING_REPLICATION_KEYS,
) -> None:
    """Sync all delivered rows of the selected tables that have no declared schema."""
    catalog = Catalog(spark, source_dir)
    table_names = set(selected_tables(selection, catalog.names())) - set(SOURCE_TABLES)
    source_dfs = {name: catalog.delivered(name) for name in sorted(table_names)}
    sync_tables(
        source_dfs, Warehouse(spark, warehouse_dir), selection, keys, replication_keys
    )

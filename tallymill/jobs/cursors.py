"""Recovery of late-arriving rows by resetting bookmarks to a cursor and replaying from it."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.clock import as_utc, parse_instant
from tallymill.jobs.sync import INCREMENTAL, SyncState, sync_stream, synced_tables
from tallymill.session import map_concurrently
from tallymill.sources.catalog import Catalog
from tallymill.sources.literals import literal_rows
from tallymill.sources.warehouse import Table, Warehouse

RESET_LOG_SCHEMA = (
    "state_id string, stream string, method string, bookmark_before timestamp_ntz,"
    " bookmark_reset timestamp_ntz, rows_replayed bigint, target_rows bigint"
)


def reset_bookmark(table: Table, cursor: datetime) -> None:
    """Set the table's bookmark to ``cursor``. No-op unless the table is synced incrementally."""
    state = SyncState.of(table)
    if state and state.stream.method == INCREMENTAL:
        table.annotate(replace(state, bookmark=as_utc(cursor)).as_notes())


def reset_cursors(
    warehouse: Warehouse, cursor: str | None, state_id: str | None = None
) -> list[tuple[SyncState, SyncState]]:
    """Reset the streams matching ``state_id`` (all by default) to an ISO 8601 cursor.

    A missing or invalid cursor raises before any state is modified. Returns each stream's state
    before and after the reset.
    """
    cursor_ts = parse_instant(cursor)
    state_changes = []
    for table in synced_tables(warehouse):
        old_state = SyncState.of(table)
        if state_id in (None, old_state.stream.state_id):
            reset_bookmark(table, cursor_ts)
            state_changes.append((old_state, SyncState.of(table)))
    return state_changes


def run_cursor_reset(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    cursor: str | None,
    state_id: str | None = None,
) -> DataFrame:
    """Reset the streams matching ``state_id`` (all by default) to a cursor and resync them.

    All bookmarks are reset before the first replay, so the next regular sync completes an
    interrupted recovery. Replayed rows are upserted by id, so they are never duplicated. Returns
    one log row per stream.
    """
    catalog = Catalog(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    state_changes = reset_cursors(warehouse, cursor, state_id)

    def replay_stream(state_change: tuple[SyncState, SyncState]) -> dict:
        old_state, new_state = state_change
        stream = new_state.stream
        log_entry = sync_stream(catalog, warehouse, stream).log_entry()
        return {
            "state_id": stream.state_id,
            "stream": stream.name,
            "method": stream.method,
            "bookmark_before": old_state.bookmark,
            "bookmark_reset": new_state.bookmark,
            "rows_replayed": log_entry["rows_read"],
            "target_rows": log_entry["target_rows"],
        }

    return literal_rows(
        spark, map_concurrently(spark, replay_stream, state_changes), RESET_LOG_SCHEMA
    )

"""Streaming version of the invoice sync."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.catalog import Catalog
from tallymill.sources.warehouse import Warehouse
from tallymill.streaming.batches import process_micro_batches, upsert_batch

TABLE = "live_invoices"


def stream_invoice_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each invoice's latest version, including late rows a bookmark-based load misses."""
    warehouse = Warehouse(spark, warehouse_dir)
    invoices = warehouse.table(TABLE)
    stream = Catalog(spark, source_dir).arriving("invoices", files_per_batch)
    process_micro_batches(
        stream, warehouse, TABLE, lambda batch: upsert_batch(invoices, batch), interval
    )
    return invoices.read()

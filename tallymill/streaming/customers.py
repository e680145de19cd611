"""Build the customer history from a stream of CRM extracts, handling late-arriving extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.joins import union_all
from tallymill.plans.sales.customers import (
    customer_history,
    deduplicate_customer_records,
    repair_history,
)
from tallymill.sources.catalog import Catalog
from tallymill.sources.loading import rebucket_if_needed, write_bucketed
from tallymill.sources.warehouse import Warehouse
from tallymill.streaming.batches import process_micro_batches

TABLE = "live_customer_history"


def stream_customer_history(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the full version history of each customer, even if extracts arrive out of order.

    Unchanged records are also stored: when a late record splits a version, the next unchanged
    record reopens it. Each batch reprocesses only its own emails, starting at its earliest extract.
    Records and history are bucketed by email, and only the affected buckets are read or written.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    extracts = warehouse.table(f"_{TABLE}_extracts")
    history = warehouse.table(TABLE)

    def process_batch(batch: DataFrame) -> None:
        batch = batch.dropna(subset="email")
        if "buckets" not in history.notes:
            all_records = (
                union_all([extracts.read(), batch]) if extracts.exists else batch
            )
            row_count = all_records.count()
            records = write_bucketed(
                extracts, deduplicate_customer_records(all_records), "email", row_count
            )
            write_bucketed(history, customer_history(records), "email", row_count)
            return
        (min_extracted_at,) = batch.agg(F.min("extracted_at")).first()
        if min_extracted_at:
            extract_buckets = extracts.partitions_of(batch)
            history_buckets = history.partitions_of(batch)
            records = deduplicate_customer_records(
                union_all([extracts.read(extract_buckets), batch])
            )
            extracts.replace_partitions(extract_buckets, records)
            emails = batch.select("email").distinct()
            versions = repair_history(
                history.read(history_buckets),
                extracts.read(extract_buckets),
                emails,
                min_extracted_at,
            )
            history.replace_partitions(history_buckets, versions)
            rebucket_if_needed(extracts)
            rebucket_if_needed(history)

    stream = Catalog(spark, source_dir).arriving("crm_customers", files_per_batch)
    process_micro_batches(stream, warehouse, TABLE, process_batch, interval)
    return history.read()

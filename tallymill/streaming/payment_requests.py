"""Aggregate open payment requests per tenant from a change stream that includes tombstones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.money import total_of
from tallymill.operators.joins import null_safe_join, union_all
from tallymill.operators.merge import DELETED_AT, without_deleted
from tallymill.sources.catalog import Catalog
from tallymill.sources.loading import rebucket_if_needed, write_bucketed
from tallymill.sources.warehouse import Warehouse
from tallymill.streaming.batches import (
    process_micro_batches,
    recompute_groups,
    upsert_batch,
    update_materialized_view,
)

TABLE = "live_open_payment_requests"


def aggregate_open_requests(requests: DataFrame) -> DataFrame:
    """Return the count, total top-up and earliest due date of non-deleted requests per tenant."""
    return (
        without_deleted(requests)
        .groupBy("tenant_id")
        .agg(
            F.count("*").alias("request_count"),
            total_of("topup").alias("topup"),
            F.min("due_date").alias("earliest_due"),
        )
    )


def stream_open_payment_requests(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain one row per tenant with open requests; requests with a null tenant form one group.

    Tombstones are retained, so a late-arriving older row can't restore a deleted request. Each
    batch recomputes only the current and previous tenants of its requests, and reads and writes
    only those tenants' buckets in the open requests view and the target table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    latest = warehouse.table(f"_{TABLE}_requests")
    target = warehouse.table(TABLE)
    requests_by_tenant = warehouse.table(f"_{TABLE}_by_tenant")

    def recompute_tenants(tenant_ids: DataFrame) -> DataFrame:
        open_requests = requests_by_tenant.read(
            requests_by_tenant.partitions_of(tenant_ids)
        )
        return null_safe_join(
            aggregate_open_requests(open_requests),
            tenant_ids,
            ["tenant_id"],
            "left_semi",
        )

    def process_batch(batch: DataFrame) -> None:
        changes = upsert_batch(latest, batch)
        if "buckets" not in target.notes:
            open_requests = without_deleted(latest.read())
            row_count = open_requests.count()
            write_bucketed(requests_by_tenant, open_requests, "tenant_id", row_count)
            write_bucketed(
                target,
                aggregate_open_requests(open_requests),
                "tenant_id",
                row_count,
                changes.notes,
            )
            return
        update_materialized_view(requests_by_tenant, changes, target, without_deleted)
        affected_rows = without_deleted(
            union_all([changes.before(target), changes.after()])
        )
        recompute_groups(
            target, affected_rows.select("tenant_id"), recompute_tenants, changes.notes
        )
        rebucket_if_needed(requests_by_tenant)
        rebucket_if_needed(target)

    stream = Catalog(spark, source_dir).arriving("payment_requests", files_per_batch)
    columns = ("id", "tenant_id", "topup", "due_date", "_updated", DELETED_AT)
    process_micro_batches(
        stream.select(*columns), warehouse, TABLE, process_batch, interval
    )
    return target.read()

"""Match the stream of payments to the stream of adjustments that credit them."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.joins import lookup_join, union_all
from tallymill.operators.ranking import first_per_group
from tallymill.plans.rules import INCREASE
from tallymill.session import map_concurrently
from tallymill.sources.catalog import Catalog
from tallymill.sources.loading import IdRanges
from tallymill.sources.warehouse import Warehouse
from tallymill.streaming.batches import (
    ChangeSet,
    process_micro_batches,
    recompute_groups,
    upsert_batch,
    update_materialized_view,
)

TABLE = "live_topup_matches"
MAX_CREDIT_DELAY = timedelta(hours=1)


def match_topups(payments: DataFrame, credits: DataFrame) -> DataFrame:
    """Left-join each timestamped payment to its earliest credit within ``MAX_CREDIT_DELAY``.

    Both inputs have ``id``, ``payment_id`` and ``_created``. Ties are broken by credit id.
    """
    payment_times = payments.select(
        "payment_id", F.col("_created").alias("paid_at")
    ).dropna()
    on_time_credits = lookup_join(credits, payment_times, "payment_id").filter(
        F.col("_created").between(
            F.col("paid_at"), F.col("paid_at") + F.lit(MAX_CREDIT_DELAY)
        )
    )
    earliest_credits = first_per_group(
        on_time_credits.drop("paid_at"), ["payment_id"], ["_created", "id"]
    )
    return payment_times.join(earliest_credits, "payment_id", "left").select(
        "payment_id",
        F.col("id").alias("adjustment_id"),
        F.col("_created").alias("credited_at"),
        F.col("id").isNotNull().alias("on_time"),
    )


def _filter_payment_adjustments(adjustments: DataFrame) -> DataFrame:
    return adjustments.dropna(subset="payment_id")


def _union_streams(catalog: Catalog, files_per_batch: int | None) -> DataFrame:
    """Union both streams so that a single query with one checkpoint writes the result."""
    payment_id_columns = {
        "payments": F.col("id"),
        "balance_adjustments": F.when(F.col("type") == INCREASE, F.col("payment_id")),
    }
    return union_all(
        catalog.arriving(name, files_per_batch)
        .select("id", payment_id.alias("payment_id"), "_created", "_updated")
        .withColumn("source", F.lit(name))
        for name, payment_id in payment_id_columns.items()
    )


def stream_topup_matching(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain one row per payment with the adjustment, if any, that credited it within an hour.

    Either side may arrive first or be updated later. Each batch rematches only the payments that
    its rows reference or previously referenced. Payments, credits and matches are range-partitioned
    by payment id, so a late row touches only its own partition, not the ranges in between.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    matches = warehouse.table(TABLE)
    latest_tables = {
        name: warehouse.table(f"_{TABLE}_{name}")
        for name in ("payments", "balance_adjustments")
    }
    credits_by_payment = warehouse.table(f"_{TABLE}_by_payment")

    def recompute_matches(payment_ids: DataFrame) -> DataFrame:
        partition_keys = payment_ids.withColumn("id", F.col("payment_id"))
        payments, credits = (
            table.read(table.partitions_of(partition_keys))
            for table in (latest_tables["payments"], credits_by_payment)
        )
        return match_topups(
            payments.join(payment_ids, "payment_id", "left_semi"), credits
        )

    def process_batch(batch: DataFrame) -> None:
        def upsert_source(name: str) -> ChangeSet:
            return upsert_batch(
                latest_tables[name],
                batch.filter(F.col("source") == name).drop("source"),
            )

        payment_changes, credit_changes = map_concurrently(
            spark, upsert_source, latest_tables
        )
        metadata = {**payment_changes.notes, **credit_changes.notes}
        if not (matches.exists and credits_by_payment.exists):
            ranges = IdRanges.fitting(payment_changes.latest.read()).of("payment_id")
            credits = _filter_payment_adjustments(credit_changes.latest.read())
            credits_by_payment.replace_with_layout(credits, ranges)
            matches.replace_with_layout(
                match_topups(payment_changes.latest.read(), credits), ranges, metadata
            )
            return
        update_materialized_view(
            credits_by_payment, credit_changes, matches, _filter_payment_adjustments
        )
        affected_rows = union_all(
            [
                payment_changes.after(),
                credit_changes.before(matches),
                credit_changes.after(),
            ]
        )
        recompute_groups(
            matches,
            affected_rows.select("payment_id").dropna(),
            recompute_matches,
            metadata,
        )

    stream = _union_streams(Catalog(spark, source_dir), files_per_batch)
    process_micro_batches(stream, warehouse, TABLE, process_batch, interval)
    return matches.read()

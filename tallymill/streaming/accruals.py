"""Streaming aggregation of bill lines into usage accruals."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.cycles import CYCLE_PARTITIONS
from tallymill.functions.money import total_of
from tallymill.plans.rules import is_usage_bill
from tallymill.sources.catalog import Catalog
from tallymill.sources.loading import IdRanges
from tallymill.sources.warehouse import Table, Warehouse
from tallymill.streaming.batches import process_micro_batches, upsert_batch, update_sums

TABLE = "live_usage_accrual"
KEY = ("billing_cycle", "account_id", "service_name")
AMOUNTS = ("subtotal", "total")


def _compute_bill_contributions(bills: Table, lines: DataFrame) -> DataFrame:
    """Sum line amounts per bill. Non-null counts distinguish a zero sum from all-null amounts."""
    lines = lines.select(F.col("bill_id").alias("id"), *AMOUNTS).dropna(subset="id")
    return (
        lines.groupBy("id")
        .agg(
            F.count("*").alias("line_count"),
            *(total_of(name).alias(name) for name in AMOUNTS),
            *(F.count(name).alias(f"known_{name}") for name in AMOUNTS),
        )
        .join(bills.read(bills.partitions_of(lines)), "id")
        .drop("id")
    )


def stream_usage_accrual(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    reload_bills: bool = False,
) -> DataFrame:
    """Maintain usage bill line totals per cycle, account and service, including null keys.

    A re-rated line replaces its earlier amounts. Bills are read once, when the stream first
    starts; ``reload_bills`` reloads them and re-aggregates all lines.
    """
    catalog = Catalog(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    bills = warehouse.table(f"_{TABLE}_bills")
    if reload_bills or not bills.exists:
        bills.lay_out(IdRanges.fitting(catalog.delivered("bills")).of("id"))
        bills.replace(
            catalog.current("bills").filter(is_usage_bill()).select("id", *KEY)
        )
    latest_lines = warehouse.table(f"_{TABLE}_lines")
    accruals = warehouse.table(TABLE, CYCLE_PARTITIONS)
    compute_contributions = partial(_compute_bill_contributions, bills)

    def process_batch(batch_df: DataFrame) -> None:
        update_sums(
            accruals,
            upsert_batch(latest_lines, batch_df),
            compute_contributions,
            KEY,
            "line_count",
            basis=bills.version,
        )

    process_micro_batches(
        catalog.arriving("bill_lines", files_per_batch),
        warehouse,
        TABLE,
        process_batch,
        interval,
    )
    return accruals.read().select(
        *KEY,
        "line_count",
        *(
            F.when(F.col(f"known_{name}") > 0, F.col(name)).alias(name)
            for name in AMOUNTS
        ),
    )

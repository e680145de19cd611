"""Daily balance movements from the stream of adjustments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.local_time import format_date, to_local
from tallymill.functions.money import TOTAL_TYPE, amount_if, zero_if_null
from tallymill.plans.rules import DECREASE, INCREASE
from tallymill.sources.catalog import Catalog
from tallymill.sources.warehouse import Warehouse
from tallymill.streaming.batches import process_micro_batches, upsert_batch, update_sums

TABLE = "live_daily_balance_movements"
KEY = ("account_id", "date_id")


def _compute_movement_contributions(adjustments: DataFrame) -> DataFrame:
    adjustment_type = F.col("type")
    amount = zero_if_null("amount").cast(TOTAL_TYPE)
    return (
        adjustments.filter(adjustment_type.isin(INCREASE, DECREASE))
        .dropna(subset=["account_id", "_created"])
        .select(
            "account_id",
            format_date(to_local("_created")).alias("date_id"),
            F.lit(1).cast("bigint").alias("adjustments"),
            amount_if(adjustment_type == INCREASE, amount).alias("increased"),
            amount_if(adjustment_type == DECREASE, amount).alias("decreased"),
        )
    )


def stream_daily_balance_movements(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain total balance increases and decreases per account and local date.

    An updated adjustment is retracted from its old date and account and added to the new ones.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    latest = warehouse.table(f"_{TABLE}_adjustments")
    movements = warehouse.table(TABLE, partition_by="substring(date_id, 1, 7)")
    stream = Catalog(spark, source_dir).arriving("balance_adjustments", files_per_batch)

    def process_batch(batch: DataFrame) -> None:
        update_sums(
            movements,
            upsert_batch(latest, batch),
            _compute_movement_contributions,
            KEY,
            count="adjustments",
        )

    columns = ("id", "account_id", "type", "amount", "_created", "_updated")
    process_micro_batches(
        stream.select(*columns), warehouse, TABLE, process_batch, interval
    )
    return movements.read()

"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.money import zero_if_null
from tallymill.operators.joins import null_safe_join
from tallymill.sources.scratch import materialize


def with_running_total(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str, total_col: str
) -> DataFrame:
    """Add ``total_col``, the cumulative sum of ``value_col`` per key, including the current row.

    A window partitioned only by key would send a hot key to one task. Instead, rows are evenly
    range-partitioned by ``key`` and ``order_by``, summed within each partition, and offset by the
    key's total from preceding partitions. ``order_by`` must be unique within a key. Null values
    count as zero.
    """
    # Range boundaries are sampled, so materialize to give both branches the same partition IDs.
    partitioned = materialize(
        df.repartitionByRange(key, *order_by).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    offset_window = (
        Window.partitionBy(key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(key, "_block")
        .agg(F.sum(zero_if_null(value_col)).alias("_block_sum"))
        .select(
            key, "_block", F.sum("_block_sum").over(offset_window).alias("_carried")
        )
        .filter(F.col("_carried").isNotNull())
    )
    partition_window = (
        Window.partitionBy(key, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partial_sums = partitioned.withColumn(
        total_col, F.sum(zero_if_null(value_col)).over(partition_window)
    )
    # Only a partition's first key can have an offset, so at most one row each is broadcast.
    return null_safe_join(
        partial_sums, F.broadcast(offsets), [key, "_block"], "left"
    ).select(
        *df.columns, (F.col(total_col) + zero_if_null("_carried")).alias(total_col)
    )

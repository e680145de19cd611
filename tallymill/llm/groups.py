"""Skew-tolerant selection of the row to keep in each duplicate group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() stores the partition id above this many low-order bits.
ROW_ID_BITS = 33


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``row_id``. It depends on partitioning, so materialize the result before use."""
    return df.withColumn("row_id", F.monotonically_increasing_id())


def with_dedup_columns(df: DataFrame, group_key: str) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, keeping the largest ``doc_id`` in each group.

    Requires a materialized ``row_id``, which breaks ties so that exactly one row per group is kept;
    null document ids rank last. Its partition id also serves as a salt: groups are aggregated and
    joined per input partition, so the group-wide window sees only one row per salt value.
    """
    salted = df.withColumn("slice", F.shiftright("row_id", ROW_ID_BITS))
    group_window = Window.partitionBy(group_key)
    group_stats = (
        salted.groupBy(group_key, "slice")
        .agg(
            F.max(F.struct("doc_id", "row_id")).alias("keeper"),
            F.count("*").alias("rows"),
        )
        .select(
            group_key,
            "slice",
            F.max("keeper").over(group_window).alias("keeper"),
            F.sum("rows").over(group_window).alias("group_size"),
        )
    )
    return salted.join(group_stats, [group_key, "slice"]).select(
        *df.columns,
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_id") == F.col("keeper.row_id")).alias("kept"),
    )

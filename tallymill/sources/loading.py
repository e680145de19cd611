"""Batch upserts, and partitioning strategies that limit how much of a table each batch rewrites.

Ids are sequential and most updates affect recent records, so a batch touches only a few id ranges,
whereas it would touch every hash bucket. Non-sequential ids make merges larger, but never incorrect
or skewed. Unordered keys, such as tenants and emails, are hash bucketed.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import pairwise
from statistics import median_high

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.joins import fits_broadcast
from tallymill.operators.merge import upsert, without_deleted
from tallymill.operators.ranking import get_latest_records
from tallymill.sources.location import Location
from tallymill.sources.scratch import materialize, scratch_folder
from tallymill.sources.warehouse import CommitMetadata, Table

ROWS_PER_PARTITION = 1_000_000

# A new table is sized for at most MAX_FIRST_RANGES ranges. Range numbers wrap at MAX_RANGES.
MAX_FIRST_RANGES = 4_096
MAX_RANGES = 16_384

# Repartition before writing if a task would otherwise write more files than this.
FILES_PER_TASK = 4

# Number of quantile intervals used to estimate the typical id density.
STRETCHES = 16

# Rebucket a table once its buckets exceed their target size by this factor.
GROWTH = 4


def rows_per_partition(spark: SparkSession) -> int:
    """The rows that a partition should hold: ``spark.tallymill.rowsPerPartition``."""
    return int(
        spark.conf.get("spark.tallymill.rowsPerPartition", None) or ROWS_PER_PARTITION
    )


@dataclass(frozen=True)
class IdRanges:
    """Range partitions of ``width`` ids each. The initial load fills about ``count`` of them."""

    width: int
    count: int

    @staticmethod
    def fitting(df: DataFrame, key: str = "id") -> "IdRanges":
        """Size ranges to hold about ``rows_per_partition`` rows at the typical id density."""
        return IdRanges.from_measures(
            df.sparkSession, *df.agg(*IdRanges.measures(key)).first()
        )

    @staticmethod
    def measures(key: str = "id") -> tuple[Column, Column]:
        """Return the aggregates for ``from_measures``, so callers can reuse an existing scan."""
        probabilities = [i / STRETCHES for i in range(STRETCHES + 1)]
        return F.count(key), F.percentile_approx(key, probabilities, accuracy=1000)

    @staticmethod
    def from_measures(
        spark: SparkSession, row_count: int, quantiles: Sequence[int] | None
    ) -> "IdRanges":
        """Size ranges by the median quantile interval, which is robust to outliers and hot keys."""
        target_rows = rows_per_partition(spark)
        num_ranges = min(row_count // target_rows + 1, MAX_FIRST_RANGES)
        interval_widths = [
            high - low for low, high in pairwise(quantiles or ()) if high > low
        ]
        width = median_high(interval_widths or [0]) * STRETCHES // num_ranges + 1
        return IdRanges(min(max(width, target_rows), 2**62), num_ranges)

    def of(self, key: str) -> str:
        """Return the SQL partition expression that maps column ``key`` to these ranges."""
        return f"pmod({key} div {self.width}, {MAX_RANGES})"


def write_bucketed(
    table: Table,
    df: DataFrame,
    key: str,
    row_count: int,
    notes: CommitMetadata | None = None,
) -> DataFrame:
    """Overwrite a table, hashing ``key`` into enough buckets for about ``row_count`` rows."""
    num_buckets = min(row_count // rows_per_partition(df.sparkSession) + 1, MAX_RANGES)
    notes = {**(notes or {}), "buckets": num_buckets, "bucket_key": key}
    return table.replace_with_layout(df, f"pmod(xxhash64({key}), {num_buckets})", notes)


def rebucket_if_needed(table: Table) -> None:
    """Rewrite a table with more buckets if they are oversized. Usually reads only one bucket."""
    num_buckets = table.notes["buckets"]
    limit = GROWTH * rows_per_partition(table.location.spark)
    if (
        num_buckets < MAX_RANGES
        and table.read([str(table.version % num_buckets)]).count() > limit
    ):
        df = table.read(bookkeeping=True)
        if (row_count := df.count()) > limit * num_buckets:
            write_bucketed(table, df, table.notes["bucket_key"], row_count)


def upsert_into(
    target: Table,
    batch_df: DataFrame,
    partitions: Collection[str],
    version_col: str = "_updated",
    hard_delete: bool = False,
    notes: CommitMetadata | None = None,
    ranges: IdRanges | None = None,
) -> None:
    """Upsert a batch by id, reading and rewriting only the affected ``partitions``.

    With ``hard_delete``, an id whose latest row is a tombstone is removed. Otherwise the tombstone
    is kept, so that an older version can't restore the record. A new table is partitioned by
    ``ranges``, which default to ranges estimated from the batch.
    """

    def write_partitions(df: DataFrame, rebalance: bool = False) -> None:
        df = without_deleted(df) if hard_delete else df
        target.replace_partitions(partitions, df, notes, rebalance)

    if not target.exists:
        ranges = ranges or IdRanges.fitting(batch_df)
        target.lay_out(ranges.of("id"))
        if ranges.count <= FILES_PER_TASK:
            write_partitions(get_latest_records(batch_df, version=version_col))
        else:
            with scratch_folder(batch_df.sparkSession) as scratch:
                write_partitions(
                    *_deduplicate_initial_batch(target, batch_df, version_col, scratch)
                )
    elif partitions:
        cluster_key = _output_file_key(target, len(partitions))
        write_partitions(
            upsert(
                target.read(partitions),
                batch_df,
                version=version_col,
                cluster=cluster_key,
            )
        )
    else:
        target.annotate(notes or {})


def _deduplicate_initial_batch(
    target: Table, batch_df: DataFrame, version_col: str, scratch: Location
) -> tuple[DataFrame, bool]:
    """Return the latest records of a large initial batch, and whether they need rebalancing.

    Most ledger records are never updated. If the duplicate ids are small enough to broadcast, only
    their rows are shuffled for deduplication, and the rest stay in the task that read them.
    """
    dup_ids_df = (
        batch_df.groupBy("id")
        .agg(F.count("*").alias("_versions"))
        .filter(F.col("_versions") > 1)
    )
    dup_ids_df = materialize(dup_ids_df.select("id"), scratch)
    if not fits_broadcast(dup_ids_df):
        return get_latest_records(batch_df, version=version_col), True
    flagged_df = batch_df.join(
        F.broadcast(dup_ids_df.withColumn("_repeats", F.lit(True))), "id", "left"
    )
    is_unique = F.col("_repeats").isNull() & F.col("id").isNotNull()
    unique_df = flagged_df.filter(is_unique).select(batch_df.columns)
    deduped_df = get_latest_records(
        flagged_df.filter(~is_unique).select(batch_df.columns), version=version_col
    )
    if _needs_repartition(target, batch_df):
        return unique_df.union(deduped_df), True
    deduped_df = deduped_df.withColumn("_range", target.partition_label).hint(
        "rebalance", "_range"
    )
    return unique_df.union(deduped_df.drop("_range")), False


def _needs_repartition(target: Table, df: DataFrame) -> bool:
    """Check whether writing without a shuffle creates too many files per task and per partition."""
    assignments_df = df.select(F.spark_partition_id(), target.partition_label).toDF(
        "task", "label"
    )
    counts = F.count("*"), F.count_distinct("task"), F.count_distinct("label")
    num_files, num_tasks, num_partitions = (
        assignments_df.distinct().agg(*counts).first()
    )
    return num_files > FILES_PER_TASK * max(num_tasks, num_partitions)


def _output_file_key(target: Table, num_partitions: int) -> Column | None:
    """Return a clustering key that limits files per task, or None if there are few partitions."""
    if num_partitions <= FILES_PER_TASK:
        return None
    num_tasks = int(target.location.spark.conf.get("spark.sql.shuffle.partitions"))
    files_per_partition = math.ceil(num_tasks * FILES_PER_TASK / num_partitions)
    return F.xxhash64(target.partition_label, F.pmod(F.hash("id"), files_per_partition))

"""Merging new rows into stored ones, and telling what changed between two states of a table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.local_time import utc_timestamp_lit
from tallymill.operators.joins import null_safe_join, union_all
from tallymill.operators.ranking import first_per_group, get_latest_records

DELETED_AT = "_sdc_deleted_at"


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str] = ("id",),
    version: str = "_updated",
    cluster: Column | None = None,
) -> DataFrame:
    """One row per key: the latest version on either side, and the batch's if they tie.

    Batches may overlap, repeat and come in any order; an old version never displaces a newer one.
    ``cluster``, a function of the key, keeps rows with the same value in one task, so that they can
    be written together without another shuffle.
    """
    order = [F.desc(version)]
    if cluster is None:
        return _deduplicate_by_key(_union_with_source_flag(stored, batch), keys, order)
    # Nothing is thinned out ahead of an explicit shuffle, so the batch's versions are cut first.
    both = _union_with_source_flag(
        stored, get_latest_records(batch, keys, version)
    ).withColumn("_cluster", cluster)
    return _deduplicate_by_key(
        both.repartition("_cluster"), [*keys, "_cluster"], order
    ).drop("_cluster")


def _union_with_source_flag(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    return union_all([stored.withColumn("_stored", F.lit(True)), fresh])


def _deduplicate_by_key(
    both: DataFrame, keys: Sequence[str], order: Sequence[Column] = ()
) -> DataFrame:
    return first_per_group(both, keys, [*order, F.asc_nulls_first("_stored")]).drop(
        "_stored"
    )


def without_deleted(rows: DataFrame) -> DataFrame:
    """The rows that aren't deletion markers."""
    return (
        rows.filter(F.col(DELETED_AT).isNull()) if DELETED_AT in rows.columns else rows
    )


def replace_by_key(
    stored: DataFrame, fresh: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The fresh rows, plus the stored rows whose key isn't among them; null equals null.

    Each side has one row per key. Unlike an anti join and a union, this computes ``fresh`` once.
    """
    return _deduplicate_by_key(_union_with_source_flag(stored, fresh), keys)


def build_tombstones(
    stored: DataFrame, fresh: DataFrame, keys: Sequence[str], deleted_at: datetime
) -> DataFrame:
    """A marker, holding only the key and the deletion time, per stored key that has vanished."""
    vanished = null_safe_join(
        stored.select(*keys), fresh.select(*keys), keys, "left_anti"
    )
    return vanished.withColumn(DELETED_AT, utc_timestamp_lit(deleted_at))


def apply_change_feed(
    stored: DataFrame, feed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace or add the feed's rows by key, and remove the keys that it marks as deleted."""
    return without_deleted(replace_by_key(stored, feed, keys)).select(*stored.columns)


def diff_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Set two states of a table side by side, each with one row per key; null equals null.

    The result has the keys, the structs ``before`` and ``after`` with the values (null on a side
    without the row) and ``change``: inserted, deleted, updated or unchanged.
    """
    sides = null_safe_join(
        before.select(*keys, F.struct(*values).alias("before")),
        after.select(*keys, F.struct(*values).alias("after")),
        keys,
        "full",
    )
    return sides.withColumn(
        "change",
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("after").isNull(), "deleted")
        .when(F.col("before") == F.col("after"), "unchanged")
        .otherwise("updated"),
    )


def build_change_feed(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    deleted_at: datetime,
) -> DataFrame:
    """The least that turns one state into another: changed rows, and markers for vanished keys."""
    marker = F.when(F.col("change") == "deleted", utc_timestamp_lit(deleted_at))
    return (
        diff_snapshots(before, after, keys, values)
        .filter(F.col("change") != "unchanged")
        .select(*keys, "after.*", marker.alias(DELETED_AT), "change")
    )

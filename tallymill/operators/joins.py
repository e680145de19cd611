"""Joins and unions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Limits on measured broadcast size: in bytes, and as a fraction of any process's storage memory.
MAX_BROADCAST_BYTES = 192 << 20
MAX_BROADCAST_SHARE = 1 / 8


def lookup_join(
    df: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a dimension on an integer or string key that may be skewed.

    Spark broadcasts the dimension if it is small enough. Otherwise the AQE skew join splits the
    partition of a hot or null key across tasks, but only if the join has its own shuffle on both
    sides and no downstream operator relies on that partitioning. A dimension that was just
    deduplicated or aggregated by the key breaks the first condition, and a later grouping by the
    key breaks the second. Joining on a one-to-one transform of the key satisfies both in any plan.
    """
    dimension = dimension.withColumn(
        "_lookup_key", _derive_join_key(dimension, key)
    ).drop(key)
    condition = _derive_join_key(df, key) == F.col("_lookup_key")
    return df.join(dimension, condition, how).drop("_lookup_key")


def _derive_join_key(df: DataFrame, key: str) -> Column:
    if isinstance(df.schema[key].dataType, StringType):
        return F.concat(F.col(key), F.lit("."))
    return F.bitwise_not(key)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame of numeric and string columns is small enough to broadcast.

    The size is measured eagerly. Spark's own threshold is low because it has to allow for
    inaccurate estimates. Always returns False if broadcast joins are disabled for the session.
    """
    spark = df.sparkSession
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    max_bytes = MAX_BROADCAST_BYTES
    memory_statuses = (
        spark.sparkContext._jsc.sc().getExecutorMemoryStatus().valuesIterator()
    )
    while memory_statuses.hasNext():
        max_bytes = min(max_bytes, memory_statuses.next()._1() * MAX_BROADCAST_SHARE)
    string_sizes = (
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    row_bytes = sum(string_sizes, F.lit(8 * (len(df.columns) + 1)))
    return df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= max_bytes


def broadcast_if_small(dimension: DataFrame) -> DataFrame:
    """Add a broadcast hint if the dimension fits, to avoid shuffling a much larger fact table."""
    return F.broadcast(dimension) if fits_broadcast(dimension) else dimension


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Each key column appears once in the result."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    joined = left.join(right.withColumnsRenamed(aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def with_membership_flags(
    df: DataFrame, key: str, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a flag column per lookup: 1 if it contains the row's key at least once, otherwise 0."""
    for flag, lookup in lookups.items():
        df = df.join(
            lookup.select(key).distinct().withColumn(flag, F.lit(1)), key, "left"
        )
    return df.fillna(0, list(lookups))


def as_of_join(
    df: DataFrame, changes: DataFrame, key: str, period_col: str
) -> DataFrame:
    """Join each row to the latest change for its key in or before its period.

    Both inputs must be unique by key and period. They are unioned and forward-filled per key,
    which avoids join fan-out: a key never has more than two rows per period.
    """
    state = F.struct(
        *(name for name in changes.columns if name not in (key, period_col))
    )
    changes = changes.filter(F.col(key).isNotNull()).select(
        key, period_col, state.alias("_change")
    )
    fill_window = (
        Window.partitionBy(key)
        .orderBy(period_col, F.col("_change").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_all([df, changes])
        .withColumn("_state", F.last("_change", ignorenulls=True).over(fill_window))
        .filter(F.col("_change").isNull())
        .select(*df.columns, "_state.*")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

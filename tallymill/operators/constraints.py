"""Not-null, uniqueness and foreign key checks for tables without enforced constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import is_absent, concat_matching_names
from tallymill.operators.joins import lookup_join, union_all


def with_missing_fields(df: DataFrame, required_fields: Sequence[str]) -> DataFrame:
    """Add ``missing_fields``, a comma-separated list of required fields that are null or empty."""
    missing = concat_matching_names(
        {field: is_absent(field) for field in required_fields}
    )
    return df.withColumn("missing_fields", missing)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``, ignoring keys that contain a null."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def find_orphan_keys(child_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return child keys that have no matching parent, with their count in ``child_rows``.

    Keys that contain a null are ignored. Both inputs must contain only the key columns. They are
    unioned and counted in a single aggregation, so either may contain duplicates.
    """
    return (
        union_all([child_keys.dropna(), parent_keys.withColumn("_parent", F.lit(True))])
        .groupBy(*child_keys.columns)
        .agg(F.count("*").alias("child_rows"), F.count("_parent").alias("_parents"))
        .filter(F.col("_parents") == 0)
        .drop("_parents")
    )


def count_orphans(df: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Count all rows (``row_count``) and those with an unmatched non-null key (``orphan_rows``).

    ``dimensions`` maps each foreign key column to its dimension, which must be unique on that key.
    """
    df = df.withColumn("_orphan", F.lit(False))
    for key, dimension in dimensions.items():
        is_orphan = F.col(key).isNotNull() & F.col("_found").isNull()
        df = (
            lookup_join(
                df, dimension.select(key, F.lit(True).alias("_found")), key, "left"
            )
            .withColumn("_orphan", F.col("_orphan") | is_orphan)
            .drop("_found")
        )
    return df.agg(
        F.count("*").alias("row_count"), F.count_if("_orphan").alias("orphan_rows")
    )

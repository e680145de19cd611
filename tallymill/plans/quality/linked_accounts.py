"""Linked account detection. Reports merge accounts by email and fan out rows by tenant."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.components import (
    find_connected_components,
    build_shared_value_edges,
)
from tallymill.operators.joins import lookup_join
from tallymill.sources.catalog import Catalog


def find_linked_account_groups(accounts: DataFrame) -> DataFrame:
    """Group accounts into connected components, linked transitively by shared email or tenant.

    The group id is its smallest account id. An unlinked account forms a group of size one.
    """
    roots = find_connected_components(
        build_shared_value_edges(accounts, "id", ["email", "tenant_id"])
    )
    sizes = roots.groupBy(F.col("parent").alias("group_id")).agg(
        F.count("*").alias("others")
    )
    members = accounts.join(roots, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias("account_id"), F.coalesce("parent", "id").alias("group_id")
    )
    return lookup_join(members, sizes, "group_id", "left").select(
        "account_id",
        "group_id",
        (F.coalesce("others", F.lit(0)) + 1).alias("group_size"),
    )


def query_linked_account_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find linked account groups across all accounts, including test accounts."""
    return find_linked_account_groups(Catalog(spark, source_dir).current("accounts"))

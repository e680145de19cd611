"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows and path lengths shrink geometrically, so long chains converge in a few iterations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import is_absent
from tallymill.operators.joins import lookup_join
from tallymill.sources.location import Location
from tallymill.sources.scratch import materialize, scratch_folder


def build_shared_value_edges(
    df: DataFrame, node_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Build (``node``, ``parent``) edges between rows that share a value in any one attribute.

    Each row is linked to the smallest node with the same value, so a value shared by n rows yields
    n - 1 edges rather than all pairs. Nulls and empty strings are ignored.
    """
    tagged_values = [
        F.when(~is_absent(name), F.concat(F.lit(f"{name}="), name))
        for name in attributes
    ]
    node_values = df.select(
        F.col(node_col).alias("node"), F.explode(F.array(*tagged_values)).alias("value")
    ).dropna()
    shared_values = (
        node_values.groupBy("value")
        .agg(F.min("node").alias("parent"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = lookup_join(node_values, shared_values, "value").select("node", "parent")
    return edges.filter(F.col("node") != F.col("parent"))


def find_connected_components(
    edges: DataFrame, output_dir: Location | None = None
) -> DataFrame:
    """Return each non-root node with its component's root (smallest node) as ``parent``.

    Every edge must point from a ``node`` to a smaller ``parent``. Each iteration is materialized
    in the shared scratch folder to truncate lineage and tolerate executor loss. The result is
    written to ``output_dir``, or by default to the shared folder, where it is not cleaned up.
    """
    with scratch_folder(edges.sparkSession) as scratch_dir:
        edges = materialize(edges.distinct(), scratch_dir)
        while not _is_star_forest(edges):
            edges = materialize(_small_star(_large_star(edges)), scratch_dir)
        return materialize(edges, output_dir)


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return lookup_join(edges, grandparents, "parent", "left").select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to the node's smallest parent."""
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        lookup_join(edges, _get_min_parents(edges), "node")
        .select(child.alias("node"), F.col("smallest").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("end", "node")
    )
    return (
        endpoints.groupBy("node")
        .agg(
            F.count_if(F.col("end") == 0).alias("parents"), F.count("*").alias("degree")
        )
        .filter((F.col("parents") > 0) & (F.col("degree") > 1))
        .isEmpty()
    )

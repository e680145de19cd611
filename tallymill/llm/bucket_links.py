"""Cluster candidate buckets into exact similarity groups without materializing candidate pairs.

Any two similar sets that share a bucket end up in the same group, and only similar sets are linked.
Pairs are compared only within bounded-size tiles, which skip pairs already in the same group and
emit only the edges that merge two groups. The stages run from cheapest to most exhaustive:

1. Assign one representative per group to its largest bucket, and compare it with the other
   representatives there and with the bucket's most central set. This merges even a very large
   duplicate cluster while shuffling each set once.
2. If a bucket still spans multiple groups and exceeds one tile (e.g. because of boilerplate text),
   prune the sets that have too many exclusive elements to match any other group in it.
3. Compare the remaining sets exhaustively, using as many tiles as needed. Buckets of the same
   cluster are merged first so that its sets are not shuffled once per bucket.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.tasks import prepare_workers
from tallymill.llm.words import lengths_to_offsets
from tallymill.operators.components import find_connected_components
from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import first_per_group
from tallymill.sources.location import Location
from tallymill.sources.scratch import materialize

# Fixed per-set load added to the element count, which also caps the number of tiny sets in a tile.
SET_OVERHEAD = 500
MIN_TILE_LOAD = 100 * SET_OVERHEAD
ROUNDING_EPSILON = 1e-9


def link_buckets(
    members: DataFrame,
    sets: DataFrame,
    threshold: float,
    tile_load: int,
    scratch: Location,
) -> DataFrame:
    """Map each linked ``node`` to its group's smallest node as ``parent``, omitting root nodes.

    ``members`` (bucket, node, size) must be distinct, and ``sets`` (node, elements) must be
    materialized. Two sets are similar if their Jaccard similarity is at least ``threshold``. A tile
    holds at most two blocks of about ``tile_load`` elements.
    """

    def merge_components(components: DataFrame, tiles: DataFrame) -> DataFrame:
        return find_connected_components(
            components.union(_compare(tiles, sets, threshold)), scratch
        )

    def refresh_unresolved(unresolved: DataFrame, components: DataFrame) -> DataFrame:
        return materialize(
            _get_unresolved_members(unresolved, components, tile_load), scratch
        )

    components = members.select("node", F.col("node").alias("parent")).limit(0)
    unresolved = refresh_unresolved(members, components)
    oversized_count = unresolved.filter("blocks > 1").count()
    while True:
        components = merge_components(
            components, _build_representative_tiles(unresolved)
        )
        unresolved = refresh_unresolved(unresolved, components)
        previous_count = oversized_count
        oversized_count = unresolved.filter("blocks > 1").count()
        if not 0 < oversized_count <= previous_count / 2:
            break
    if oversized_count:
        unresolved = refresh_unresolved(
            _prune_unmatchable_sets(unresolved, sets, threshold), components
        )
    return merge_components(
        components, _build_exhaustive_tiles(_merge_host_buckets(unresolved, tile_load))
    )


def _get_unresolved_members(
    members: DataFrame, components: DataFrame, tile_load: int
) -> DataFrame:
    """Return the members of multi-group buckets, deduplicating buckets with identical members.

    Each row is one set in one bucket. A bucket's ``host`` is its group with the highest load. Host
    members only need to be compared with non-host members, not with each other.
    """
    grouped = lookup_join(
        members.select("bucket", "node", "size"), components, "node", "left"
    ).select("bucket", "node", "size", F.coalesce("parent", "node").alias("group"))
    load = F.col("load")
    host_load = F.col("heaviest.load")
    buckets = (
        grouped.groupBy("bucket", "group")
        .agg(
            F.sum(_set_load()).alias("load"),
            F.bit_xor(F.xxhash64("node")).alias("roster"),
        )
        .groupBy("bucket")
        .agg(
            F.sum("load").alias("load"),
            F.max(F.struct("load", "group")).alias("heaviest"),
            F.bit_xor("roster").alias("roster"),
        )
        .filter(load > host_load)
    )
    distinct_buckets = first_per_group(buckets, ["roster", "load"], ["bucket"])
    return lookup_join(grouped, distinct_buckets, "bucket").select(
        *grouped.columns,
        "load",
        F.col("heaviest.group").alias("host"),
        *_count_blocks(host_load, tile_load)
    )


def _set_load() -> Column:
    return F.col("size") + SET_OVERHEAD


def _count_blocks(host_load: Column, tile_load: int) -> tuple[Column, Column]:
    """Return the non-host and host block counts; the latter is 0 if the bucket fits one block."""
    load = F.col("load")
    return (
        F.ceil((load - host_load) / tile_load).alias("blocks"),
        F.when(load > tile_load, F.ceil(host_load / tile_load))
        .otherwise(0)
        .alias("host_blocks"),
    )


def _build_representative_tiles(members: DataFrame) -> DataFrame:
    """Assign each group's most central set to a tile of its largest bucket, with the bucket's hub.

    Centrality is the total load of a set's buckets, so it favours the original of many near copies.
    """
    nodes = members.groupBy("node", "group").agg(
        F.sum("load").alias("pull"),
        F.max(F.struct("load", "bucket", "blocks")).alias("fullest"),
    )
    representatives = (
        nodes.groupBy("group")
        .agg(
            F.max(F.struct("pull", "node", "fullest.bucket", "fullest.blocks")).alias(
                "best"
            )
        )
        .select("group", "best.*")
        .select(
            "bucket", F.pmod("node", "blocks").alias("tile"), "pull", "node", "group"
        )
    )
    hubs = (
        members.select("bucket", "node")
        .join(nodes, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("pull", "node", "group")).alias("hub"))
    )
    tile_hubs = lookup_join(
        representatives.select("bucket", "tile").distinct(), hubs, "bucket"
    )
    tile_members = representatives.union(
        tile_hubs.select("bucket", "tile", "hub.*")
    ).distinct()
    return tile_members.withColumns({"asks": F.lit(True), "answers": F.lit(True)})


def _prune_unmatchable_sets(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Drop sets from oversized buckets if they cannot match any other group in the bucket.

    An element is exclusive to a group if no other group in an oversized bucket has it. For two sets
    in different groups, exclusive elements count towards the union but never the intersection. This
    gives an upper bound on their similarity, so pruning loses no edges.
    """

    def can_reach_threshold(other_exclusive_count: Column) -> Column:
        return F.col("shared") >= (threshold - ROUNDING_EPSILON) * (
            F.col("size") + other_exclusive_count
        )

    oversized = members.filter("blocks > 1")
    node_elements = (
        oversized.select("node", "group", "size")
        .distinct()
        .join(sets, "node")
        .select("node", "group", "size", F.explode("elements").alias("element"))
    )
    element_flags = node_elements.groupBy("element").agg(
        (F.min("group") < F.max("group")).alias("shared")
    )
    shared_counts = (
        lookup_join(
            node_elements, element_flags.filter("shared"), "element", "left_semi"
        )
        .groupBy("node")
        .agg(F.count("*").alias("shared"))
    )
    candidates = oversized.join(shared_counts, "node").filter(
        can_reach_threshold(F.lit(0))
    )
    min_exclusive = candidates.groupBy("bucket").agg(
        F.min(F.col("size") - F.col("shared")).alias("own")
    )
    remaining = lookup_join(candidates, min_exclusive, "bucket").filter(
        can_reach_threshold(F.col("own"))
    )
    return members.filter("blocks = 1").union(remaining.select(members.columns))


def _balance_tile_load(members: DataFrame, tile_load: int) -> int:
    """Reduce the block size for small inputs so that the largest cluster still spans many tasks."""
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (total_load,) = (
        members.select("node", "size").distinct().agg(F.sum(_set_load())).first()
    )
    return min(max((total_load or 0) // num_partitions, MIN_TILE_LOAD), tile_load)


def _merge_host_buckets(members: DataFrame, tile_load: int) -> DataFrame:
    """Merge buckets that share a host, unless doing so would increase shuffle volume."""
    load = _set_load()
    nodes = members.groupBy("host", "node", "size", "group").agg(
        F.sum("blocks").alias("trips")
    )
    full_blocks, _ = _count_blocks(F.col("inside"), tile_load)
    merged_buckets = (
        nodes.groupBy("host")
        .agg(
            F.sum(load).alias("load"),
            F.sum(F.when(F.col("group") == F.col("host"), load)).alias("inside"),
            F.sum(load * F.col("trips")).alias("moved_apart"),
        )
        .filter(F.col("load") * full_blocks <= F.col("moved_apart"))
        .select(
            "*", *_count_blocks(F.col("inside"), _balance_tile_load(members, tile_load))
        )
    )
    merged_members = lookup_join(nodes, merged_buckets, "host").withColumn(
        "bucket", F.col("host")
    )
    return merged_members.select(members.columns).union(
        lookup_join(members, merged_buckets, "host", "left_anti")
    )


def _build_exhaustive_tiles(members: DataFrame) -> DataFrame:
    """Build tiles pairing each non-host block with itself and every later block in its bucket."""
    is_non_host = F.col("group") != F.col("host")
    blocks = F.col("blocks")
    host_blocks = F.col("host_blocks")
    own_block = (
        F.when(is_non_host, F.pmod("node", blocks))
        .when(host_blocks > 0, blocks + F.pmod("node", host_blocks))
        .otherwise(0)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_non_host, blocks + host_blocks).otherwise(blocks) - 1
    )
    other_block = F.col("other")
    return members.withColumn("other", F.explode(paired_blocks)).select(
        "bucket",
        (
            F.greatest(own_block, other_block) * blocks
            + F.least(own_block, other_block)
        ).alias("tile"),
        F.col("size").alias("pull"),
        "node",
        "group",
        (is_non_host & (own_block <= other_block)).alias("asks"),
        (own_block >= other_block).alias("answers"),
    )


def _compare(tiles: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        groups, first_indices = np.unique(tile["group"].to_numpy(), return_index=True)
        parents = _merge_similar_groups(tile, threshold)[first_indices]
        return pa.table(
            {"node": groups[parents < groups], "parent": parents[parents < groups]}
        )

    prepare_workers(tiles.sparkSession)
    tile_sets = lookup_join(tiles, sets, "node")
    return tile_sets.groupBy("bucket", "tile").applyInArrow(
        find_edges, "node long, parent long"
    )


def _merge_similar_groups(tile: pa.Table, threshold: float) -> np.ndarray:
    """Return each set's group after comparing queries (``asks``) with candidates (``answers``)."""
    sizes = pc.list_value_length(tile["elements"]).to_numpy()
    encoded = pc.list_flatten(tile["elements"]).combine_chunks().dictionary_encode()
    elements = np.split(encoded.indices.to_numpy(), lengths_to_offsets(sizes)[1:-1])
    in_query = np.zeros(len(encoded.dictionary), bool)
    groups = tile["group"].to_numpy().copy()
    is_candidate = tile["answers"].to_numpy().copy()
    queries = np.flatnonzero(tile["asks"].to_numpy())
    min_similarity = threshold - ROUNDING_EPSILON

    for query in queries[np.argsort(-tile["pull"].to_numpy()[queries])]:
        is_candidate[query], size = False, sizes[query]
        passes_size_filter = np.minimum(sizes, size) >= min_similarity * np.maximum(
            sizes, size
        )
        candidates = np.flatnonzero(
            is_candidate & passes_size_filter & (groups != groups[query])
        )
        if not len(candidates):
            continue
        in_query[elements[query]] = True
        hits = in_query.take(
            np.concatenate([elements[candidate] for candidate in candidates])
        )
        in_query[elements[query]] = False
        overlaps = np.add.reduceat(hits, lengths_to_offsets(sizes[candidates])[:-1])
        matches = candidates[
            overlaps >= min_similarity * (sizes[candidates] + size - overlaps)
        ]
        groups_to_merge = np.append(groups[matches], groups[query])
        groups[np.isin(groups, groups_to_merge)] = groups_to_merge.min()
    return groups

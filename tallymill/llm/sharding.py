"""Assign documents to shards by weighted rendezvous hashing over regions, racks and shards.

At each level of the tree, every child gets an exponentially distributed score from the document id,
its own name and its weight, and the lowest score is selected (as in Weil et al., "CRUSH", 2006).
Each child therefore receives rows in proportion to its weight. Scores do not depend on siblings, so
rows never move between two subtrees whose weights are unchanged, or within an unchanged subtree.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.columns import nest_input_columns, hash_uniform, unnest_input_columns

NUMBERING_BLOCKS = 1 << 16


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. Racks and regions sum their shards' weights; weight 0 drains a shard."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards numbered from 0, filling racks and regions in order.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region
    increases the region's weight, so its other shards also receive rows from other regions.
    """
    racks = (number // shards_per_rack for number in range(num_shards))
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", number)
        for number, rack in enumerate(racks)
    ]


def shard_for_key(key: Column, tree: Sequence[Shard]) -> Column:
    """Return the shard number for a key. Null is hashed like any other key."""
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("every shard needs a number of its own")
    if not all(0 <= shard.weight < math.inf for shard in tree):
        raise ValueError("weights must be finite and not negative")
    active_shards = [shard for shard in tree if shard.weight]
    if not active_shards:
        raise ValueError("at least one shard needs a positive weight")
    return _descend_tree(key, active_shards, ("region", "rack", "number"), ())


def _descend_tree(
    key: Column, shards: list[Shard], levels: Sequence[str], path: tuple
) -> Column:
    """Build the shard expression recursively. Each row evaluates only its selected branch."""
    if len(shards) == 1:
        return F.lit(shards[0].number)
    children: dict[str, list[Shard]] = {}
    for shard in shards:
        children.setdefault(str(getattr(shard, levels[0])), []).append(shard)
    scores, branches = [], []
    for name, subtree in sorted(children.items()):
        uniform_hash = hash_uniform(key, *map(F.lit, (*path, name)))
        scores.append(
            -F.log(uniform_hash) / math.fsum(shard.weight for shard in subtree)
        )
        branches.append(
            _descend_tree(key, subtree, levels[1:], (*path, name)).cast("string")
        )
    min_position = F.array_position(F.array(*scores), F.array_min(F.array(*scores)))
    return F.elt(min_position.cast("int"), *branches).cast("int")


def assign_shards(docs: DataFrame, tree: Sequence[Shard]) -> DataFrame:
    """Add ``shard``, from ``doc_id`` and the tree, and ``slot``, contiguous from 0 in each shard.

    Slots are ordered by a hash of the id, so slot order is pseudorandom. To avoid numbering a whole
    shard in one task, rows are numbered within hash-range blocks and offset by the row count of the
    preceding blocks. Rows with duplicate or null ids share a shard and get adjacent slots.
    """
    num_blocks = max(NUMBERING_BLOCKS // max(len(tree), 1), 1)
    doc_id = F.col("doc_id").cast("long")
    sort_key = hash_uniform(doc_id, F.lit("slot"))
    sharded = nest_input_columns(
        docs,
        shard=shard_for_key(doc_id, tree),
        order=sort_key,
        block=F.floor(sort_key * num_blocks),
    )
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("block")) - F.col(
        "count"
    )
    block_offsets = (
        sharded.groupBy("shard", "block")
        .count()
        .select("shard", "block", offset.alias("start"))
    )
    block_window = Window.partitionBy("shard", "block").orderBy("order", "row.doc_id")
    # Safe to broadcast: one row per block, regardless of the number of documents.
    numbered = sharded.join(
        F.broadcast(block_offsets), ["shard", "block"], "left"
    ).withColumn("slot", F.col("start") + F.row_number().over(block_window) - 1)
    return unnest_input_columns(numbered, "shard", "slot")


def write_shards(
    docs: DataFrame, tree: Sequence[Shard], path: str, rows_per_file: int = 100_000
) -> None:
    """Write the documents to a new directory as ``shard=N/part=M`` Parquet files in slot order."""
    sharded = assign_shards(docs, tree).withColumn(
        "part", F.floor(F.col("slot") / rows_per_file)
    )
    ordered = sharded.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(path)


def count_shard_moves(
    docs: DataFrame, old_tree: Sequence[Shard], new_tree: Sequence[Shard]
) -> DataFrame:
    """Count the ``documents`` moved by a tree change, by ``from_shard`` and ``to_shard``."""
    doc_id = F.col("doc_id").cast("long")
    assignments = docs.select(
        shard_for_key(doc_id, old_tree).alias("from_shard"),
        shard_for_key(doc_id, new_tree).alias("to_shard"),
    )
    moved = assignments.filter(F.col("from_shard") != F.col("to_shard"))
    return moved.groupBy("from_shard", "to_shard").agg(F.count("*").alias("documents"))

"""Packing document pieces into training sequences with an island-model grouping genetic algorithm.

Pieces shorter than a full sequence are hash-partitioned into pools of bounded size, so every pool
reflects the corpus's length distribution. Several islands evolve packings of the same pool in
separate tasks. After each epoch, a shuffle migrates each island's best packing to the next island
in a ring topology. Finally, each pool's best packing determines its sequence ids and offsets. It
never uses more sequences than best-fit decreasing.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.columns import nest_input_columns, unnest_input_columns
from tallymill.llm.evolution import Island
from tallymill.llm.groups import with_row_ids
from tallymill.llm.tasks import prepare_workers
from tallymill.llm.words import lengths_to_offsets
from tallymill.sources.scratch import materialize

# An island row holds its pool's items and its population; a migrant row holds only one genome.
ISLAND_SCHEMA = (
    "pool long, island int, row_ids array<long>, lengths array<int>, genomes binary"
)
ISLANDS_PER_TASK = 16


@dataclass(frozen=True)
class SequencePacker:
    """Sequence length and search settings. Each island evolves for ``generations`` per epoch."""

    capacity: int = 1024
    pool_size: int = 8192
    islands: int = 3
    population: int = 6
    epochs: int = 3
    generations: int = 60
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(
                self.capacity,
                self.pool_size,
                self.islands,
                self.population,
                self.epochs,
            )
            < 1
        ):
            raise ValueError("the capacity and all sizes must be positive")

    def pack(self, pieces: DataFrame) -> DataFrame:
        """Pack rows by ``length``, adding ``sequence_id`` and a contiguous, zero-based ``offset``.

        Duplicate rows are packed separately, and pieces of equal length are placed in input order.
        Rows whose length is null, below 1 or above the capacity are kept with both columns null.
        Only lengths and row ids are shuffled to the islands. The RNG is seeded by pool, island and
        epoch, so task retries produce the same packings.
        """
        prepare_workers(pieces.sparkSession)
        length = F.col("length")
        indexed_df = materialize(
            with_row_ids(nest_input_columns(pieces, length=length))
        )
        is_short = F.coalesce(length.between(1, self.capacity - 1), F.lit(False))
        short_df = indexed_df.filter(is_short)
        passthrough_df = indexed_df.filter(~is_short).withColumns(
            {
                "sequence_id": F.when(length == self.capacity, F.col("row_id")),
                "offset": F.when(length == self.capacity, 0).cast("long"),
            }
        )
        packed_df = short_df.join(self._places(short_df), "row_id")
        return unnest_input_columns(
            packed_df.unionByName(passthrough_df), "sequence_id", "offset"
        )

    def _places(self, short_df: DataFrame) -> DataFrame:
        num_pools = short_df.count() // self.pool_size + 1
        item = F.struct(F.col("length").cast("int").alias("length"), "row_id")
        islands_df = (
            short_df.groupBy(
                F.pmod(F.xxhash64("row_id"), F.lit(num_pools)).alias("pool")
            )
            .agg(F.sort_array(F.collect_list(item), asc=False).alias("items"))
            .select(
                "pool",
                F.explode(F.sequence(F.lit(0), F.lit(self.islands - 1))).alias(
                    "island"
                ),
                F.col("items.row_id").alias("row_ids"),
                F.col("items.length").alias("lengths"),
                F.lit(b"").alias("genomes"),
            )
        )
        # Islands are small but CPU-heavy, so set the partition count explicitly, not by data size.
        parallelism = short_df.sparkSession.sparkContext.defaultParallelism
        num_islands = num_pools * self.islands
        num_partitions = min(
            num_islands, max(2 * parallelism, num_islands // ISLANDS_PER_TASK)
        )
        for epoch in range(self.epochs):
            grouped = islands_df.repartition(num_partitions, "pool", "island").groupBy(
                "pool", "island"
            )
            islands_df = grouped.applyInArrow(self._epoch(epoch), ISLAND_SCHEMA)
        return islands_df.groupBy("pool").applyInArrow(
            lambda rows: self._lay_out(rows),
            "row_id long, sequence_id long, offset long",
        )

    def _epoch(self, epoch: int):
        def evolve_island(rows: pa.Table) -> pa.Table:
            island_row, island, genomes = self._gathered(rows, epoch)
            genomes = genomes or island.founders(self.population)
            genomes = island.evolve(genomes, self.population, self.generations)
            island_id = island_row["island"][0].as_py()
            return pa.table(
                {
                    "pool": island_row["pool"].take([0, 0]),
                    "island": pa.array(
                        [island_id, (island_id + 1) % self.islands], pa.int32()
                    ),
                    "row_ids": island_row["row_ids"].take([0, None]),
                    "lengths": island_row["lengths"].take([0, None]),
                    "genomes": [np.stack(genomes).tobytes(), genomes[0].tobytes()],
                }
            )

        return evolve_island

    def _lay_out(self, rows: pa.Table) -> pa.Table:
        """Assign rows to sequences by the pool's best packing. A sequence takes its first row's id."""
        island_row, island, genomes = self._gathered(rows, self.epochs)
        best_genome = min(genomes, key=island.cost)
        row_ids = island_row["row_ids"][0].values.to_numpy()
        order = np.lexsort((row_ids, -island.lengths, best_genome))
        start_indices = best_genome[order].searchsorted(best_genome[order])
        offsets = lengths_to_offsets(island.lengths[order])[:-1]
        row_ids = row_ids[order]
        return pa.table(
            {
                "row_id": row_ids,
                "sequence_id": row_ids[start_indices],
                "offset": offsets - offsets[start_indices],
            }
        )

    def _gathered(
        self, rows: pa.Table, epoch: int
    ) -> tuple[pa.Table, Island, list[np.ndarray]]:
        """Return the first island row, its ``Island``, and all genomes in deterministic order."""
        rows = rows.sort_by([("island", "ascending"), ("genomes", "ascending")])
        island_row = rows.filter(rows["lengths"].is_valid())[:1]
        lengths = island_row["lengths"][0].values.to_numpy()
        seeds = [
            self.seed,
            island_row["pool"][0].as_py(),
            island_row["island"][0].as_py(),
            epoch,
        ]
        genomes = np.frombuffer(b"".join(rows["genomes"].to_pylist()), np.int32)
        island = Island(lengths, self.capacity, np.random.default_rng(seeds))
        return island_row, island, list(genomes.reshape(-1, len(lengths)))


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_df.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )

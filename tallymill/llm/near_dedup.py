"""Near-duplicate detection with DartMinHash signatures, LSH banding and exact verification.

Each text is represented by its lowercase five-word shingles, weighted by frequency. Texts whose
signatures match in a whole band share a bucket. Candidate pairs in a bucket are linked if their
exact weighted Jaccard similarity meets the threshold, and each connected component is a duplicate
cluster. With 32 bands of 6 rows, the false negative rate is 1 in 17,000 at similarity 0.8 and 1 in
four million at 0.85. Texts and shingles are identified by 64-bit hashes, and identical texts map to
a single node.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.bloom import BloomFilter, bloom_filter_distinct
from tallymill.llm.bucket_links import link_buckets
from tallymill.llm.columns import (
    valid_utf8_text,
    nest_input_columns,
    unnest_input_columns,
    text_or_empty,
)
from tallymill.llm.dart_minhash import compute_band_keys
from tallymill.llm.groups import with_dedup_columns, with_row_ids
from tallymill.llm.tasks import as_lists, iter_chunks, map_batches, make_text_udf
from tallymill.llm.words import WeightedSets, Words, lengths_to_offsets, expand_runs
from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import first_per_group
from tallymill.sources.scratch import materialize, scratch_folder

CHUNK_BYTES = 256 << 10


@dataclass(frozen=True)
class NearDuplicateFinder:
    """Near-duplicate search settings. ``tile_load`` limits task memory without affecting recall."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 6
    tile_load: int = 500_000

    def __post_init__(self) -> None:
        sizes = (self.shingle_words, self.bands, self.rows_per_band, self.tile_load)
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all sizes positive"
            )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, class_id, class_size and kept for each document.

        ``class_id`` is the largest ``doc_id`` in the cluster. Exactly one row with that id is
        marked ``kept``, even if the row is duplicated; a null id is kept only if the cluster has no
        other id. A text shorter than one shingle matches only texts with the same words, and all
        texts with no words form one cluster.
        """
        return self._classes(docs).select(
            "doc_id",
            F.col("keep_id").alias("class_id"),
            F.col("group_size").alias("class_size"),
            "kept",
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping the document with the largest id in each cluster unchanged.

        Documents with no duplicates pass through without a shuffle.
        """
        duplicates_df = self._classes(docs).filter("group_size > 1")
        duplicates_df = duplicates_df.select(
            F.col("node").alias("hash"), "group"
        ).distinct()
        candidates_df, unique_df = BloomFilter.of(duplicates_df).split(
            nest_input_columns(docs, hash=_node_id())
        )
        clustered_df = lookup_join(candidates_df, duplicates_df, "hash", "left")
        clustered_df = clustered_df.withColumn("group", F.coalesce("group", "hash"))
        deduplicated_df = first_per_group(
            clustered_df, ["group"], [F.desc("row.doc_id"), "hash"]
        )
        return unnest_input_columns(unique_df).union(
            unnest_input_columns(deduplicated_df)
        )

    def _classes(self, docs: DataFrame) -> DataFrame:
        spark = docs.sparkSession
        texts_df = docs.select(
            F.col("doc_id").cast("long"),
            _node_id().alias("node"),
            valid_utf8_text().alias("text"),
        )
        schema = "doc_id long, node long, size long, buckets array<long>"
        with scratch_folder(spark) as scratch:
            signatures_df = materialize(
                with_row_ids(map_batches(texts_df, self._sign, schema)), scratch
            )
            bands_df = signatures_df.select(
                F.explode("buckets").alias("bucket"), "node", "size"
            )
            collisions_df = bands_df.groupBy("bucket").agg(
                (F.min("node") < F.max("node")).alias("shared")
            )
            collisions_df = materialize(
                collisions_df.filter("shared").select("bucket"), scratch
            )
            members_df = materialize(
                bloom_filter_distinct(bands_df, ["bucket", "node"], collisions_df),
                scratch,
            )

            candidates_df = bloom_filter_distinct(
                texts_df, ["node"], members_df.select("node").distinct()
            )
            elements = make_text_udf(spark, self._unit_elements, "array<long>")("text")
            shingle_sets_df = materialize(
                candidates_df.select("node", elements.alias("elements")), scratch
            )

            components_df = link_buckets(
                members_df, shingle_sets_df, self.threshold, self.tile_load, scratch
            )
            clustered_df = lookup_join(
                signatures_df, components_df, "node", "left"
            ).select(
                "doc_id", "row_id", "node", F.coalesce("parent", "node").alias("group")
            )
            return materialize(with_dedup_columns(clustered_df, "group"))

    def _shingles(self, texts: pa.Array) -> WeightedSets:
        return Words.of(pc.utf8_lower(texts)).shingles(self.shingle_words)

    def _sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            shingle_sets = self._shingles(chunk["text"])
            buckets = as_lists(
                compute_band_keys(shingle_sets, self.bands, self.rows_per_band)
            )
            columns = [chunk["doc_id"], chunk["node"], shingle_sets.totals, buckets]
            yield pa.record_batch(columns, names=["doc_id", "node", "size", "buckets"])

    def _unit_elements(self, texts: pa.Array) -> pa.Array:
        """Return one element per shingle occurrence, reducing weighted Jaccard to plain Jaccard."""
        shingle_sets = self._shingles(texts)
        shingle_index, occurrence = expand_runs(shingle_sets.weights)
        return as_lists(
            shingle_sets.elements[shingle_index].view(np.int64) + occurrence,
            lengths_to_offsets(shingle_sets.totals),
        )


def _node_id() -> Column:
    return F.xxhash64(text_or_empty())

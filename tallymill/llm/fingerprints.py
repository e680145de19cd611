"""Bottom-k sketches of word shingles (Broder, 1997; Beyer et al., 2007).

A sketch is the ascending array of a text's k smallest distinct shingle hashes. The sketch of a union
is the bottom k of the input sketches, so chunks of a text, or all texts from a source, can be merged
losslessly. A full sketch contains every hash up to its maximum, which makes it a uniform sample. A
sketch with fewer than k hashes contains the entire set, so its estimates are exact.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.columns import count_at_most, bind_once, text_or_empty
from tallymill.operators.ranking import top_n_per_group

MAX_HASH = (1 << 63) - 1


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds and compares sketches of ``k`` hashes. Compared sketches must use the same settings."""

    k: int = 128
    shingle_words: int = 5
    shingles_per_part: int = 2048

    def __post_init__(self) -> None:
        if self.k < 2 or self.shingle_words < 1 or self.shingles_per_part < 1:
            raise ValueError(
                "k must be at least 2, and shingles and parts can't be empty"
            )

    def fingerprint(self, docs: DataFrame) -> DataFrame:
        """Add ``sketch``, ``fingerprint`` and estimated ``n_shingles`` columns for each text.

        Fingerprints depend only on the text, so identical texts match regardless of id. Null or
        blank text has an empty fingerprint. No shuffle is required.
        """
        sketch = F.col("sketch")
        return docs.withColumn("sketch", self.sketch(text_or_empty())).withColumns(
            {
                "fingerprint": self.as_text(sketch),
                "n_shingles": self.distinct_count(sketch),
            }
        )

    def sketch(self, text: Column) -> Column:
        """Build the sketch of a text, merging one chunk at a time to keep sorts small.

        The text is lowercased and split on whitespace. A text with fewer than ``shingle_words``
        words forms a single shingle; null or blank text has an empty sketch.
        """
        words = F.array_remove(
            F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), ""
        )
        return bind_once(
            F.transform(words, lambda word: F.xxhash64(word)), self._sketch_of_words
        )

    def _sketch_of_words(self, word_hashes: Column) -> Column:
        last_start = F.greatest(F.size(word_hashes) - self.shingle_words, F.lit(0))

        def hash_shingle(start: Column) -> Column:
            hashed = F.xxhash64(
                *(F.get(word_hashes, start + i) for i in range(self.shingle_words))
            )
            return hashed.bitwiseAND(MAX_HASH)

        def merge_chunk(sketch: Column, offset: Column) -> Column:
            starts = F.sequence(
                offset, F.least(offset + (self.shingles_per_part - 1), last_start)
            )
            return self.merge(sketch, F.transform(starts, hash_shingle))

        empty = F.array().cast("array<long>")
        offsets = F.sequence(F.lit(0), last_start, F.lit(self.shingles_per_part))
        return F.when(
            F.size(word_hashes) > 0, F.aggregate(offsets, empty, merge_chunk)
        ).otherwise(empty)

    def merge(self, left: Column, right: Column) -> Column:
        """Return the sketch of the union of two shingle sets."""
        return F.slice(F.sort_array(F.array_union(left, right)), 1, self.k)

    def merge_by(self, sketches: DataFrame, key: str) -> DataFrame:
        """Return one merged ``sketch`` per value of ``key``, including null.

        Hashes are deduplicated globally, and each task then emits only its k smallest per key, so
        heavily skewed keys are safe.
        """
        hashes = sketches.select(
            F.col(key).alias("key"), F.explode_outer("sketch").alias("hash")
        )
        bottom_k = top_n_per_group(
            hashes.distinct(), ["key"], [F.asc_nulls_last("hash")], self.k, "place"
        )
        merged = F.sort_array(F.collect_list("hash")).alias("sketch")
        return bottom_k.groupBy(F.col("key").alias(key)).agg(merged)

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets, or return 1 if both are empty."""
        sampled_count = self._comparable(left, right) + self._comparable(right, left)
        return bind_once(
            F.size(F.array_intersect(left, right)),
            lambda overlap: F.coalesce(
                F.try_divide(overlap, sampled_count - overlap), F.lit(1.0)
            ),
        )

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of shingles in ``query`` that also occur in ``reference``.

        Returns 1 for an empty query, and null if the reference is so much larger that no query hash
        falls within the range its sketch covers.
        """
        overlap = F.size(F.array_intersect(query, reference))
        estimate = F.try_divide(overlap, self._comparable(query, reference))
        return F.when(F.size(query) == 0, 1.0).otherwise(estimate)

    def distinct_count(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles, with a relative error of about 1 / sqrt(k)."""
        covered_fraction = F.get(sketch, self.k - 1) / float(MAX_HASH)
        return F.coalesce(
            (self.k - 1) / covered_fraction, F.size(sketch).cast("double")
        )

    @staticmethod
    def as_text(sketch: Column) -> Column:
        """Serialize a sketch by concatenating its hashes as 16-digit hexadecimal strings."""
        return F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )

    def _comparable(self, sketch: Column, other: Column) -> Column:
        """Count the hashes in ``sketch`` that fall within the range fully covered by ``other``."""
        return count_at_most(
            sketch, F.coalesce(F.get(other, self.k - 1), F.lit(MAX_HASH))
        )

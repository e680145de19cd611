"""Exact deduplication by two-pass Bloom filtering.

The first pass hashes every text and builds a Bloom filter of potentially duplicated hashes. The
second pass probes the filter with each row. Rows that miss are guaranteed unique and skip the
shuffle; only the candidates are shuffled and grouped by SHA-256, which also eliminates the filter's
false positives. Texts are compared without normalization, and null is treated as an empty string.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.bloom import MAX_FILTER_WORDS, BloomFilter
from tallymill.llm.columns import (
    nest_input_columns,
    unnest_input_columns,
    text_or_empty,
)
from tallymill.llm.groups import with_dedup_columns, with_row_ids
from tallymill.operators.ranking import first_per_group
from tallymill.sources.scratch import materialize


def find_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Return one row per document with doc_id, keep_id, group_size, kept and text_sha256.

    Among identical texts, the largest ``doc_id`` is kept, with null ids ranked last. Duplicate rows
    all count towards ``group_size``, but only one is marked ``kept``. Texts are scanned once; both
    passes run over their materialized digests. The filter size never affects the result.
    """
    text = text_or_empty()
    digests = docs.select(
        "doc_id", F.sha2(text, 256).alias("text_sha256"), F.xxhash64(text).alias("hash")
    )
    digests = materialize(with_row_ids(digests))
    candidates, unique = BloomFilter.of_repeats(digests, max_filter_words).split(
        digests
    )
    singletons = unique.withColumns(
        {
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1).cast("long"),
            "kept": F.lit(True),
        }
    )
    return singletons.unionByName(with_dedup_columns(candidates, "text_sha256")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all input columns unchanged.

    Each task deduplicates before the shuffle, so even a heavily duplicated text reaches its reducer
    at most once per task. Ties between rows with the same text and id are broken arbitrarily.
    """
    hashed = nest_input_columns(
        docs, hash=F.xxhash64(text_or_empty()), digest=F.sha2(text_or_empty(), 256)
    )
    candidates, unique = BloomFilter.of_repeats(hashed, max_filter_words).split(hashed)
    deduplicated = first_per_group(candidates, ["digest"], [F.desc("row.doc_id")])
    return unnest_input_columns(unique).union(unnest_input_columns(deduplicated))

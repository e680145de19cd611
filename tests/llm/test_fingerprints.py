"""Tests comparing bottom-k sketches with exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from tallymill.llm.fingerprints import BottomKSketcher
from tests.llm.texts import edited, make_documents_df, prose, shingles
from tests.support import collect_sorted_rows


def estimate_set_metrics(spark, sketcher, pairs):
    texts = spark.createDataFrame(pairs, "left string, right string")
    sketches = texts.select(
        *(sketcher.sketch(F.col(side)).alias(side) for side in texts.columns)
    )
    left, right = map(F.col, texts.columns)
    similarities = sketcher.resemblance(left, right), sketcher.containment(left, right)
    return [
        *map(
            tuple,
            sketches.select(*similarities, sketcher.distinct_count(left)).collect(),
        )
    ]


def compute_exact_set_metrics(left, right):
    left = set(shingles(left))
    right = set(shingles(right))
    return (
        len(left & right) / len(left | right),
        len(left & right) / len(left),
        len(left),
    )


def make_related_pairs(word_count):
    text = prose(1, word_count)
    other_text = prose(2, word_count)
    return [
        (text, text.upper()),
        (text, edited(text, 1, word_count // 20)),
        (text, text + other_text),
    ]


def test_metrics_are_exact_when_sets_fit_in_sketch(spark):
    pairs = [
        *make_related_pairs(60),
        ("two words", "two  words\n"),
        ("two words", "two other words"),
    ]
    assert estimate_set_metrics(spark, BottomKSketcher(), pairs) == [
        pytest.approx(compute_exact_set_metrics(*pair)) for pair in pairs
    ]


def test_large_set_estimates_are_within_sampling_error(spark):
    pairs = [*make_related_pairs(9000), (prose(3, 9000), prose(4, 9000))]
    for pair, (*similarities, count) in zip(
        pairs, estimate_set_metrics(spark, BottomKSketcher(k=1024), pairs)
    ):
        *exact_similarities, exact_count = compute_exact_set_metrics(*pair)
        assert similarities == pytest.approx(exact_similarities, abs=0.05)
        assert count == pytest.approx(exact_count, rel=0.1)


def test_fingerprint_is_independent_of_chunk_size(odd_docs):
    sketches = (
        BottomKSketcher(shingles_per_part=size).fingerprint(odd_docs)
        for size in (37, 10**6)
    )
    chunked, unchunked = (
        collect_sorted_rows(df, "doc_id", "fingerprint") for df in sketches
    )
    assert chunked == unchunked


def test_merged_sketch_contains_k_smallest_hashes_per_group(spark):
    docs = make_documents_df(spark, [*(prose(n % 20) for n in range(30)), None])
    docs = docs.withColumn("hash", F.expr("if(text IS NULL, 9, nullif(doc_id % 2, 0))"))
    hashes_by_key = {}
    for key, sketch in (
        BottomKSketcher(k=10**6).fingerprint(docs).select("hash", "sketch").collect()
    ):
        hashes_by_key.setdefault(key, set()).update(sketch)
    merged = BottomKSketcher(k=16).merge_by(
        BottomKSketcher(k=16).fingerprint(docs), "hash"
    )
    assert dict(merged.collect()) == {
        key: sorted(values)[:16] for key, values in hashes_by_key.items()
    }


def test_metrics_handle_empty_and_incomparable_sets(spark):
    pairs = [(None, " "), ("", "word"), ("word", None), ("word", prose(1, 20_000))]
    assert estimate_set_metrics(spark, BottomKSketcher(k=2), pairs) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (0, None, 1),
    ]


def test_edge_case_fingerprints_match_iff_tokens_match(odd_docs, no_docs):
    rows = collect_sorted_rows(
        BottomKSketcher().fingerprint(odd_docs), "text", "fingerprint"
    )
    pairs = {(tuple((text or "").split()), fingerprint) for text, fingerprint in rows}
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert dict(pairs)[()] == ""
    assert BottomKSketcher().fingerprint(no_docs).count() == 0

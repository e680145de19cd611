"""Tests for Bloom filters and the exact deduplication built on them."""

import re

import pytest
from pyspark.sql import functions as F

from tallymill.llm.bloom import MAX_FILTER_WORDS, BloomFilter
from tallymill.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tallymill.llm.queries import query_exact_duplicates
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_matches, get_physical_plan, collect_sorted_rows


def test_report_matches_reference_sql_without_python_udfs(spark, sample):
    report = query_exact_duplicates(spark, sample.folder)
    assert_matches(report, sample.expected("exact_copies"))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(report))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    values = spark.range(52_000).selectExpr("if(id < 50000, id, id % 700) AS value")
    hashes = values.withColumn("hash", F.xxhash64("value"))
    candidates, unique = BloomFilter.of_repeats(hashes).split(hashes)
    assert unique.where("value < 700").count() == 0
    assert candidates.where("value >= 700").count() < 100
    assert candidates.count() + unique.count() == 52_000


@pytest.mark.parametrize("neighbours", [0, 1, 15, 500])
def test_detects_duplicate_when_hashes_share_a_filter_word(spark, neighbours):
    # These hashes differ only in their low 16 bits, which select the bits within one filter word.
    other_hashes = spark.range(1, neighbours + 1).selectExpr(
        "-1 - id * 4369 % 65536 AS hash"
    )
    hashes = other_hashes.union(spark.range(0, 2, 1, 2).selectExpr("-1L AS hash"))
    candidates, _ = BloomFilter.of_repeats(hashes).split(hashes)
    assert candidates.where("hash = -1").count() == 2


@pytest.mark.parametrize("words", [1, MAX_FILTER_WORDS])
def test_deduplication_is_exact_with_saturated_filter_and_skewed_data(spark, words):
    texts = ["hot" if n % 3 == 0 else f"text {n % 500}" for n in range(900)] + [
        "Hot",
        "hot ",
    ]
    max_id_by_text = {text: doc_id for doc_id, text in enumerate(texts)}
    docs = make_documents_df(spark, texts)
    assert collect_sorted_rows(
        find_exact_duplicates(docs, words), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (n, max_id_by_text[text], texts.count(text), n == max_id_by_text[text])
        for n, text in enumerate(texts)
    ]
    assert collect_sorted_rows(
        drop_exact_duplicates(docs, words), "text", "doc_id"
    ) == sorted(max_id_by_text.items())


def test_edge_case_rows_deduplicate_to_one_row_per_text(odd_docs):
    report = find_exact_duplicates(odd_docs)
    assert report.count() == len(EDGE_CASE_ROWS)
    assert collect_sorted_rows(
        report.where("group_size > 1"), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (0, 1, 2, False),
        (1, 1, 2, True),
        (8, 9, 3, False),
        (9, 9, 3, True),
        (10, 10, 2, False),
        (10, 10, 2, True),
        (None, 9, 3, False),
    ]
    deduplicated = drop_exact_duplicates(odd_docs)
    assert collect_sorted_rows(deduplicated, "doc_id") == collect_sorted_rows(
        report.where("kept"), "doc_id"
    )
    assert deduplicated.columns == odd_docs.columns and set(
        collect_sorted_rows(deduplicated)
    ) <= set(collect_sorted_rows(odd_docs))


def test_empty_input_returns_no_rows(no_docs):
    assert (
        find_exact_duplicates(no_docs).count()
        == drop_exact_duplicates(no_docs).count()
        == 0
    )

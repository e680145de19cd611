"""End-to-end tests for the corpus pipeline, from documents to packed sequences."""

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallymill.llm.queries import LANGUAGE_WEIGHTS, documents
from tallymill.sources.scratch import materialize
from tests.llm.texts import edited
from tests.support import losing_shuffles, get_physical_plan, collect_sorted_rows


def test_each_stage_processes_previous_stage_output(spark, large_sample):
    texts = {row["doc_id"]: row["text"] for row in large_sample.rows("documents")}
    quality = {row["doc_id"]: row["quality"] for row in large_sample.rows("labels")}
    exact_dup_id, near_dup_id = [
        n for n in quality if quality[n] and len(texts[n]) > 3000
    ][:2]
    duplicate_rows = [
        (10**6, texts[exact_dup_id]),
        (10**6 + 1, edited(texts[near_dup_id], "planted", 3)),
    ]
    docs = documents(spark, large_sample.folder)
    docs = docs.unionByName(
        spark.createDataFrame(duplicate_rows, "doc_id long, text string"), True
    )

    results, doc_ids, schema = {}, {}, docs.dtypes
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        result = stage(spark, docs, large_sample.folder)
        assert not re.search(
            "Cartesian|NestedLoop|BatchEvalPython", get_physical_plan(result)
        )
        assert name == "packing" or result.dtypes == schema
        docs = results[name] = materialize(result)
        doc_ids[name] = {doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")}

    assert (
        doc_ids["quality"]
        > doc_ids["exact_dedup"]
        > doc_ids["near_dedup"]
        > doc_ids["mixing"]
    )
    assert (
        sum((n in doc_ids["quality"]) != quality[n] for n in quality)
        < len(quality) / 200
    )
    deduped_df = results["exact_dedup"]
    assert collect_sorted_rows(deduped_df, "text") == sorted(
        set(collect_sorted_rows(results["quality"], "text"))
    )
    assert (
        exact_dup_id in doc_ids["quality"] - doc_ids["exact_dedup"]
        and near_dup_id not in doc_ids["near_dedup"]
    )
    assert {10**6, 10**6 + 1} <= doc_ids["near_dedup"]
    assert (
        doc_ids["packing"] == doc_ids["mixing"]
        and len(doc_ids["mixing"]) == results["mixing"].count()
    )

    word_counts_df = results["mixing"].selectExpr(
        "lang", r"size(split(text, '\\s+')) AS words"
    )
    words_by_lang = dict(word_counts_df.groupBy("lang").sum("words").collect())
    shares = {
        lang: count / sum(words_by_lang.values())
        for lang, count in words_by_lang.items()
    }
    assert shares == pytest.approx(LANGUAGE_WEIGHTS, abs=0.025)


def test_output_is_unchanged_after_executor_loss(spark, sample):
    def run_pipeline():
        return collect_sorted_rows(
            corpus_pipeline.run(spark, sample.folder), "doc_id", "piece", "ids_crc32"
        )

    with losing_shuffles(spark) as lost_shuffles:
        recovered_rows = run_pipeline()
    assert lost_shuffles and recovered_rows and recovered_rows == run_pipeline()


@pytest.mark.parametrize("corpus", ["odd_docs", "no_docs"])
def test_pipeline_handles_edge_case_and_empty_input(spark, request, tmp_path, corpus):
    docs = request.getfixturevalue(corpus)
    # One text is deliberately corrupted with an invalid UTF-8 byte.
    docs = docs.withColumn(
        "text", F.expr("if(doc_id = 9, text || string(X'FF'), text)")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = docs.selectExpr(
        "doc_id", "if(lang = 'de', NULL, 1) AS quality", "label", "domain"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    packed = collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id")
    assert set(packed) <= set(collect_sorted_rows(docs, "doc_id")) and bool(packed) == (
        corpus == "odd_docs"
    )

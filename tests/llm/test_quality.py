"""Tests for the co-trained quality classifier on synthetic prose and low-quality text."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.llm.classifier import SoftmaxModel, sample_labelled_docs
from tallymill.llm.quality import QualityModel, train_quality_model
from tallymill.llm.queries import documents, labels
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    make_low_quality_text,
    prose,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def crawl(spark):
    """Return documents and labels for a crawl in which every third document is low quality.

    Only IDs below 60 are labelled, and none of those come from the "farm" source.
    """
    rows = [(n, prose(n), "en", "news") for n in range(600) if n % 3]
    rows += [
        (n, make_low_quality_text(n // 3), "en", "farm" if n >= 60 else "spam")
        for n in range(0, 600, 3)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 3 > 0)) for n in range(60)], LABELS_SCHEMA
    )
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2), labels_df


@pytest.fixture(scope="module")
def model(crawl):
    return train_quality_model(*crawl)


def test_classifies_unlabelled_documents_correctly(crawl, model):
    assert collect_sorted_rows(model.keep(crawl[0]), "doc_id") == [
        (n,) for n in range(600) if n % 3
    ]


def test_metadata_view_learns_unlabelled_source_from_content_view(spark, crawl, model):
    def compute_log_odds_penalty(model):
        rows = [(source, prose(1), "en") for source in ("farm", "unheard of")]
        scored = model.score(
            spark.createDataFrame(rows, "source string, text string, lang string")
        )
        (_, farm_score), (_, unseen_score) = collect_sorted_rows(
            scored, "source", "metadata_score"
        )
        return np.log(unseen_score / (1 - unseen_score)) - np.log(
            farm_score / (1 - farm_score)
        )

    assert compute_log_odds_penalty(
        train_quality_model(*crawl, exchanges=0)
    ) == pytest.approx(0, abs=1e-6)
    assert compute_log_odds_penalty(model) > 0.1


def test_pseudo_label_selection_is_independent_of_batch_size(crawl, model, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    unbatched_model = train_quality_model(*crawl)
    for batched, unbatched in zip(
        model.classifiers, unbatched_model.classifiers, strict=True
    ):
        assert batched.weights == pytest.approx(unbatched.weights)


def test_held_out_labels_are_predicted_with_calibrated_scores(spark, large_sample):
    docs = documents(spark, large_sample.folder)
    labels_df = labels(spark, large_sample.folder)
    is_train = F.hash("doc_id") % 8 == 0
    scored = train_quality_model(docs, labels_df.filter(is_train)).score(docs)
    quality, score = np.array(
        collect_sorted_rows(
            scored.join(labels_df.filter(~is_train), "doc_id"), "quality", "score"
        )
    ).T
    assert (score[quality == 1] >= 0.5).mean() > 0.995
    assert (score[quality == 0] < 0.5).mean() > 0.98
    assert score.mean() == pytest.approx(quality.mean(), abs=0.01)


def test_scores_all_edge_case_rows_and_drops_blank_texts(odd_docs, no_docs, model):
    scored = collect_sorted_rows(
        model.score(odd_docs), "doc_id", "score", "kept", "label"
    )
    assert scored[1:4] == [(doc_id, 0, False, "extra") for doc_id in (0, 1, 2)]
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= row[1] <= 1 for row in scored
    )
    filtered_df = model.keep(odd_docs)
    assert set(collect_sorted_rows(filtered_df)) <= set(collect_sorted_rows(odd_docs))
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        row[:1] for row in scored if row[2]
    ]
    assert model.score(no_docs).count() == 0


def test_trains_on_edge_case_rows(spark, odd_docs):
    labels_df = spark.createDataFrame(
        [(0, 0), (7, 0), (8, 1), (10, 1), (None, 1), (9, None)], LABELS_SCHEMA
    )
    scores = dict(
        collect_sorted_rows(
            train_quality_model(odd_docs, labels_df).score(odd_docs), "doc_id", "score"
        )
    )
    assert all(0 <= score <= 1 for score in scores.values()) and scores[9] > scores[7]


def test_keeps_all_non_blank_texts_when_a_label_class_is_missing(
    spark, odd_docs, no_docs
):
    labels_df = spark.createDataFrame([(7, 0), (8, 2), (404, 1)], LABELS_SCHEMA)
    for docs in (odd_docs, no_docs):
        assert train_quality_model(docs, labels_df) == QualityModel()
    assert QualityModel().keep(odd_docs, threshold=1).count() == len(EDGE_CASE_ROWS) - 3


def test_sample_is_bounded_and_excludes_conflicting_labels(spark, crawl):
    labels_df = spark.range(1200).selectExpr(
        "id % 900 AS doc_id", "id div 900 AS label"
    )
    sample = collect_sorted_rows(
        sample_labelled_docs(crawl[0].union(crawl[0]), labels_df, 50), "doc_id"
    )
    assert len(sample) == len(set(sample)) == 50 and min(sample) >= (300,)


def test_softmax_regression_recovers_known_probabilities():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(2000, 5))
    expected = SoftmaxModel(rng.normal(size=(5, 3)), np.array([1.0, 0, -1])).posteriors(
        features
    )
    assert SoftmaxModel.fit(features, expected).posteriors(features) == pytest.approx(
        expected, abs=0.01
    )

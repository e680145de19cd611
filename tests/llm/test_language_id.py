"""Tests for string-kernel language identification."""

import numpy as np
import pytest

from tallymill.llm.language_id import (
    LanguageIdentifier,
    spectrum,
    train_language_identifier,
)
from tallymill.llm.queries import documents, query_languages
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_df,
    prose,
)
from tests.support import collect_sorted_rows


def ngrams(text):
    text = text.lower()
    return {
        text[start : start + n] for n in (1, 2, 3) for start in range(len(text) - n + 1)
    }


def kernel(left_texts, right_texts):
    pairs = [
        [(ngrams(left), ngrams(right)) for right in right_texts] for left in left_texts
    ]
    return np.array(
        [[len(a & b) / (len(a) * len(b)) ** 0.5 for a, b in row] for row in pairs]
    )


def make_labelled_documents(spark, per_language, words):
    pairs = [
        (prose(n, words, lang), lang) for lang in SYLLABLES for n in range(per_language)
    ]
    return pairs, spark.createDataFrame(
        [(n, *pair, None) for n, pair in enumerate(pairs)], DOCUMENTS_SCHEMA
    )


def test_spectrum_overlap_equals_ngram_overlap():
    texts = [text or "" for _, text, _, _ in EDGE_CASE_ROWS]
    spectra = [(ngrams(text), set(spectrum(text))) for text in texts]
    for ngram_set, codes in spectra:
        assert [len(codes & other) for _, other in spectra] == [
            len(ngram_set & other) for other, _ in spectra
        ]


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    pairs, docs = make_labelled_documents(spark, per_language=4, words=10)
    train_texts, languages = zip(*pairs)
    test_texts = [prose("new", 6, lang) + prose("new", 2) for lang in SYLLABLES]
    targets = np.array(languages)[:, None] == np.array(list(SYLLABLES))
    dual_coef = np.linalg.solve(
        kernel(train_texts, train_texts) + 0.1 * np.eye(len(train_texts)), targets
    )
    expected_scores = kernel(test_texts, train_texts) @ dual_coef

    model = train_language_identifier(docs, landmarks=10**6, ridge=0.1)
    assert collect_sorted_rows(
        model.predict(make_documents_df(spark, test_texts)),
        "doc_id",
        "lang_pred",
        "score",
    ) == [
        (n, list(SYLLABLES)[row.argmax()], pytest.approx(row.max(), abs=1e-4))
        for n, row in enumerate(expected_scores)
    ]


def test_prediction_does_not_truncate_long_texts(spark):
    model = train_language_identifier(
        make_labelled_documents(spark, 40, 60)[1], landmarks=12, rows_per_language=20
    )
    texts = ["0 " * 50_000 + prose("late", 60, lang) for lang in SYLLABLES]
    predictions = model.predict(make_documents_df(spark, texts))
    assert collect_sorted_rows(predictions, "doc_id", "lang_pred") == list(
        enumerate(SYLLABLES)
    )


def test_held_out_accuracy_exceeds_99_percent(spark, large_sample):
    predictions = query_languages(spark, large_sample.folder).filter("held_out")
    labelled_predictions = predictions.join(
        documents(spark, large_sample.folder), "doc_id"
    )
    is_correct = collect_sorted_rows(
        labelled_predictions.selectExpr("lang = lang_pred")
    )
    assert len(is_correct) > 2000 and np.mean(is_correct) > 0.99


def test_trains_on_edge_cases_and_marks_texts_without_letters_undetermined(
    odd_docs, no_docs
):
    model = train_language_identifier(odd_docs)
    predictions = collect_sorted_rows(
        model.predict(odd_docs), "doc_id", "lang_pred", "score"
    )
    assert [row for row in predictions if row[1] == "und"] == [
        (n, "und", 0) for n in range(4)
    ]
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row[2] <= 1 for row in predictions
    )
    assert [lang for doc_id, lang, _ in predictions if doc_id == 10] == [
        "de",
        "de",
        "en",
    ]
    assert model.predict(no_docs).count() == 0


def test_predicts_undetermined_without_usable_training_data(odd_docs, no_docs):
    for docs in (no_docs, odd_docs.filter("doc_id BETWEEN 0 AND 4")):
        assert train_language_identifier(docs) == LanguageIdentifier()
    assert set(
        collect_sorted_rows(
            LanguageIdentifier().predict(odd_docs), "lang_pred", "score"
        )
    ) == {("und", 0)}


def test_rejects_high_cardinality_label_column(spark):
    docs = spark.range(2000).selectExpr(
        "id AS doc_id", "'text' AS text", "string(id) AS lang"
    )
    with pytest.raises(ValueError, match="distinct"):
        train_language_identifier(docs)


def test_downsampling_retains_languages_with_duplicate_or_null_ids(spark):
    doc_id_by_lang = {"de": None, "fr": 7}
    rows = [
        (doc_id_by_lang[lang], prose(n, 30, lang), lang)
        for lang in doc_id_by_lang
        for n in range(400)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string"
    ).coalesce(2)
    assert train_language_identifier(docs, rows_per_language=20).languages == (
        "de",
        "fr",
    )

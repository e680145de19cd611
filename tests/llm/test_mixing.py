"""Tests for soft-membership domain mixing on synthetic documents that blend three languages."""

from collections import Counter

import numpy as np
import pytest

from tallymill.llm.mixing import OTHER_DOMAIN, fit_mixture
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, prose
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "doc_id long, domain string"
PURE_DOC_LANGUAGES = ["en"] * 240 + ["de"] * 40 + ["fr"] * 40


@pytest.fixture(scope="module")
def corpus(spark):
    mixed_texts = (
        prose(n, 40 + n % 40) + prose(n, 60, ["de", "fr"][n % 2]) for n in range(200)
    )
    texts = [
        *(prose(n, 60 + n % 90, lang) for n, lang in enumerate(PURE_DOC_LANGUAGES)),
        *mixed_texts,
    ]
    return make_documents_df(spark, texts, 2), spark.createDataFrame(
        list(enumerate(PURE_DOC_LANGUAGES))[::2], LABELLED_SCHEMA
    )


def compute_mixture_stats(mixture, docs):
    """Return token counts, posteriors, sampling rates and the expected tokens per domain."""
    rows = mixture.rate(docs).collect()
    tokens, rates = np.array([(row.n_tokens, row.rate) for row in rows]).T
    posteriors = np.array(
        [[row.posterior[name] for name in mixture.domains] for row in rows]
    )
    return tokens, posteriors, rates, (tokens * rates) @ posteriors


def test_expected_tokens_match_targets_with_soft_membership(corpus):
    mixture = fit_mixture(*corpus, {"de": 9, "en": 2, "fr": 9}, budget=0.5)
    tokens, posteriors, rates, expected = compute_mixture_stats(mixture, corpus[0])
    assert [
        mixture.domains[index]
        for index in posteriors[: len(PURE_DOC_LANGUAGES)].argmax(axis=1)
    ] == PURE_DOC_LANGUAGES
    assert (posteriors.max(axis=1) < 0.9).sum() > 50 and (rates == 0).any()
    assert expected / tokens.sum() == pytest.approx([0.225, 0.05, 0.225], abs=0.001)
    assert expected == pytest.approx(mixture.expected_tokens)

    num_seeds, copies = 25, Counter()
    for seed in range(num_seeds):
        copies.update(
            doc_id
            for (doc_id,) in collect_sorted_rows(
                mixture.sample(corpus[0], seed), "doc_id"
            )
        )
    observed_rates = np.array(
        [copies[doc_id] / num_seeds for doc_id in range(len(rates))]
    )
    assert (np.floor(rates) <= observed_rates).all() and (
        observed_rates <= np.ceil(rates)
    ).all()
    variance = (tokens**2 * (rates % 1) * (1 - rates % 1)) @ posteriors**2
    assert (
        np.abs((tokens * observed_rates) @ posteriors - expected)
        < 3 * np.sqrt(variance / num_seeds)
    ).all()


def test_rates_converge_to_constrained_optimum_for_infeasible_targets(corpus):
    mixture = fit_mixture(
        *corpus, {"de": 8, "en": 1, "fr": 1}, max_rate=1.5, tolerance=1e-3
    )
    tokens, posteriors, rates, expected = compute_mixture_stats(mixture, corpus[0])
    assert expected[0] < mixture.target_tokens[0] / 2 and (
        rates.min(),
        rates.max(),
    ) == (0, 1.5)
    gradient = posteriors @ ((expected - mixture.target_tokens) / (tokens @ posteriors))
    assert np.abs(np.clip(rates - gradient, 0, 1.5) - rates).mean() < 0.005


def test_drops_domains_without_targets_and_ignores_targets_without_examples(corpus):
    docs = corpus[0].filter(f"doc_id < {len(PURE_DOC_LANGUAGES)}")
    mixture = fit_mixture(docs, corpus[1], {"de": 1, "unheard of": 5}, budget=0.2)
    tokens, _, _, expected = compute_mixture_stats(mixture, docs)
    assert mixture.domains == (OTHER_DOMAIN, "de")
    assert expected / tokens.sum() == pytest.approx([0, 0.2], abs=0.005)


def test_edge_case_rows_get_rates_and_are_sampled_unchanged(spark, odd_docs):
    examples = [
        (0, "de"),
        (6, "en"),
        (10, "de"),
        (8, None),
        (None, "en"),
        (9, "en"),
        (9, "de"),
    ]
    mixture = fit_mixture(
        odd_docs, spark.createDataFrame(examples, LABELLED_SCHEMA), {"en": 50, "de": 1}
    )
    rate_rows = collect_sorted_rows(
        mixture.rate(odd_docs), "doc_id", "n_tokens", "rate", "copies"
    )
    assert len(rate_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row[2] <= 4 for row in rate_rows
    )
    assert [row[1] for row in rate_rows[1:4]] == [1, 1, 1]
    sampled = collect_sorted_rows(mixture.sample(odd_docs))
    assert len(sampled) == sum(row[3] for row in rate_rows) and set(sampled) <= set(
        collect_sorted_rows(odd_docs)
    )


def test_sampling_rate_is_uniform_without_examples(spark, odd_docs, no_docs):
    empty_labels_df = spark.createDataFrame([], LABELLED_SCHEMA)
    rates_df = fit_mixture(odd_docs, empty_labels_df, {"en": 1}, budget=0.5).rate(
        odd_docs
    )
    assert set(collect_sorted_rows(rates_df, "domain", "rate")) == {(OTHER_DOMAIN, 0.5)}
    assert fit_mixture(no_docs, empty_labels_df, {"en": 1}).sample(no_docs).count() == 0


@pytest.mark.parametrize("weight", [-1, float("nan"), float("inf")])
def test_rejects_invalid_weights(corpus, weight):
    with pytest.raises(ValueError):
        fit_mixture(*corpus, {"en": weight})

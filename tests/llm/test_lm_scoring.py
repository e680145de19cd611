"""Tests for the GRU and language model scores against reference implementations."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tallymill.llm import gru, lm_scoring
from tallymill.llm.gru import Network
from tallymill.llm.lm_scoring import KINDS, train_language_model
from tallymill.llm.queries import query_lm_scores
from tallymill.llm.words import lengths_to_offsets
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, prose
from tests.support import sort_rows, collect_sorted_rows

END_TOKEN = 3
BASELINE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


@pytest.fixture
def network():
    network = Network.untrained(
        1000 / np.arange(1, 13) ** 3, END_TOKEN, units=4, classes=4
    )
    noise = np.random.default_rng(1).normal(0, 0.5, len(network.flat()))
    return network.with_flat(network.flat() + noise)


def compute_reference_log_prob(network, token_ids):
    """Compute the log probability of a token sequence using the standard GRU equations."""
    embeddings, w_gates, w_candidate, w_classes, w_tokens = network.weights
    state = np.zeros(network.units)
    prev_token = END_TOKEN
    log_prob = 0.0
    for token in token_ids:
        inputs = [*embeddings[prev_token], 1]
        update, reset = np.split(1 / (1 + np.exp(-2 * w_gates @ [*state, *inputs])), 2)
        state = (1 - update) * state + update * np.tanh(
            w_candidate @ [*(reset * state), *inputs]
        )
        class_scores = np.exp(w_classes @ [*state, 1])
        token_scores = np.exp(w_tokens @ [*state, 1])
        class_id = network.class_of[token]
        log_prob += math.log(class_scores[class_id] / class_scores.sum())
        log_prob += math.log(
            token_scores[token] / token_scores[network.class_of == class_id].sum()
        )
        prev_token = token
    return log_prob


def test_hidden_state_persists_across_windows_and_resets_between_texts(
    network, monkeypatch
):
    monkeypatch.setattr(gru, "SCORED_AT_ONCE", 16)
    rng = np.random.default_rng(2)
    texts = [
        [*rng.choice([0, 1, 2, *range(4, 12)], size), END_TOKEN]
        for size in (7, 0, 300, 7, 41)
    ]
    scores = network.log_likelihoods(
        np.concatenate(texts), lengths_to_offsets([*map(len, texts)])
    )
    assert scores == pytest.approx(
        [compute_reference_log_prob(network, text) for text in texts], rel=1e-5
    )


def test_gradients_equal_finite_differences(network):
    network = replace(
        network, weights=tuple(matrix.astype(float) for matrix in network.weights)
    )
    rng = np.random.default_rng(3)
    window = (*rng.integers(12, size=(2, 6, 5)), rng.normal(0, 0.3, (4, 5)))
    assert END_TOKEN in window[0][1:]
    loss, gradients, _ = network.gradients(*window)
    for matrix, gradient in zip(network.weights, gradients, strict=True):
        for index in np.ndindex(matrix.shape):
            matrix[index] += 1e-7
            numerical_gradient = (network.gradients(*window)[0] - loss) / 1e-7
            matrix[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


def compute_expected_baseline(rows, train_texts):
    """Compute the expected ``BASELINE_COLUMNS`` for (doc_id, text) rows from the training texts."""

    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total, expected = counts.total(), []
    for doc_id, text in rows:
        token_counts = np.array([counts[token] for token in tokenize(text)])
        base_score = np.log10((token_counts + 1) / (total + len(counts) + 1)).sum()
        expected.append(
            (
                doc_id,
                len(token_counts),
                np.count_nonzero(token_counts),
                total,
                float(base_score),
            )
        )
    return [
        (*row[:-1], pytest.approx(row[-1], rel=1e-9)) for row in sort_rows(expected)
    ]


def test_unigram_baseline_is_exact_and_gru_outperforms_it_on_held_out_texts(
    spark, sample
):
    rows = [(row["doc_id"], row["text"]) for row in sample.rows("documents")]
    train_texts = {
        doc_id: text for doc_id, text in rows if zlib.crc32(b"%d" % doc_id) % 7 != 2
    }
    scores = query_lm_scores(spark, sample.folder)
    assert collect_sorted_rows(scores, *BASELINE_COLUMNS) == compute_expected_baseline(
        rows, train_texts.values()
    )
    assert collect_sorted_rows(scores.filter("NOT held_out"), "doc_id") == sorted(
        zip(train_texts)
    )
    gain = scores.filter("held_out").selectExpr(
        "sum(score - base_score) / sum(n_tokens)"
    )
    assert gain.first()[0] > 0.15


def test_model_learns_word_order(spark):
    words = "one two three four five six seven".split()
    model = train_language_model(make_documents_df(spark, [" ".join(words * 8)] * 300))
    scored = model.score(
        make_documents_df(spark, [" ".join(words * 3), " ".join(words[::-1] * 3)])
    )
    (_, baseline, forward_score), (_, reversed_baseline, reversed_score) = (
        collect_sorted_rows(scored, "doc_id", "base_score", "score")
    )
    assert (
        reversed_score < baseline == pytest.approx(reversed_baseline)
        and forward_score > baseline / 4
    )


def test_tree_aggregation_matches_flat_averaging(spark, monkeypatch):
    docs = make_documents_df(spark, (prose(n, 10 * n) for n in range(20))).repartition(
        5, "doc_id"
    )
    expected = train_language_model(docs, sweeps=1).network.flat()
    monkeypatch.setattr(lm_scoring, "FAN_IN", 2)
    assert train_language_model(docs, sweeps=1).network.flat() == pytest.approx(
        expected, abs=0.01
    )


def test_lexicon_size_does_not_affect_scores_or_rare_word_normalization(spark):
    docs = make_documents_df(spark, map(prose, range(40)), partitions=1)
    small, full = (
        train_language_model(docs, vocabulary=5, lexicon_size=n) for n in (20, 10**6)
    )
    assert len(small.lexicon.value.keys) <= 21 < small.distinct_tokens
    assert collect_sorted_rows(small.score(docs)) == [
        *map(pytest.approx, collect_sorted_rows(full.score(docs)))
    ]

    lexicon = full.lexicon.value
    entries, _, rare = lexicon.find(lexicon.keys)
    rare_mass = np.bincount(
        lexicon.keys[rare] % KINDS, lexicon.counts[entries[rare]] + 1, KINDS
    )
    assert (rare_mass + 1).tolist() == small.lexicon.value.kind_mass.tolist()


def test_counts_and_scores_edge_case_rows(odd_docs, no_docs):
    model = train_language_model(odd_docs, lexicon_size=100)
    scores = model.score(odd_docs)
    rows = [row[:2] for row in EDGE_CASE_ROWS]
    assert collect_sorted_rows(scores, *BASELINE_COLUMNS) == compute_expected_baseline(
        rows, [text for _, text in rows]
    )
    assert all(
        -math.inf < score < 0 for (score,) in collect_sorted_rows(scores, "score")
    )
    assert model.score(no_docs).count() == 0


def test_model_trained_on_empty_input_treats_all_tokens_as_unknown(odd_docs, no_docs):
    scores = train_language_model(no_docs).score(odd_docs)
    assert collect_sorted_rows(scores, *BASELINE_COLUMNS) == compute_expected_baseline(
        [row[:2] for row in EDGE_CASE_ROWS], []
    )
    assert all(
        -math.inf < score < 0 for (score,) in collect_sorted_rows(scores, "score")
    )

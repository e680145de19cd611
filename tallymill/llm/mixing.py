"""Resampling a corpus to target domain weights when documents can belong to several domains.

A classifier trained on labelled documents gives each document a posterior over the domains, and the
document's tokens count towards each domain in that proportion. Each document then gets a sampling
rate such that the expected token count of each domain meets its target. The rates are fit by
accelerated projected gradient descent, minimising the squared errors, each divided by its domain's
size. Each step is one aggregation over all documents. A rate can be recomputed from the document's
posterior and the residual history, so rates are never stored, collected or joined.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.classifier import SoftmaxModel, sample_labelled_docs
from tallymill.llm.columns import (
    nest_input_columns,
    hash_uniform,
    unnest_input_columns,
    text_or_empty,
)
from tallymill.llm.tasks import (
    as_blobs,
    as_lists,
    as_matrix,
    as_struct,
    iter_chunks,
    from_blobs,
    map_batches,
    make_text_udf,
)
from tallymill.llm.words import Words
from tallymill.sources.scratch import materialize, scratch_folder

WORD_BINS = 1024
OTHER_DOMAIN = "(other)"


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture. Compare ``expected_tokens`` with ``target_tokens`` to assess the fit."""

    domains: tuple[str, ...]
    classifier: SoftmaxModel
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()
    target_tokens: tuple[float, ...] = ()
    expected_tokens: tuple[float, ...] = ()

    def rate(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add ``n_tokens``, the per-domain ``posterior``, the most likely ``domain``, the sampling
        ``rate`` and ``copies``, the stochastically rounded rate.

        ``n_tokens`` is the word count plus one end-of-sequence token, so it is 1 for an empty text.
        Ties go to the first domain. The random draw depends only on id, text and seed, so duplicate
        rows and task retries get the same result.
        """
        mixture_bc = docs.sparkSession.sparkContext.broadcast(self)

        def compute_rates(texts: pa.Array) -> pa.Array:
            token_counts, posteriors = mixture_bc.value._memberships(texts)
            rates = _apply_gradient_steps(
                mixture_bc.value.steps, posteriors, mixture_bc.value.max_rate
            )
            domain = pa.array(mixture_bc.value.domains).take(posteriors.argmax(axis=1))
            return as_struct(
                n_tokens=token_counts,
                shares=as_lists(posteriors),
                domain=domain,
                rate=rates,
            )

        result_type = "n_tokens long, shares array<double>, domain string, rate double"
        rates_df = nest_input_columns(
            docs,
            fit=make_text_udf(docs.sparkSession, compute_rates, result_type)(
                text_or_empty()
            ),
            draw=hash_uniform(F.col("doc_id"), text_or_empty(), F.lit(seed)),
        ).select(
            "row",
            "fit.*",
            F.map_from_arrays(F.lit(list(self.domains)), "fit.shares").alias(
                "posterior"
            ),
            F.floor(F.col("fit.rate") + F.col("draw")).alias("copies"),
        )
        return unnest_input_columns(
            rates_df, "n_tokens", "posterior", "domain", "rate", "copies"
        )

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Resample the corpus, emitting each document unchanged ``copies`` times (see ``rate``)."""
        rates_df = self.rate(
            nest_input_columns(docs, doc_id=F.col("doc_id"), text=F.col("text")), seed
        )
        exploded_copies = F.explode(
            F.array_repeat(F.lit(0), F.col("copies").cast("int"))
        )
        return unnest_input_columns(rates_df.select("row", exploded_copies))

    def _memberships(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(pc.ascii_lower(texts))
        return words.counts + 1, self.classifier.posteriors(_extract_features(words))


def fit_mixture(
    docs: DataFrame,
    labelled: DataFrame,
    targets: Mapping[str, float],
    budget: float = 1.0,
    max_rate: float = 4.0,
    max_labelled_rows: int = 8_000,
    max_steps: int = 100,
    tolerance: float = 1e-4,
) -> Mixture:
    """Fit sampling rates between 0 and ``max_rate`` that allocate ``budget`` times the corpus's
    token count across domains in proportion to ``targets``.

    The classifier is trained on at most ``max_labelled_rows`` rows of ``labelled`` (doc_id,
    domain). Domains without a target are grouped as ``(other)`` with target 0; the weight of a
    target without examples is redistributed to the others. If no weighted domain has an example,
    all documents get the same rate. Fitting converges when every domain's error is at most
    ``tolerance`` times the total target token count. Infeasible targets give the closest feasible
    mixture.
    """
    if min(budget, max_rate) <= 0:
        raise ValueError("the budget and the greatest rate must be positive")
    if not all(0 <= weight < math.inf for weight in targets.values()):
        raise ValueError("weights must be finite and not negative")
    mixture = Mixture(
        *_fit_domain_classifier(docs, labelled, list(targets), max_labelled_rows),
        max_rate,
    )
    mixture_bc = docs.sparkSession.sparkContext.broadcast(mixture)

    def compute_posteriors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            token_counts, posteriors = mixture_bc.value._memberships(chunk["text"])
            yield pa.record_batch(
                {"n_tokens": token_counts, "shares": as_lists(posteriors)}
            )

    texts_df = docs.select(text_or_empty().alias("text"))
    with scratch_folder(docs.sparkSession) as scratch:
        posteriors_df = map_batches(
            texts_df, compute_posteriors, "n_tokens long, shares array<double>"
        )
        posteriors_df = materialize(posteriors_df, scratch)
        expected = prev_expected = domain_sizes = _compute_expected_tokens(
            posteriors_df, mixture
        )
        weights = np.array([targets.get(domain, 0.0) for domain in mixture.domains])
        target_tokens = budget * (
            domain_sizes.sum() * weights / weights.sum()
            if weights.any()
            else domain_sizes
        )
        for step in range(max_steps):
            momentum = step / (step + 3)
            lookahead = expected + momentum * (expected - prev_expected)
            residual = (lookahead - target_tokens) / np.maximum(domain_sizes, 1e-9)
            mixture = replace(mixture, steps=(*mixture.steps, (momentum, residual)))
            prev_expected, expected = expected, _compute_expected_tokens(
                posteriors_df, mixture
            )
            max_error, progress = (
                np.abs(expected - target_tokens).max(),
                np.abs(expected - lookahead).max(),
            )
            scaled_change = max(progress, np.abs(expected - prev_expected).max()) * 10
            if min(max_error, scaled_change) <= tolerance * target_tokens.sum():
                break
    return replace(
        mixture, target_tokens=tuple(target_tokens), expected_tokens=tuple(expected)
    )


def _apply_gradient_steps(
    steps: tuple, posteriors: np.ndarray, max_rate: float
) -> np.ndarray:
    """Compute each document's sampling rate by replaying the gradient steps, starting from 1.

    Under a token-weighted norm, a rate's gradient is its posterior times the relative residuals,
    and a step size of 1 never overshoots.
    """
    rates = prev_rates = np.ones(len(posteriors))
    for momentum, residual in steps:
        lookahead = rates + momentum * (rates - prev_rates)
        prev_rates = rates
        rates = np.clip(lookahead - posteriors @ residual, 0, max_rate)
    return rates


def _compute_expected_tokens(posteriors_df: DataFrame, mixture: Mixture) -> np.ndarray:
    steps, max_rate = mixture.steps, mixture.max_rate

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            posteriors = as_matrix(batch["shares"])
            rates = _apply_gradient_steps(steps, posteriors, max_rate)
            domain_tokens = (batch["n_tokens"].to_numpy() * rates) @ posteriors
            yield pa.record_batch(
                {"domain": np.arange(len(domain_tokens)), "tokens": domain_tokens}
            )

    partial_sums_df = map_batches(
        posteriors_df, compute_partial_sums, "domain long, tokens double"
    )
    totals = dict(partial_sums_df.groupBy("domain").sum("tokens").collect())
    return np.array([totals.get(domain, 0.0) for domain in range(len(mixture.domains))])


def _fit_domain_classifier(
    docs: DataFrame, labelled: DataFrame, target_domains: list[str], max_rows: int
) -> tuple[tuple[str, ...], SoftmaxModel]:
    def encode_features(texts: pa.Array) -> pa.Array:
        return as_blobs(
            _extract_features(Words.of(pc.ascii_lower(texts))).astype(np.float16)
        )

    domain = F.col("domain").cast("string")
    label = (
        F.when(domain.isin(target_domains), domain)
        .when(domain.isNotNull(), OTHER_DOMAIN)
        .alias("label")
    )
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    features = make_text_udf(docs.sparkSession, encode_features, "binary")(
        "text"
    ).alias("features")
    sample_df = sample_labelled_docs(
        texts_df, labelled.select("doc_id", label), max_rows
    )
    examples = sample_df.select("doc_id", "label", features).toArrow().sort_by("doc_id")
    if not len(examples):
        return (OTHER_DOMAIN,), SoftmaxModel(np.zeros((WORD_BINS, 1)), np.zeros(1))
    domains, class_ids = np.unique(examples["label"].to_numpy(), return_inverse=True)
    inputs = from_blobs(examples["features"], np.float16)
    return tuple(domains), SoftmaxModel.fit(
        inputs, np.eye(len(domains))[class_ids], ridge=0.01
    )


def _extract_features(words: Words) -> np.ndarray:
    return words.profile(words.hashes, WORD_BINS)

"""Softmax regression, fitted on a bounded sample of labelled documents."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.columns import hash_uniform
from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import first_per_group

MAX_ITERATIONS = 80


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents with their ``label``, using a hash of ``doc_id``.

    Null labels, labels with no matching document and ids with conflicting labels are excluded. Rows
    that share an id are deduplicated by keeping the one whose text sorts first.
    """
    consistent_labels = (
        labels.groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .filter(F.col("label") == F.col("other"))
        .select("doc_id", "label")
    )
    eligible = lookup_join(
        docs.select("doc_id"), consistent_labels, "doc_id"
    ).distinct()
    # Downsample first so that the final sort and limit only see about 2 * max_rows rows.
    sample_key = hash_uniform(F.col("doc_id"), F.lit("sample"))
    sampled = (
        eligible.filter(sample_key * eligible.count() < 2 * max_rows)
        .orderBy(sample_key)
        .limit(max_rows)
    )
    return first_per_group(
        docs.join(F.broadcast(sampled), "doc_id"), ["doc_id"], ["text"]
    )


@dataclass(frozen=True)
class SoftmaxModel:
    """Softmax regression model with one weight column and one bias per class."""

    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, targets: np.ndarray, ridge: float = 0.1
    ) -> "SoftmaxModel":
        """Fit to per-row class probabilities by minimising summed cross-entropy plus an L2 term."""
        feature_means = features.mean(axis=0, dtype=np.float32)
        inputs = np.column_stack(
            [features - feature_means, np.ones(len(features), np.float32)]
        )
        shape = (inputs.shape[1], targets.shape[1])

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_probs = _log_softmax(
                (inputs @ params.reshape(shape).astype(inputs.dtype)).astype(float)
            )
            gradient = inputs.T @ (np.exp(log_probs) - targets).astype(inputs.dtype)
            return (
                ridge * params @ params / 2 - (targets * log_probs).sum(),
                gradient.ravel() + ridge * params,
            )

        fitted = _minimise_lbfgs(objective, np.zeros(shape).ravel()).reshape(shape)
        return cls(fitted[:-1], fitted[-1] - feature_means @ fitted[:-1])

    def posteriors(self, features: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each row."""
        return np.exp(_log_softmax(features @ self.weights + self.biases))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return each row's log-odds for the second class of a binary model."""
        return features @ np.diff(self.weights)[:, 0] + np.diff(self.biases)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _minimise_lbfgs(objective: Callable, params: np.ndarray) -> np.ndarray:
    """Run L-BFGS with backtracking on a strictly convex objective returning (value, gradient)."""
    (value, gradient), history = objective(params), deque(maxlen=10)
    for _ in range(MAX_ITERATIONS):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            step = (
                step
                * (history[-1][0] @ history[-1][1])
                / (history[-1][1] @ history[-1][1])
            )
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step = step + param_delta * (
                alpha - grad_delta @ step / (param_delta @ grad_delta)
            )

        while -(gradient @ step) > 1e-7 * (1 + value):
            new_value, new_gradient = objective(params + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
            step = step / 2
        else:
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        value = new_value
        gradient = new_gradient
    return params

"""A GRU language model (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

Each class is a contiguous range of token ids. A token's probability is factored as
P(class) * P(token | class), which needs two small softmaxes instead of one over the full vocabulary.
Sequences are processed in batches: tokens have shape (steps, batch_size) and hidden states have
shape (units, batch_size).
"""

from dataclasses import dataclass, replace

import numpy as np

# Clip logits to this value so that summing their exponentials does not overflow float32.
MAX_LOGIT = np.float32(60)
SCORED_AT_ONCE = 1 << 14


@dataclass(frozen=True)
class Network:
    """A GRU with five weight matrices and per-row Adagrad accumulators of squared gradients.

    The matrices are the embeddings, the update and reset gates, the candidate state, the class
    output layer and the token output layer. All but the first store biases in their last column.
    """

    weights: tuple[np.ndarray, ...]
    squares: tuple[np.ndarray, ...]
    class_bounds: np.ndarray
    class_of: np.ndarray
    end: int

    @classmethod
    def untrained(
        cls, counts: np.ndarray, eos_id: int, units: int, classes: int
    ) -> "Network":
        """Initialize a network to predict unigram frequencies from ``counts``, sorted descending.

        Classes are balanced by the sum of square-root counts, so frequent tokens are cheap to score.
        """
        sqrt_counts = np.sqrt(counts)
        frequency_bins = (
            (np.cumsum(sqrt_counts) - sqrt_counts) * classes / sqrt_counts.sum()
        ).astype(int)
        _, starts, class_of = np.unique(
            frequency_bins, return_index=True, return_inverse=True
        )
        class_counts = np.add.reduceat(counts, starts)

        rng = np.random.default_rng(0)
        gate_weights = rng.normal(0, units**-0.5, (2 * units, 2 * units + 1))
        candidate_weights = rng.normal(0, units**-0.5, (units, 2 * units + 1))
        # Give some units a low update-gate bias so that they retain state beyond one window.
        gate_weights[:units, -1] = np.linspace(-2, 0.5, units)
        matrices = (
            rng.normal(0, 0.1, (len(counts), units)),
            gate_weights,
            candidate_weights,
            _init_output_layer(rng, units, class_counts / counts.sum()),
            _init_output_layer(rng, units, counts / class_counts[class_of]),
        )
        weights = tuple(matrix.astype(np.float32) for matrix in matrices)
        squares = tuple(np.full(len(matrix), 0.01, np.float32) for matrix in matrices)
        return cls(
            weights,
            squares,
            np.append(starts, len(counts)),
            class_of.astype(np.int16),
            eos_id,
        )

    def flat(self) -> np.ndarray:
        """Flatten the weights and log Adagrad accumulators into one vector for model averaging."""
        return np.concatenate(
            [*map(np.ravel, self.weights), *map(np.log, self.squares)]
        )

    def with_flat(self, vector: np.ndarray) -> "Network":
        """Return a network of the same shape with values copied from a ``flat`` vector."""
        offsets = np.cumsum([part.size for part in (*self.weights, *self.squares)])
        parts = np.split(vector.astype(np.float32), offsets[:-1])
        weights = tuple(
            part.reshape(matrix.shape) for part, matrix in zip(parts, self.weights)
        )
        return replace(
            self, weights=weights, squares=tuple(map(np.exp, parts[len(weights) :]))
        )

    def learn(
        self, tokens: np.ndarray, batch_size: int, window: int, rate: float
    ) -> None:
        """Train for one epoch on EOS-terminated texts with truncated backpropagation through time.

        The stream is split into ``batch_size`` sequences, wrapping around to pad the last. Hidden
        states carry across windows and reset after EOS; gradients stop at window boundaries.
        """
        steps = -(-len(tokens) // batch_size)
        targets = np.resize(tokens, (batch_size, steps)).T.copy()
        inputs = np.resize(np.roll(tokens, 1), (batch_size, steps)).T.copy()
        state = np.zeros((self.units, batch_size), np.float32)
        learning_rates = (rate, rate / 4, rate / 4, rate / 2, rate)
        for start in range(0, steps, window):
            window_slice = slice(start, start + window)
            _, gradients, state = self.gradients(
                inputs[window_slice], targets[window_slice], state
            )
            for step_args in zip(self.weights, self.squares, gradients, learning_rates):
                _adagrad_step(*step_args)

    def log_likelihoods(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each EOS-terminated text's natural log probability, carrying state throughout it.

        Texts are batched longest first, so the batch shrinks from the end as they finish.
        """
        order = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        inputs = np.roll(tokens, 1)
        totals = np.zeros(len(order))
        state = np.zeros((self.units, len(order)), np.float32)
        steps_done = 0
        while batch_size := np.count_nonzero(lengths > steps_done):
            steps = np.arange(
                steps_done,
                min(steps_done + SCORED_AT_ONCE // batch_size + 1, lengths[0]),
            )[:, None]
            positions = starts[:batch_size] + steps
            trace = self._run(
                inputs.take(positions, mode="clip"), state[:, :batch_size]
            )
            log_probs, _ = self._predict(
                trace.states, tokens.take(positions, mode="clip")
            )
            totals[order[:batch_size]] += log_probs.sum(
                axis=0, where=steps < lengths[:batch_size], dtype=float
            )
            state = trace.states[-1]
            steps_done = steps_done + len(steps)
        return totals

    @property
    def units(self) -> int:
        """The hidden state size, which is also the embedding size."""
        return self.weights[0].shape[1]

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple:
        """Return the summed loss, per-matrix gradients and final hidden state for one window."""
        units, (embeddings, gate_weights, candidate_weights, *_) = (
            self.units,
            self.weights,
        )
        trace = self._run(inputs, state)
        log_probs, (d_outputs, *d_output_weights) = self._predict(
            trace.states, targets, learning=True
        )

        d_gate_weights = np.zeros_like(gate_weights)
        d_candidate_weights = np.zeros_like(candidate_weights)
        d_inputs = np.empty((units, *inputs.shape), state.dtype)
        d_state = np.zeros_like(state)
        for step in reversed(range(len(inputs))):
            prev_state = trace.inputs[step, :units]
            gates = trace.gates[step]
            candidate = trace.proposals[step]
            d_state += d_outputs[step].T
            d_candidate = d_state * gates[:units]
            d_candidate_preact = d_candidate * (1 - candidate * candidate)
            d_candidate_inputs = candidate_weights[:, :-1].T @ d_candidate_preact
            d_gate_preact = 2 * gates * (1 - gates)
            d_gate_preact[:units] *= d_state * (candidate - prev_state)
            d_gate_preact[units:] *= d_candidate_inputs[:units] * prev_state
            d_gate_inputs = gate_weights[:, :-1].T @ d_gate_preact
            d_gate_weights += d_gate_preact @ trace.inputs[step].T
            d_candidate_weights += d_candidate_preact @ trace.reset_inputs[step].T
            d_inputs[:, step] = d_gate_inputs[units:] + d_candidate_inputs[units:]
            d_state += (
                d_gate_inputs[:units]
                + d_candidate_inputs[:units] * gates[units:]
                - d_candidate
            )
            d_state[:, inputs[step] == self.end] = 0

        d_embeddings = np.empty(embeddings.shape[::-1], state.dtype)
        for d_embedding, d_input in zip(d_embeddings, d_inputs):
            d_embedding[:] = np.bincount(
                inputs.ravel(), d_input.ravel(), len(embeddings)
            )
        gradients = (
            d_embeddings.T.copy(),
            d_gate_weights,
            d_candidate_weights,
            *d_output_weights,
        )
        return -log_probs.sum(dtype=float), gradients, trace.states[-1]

    def _run(self, tokens: np.ndarray, state: np.ndarray) -> "_Trace":
        units, (embeddings, gate_weights, candidate_weights, *_) = (
            self.units,
            self.weights,
        )
        sizes = (2 * units + 1, 2 * units + 1, 2 * units, units, units)
        trace = _Trace(
            *(np.empty((len(tokens), n, state.shape[1]), state.dtype) for n in sizes)
        )
        trace.inputs[:, units:-1] = embeddings.take(tokens, axis=0).transpose(0, 2, 1)
        trace.inputs[:, -1] = 1
        trace.reset_inputs[:, units:] = trace.inputs[:, units:]
        carry_mask = (tokens != self.end).astype(state.dtype)
        for step, (gates, candidate) in enumerate(zip(trace.gates, trace.proposals)):
            prev_state = np.multiply(
                state, carry_mask[step], out=trace.inputs[step, :units]
            )
            # (1 + tanh(x)) / 2 equals sigmoid(2x) and is much faster in NumPy.
            np.tanh(gate_weights @ trace.inputs[step], out=gates)
            gates += 1
            gates *= 0.5
            np.multiply(prev_state, gates[units:], out=trace.reset_inputs[step, :units])
            np.tanh(candidate_weights @ trace.reset_inputs[step], out=candidate)
            state = np.add(
                prev_state,
                gates[:units] * (candidate - prev_state),
                out=trace.states[step],
            )
        return trace

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, learning: bool = False
    ) -> tuple:
        """Return the targets' log probabilities and, if ``learning`` is set, the loss gradients."""
        *_, class_weights, token_weights = self.weights
        order = np.argsort(self.class_of[targets.ravel()], kind="stable")
        target_ids = targets.ravel()[order]
        target_classes = self.class_of[target_ids]
        features = np.ones((*targets.shape, self.units + 1), states.dtype)
        features[..., :-1] = states.transpose(0, 2, 1)
        features = features.reshape(targets.size, -1).take(order, axis=0)

        grads = (
            [np.zeros_like(array) for array in (features, class_weights, token_weights)]
            if learning
            else None
        )
        log_probs = _log_softmax(
            class_weights, features, target_classes, grads and grads[:2]
        )
        offsets = target_classes.searchsorted(np.arange(len(class_weights) + 1))
        for class_id in np.flatnonzero(
            (np.diff(offsets) > 0) & (np.diff(self.class_bounds) > 1)
        ):
            rows = slice(offsets[class_id], offsets[class_id + 1])
            start, stop = self.class_bounds[class_id : class_id + 2]
            grad_views = grads and (grads[0][rows], grads[2][start:stop])
            log_probs[rows] += _log_softmax(
                token_weights[start:stop],
                features[rows],
                target_ids[rows] - start,
                grad_views,
            )

        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        if learning:
            grads[0] = (
                grads[0]
                .take(inverse_order, axis=0)
                .reshape(*targets.shape, -1)[..., :-1]
            )
        return log_probs[inverse_order].reshape(targets.shape), grads


@dataclass(frozen=True)
class _Trace:
    """Per-step activations from a window's forward pass, cached for backpropagation."""

    inputs: np.ndarray
    reset_inputs: np.ndarray
    gates: np.ndarray
    proposals: np.ndarray
    states: np.ndarray


def _adagrad_step(
    weights: np.ndarray, squares: np.ndarray, gradient: np.ndarray, rate: float
) -> None:
    squares += np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
    gradient *= (rate / np.sqrt(squares))[:, None]
    weights -= gradient


def _init_output_layer(
    rng: np.random.Generator, units: int, shares: np.ndarray
) -> np.ndarray:
    return np.column_stack([rng.normal(0, 0.05, (len(shares), units)), np.log(shares)])


def _log_softmax(
    weights: np.ndarray, features: np.ndarray, targets: np.ndarray, grads
) -> np.ndarray:
    """Return the log probability of each row's target. If ``grads`` is given, accumulate the loss
    gradients with respect to the features and the weights into its two arrays."""
    logits = weights @ features.T
    np.minimum(logits, MAX_LOGIT, out=logits)
    target_idx = targets.astype(np.intp) * len(features) + np.arange(len(features))
    target_logits = logits.take(target_idx)
    scores = np.exp(logits, out=logits)
    normalizers = scores.sum(axis=0)
    if grads:
        d_features, d_weights = grads
        scores *= 1 / normalizers
        scores.ravel()[target_idx] -= 1
        d_features += scores.T @ weights
        d_weights += scores @ features
    return target_logits - np.log(normalizers)

"""A bidirectional GRU that classifies each byte in a window.

Arrays use a batch-last layout with both directions stacked, so each time step takes only a few
batched matrix multiplications. See Cho et al., "Learning phrase representations using
RNN encoder-decoder" (2014), and Kocmi and Bojar, "LanideNN" (2017).

Gates and candidate states use the softsign activation (Glorot and Bengio, 2010). The usual sigmoid
requires an exponential, which numpy vectorises only on some processors.
"""

from typing import NamedTuple

import numpy as np

# Pads a window past the end of its text. This byte never occurs in UTF-8.
PADDING = 0xFF


def _softsign(values: np.ndarray) -> np.ndarray:
    """Compute ``x / (1 + |x|)`` in place."""
    divisor = np.abs(values)
    divisor += 1
    return np.divide(values, divisor, out=values)


def _softsign_derivative(softsign: np.ndarray) -> np.ndarray:
    """Compute the derivative of :func:`_softsign` from its output."""
    return (1 - np.abs(softsign)) ** 2


def _gate_activation(values: np.ndarray) -> np.ndarray:
    """Apply softsign rescaled to (0, 1), in place."""
    values = _softsign(values)
    values += 1
    return np.multiply(values, 0.5, out=values)


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    return _softsign_derivative(2 * gate - 1) / 2


class _StepCache(NamedTuple):
    state: np.ndarray
    keep: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


class ByteGru(NamedTuple):
    """Weights of a byte-level GRU. Gate rows are ordered update, reset, candidate."""

    embedding: np.ndarray
    input_weights: np.ndarray
    recurrent_weights: np.ndarray
    gate_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, n_labels: int, hidden: int, rng: np.random.Generator) -> "ByteGru":
        """Randomly initialise a network with memory timescales of 2 to 24 bytes."""
        gate_bias = np.zeros((2, 3 * hidden, 1))
        gate_bias[:, :hidden, 0] = np.geomspace(1, 12, hidden) - 1
        scale = hidden**-0.5
        weights = (
            rng.normal(0, 1, (256, hidden)),
            rng.normal(0, scale, (2, 3 * hidden, hidden)),
            rng.normal(0, scale, (2, 3 * hidden, hidden)),
            gate_bias,
            rng.normal(0, scale, (2, n_labels, hidden)),
            np.zeros((n_labels, 1)),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return per-byte label probabilities with axes (position, label, window)."""
        state = self._initial_state(len(windows))
        states = np.empty((windows.shape[1], *state.shape), state.dtype)
        for position, byte_ids in enumerate(_stack_bidirectional(windows.T)):
            state = states[position] = self._advance(byte_ids, state).state
        return self._label(states)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteGru":
        """Compute gradients of the mean per-byte log loss by backpropagation through time."""
        byte_ids = _stack_bidirectional(windows.T)
        steps = []
        states = [self._initial_state(len(windows))]
        for step_byte_ids in byte_ids:
            steps.append(self._advance(step_byte_ids, states[-1]))
            states.append(steps[-1].state)
        states = np.stack(states)

        valid_mask = (windows != PADDING).T[:, None]
        d_logits = self._label(states[1:])
        d_logits[:, labels, np.arange(len(windows))] -= 1
        d_logits *= valid_mask / valid_mask.sum()
        d_scores = _stack_bidirectional(d_logits)
        d_outputs = self.output_weights.mT @ d_scores

        d_next, d_input, d_recurrent = 0, [], []
        for step, prev_state, d_output in zip(
            steps[::-1], states[-2::-1], d_outputs[::-1]
        ):
            d_state = d_next + d_output
            d_candidate = (
                d_state * (1 - step.keep) * _softsign_derivative(step.candidate)
            )
            d_update = (
                d_state * (prev_state - step.candidate) * _gate_derivative(step.keep)
            )
            d_candidate_proj = d_candidate * step.reset
            d_reset = d_candidate * step.recalled * _gate_derivative(step.reset)
            d_input.append(np.concatenate((d_update, d_reset, d_candidate), axis=1))
            d_recurrent.append(
                np.concatenate((d_update, d_reset, d_candidate_proj), axis=1)
            )
            d_next = d_state * step.keep + self.recurrent_weights.mT @ d_recurrent[-1]
        d_input = np.stack(d_input[::-1])
        d_recurrent = np.stack(d_recurrent[::-1])

        d_embedded = np.moveaxis(self.input_weights.mT @ d_input, 2, 0)
        return ByteGru(
            np.stack(
                [
                    np.bincount(byte_ids.ravel(), grad.ravel(), 256)
                    for grad in d_embedded
                ],
                1,
            ),
            (d_input @ self.embedding[byte_ids]).sum(0),
            (d_recurrent @ states[:-1].mT).sum(0),
            d_input.sum(0).sum(-1, keepdims=True),
            (d_scores @ states[1:].mT).sum(0),
            d_logits.sum(0).sum(-1, keepdims=True),
        )

    def _initial_state(self, batch_size: int) -> np.ndarray:
        return np.zeros((2, self.embedding.shape[1], batch_size), self.embedding.dtype)

    def _advance(self, byte_ids: np.ndarray, state: np.ndarray) -> _StepCache:
        hidden = state.shape[1]
        x_proj = self.input_weights @ self.embedding.take(byte_ids, axis=0).mT
        x_proj += self.gate_bias
        h_proj = self.recurrent_weights @ state
        gates = _gate_activation(x_proj[:, : 2 * hidden] + h_proj[:, : 2 * hidden])
        update = gates[:, :hidden]
        reset = gates[:, hidden:]
        candidate_proj = h_proj[:, 2 * hidden :]
        candidate = _softsign(x_proj[:, 2 * hidden :] + reset * candidate_proj)
        return _StepCache(
            candidate + update * (state - candidate),
            update,
            reset,
            candidate_proj,
            candidate,
        )

    def _label(self, states: np.ndarray) -> np.ndarray:
        scores = self.output_weights @ states
        logits = scores[:, 0] + scores[::-1, 1] + self.output_bias
        logits -= logits.max(1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(1, keepdims=True)
        return logits


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    """Stack a sequence and its reverse along a new second axis."""
    return np.ascontiguousarray(np.stack((sequence, sequence[::-1]), axis=1))


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    *,
    hidden: int,
    steps: int,
    seed: int,
    batch_size: int = 32,
    learning_rate: float = 0.03,
) -> ByteGru:
    """Train a network with Adam, using class-balanced sampling."""
    rng = np.random.default_rng(seed)
    network = ByteGru.random(labels.max() + 1, hidden, rng)
    sample_weights = 1 / np.bincount(labels)[labels]
    batches = rng.choice(
        len(windows), (steps, batch_size), p=sample_weights / sample_weights.sum()
    )
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step, batch in enumerate(batches, 1):
        rate = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        gradients = network.gradients(windows[batch], labels[batch])
        for weights, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network

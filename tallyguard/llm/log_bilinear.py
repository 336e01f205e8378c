"""A log-bilinear language model over symbol IDs, trained with noise-contrastive estimation (NCE).

The model predicts a vector from the two preceding symbols. A symbol's score is the dot product of
its embedding with that vector, plus a bias. Uses the diagonal context matrices from Mnih and Teh,
"A fast and simple algorithm for training neural probabilistic language models" (2012).
"""

from dataclasses import dataclass

import numpy as np

from tallyguard.llm.arrays import row_sums

_BATCH_SIZE = 2048
_NOISE_SAMPLES = 24
# Number of examples that share noise samples, so they can be scored in one matrix multiplication.
_NOISE_GROUP_SIZE = 32
_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class LogBilinear:
    """Model weights, stored in one matrix so that independently trained models can be averaged.

    The rows hold the context embeddings, the target embeddings, and the scale vectors for the two
    context positions. The last column of each target row is its bias.
    """

    weights: np.ndarray

    @classmethod
    def from_unigram(
        cls, unigram: np.ndarray, dimensions: int, seed: int
    ) -> "LogBilinear":
        """Initialize a model that approximates the unigram distribution in every context."""
        shape = (2 * len(unigram) + 2, dimensions)
        model = cls(
            np.random.default_rng(seed).normal(0, 0.03, shape).astype(np.float32)
        )
        model.targets[:, -1] = np.log(unigram)
        model.weights[-2:] = 1
        return model

    @property
    def symbols(self) -> int:
        """The vocabulary size."""
        return len(self.weights) // 2 - 1

    @property
    def targets(self) -> np.ndarray:
        """The target embedding and bias of each symbol."""
        return self.weights[self.symbols : -2]

    def _predict(self, context: np.ndarray) -> np.ndarray:
        predicted = context[0] * self.weights[-2] + context[1] * self.weights[-1]
        predicted[:, -1] = 1
        return predicted

    def gradient(
        self, trigrams: np.ndarray, noise_ids: np.ndarray, log_noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the NCE loss with respect to the weights.

        Args:
            trigrams: Three rows: the first context symbol, the second, and the target.
            noise_ids: The noise samples, with one row per equal-sized group of consecutive examples.
            log_noise: The log of each symbol's expected count in one group's noise samples.
        """
        context = self.weights.take(trigrams[:2], axis=0)
        positives = self.targets.take(trigrams[2], 0)
        predicted = self._predict(context)
        negatives = self.targets.take(noise_ids, axis=0)
        groups = predicted.reshape(len(noise_ids), -1, predicted.shape[1])
        with np.errstate(over="ignore"):
            pos_odds = np.exp(
                np.einsum("ij,ij->i", predicted, positives) - log_noise[trigrams[2]]
            )
            pos_error = (-1 / (1 + pos_odds))[:, None]
            neg_error = 1 / (
                1 + np.exp(log_noise[noise_ids][:, None] - groups @ negatives.mT)
            )
        grad_predicted = pos_error * positives + (neg_error @ negatives).reshape(
            predicted.shape
        )
        grad_predicted[:, -1] = 0

        gradient = np.zeros_like(self.weights)
        for symbols, scale in zip(trigrams[:2], self.weights[-2:]):
            rows, sums = _sum_by_symbol(symbols, grad_predicted)
            gradient[rows] += sums * scale
        grad_negatives = (neg_error.mT @ groups).reshape(noise_ids.size, -1)
        for symbols, grads in (
            (trigrams[2], pos_error * predicted),
            (noise_ids.ravel(), grad_negatives),
        ):
            rows, sums = _sum_by_symbol(symbols, grads)
            gradient[self.symbols + rows] += sums
        gradient[-2:] = np.einsum("pij,ij->pj", context, grad_predicted)
        return gradient

    def log_normalisers(self) -> np.ndarray:
        """Compute the log-sum-exp of all symbol scores for every context.

        Each score is a sum of one term per context symbol, so a single matrix multiplication
        computes the whole table.
        """
        embeddings = self.targets[:, :-1]
        bias = self.targets[:, -1]
        factors, shifts = [], []
        for scale in self.weights[-2:]:
            scores = (self.weights[: self.symbols] * scale)[
                :, :-1
            ] @ embeddings.T + bias / 2
            shifts.append(scores.max(1, keepdims=True))
            factors.append(np.exp(scores - shifts[-1]))
        return np.log(factors[0] @ factors[1].T) + shifts[0] + shifts[1].T

    def log_probabilities(
        self, trigrams: np.ndarray, log_normalisers: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its context."""
        scores = np.empty(trigrams.shape[1])
        for start in range(0, len(scores), _BATCH_SIZE):
            batch = trigrams[:, start : start + _BATCH_SIZE]
            predicted = self._predict(self.weights.take(batch[:2], axis=0))
            targets = self.targets.take(batch[2], axis=0)
            scores[start : start + _BATCH_SIZE] = np.einsum(
                "ij,ij->i", predicted, targets
            )
        return scores - log_normalisers[trigrams[0], trigrams[1]]


def _sum_by_symbol(
    symbols: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(symbols, kind="stable")
    sorted_symbols = symbols[order].astype(np.int64)
    offsets = np.flatnonzero(np.diff(sorted_symbols, prepend=-1, append=-1))
    return sorted_symbols[offsets[:-1]], row_sums(rows.take(order, axis=0), offsets)


class Trainer:
    """Trains a copy of a model with Adagrad, sampling noise from the unigram distribution."""

    def __init__(
        self,
        weights: np.ndarray,
        squared_grad_sums: np.ndarray,
        unigram: np.ndarray,
        seed: list[int],
    ) -> None:
        self.model = LogBilinear(weights.astype(np.float32))
        self.squares = squared_grad_sums.astype(np.float32)
        self.examples = 0
        self._cumulative = np.cumsum(unigram)[:-1]
        self._log_noise = np.log(_NOISE_SAMPLES * unigram).astype(np.float32)
        self._rng = np.random.default_rng(seed)

    def learn(self, trigrams: np.ndarray) -> None:
        """Train for one shuffled pass, repeating a few examples to pad the last noise group."""
        count = trigrams.shape[1]
        self.examples += count
        order = np.resize(
            self._rng.permutation(count), count + -count % _NOISE_GROUP_SIZE
        )
        for start in range(0, len(order), _BATCH_SIZE):
            batch = trigrams.take(order[start : start + _BATCH_SIZE], axis=1)
            draws = self._rng.random(
                (batch.shape[1] // _NOISE_GROUP_SIZE, _NOISE_SAMPLES)
            )
            # Stratified sampling reduces variance: take one draw per equal-probability interval.
            quantiles = (draws + np.arange(_NOISE_SAMPLES)) / _NOISE_SAMPLES
            noise_ids = np.searchsorted(self._cumulative, quantiles)
            gradient = self.model.gradient(batch, noise_ids, self._log_noise)
            self.squares += gradient * gradient
            gradient /= np.sqrt(self.squares)
            self.model.weights[:] -= _LEARNING_RATE * gradient

"""NumPy implementation of a log-bilinear language model (Mnih and Teh, ICML 2012) over unit ids.

The context vector is the position-weighted sum of the preceding units' embeddings. A unit's logit
is the dot product of its output embedding and the context vector, plus its log frequency. A
two-level hierarchical softmax groups consecutive ids: P(unit) = P(group) * P(unit | group). Exact
normalisation therefore needs two small matrix products instead of one over the full vocabulary.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Examples in a bundle share noise samples, so noise logits can be computed as matrix products.
_BUNDLE_SIZE = 32
_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class ModelConfig:
    """Hyperparameters for the model and its training by noise-contrastive estimation (NCE)."""

    context_length: int = 3
    dimensions: int = 16
    noise_samples: int = 8
    batch_size: int = 2048
    learning_rate: float = 0.15


class LogBilinear:
    """A model over units with the given frequencies. The flat `weights` hold all learned state.

    The embedding table `vectors` comes first: unit outputs, group outputs, unit inputs, then
    position weights. It is followed by each row's Adagrad accumulator (sum of squared gradients).
    """

    def __init__(
        self, config: ModelConfig, frequencies: np.ndarray, weights: np.ndarray | None
    ):
        self.shape = config
        self.n_units = len(frequencies)
        self.group_size = math.isqrt(self.n_units - 1) + 1
        group_frequencies = np.add.reduceat(
            frequencies, range(0, self.n_units, self.group_size)
        )
        self.log_frequencies = np.log(np.r_[frequencies, group_frequencies]).astype(
            np.float32
        )
        self.noise_limits = np.cumsum(frequencies) / frequencies.sum()
        self.first_input = len(self.log_frequencies)
        self.positions = (
            self.first_input + self.n_units + np.arange(config.context_length)
        )
        n_rows = self.positions[-1] + 1
        if weights is None:
            embeddings = np.random.default_rng(0).normal(
                0, 0.1, (n_rows, config.dimensions)
            )
            embeddings[self.positions] = 1
            weights = np.r_[embeddings.ravel(), np.ones(n_rows)]
        self.weights = weights.astype(np.float32)
        self.vectors = self.weights[:-n_rows].reshape(n_rows, -1)
        self.squares = self.weights[-n_rows:]

    def train(
        self, contexts: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train for one epoch in random order, padding the last bundle with repeated examples."""
        order = np.resize(
            rng.permutation(len(targets)),
            -(-len(targets) // _BUNDLE_SIZE) * _BUNDLE_SIZE,
        )
        bundles = order.reshape(-1, _BUNDLE_SIZE)
        bundles_per_batch = max(1, self.shape.batch_size // _BUNDLE_SIZE)
        noise = self.noise_limits[:-1].searchsorted(
            rng.random((len(bundles), self.shape.noise_samples))
        )
        examples = np.vstack([contexts, targets]).T.copy()
        for start in range(0, len(bundles), bundles_per_batch):
            batch = bundles[start : start + bundles_per_batch].ravel()
            self._step(
                examples.take(batch, axis=0).T, noise[start : start + bundles_per_batch]
            )

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its column of `contexts`."""
        hidden = self._summarise(contexts)[0]
        groups, offsets = np.divmod(targets, self.group_size)
        log_probs = self._log_softmax(
            hidden, slice(self.n_units, self.first_input), groups
        )
        order = np.argsort(groups.astype(np.uint16), kind="stable")
        for group, (start, end) in enumerate(
            pairwise(np.r_[0, np.bincount(groups).cumsum()])
        ):
            rows = order[start:end]
            first_unit = group * self.group_size
            candidates = slice(
                first_unit, min(first_unit + self.group_size, self.n_units)
            )
            log_probs[rows] += self._log_softmax(
                hidden.take(rows, axis=0), candidates, offsets[rows]
            )
        return log_probs

    def _summarise(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each example's hidden (context) vector and the input embeddings it was built from.

        The first component is fixed at 1, so that component of an output embedding acts as a bias.
        """
        embeddings = self.vectors[self.first_input :].take(contexts, axis=0)
        hidden = sum(map(np.matmul, embeddings, self._position_matrices()))
        hidden[:, 0] = 1
        return hidden, embeddings

    def _position_matrices(self) -> np.ndarray:
        return self.vectors[self.positions, None] * np.eye(
            self.shape.dimensions, dtype=np.float32
        )

    def _log_softmax(
        self, hidden: np.ndarray, candidates: slice, targets: np.ndarray
    ) -> np.ndarray:
        embeddings = self.vectors[candidates].copy()
        biases = self.log_frequencies[candidates]
        embeddings[:, 0] += biases
        log_probs = np.empty(len(targets))
        for start in range(0, len(targets), _ROWS_PER_BATCH):
            rows = slice(start, start + _ROWS_PER_BATCH)
            logits = embeddings @ hidden[rows].T
            logits -= logits.max(axis=0)
            target_logits = logits[targets[rows], np.arange(logits.shape[1])]
            log_probs[rows] = target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        return log_probs

    def _step(self, examples: np.ndarray, noise: np.ndarray) -> None:
        contexts, targets = examples[:-1], examples[-1]
        hidden, embeddings = self._summarise(contexts)
        groups, noise_groups = (
            self.n_units + ids // self.group_size for ids in (targets, noise)
        )
        hidden_grad = self._contrast(hidden, targets, noise)
        hidden_grad += self._contrast(hidden, groups, noise_groups)
        hidden_grad[:, 0] = 0
        self._ascend(
            self.first_input + contexts.ravel(), hidden_grad @ self._position_matrices()
        )
        self._ascend(self.positions, np.linalg.diagonal(embeddings.mT @ hidden_grad))

    def _contrast(
        self, hidden: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Apply an NCE update to the output embeddings and return the gradient for `hidden`.

        Noise is sampled by frequency, so the log frequency term cancels out of the log odds.
        """
        bundled = hidden.reshape(len(noise), _BUNDLE_SIZE, -1)
        target_emb, noise_emb = (
            self.vectors.take(rows, axis=0) for rows in (targets, noise)
        )
        log_odds = math.log(self.shape.noise_samples)
        target_error = _sigmoid(log_odds - _row_sums(hidden * target_emb))[:, None]
        noise_error = _sigmoid(bundled @ noise_emb.mT - log_odds)
        noise_grad = -(noise_error.mT @ bundled).reshape(noise.size, -1)
        rows = np.concatenate([targets, noise.ravel()])
        self._ascend(rows, np.concatenate([target_error * hidden, noise_grad]))
        return target_error * target_emb - (noise_error @ noise_emb).reshape(
            hidden.shape
        )

    def _ascend(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        """Sum the gradients per embedding row and apply a sparse Adagrad ascent step."""
        slots = np.zeros(len(self.vectors), np.intp)
        slots[rows] = 1
        (unique_rows,) = np.nonzero(slots > 0)
        slots[unique_rows] = np.arange(len(unique_rows))
        update = np.zeros((len(unique_rows), self.shape.dimensions), np.float32)
        flat_indices = (
            np.arange(update.size).reshape(update.shape).take(slots.take(rows), axis=0)
        )
        np.add.at(update.ravel(), flat_indices.ravel(), gradients.ravel())
        self.squares[unique_rows] += _row_sums(update * update) / self.shape.dimensions
        update *= self.shape.learning_rate / np.sqrt(self.squares[unique_rows, None])
        self.vectors[unique_rows] = self.vectors.take(unique_rows, axis=0) + update


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum each row with a matrix product, several times faster than `sum` for short rows."""
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-logits, 30)))

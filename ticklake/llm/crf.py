"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, ICML 2001).

Sequences are batched and processed one position at a time, so operations are vectorised.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np


class SequenceItem(NamedTuple):
    """An item's feature names and the zero-based type of its incoming transition (`link`)."""

    features: Collection[str]
    link: int = 0


@dataclass(frozen=True)
class _Batch:
    """Concatenated sequences with sparse features: item `owners[i]` has feature `features[i]`.

    `steps` holds the item indices at each sequence position, starting from the second.
    """

    owners: np.ndarray
    features: np.ndarray
    links: np.ndarray
    steps: list[np.ndarray]

    @classmethod
    def of(
        cls,
        sequences: Sequence[Sequence[SequenceItem]],
        feature_index: Mapping[str, int],
    ) -> Self:
        items = [item for sequence in sequences for item in sequence]
        feature_ids = [
            sorted(feature_index[name] for name in names if name in feature_index)
            for names, _ in items
        ]
        lengths = np.fromiter(map(len, sequences), np.intp)
        starts = np.cumsum(lengths) - lengths
        return cls(
            np.repeat(
                np.arange(len(items)), np.fromiter(map(len, feature_ids), np.intp)
            ),
            np.array(
                [feature_id for ids in feature_ids for feature_id in ids], np.intp
            ),
            np.array([item.link for item in items], np.intp),
            [
                starts[lengths > step] + step
                for step in range(1, lengths.max(initial=0))
            ],
        )

    def emissions(self, weights: np.ndarray) -> np.ndarray:
        """Compute the emission score for each item and state."""
        n_items = len(self.links)
        scores = [
            np.bincount(self.owners, column[self.features], n_items)
            for column in weights.T
        ]
        return np.stack(scores, axis=1, dtype=float)


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with emission weights per feature and state, and a matrix per transition type."""

    numbers: Mapping[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        sequences: Sequence[Sequence[SequenceItem]],
        states: Sequence[Sequence[int]],
        n_states: int,
        n_transition_types: int = 1,
        l2: float = 2.0,
        n_iterations: int = 100,
    ) -> Self:
        """Maximise the L2-regularised log-likelihood using resilient propagation (Rprop)."""
        names = sorted(
            {
                name
                for sequence in sequences
                for features, _ in sequence
                for name in features
            }
        )
        feature_index = {name: index for index, name in enumerate(names)}
        batch = _Batch.of(sequences, feature_index)
        targets = np.eye(n_states)[[state for labels in states for state in labels]]
        params = np.zeros((len(names) + n_transition_types * n_states, n_states))
        model = cls(
            feature_index,
            params[: len(names)],
            params[len(names) :].reshape(n_transition_types, n_states, -1),
        )
        step_sizes = np.full_like(params, 0.1)
        prev_sign = np.zeros_like(params)
        for _ in range(n_iterations):
            grad_sign = np.sign(model._gradient(batch, targets) - l2 * params)
            sign_changed = grad_sign * prev_sign < 0
            step_sizes = np.minimum(
                step_sizes * np.where(sign_changed, 0.5, 1 + 0.2 * np.abs(prev_sign)),
                1.0,
            )
            prev_sign = np.where(sign_changed, 0, grad_sign)
            params += step_sizes * prev_sign
        return model

    def decode(self, sequences: Sequence[Sequence[SequenceItem]]) -> list[np.ndarray]:
        """Return each sequence's most likely states using Viterbi. Ties go to the lower state."""
        batch = _Batch.of(sequences, self.numbers)
        best_scores = batch.emissions(self.weights)
        backpointers = np.zeros(best_scores.shape, np.intp)
        for items in batch.steps:
            path_scores = (
                best_scores[items - 1, :, None] + self.transitions[batch.links[items]]
            )
            backpointers[items] = path_scores.argmax(axis=1)
            best_scores[items] += path_scores.max(axis=1)
        states = best_scores.argmax(axis=1)
        for items in reversed(batch.steps):
            states[items - 1] = backpointers[items, states[items]]
        return np.split(states, np.cumsum([len(sequence) for sequence in sequences]))[
            :-1
        ]

    def _gradient(self, batch: _Batch, targets: np.ndarray) -> np.ndarray:
        """Compute observed minus expected feature and transition counts using forward-backward."""
        scores = batch.emissions(self.weights)
        node_potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
        edge_potentials = (
            np.exp(self.transitions)[batch.links] * node_potentials[:, None, :]
        )
        forward = _normalise_rows(node_potentials)
        backward = np.ones_like(node_potentials)
        for items in batch.steps:
            forward[items] = _normalise_rows(
                np.einsum("ia,iab->ib", forward[items - 1], edge_potentials[items])
            )
        edge_grads = np.zeros_like(edge_potentials)
        for items in reversed(batch.steps):
            backward_terms = edge_potentials[items] * backward[items, None, :]
            pair_scores = forward[items - 1, :, None] * backward_terms
            total = pair_scores.sum(axis=(1, 2), keepdims=True)
            backward[items - 1] = (backward_terms / total).sum(axis=2)
            edge_grads[items] = (
                targets[items - 1, :, None] * targets[items, None, :]
                - pair_scores / total
            )
        residuals = (targets - _normalise_rows(forward * backward)).T.copy()
        feature_grads = [
            np.bincount(batch.features, row[batch.owners], len(self.weights))
            for row in residuals
        ]
        transition_grads = [
            edge_grads[batch.links == n].sum(axis=0)
            for n in range(len(self.transitions))
        ]
        return np.vstack([np.stack(feature_grads, axis=1), *transition_grads])


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)

"""A binary linear-chain conditional random field (CRF), vectorized over batches of sequences."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Sequences(NamedTuple):
    """A batch of sequences with sparse features.

    Feature ``features[n]`` belongs to item ``items[n]``; ``offsets`` mark the sequence boundaries.
    """

    features: np.ndarray
    items: np.ndarray
    offsets: np.ndarray

    def steps(self) -> Iterator[np.ndarray]:
        """Yield the item indices of all sequences at each time step, starting from the second."""
        items = self.offsets[:-1] + 1
        ends = self.offsets[1:]
        while (active := items < ends).any():
            items, ends = items[active], ends[active]
            yield items
            items = items + 1


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with feature weights for label 1 and transition weights for adjacent labels."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, sequences: Sequences) -> np.ndarray:
        """Return the emission scores, with shape ``(n_items, 2)``."""
        terms = self.weights[sequences.features]
        scores = np.bincount(sequences.items, terms, sequences.offsets[-1])
        return np.column_stack([np.zeros(len(scores)), scores])

    def viterbi(self, sequences: Sequences) -> np.ndarray:
        """Decode the most likely labels of each sequence, breaking ties in favour of label 0."""
        best_scores = self.emissions(sequences)
        steps = list(sequences.steps())
        backpointers = np.zeros(best_scores.shape, np.int64)
        for items in steps:
            path_scores = best_scores[items - 1, :, None] + self.transitions
            backpointers[items] = path_scores.argmax(axis=1)
            best_scores[items] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for items in reversed(steps):
            labels[items - 1] = backpointers[items, labels[items]]
        return labels

    def expectations(self, sequences: Sequences) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to get each item's P(label 1) and the expected transition counts."""
        emissions = self.emissions(sequences)
        steps = list(sequences.steps())
        forward = emissions.copy()
        backward = np.zeros(emissions.shape)
        for items in steps:
            forward[items] += np.logaddexp.reduce(
                forward[items - 1, :, None] + self.transitions, 1
            )
        expected_counts = np.zeros((2, 2))
        for items in reversed(steps):
            suffix_scores = (
                self.transitions + (emissions[items] + backward[items])[:, None, :]
            )
            backward[items - 1] = np.logaddexp.reduce(suffix_scores, axis=2)
            joint = (forward[items - 1, :, None] + suffix_scores).reshape(len(items), 4)
            expected_counts += _softmax(joint).sum(axis=0).reshape(2, 2)
        return _softmax(forward + backward)[:, 1], expected_counts


def fit_crf(
    sequences: Sequences,
    labels: np.ndarray,
    n_features: int,
    n_steps: int = 90,
    ridge: float = 0.1,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized conditional log-likelihood with AdaGrad."""
    next_items = np.concatenate([np.empty(0, np.int64), *sequences.steps()])
    observed_counts = np.bincount(
        2 * labels[next_items - 1] + labels[next_items], minlength=4
    )
    params = np.zeros(n_features + 4)
    grad_sq_sum = np.full(n_features + 4, 1e-9)
    model = LinearChainCRF(params[:n_features], params[n_features:].reshape(2, 2))
    for _ in range(n_steps):
        probabilities, expected_counts = model.expectations(sequences)
        errors = (labels - probabilities)[sequences.items]
        weight_grad = np.bincount(sequences.features, errors, n_features)
        grad = (
            np.append(weight_grad, observed_counts - expected_counts.ravel())
            - ridge * params
        )
        grad_sq_sum += grad**2
        params += grad / np.sqrt(grad_sq_sum)
    return model


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)

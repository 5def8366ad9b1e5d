"""Estimate the accuracy of noisy labellers without ground truth (Dawid and Skene, Applied Statistics 1979).

A labeller votes +1 or -1, or abstains with 0. Accuracy is modelled separately for positive and negative rows, since
a heuristic that detects one kind of low-quality content accepts all other kinds. Expectation-maximisation estimates
both from the labellers' overlap and agreement. It needs only the row count per vote pattern, and k labellers produce
at most 3^k patterns.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Prior accuracies on positive and negative rows, weighted by a pseudo-count of two votes.
_ASSUMED_ACCURACIES = np.array([[0.95], [0.5]])
_ASSUMED_VOTES = 2


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class LabelModel:
    """The positive class prior, and each labeller's accuracy on positive (row 0) and negative (row 1) examples."""

    prior: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the true label is positive for each row of votes."""
        pos_weights, neg_weights = np.log(self.accuracies / (1 - self.accuracies[::-1]))
        return sigmoid(
            np.log(self.prior / (1 - self.prior))
            + (votes > 0) @ pos_weights
            - (votes < 0) @ neg_weights
        )

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, max_steps: int = 1000
    ) -> LabelModel:
        model = cls(0.5, np.tile(_ASSUMED_ACCURACIES, patterns.shape[1]))
        for _ in range(max_steps):
            pos_counts = counts * model.posterior(patterns)
            neg_counts = counts - pos_counts
            correct = [
                pos_counts @ (patterns > 0),
                neg_counts @ (patterns < 0),
            ] + _ASSUMED_VOTES * _ASSUMED_ACCURACIES
            total_votes = (
                np.array([pos_counts, neg_counts]) @ (patterns != 0) + _ASSUMED_VOTES
            )
            previous = model
            model = cls(
                (pos_counts.sum() + 1) / (counts.sum() + 2), correct / total_votes
            )
            if (
                abs(model.prior - previous.prior)
                + np.abs(model.accuracies - previous.accuracies).max()
                < 1e-8
            ):
                break
        return model

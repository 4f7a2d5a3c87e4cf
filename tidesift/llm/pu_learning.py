"""Non-negative positive-unlabelled (PU) learning (Kiryo, Niu, du Plessis and Sugiyama, NIPS 2017).

Given the class prior ``p``, the negative risk can be estimated without labelled negatives: it is the loss from
classifying all unlabelled examples as negative, minus ``p`` times the same loss on the positives. A flexible model can
drive this estimate below zero by overfitting the positives, so it is clipped at zero.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "SparseRows":
        """Return the transpose of the matrix."""
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


@dataclass(frozen=True)
class LinearClassifier:
    """A logistic regression model."""

    weights: np.ndarray
    bias: float

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return the positive-class probability of each example."""
        return _sigmoid(features.times(self.weights) + self.bias)


def corrected_risks(
    logits: np.ndarray, is_positive: np.ndarray, prior: float
) -> tuple[float, float]:
    """Estimate the positive and negative risks under logistic loss. The negative risk is not clipped at zero."""
    negative_losses = np.logaddexp(0, logits)
    positive_risk = prior * np.logaddexp(0, -logits[is_positive]).mean()
    return (
        positive_risk,
        negative_losses[~is_positive].mean()
        - prior * negative_losses[is_positive].mean(),
    )


def fit_positive_unlabelled(
    features: SparseRows,
    is_positive: np.ndarray,
    prior: float,
    penalty: float = 1.0,
    n_steps: int = 300,
    learning_rate: float = 0.1,
) -> LinearClassifier:
    """Minimise the non-negative PU risk with Adam. Rows not marked positive are treated as unlabelled.

    When the negative risk drops below zero, the step performs gradient ascent on that term alone. Weights are
    constrained to be non-negative, and ``penalty`` is the L2 regularisation strength relative to one example's loss.
    If there are no positive or no unlabelled examples, the model always predicts the prior.
    """
    if not 0 < prior < 1:
        raise ValueError("The class prior must lie strictly between 0 and 1.")
    parameters = np.r_[np.zeros(features.shape[1]), np.log(prior / (1 - prior))]
    if is_positive.all() or not is_positive.any():
        return LinearClassifier(parameters[:-1], parameters[-1])

    positive_weight = prior * is_positive / is_positive.sum()
    negative_weight = ~is_positive / (~is_positive).sum() - positive_weight
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, n_steps + 1):
        logits = features.times(parameters[:-1]) + parameters[-1]
        probabilities = _sigmoid(logits)
        if corrected_risks(logits, is_positive, prior)[1] >= 0:
            logit_gradients = (
                positive_weight * (probabilities - 1) + negative_weight * probabilities
            )
        else:
            logit_gradients = -negative_weight * probabilities
        l2_gradient = penalty * positive_weight.max() * parameters[:-1]
        gradient = np.r_[
            features.transposed().times(logit_gradients) + l2_gradient,
            logit_gradients.sum(),
        ]
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12)
        )
        parameters -= learning_rate * min(1, 2 * (1 - step / n_steps)) * direction
        parameters[:-1] = parameters[:-1].clip(min=0)
    return LinearClassifier(parameters[:-1], parameters[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

"""Linear-chain conditional random field (CRF) with binary labels, vectorized over many sequences.

See Lafferty, McCallum and Pereira, "Conditional Random Fields", ICML 2001. Sequences are concatenated
along the rows of a feature matrix, and `lengths` gives the row count of each, which must be at least 1.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np

# Rows processed per chunk in a forward or backward pass, regardless of sequence boundaries.
_ROWS_PER_SCAN = 2**16


@dataclass(frozen=True)
class ChainCRF:
    """Binary CRF that scores `features @ weights` per label 1, plus `coupling` per pair of equal adjacent labels."""

    weights: np.ndarray
    coupling: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        penalty: float,
    ) -> Self:
        """Fit by maximum likelihood with an L2 term of `penalty / 2` times the squared norm of the parameters."""

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = cls(parameters[:-1], parameters[-1]).loss(
                features, lengths, labels
            )
            return (
                loss + penalty / 2 * parameters @ parameters,
                gradient + penalty * parameters,
            )

        optimum = _minimize_lbfgs(objective, np.zeros(features.shape[1] + 1))
        return cls(optimum[:-1], float(optimum[-1]))

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each row's marginal probability of label 1, given its entire sequence."""
        return self.marginals_from(features @ self.weights, lengths)

    def marginals_from(self, emissions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute `marginals` from precomputed `features @ weights`, so callers need not hold all features in memory."""
        forward, backward = self._forward_backward(emissions, lengths)
        return _sigmoid(forward + backward - emissions)

    def loss(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient with respect to the weights, then the coupling."""
        emissions = features @ self.weights
        forward, backward = self._forward_backward(emissions, lengths)
        last_rows = np.cumsum(lengths) - 1
        transition_rows = np.delete(np.arange(len(labels)), last_rows)
        left = forward[transition_rows]
        right = backward[transition_rows + 1]
        log_partition = (
            np.logaddexp(self.coupling, left).sum()
            + np.logaddexp(0, forward[last_rows]).sum()
        )
        agreements = np.count_nonzero(
            labels[transition_rows] == labels[transition_rows + 1]
        )
        expected_agreements = _sigmoid(
            self.coupling + np.logaddexp(0, left + right) - np.logaddexp(left, right)
        ).sum()
        gradient = np.append(
            (_sigmoid(forward + backward - emissions) - labels) @ features,
            expected_agreements - agreements,
        )
        return log_partition - emissions @ labels - self.coupling * agreements, gradient

    def _forward_backward(
        self, emissions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            self._sweep(emissions, lengths),
            self._sweep(emissions[::-1], lengths[::-1])[::-1],
        )

    def _sweep(self, emissions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Run the forward pass, returning each row's log-odds of label 1 given its sequence up to that row.

        A row's emission and outgoing transition form a 2 x 2 matrix, so the pass is a cumulative matrix product.
        Transitions across sequence boundaries have zero coupling, which resets the state.
        """
        log_odds = emissions.copy()
        has_next = np.ones(len(emissions), bool)
        has_next[np.cumsum(lengths) - 1] = False
        for start in range(0, len(log_odds) - 1, _ROWS_PER_SCAN):
            rows = slice(start, min(start + _ROWS_PER_SCAN, len(log_odds) - 1))
            potential_0, potential_1 = (
                np.exp(np.minimum(sign * log_odds[rows], 0)) for sign in (-1, 1)
            )
            switch_factor = np.where(has_next[rows], np.exp(-self.coupling), 1)
            transitions = np.array(
                [
                    [potential_0, potential_0 * switch_factor],
                    [potential_1 * switch_factor, potential_1],
                ]
            )
            message_0, message_1 = _cumulative_matmul(transitions).sum(axis=0)
            log_odds[rows.start + 1 : rows.stop + 1] += np.log(message_1 / message_0)
        return log_odds


def _cumulative_matmul(matrices: np.ndarray) -> np.ndarray:
    """Compute the prefix products of 2 x 2 matrices along the last axis, in place and up to a scale factor."""

    def normalized_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        product = left[:, :1] * right[0] + left[:, 1:] * right[1]
        return product / product.sum(axis=(0, 1))

    if matrices.shape[-1] > 1:
        matrices[..., 1::2] = _cumulative_matmul(
            normalized_matmul(matrices[..., :-1:2], matrices[..., 1::2])
        )
        matrices[..., 2::2] = normalized_matmul(
            matrices[..., 1:-1:2], matrices[..., 2::2]
        )
    return matrices


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_steps: int = 200,
) -> np.ndarray:
    """Minimize a strictly convex function with L-BFGS. `objective` must return the value and the gradient."""
    (value, gradient), history = objective(point), deque(maxlen=20)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        else:
            direction = direction / max(np.linalg.norm(direction), 1)
        for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )
        while (
            not (trial := objective(point + direction))[0]
            <= value + 1e-4 * gradient @ direction
        ):
            direction = direction / 2
        if value - trial[0] <= 1e-6 * value:
            break
        history.append((direction, trial[1] - gradient))
        point, (value, gradient) = point + direction, trial
    return point

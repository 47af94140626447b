"""A linear-chain conditional random field (CRF) with binary labels."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True, eq=False)
class ChainCrf:
    """A binary CRF with emission score ``features @ weights`` for label 1, and transition score
    ``cohesion`` wherever ``has_prev`` is true and the label equals the previous one.

    ``has_prev`` is false at the start of each sequence, so sequences can be concatenated. Both
    labels share one transition weight, so the length of a run alone cannot determine its label.
    """

    weights: np.ndarray
    cohesion: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        has_prev: np.ndarray,
        prior: np.ndarray,
        l2_penalty: float = 1.0,
    ) -> Self:
        """Fit by maximum likelihood, with L2 regularisation of the weights towards ``prior``."""
        prior_mean = np.append(prior, 0.0)

        def from_params(params: np.ndarray) -> Self:
            return cls(params[:-1], float(params[-1]))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = from_params(params).loss_and_gradient(
                features, labels, has_prev
            )
            delta = params - prior_mean
            return loss + l2_penalty * delta @ delta / 2, gradient + l2_penalty * delta

        return from_params(
            _minimise_lbfgs(objective, prior_mean) if len(labels) else prior_mean
        )

    def loss_and_gradient(
        self, features: np.ndarray, labels: np.ndarray, has_prev: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the negative log-likelihood and gradient by forward-backward on all sequences at once."""
        scores = features @ self.weights.astype(features.dtype)
        emissions = np.column_stack([np.zeros(len(scores)), scores])
        transitions = self.cohesion * np.eye(2)
        starts = np.flatnonzero(~has_prev)
        lengths = np.diff(starts, append=len(has_prev))
        step_indices = [
            starts[lengths > step] + step for step in range(1, lengths.max())
        ]

        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for idx in step_indices:
            incoming = forward[idx - 1, :, None] + transitions
            forward[idx] += np.logaddexp(incoming[:, 0], incoming[:, 1])
        log_partition = np.logaddexp(*forward[starts + lengths - 1].T)
        forward -= np.repeat(log_partition, lengths)[:, None]

        expected_count, observed_count = 0.0, 0
        for idx in reversed(step_indices):
            outgoing = transitions + (emissions[idx] + backward[idx])[:, None, :]
            backward[idx - 1] = np.logaddexp(outgoing[:, :, 0], outgoing[:, :, 1])
            expected_count += (
                np.exp(forward[idx - 1, :, None] + outgoing).sum(axis=0).trace()
            )
            observed_count += np.count_nonzero(labels[idx - 1] == labels[idx])

        loss = (
            log_partition.sum()
            - emissions[:, 1] @ labels
            - self.cohesion * observed_count
        )
        residuals = (np.exp(forward[:, 1] + backward[:, 1]) - labels).astype(
            features.dtype
        )
        return loss, np.append(residuals @ features, expected_count - observed_count)

    def viterbi(self, scores: np.ndarray, has_prev: np.ndarray) -> list[bool]:
        """Decode the most likely labels from the scores ``features @ weights``. Ties go to label 0."""
        margin, backpointers = 0.0, []
        for score, transition in zip(
            scores.tolist(), (self.cohesion * has_prev).tolist(), strict=True
        ):
            # ``margin`` is the score of the best path ending in 1 minus that of the best ending in 0.
            backpointers.append((margin > transition, margin + transition > 0))
            margin = score + max(margin + transition, 0) - max(margin, transition)
        labels = [margin > 0]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1][1:]


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 200,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    loss, gradient = objective(params)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= max(np.linalg.norm(gradient), 1.0)
        for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step

        for _ in range(30):
            next_loss, next_gradient = objective(params + direction)
            if next_loss <= loss + 1e-4 * gradient @ direction:
                break
            direction /= 2
        if loss - next_loss <= tolerance * max(loss, 1.0):
            break
        history.append((direction, next_gradient - gradient))
        params = params + direction
        loss = next_loss
        gradient = next_gradient
    return params

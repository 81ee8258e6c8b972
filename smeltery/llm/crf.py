"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

A labelling's score is the sum of the emission scores (`evidence`) of the items labelled 1, plus a
transition score (`stickiness`) for each adjacent pair with the same label. Emission scores are
linear in the features of the previous, current and next item. Sequences are concatenated and
delimited by `offsets`.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters. `weights` has one column each for the previous, current and next item."""

    weights: np.ndarray
    bias: float
    stickiness: float

    @classmethod
    def of(cls, parameters: np.ndarray) -> "ChainModel":
        return cls(parameters[:-2].reshape(-1, 3), *parameters[-2:])

    def evidence(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        prev_scores, current_scores, next_scores = (features @ self.weights).T
        non_initial = _non_initial_indices(offsets)
        emissions = current_scores + self.bias
        emissions[non_initial] += prev_scores[non_initial - 1]
        emissions[non_initial - 1] += next_scores[non_initial]
        return emissions

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1 given its whole sequence."""
        return sigmoid(
            sum(self.forward_backward(self.evidence(features, offsets), offsets))
        )

    def forward_backward(
        self, emissions: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's forward and backward messages as log-odds of label 1.

        Only the forward message includes the item's own emission score. Each step is vectorized
        across sequences, which are sorted by descending length so the active ones form a prefix.
        """
        lengths = np.diff(offsets)
        order = np.argsort(-lengths)
        first_idx = offsets[:-1][order]
        last_idx = offsets[1:][order] - 1
        steps = np.arange(1, lengths.max(initial=0))
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for step, num_active in zip(steps, np.searchsorted(-lengths[order], -steps)):
            fwd_idx = first_idx[:num_active] + step
            bwd_idx = last_idx[:num_active] - step
            forward[fwd_idx] += self._passed_on(forward[fwd_idx - 1])
            backward[bwd_idx] = self._passed_on(
                backward[bwd_idx + 1] + emissions[bwd_idx + 1]
            )
        return forward, backward

    def _passed_on(self, log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_odds + self.stickiness, 0) - np.logaddexp(
            log_odds, self.stickiness
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    l2_penalty: float = 1.0,
) -> ChainModel:
    """Fit a CRF by MAP estimation, using a Gaussian prior with precision `l2_penalty`."""

    def regularised_loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(parameters, features, labels, offsets)
        return (
            loss + l2_penalty * parameters @ parameters / 2,
            gradient + l2_penalty * parameters,
        )

    return ChainModel.of(
        _minimise_lbfgs(regularised_loss, np.zeros(3 * features.shape[1] + 2))
    )


def negative_log_likelihood(
    parameters: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the loss and its gradient (expected minus observed feature counts)."""
    model = ChainModel.of(parameters)
    non_initial = _non_initial_indices(offsets)
    emissions = model.evidence(features, offsets)
    forward, backward = model.forward_backward(emissions, offsets)
    transitions = np.zeros(len(labels))
    transitions[non_initial - 1] = model.stickiness
    num_same = np.count_nonzero(labels[non_initial] == labels[non_initial - 1])
    loss = (
        np.logaddexp(transitions, forward).sum()
        - emissions @ labels
        - model.stickiness * num_same
    )

    residuals = np.zeros((3, len(labels)))
    residuals[1] = sigmoid(forward + backward) - labels
    residuals[0, non_initial - 1], residuals[2, non_initial] = (
        residuals[1, non_initial],
        residuals[1, non_initial - 1],
    )
    left = forward[non_initial - 1]
    right = (emissions + backward)[non_initial]
    prob_same = sigmoid(
        model.stickiness + np.logaddexp(0, left + right) - np.logaddexp(left, right)
    )
    return loss, np.append(
        (residuals @ features).T, [residuals[1].sum(), prob_same.sum() - num_same]
    )


def _non_initial_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the indices of all items except the first of each sequence."""
    has_previous = np.ones(offsets[-1] + 1, bool)
    has_previous[offsets] = False
    return np.flatnonzero(has_previous)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int = 50,
) -> np.ndarray:
    """Minimise a strictly convex `objective` using L-BFGS with backtracking line search.

    `objective` returns the loss and its gradient; `x` is the starting point.
    """
    loss, gradient = objective(x)
    history = deque(maxlen=20)
    for _ in range(max_iter):
        if np.linalg.norm(gradient) < 1e-3 * max(loss, 1):
            break
        direction, alphas = -gradient, []
        for s, y in reversed(history):
            alphas.append(s @ direction / (s @ y))
            direction = direction - alphas[-1] * y
        s, y = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction = direction * (s @ y) / (y @ y)
        for s, y in history:
            direction = direction + s * (alphas.pop() - y @ direction / (s @ y))
        while (trial := objective(x + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        history.append((direction, trial[1] - gradient))
        x, (loss, gradient) = x + direction, trial
    return x

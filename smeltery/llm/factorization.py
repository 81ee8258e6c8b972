"""A second-order factorization machine on sets of features (Rendle, 2010).

Each feature has a linear weight and a short vector of latent factors. Every pair of features in a
set adds the inner product of their factors to the score, which models pairwise interactions.
"""

from dataclasses import dataclass

import numpy as np

from smeltery.llm.arrays import lengths_to_offsets, ranges
from smeltery.llm.crf import sigmoid

RANK = 4
STEPS, SETS_PER_STEP = 400, 128
# The standard deviation of the Gaussian prior on each factor.
FACTOR_PRIOR = 0.3

_LEARNING_RATE = 0.06


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters: `weights` has shape (num_features,), `factors` (rank, num_features)."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def log_odds(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each set, summing interactions in linear time."""
        embeddings = self.factors.take(features, 1)
        interactions = np.square(_sum_per_set(embeddings, offsets)).sum(0)
        interactions -= _sum_per_set(np.square(embeddings).sum(0), offsets)
        linear_terms = _sum_per_set(self.weights[features], offsets)
        return self.bias + linear_terms + _interaction_scale(offsets) * interactions / 2


def fit_factorization_machine(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    weight_priors: np.ndarray,
    rank: int = RANK,
    steps: int = STEPS,
    factor_priors: np.ndarray | float = FACTOR_PRIOR,
) -> FactorizationMachine:
    """Minimise the logistic loss with Adam, using seeded, class-balanced mini-batches.

    `weight_priors` and `factor_priors` are the prior standard deviations of the weights and
    factors. If either class is missing, returns a bias-only model based on the class frequencies.
    """
    num_features = len(weight_priors)
    rng = np.random.RandomState(0)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    base_log_odds = np.log((len(class_indices[1]) + 0.5) / (len(class_indices[0]) + 1))
    if not all(map(len, class_indices)) or not num_features:
        return FactorizationMachine(
            base_log_odds, np.zeros(num_features), np.zeros((rank, num_features))
        )

    # Parameters are scaled by their priors, so they can share one learning rate and L2 penalty.
    priors = np.concatenate(
        [[4.0], weight_priors, np.full((rank, num_features), factor_priors).ravel()]
    )
    scaled_params = np.concatenate(
        [np.zeros(1 + num_features), rng.normal(0, 0.1, rank * num_features)]
    )
    momentum = np.zeros_like(scaled_params)
    variance = np.zeros_like(scaled_params)

    def build_model() -> FactorizationMachine:
        bias, weights, factors = np.split(
            (scaled_params * priors).astype(np.float32), [1, 1 + num_features]
        )
        return FactorizationMachine(
            base_log_odds + bias[0], weights, factors.reshape(rank, num_features)
        )

    sets_per_class = SETS_PER_STEP // 2
    sizes = np.diff(offsets)
    sample_weights = np.repeat(
        [len(indices) / sets_per_class for indices in class_indices], sets_per_class
    )
    for step in range(1, steps + 1):
        batch_idx = np.concatenate(
            [rng.choice(indices, sets_per_class) for indices in class_indices]
        )
        batch_features = features[ranges(offsets[batch_idx], sizes[batch_idx])].astype(
            np.intp
        )
        batch = batch_features, lengths_to_offsets(sizes[batch_idx])
        gradient = (
            priors
            * compute_loss_gradient(
                build_model(), *batch, labels[batch_idx], sample_weights
            )
            + scaled_params
        )
        momentum += 0.1 * (gradient - momentum)
        variance += 0.01 * (np.square(gradient) - variance)
        step_size = _LEARNING_RATE * (1 - step / (steps + 1)) / (1 - 0.9**step)
        scaled_params -= (
            step_size * momentum / (np.sqrt(variance / (1 - 0.99**step)) + 1e-8)
        )
    return build_model()


def compute_loss_gradient(
    model: FactorizationMachine,
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> np.ndarray:
    """Return the weighted logistic loss gradient with respect to the bias, weights and factors."""
    sizes = np.diff(offsets)
    num_features = len(model.weights)
    errors = sample_weights * (sigmoid(model.log_odds(features, offsets)) - labels)

    def sum_per_feature(set_values: np.ndarray) -> np.ndarray:
        return np.bincount(features, np.repeat(set_values, sizes), num_features)

    interaction_errors = errors * _interaction_scale(offsets)
    factor_sums = _sum_per_set(model.factors.take(features, 1), offsets)
    self_interaction_errors = sum_per_feature(interaction_errors)
    factor_gradients = (
        sum_per_feature(interaction_errors * factor_sum)
        - self_interaction_errors * factor
        for factor_sum, factor in zip(factor_sums, model.factors)
    )
    return np.concatenate([[errors.sum()], sum_per_feature(errors), *factor_gradients])


def _interaction_scale(offsets: np.ndarray) -> np.ndarray:
    """Return a damping factor per set, so the quadratic pair count does not dominate long texts."""
    return 1 / np.sqrt(1 + np.diff(offsets) / 16)


def _sum_per_set(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    totals = np.zeros((*values.shape[:-1], len(offsets) - 1))
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[..., non_empty] = np.add.reduceat(values, offsets[non_empty], -1)
    return totals

"""Noisy-OR multiple-instance logistic regression: learn instance scores from bag-level labels.

An instance is positive with probability ``sigmoid(BIAS + the weights of its features)``. Instances
without features are never positive. A bag is positive if any of its instances is positive or the
*leak* term, which models causes not captured by the features, is active.
"""

import math
from typing import NamedTuple

import numpy as np

from stakeline.llm.adam import Adam

BIAS = -9.0
_START_WEIGHT, _START_LEAK = 3.0, -4.0
_STEPS, _STEP_SIZE = 200, 0.5
_INSTANCE_SAMPLE_RATE = 0.25


class Bags(NamedTuple):
    """Sparse binary features for the instances in ``size`` bags."""

    entry_instance: np.ndarray
    entry_feature: np.ndarray
    instance_bag: np.ndarray
    size: int


class NoisyOr(NamedTuple):
    """Model parameters: the feature weights and the log-odds of the leak term."""

    weights: np.ndarray
    leak: float

    def instance_logits(self, bags: Bags) -> np.ndarray:
        """Return the log-odds of each instance."""
        weights = self.weights[bags.entry_feature]
        return BIAS + np.bincount(bags.entry_instance, weights, len(bags.instance_bag))

    def bag_probabilities(self, bags: Bags, logits: np.ndarray) -> np.ndarray:
        """Return each bag's noisy-OR probability from its instance logits and the leak term."""
        hazards = np.bincount(bags.instance_bag, _softplus(logits), bags.size)
        return -np.expm1(-hazards - _softplus(self.leak))


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-_softplus(-logits))


def fit_noisy_or(
    bags: Bags, labels: np.ndarray, is_significant: np.ndarray, l1_strength: float
) -> NoisyOr:
    """Fit non-negative weights by maximising the L1-penalised likelihood of the bag labels.

    The first phase randomly subsamples instances at each step. Otherwise one positive instance
    would explain its bag, and nothing would be learned about the others in it. Subsampling also
    inflates the weights of spurious features, so a second phase on full bags shrinks them again.

    Args:
        is_significant: whether each feature has a statistically significant association with the
            label. Significant features are not penalised in the second phase.
        l1_strength: L1 coefficient, before scaling by the square root of the positive bag count.
    """
    l1_penalty = l1_strength * math.sqrt(np.count_nonzero(labels))
    rng = np.random.default_rng(0)
    parameters = np.append(np.full(len(is_significant), _START_WEIGHT), _START_LEAK)
    for sample_rate, penalties in (
        (_INSTANCE_SAMPLE_RATE, l1_penalty),
        (1.0, l1_penalty * ~is_significant),
    ):
        optimiser = Adam(parameters)
        for step in range(_STEPS):
            is_sampled = rng.random(len(bags.instance_bag)) < sample_rate
            gradient = _gradient(
                NoisyOr(parameters[:-1], parameters[-1]), bags, labels, is_sampled
            )
            gradient[:-1] += penalties
            optimiser.step(gradient, _STEP_SIZE * (1 - step / _STEPS))
            parameters[:-1] = parameters[:-1].clip(0)
    return NoisyOr(parameters[:-1], float(parameters[-1]))


def _softplus(logits: np.ndarray | float) -> np.ndarray:
    return np.logaddexp(0, logits)


def _gradient(
    model: NoisyOr, bags: Bags, labels: np.ndarray, is_sampled: np.ndarray
) -> np.ndarray:
    """Return the negative log-likelihood gradient with respect to the weights and the leak."""
    logits = np.where(is_sampled, model.instance_logits(bags), -np.inf)
    hazard_grad = 1 - labels / model.bag_probabilities(bags, logits)
    logit_grad = hazard_grad[bags.instance_bag] * sigmoid(logits)
    weight_grad = np.bincount(
        bags.entry_feature, logit_grad[bags.entry_instance], len(model.weights)
    )
    return np.append(weight_grad, hazard_grad.sum() * sigmoid(model.leak))

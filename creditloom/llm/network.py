"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
TRAINING_STEPS = 2000
BATCH_SIZE = 256
LEARNING_RATE = 0.01
# Adam's decay rates for the first and second moments of the gradient (beta1, beta2).
MOMENTUM, SQUARE_MOMENTUM = 0.9, 0.999
CALIBRATION_FOLDS = 4
TEMPERATURES = np.geomspace(0.25, 8, 121)


@dataclass(frozen=True)
class Network:
    """Input standardisation, a ReLU hidden layer and one output. ``layers`` holds each layer's weights and bias."""

    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of label 1. Uses einsum because BLAS rounding can vary with the batch."""
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        hidden = (
            np.einsum(
                "ij,jk->ik", (features - self.centre) / self.scale, hidden_weights
            )
            + hidden_bias
        )
        return (np.maximum(hidden, 0) * output_weights).sum(axis=1) + output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_calibrated_network(
    features: np.ndarray, labels: np.ndarray, scale: np.ndarray, seed: int
) -> Network:
    """Fit the network on all rows and calibrate its temperature on out-of-fold logits.

    If either class is missing, every prediction is the smoothed positive rate.
    """
    network = _fit_network(features, labels, scale, seed)
    if min(labels.sum(), len(labels) - labels.sum()) < CALIBRATION_FOLDS:
        return network
    fold_ids = np.empty(len(labels), int)
    logits = np.empty(len(labels))
    fold_ids[np.argsort(labels, kind="stable")] = (
        np.arange(len(labels)) % CALIBRATION_FOLDS
    )
    for fold in range(CALIBRATION_FOLDS):
        is_held_out = fold_ids == fold
        logits[is_held_out] = _fit_network(
            features[~is_held_out], labels[~is_held_out], scale, seed
        ).logits(features[is_held_out])
    return replace(network, temperature=find_best_temperature(logits, labels))


def find_best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss. Platt's smoothed targets avoid overfitting separable data."""
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    losses = [
        np.mean(np.logaddexp(0, logits / temperature) - targets * logits / temperature)
        for temperature in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])


def _fit_network(
    features: np.ndarray, labels: np.ndarray, scale: np.ndarray, seed: int
) -> Network:
    """Minimise log loss with mini-batch Adam, using a unit Gaussian prior (L2 regularisation) on the weights."""
    rng, (n_rows, n_features) = np.random.default_rng(seed), features.shape
    hidden_weights = rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS))
    hidden_bias = np.zeros(HIDDEN_UNITS)
    output_weights = np.zeros(HIDDEN_UNITS)
    output_bias = np.log([(labels.sum() + 1) / (n_rows - labels.sum() + 1)])
    layers = (hidden_weights, hidden_bias, output_weights, output_bias)
    if labels.sum() in (0, n_rows):
        return Network(np.zeros(n_features), scale, layers)

    centre = features.mean(axis=0)
    inputs = (features - centre) / scale
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in layers]
    for step in range(1, TRAINING_STEPS + 1):
        batch_indices = rng.integers(n_rows, size=min(BATCH_SIZE, n_rows))
        batch = inputs[batch_indices]
        hidden = np.maximum(batch @ hidden_weights + hidden_bias, 0)
        output_errors = (
            _sigmoid(hidden @ output_weights + output_bias) - labels[batch_indices]
        ) / len(batch_indices)
        hidden_errors = np.outer(output_errors, output_weights) * (hidden > 0)
        gradients = (
            batch.T @ hidden_errors + hidden_weights / n_rows,
            hidden_errors.sum(axis=0),
            output_errors @ hidden + output_weights / n_rows,
            output_errors.sum(),
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * np.sqrt(1 - SQUARE_MOMENTUM**step)
            / (1 - MOMENTUM**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            layers, gradients, moments
        ):
            first_moment += (1 - MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - SQUARE_MOMENTUM) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return Network(centre, scale, layers)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

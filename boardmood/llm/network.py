"""A two-layer MLP for binary classification, calibrated with temperature scaling (Guo et al. 2017)."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
TRAINING_STEPS = 2000
BATCH_SIZE = 128
LEARNING_RATE = 3e-3
WEIGHT_DECAY = 1e-3
CALIBRATION_STRIDE = 5
# Standard decay rates (beta1, beta2) for Adam's first and second moment estimates.
_MOMENTUM, _SMOOTHING = 0.9, 0.999


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class MLPClassifier:
    """A binary classifier with centered inputs, one ReLU hidden layer and a temperature-scaled output logit."""

    center: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def hidden(self, features: np.ndarray) -> np.ndarray:
        """Return the hidden layer's activations."""
        return np.maximum(
            (features - self.center) @ self.hidden_weights + self.hidden_bias, 0
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logits."""
        return self.hidden(features) @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each row."""
        return sigmoid(self.logits(features) / self.temperature)


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 for empty input.

    Targets are smoothed with one pseudo-count per class (Platt 1999), so separable data does not drive it to zero.
    """
    if not len(targets):
        return 1.0
    n_positive = targets.sum()
    n_negative = (1 - targets).sum()
    smoothed_targets = targets * (n_positive + 1) / (n_positive + 2) + (1 - targets) / (
        n_negative + 2
    )

    def log_loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature)
            - smoothed_targets * logits / temperature
        )

    return float(min(np.geomspace(1 / 16, 16, 161), key=log_loss))


def _train_with_adam(
    network: MLPClassifier,
    features: np.ndarray,
    targets: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Minimize log loss with Adam, updating the network's weights in place."""
    params = [
        network.hidden_weights,
        network.hidden_bias,
        network.output_weights,
        network.output_bias,
    ]
    first_moments = [np.zeros_like(param) for param in params]
    second_moments = [np.zeros_like(param) for param in params]
    for step in range(1, TRAINING_STEPS + 1):
        batch_idx = rng.integers(len(targets), size=BATCH_SIZE)
        hidden = network.hidden(features[batch_idx])
        output_error = (
            sigmoid(hidden @ network.output_weights + network.output_bias)
            - targets[batch_idx]
        ) / BATCH_SIZE
        hidden_error = np.outer(output_error, network.output_weights) * (hidden > 0)
        gradients = [
            (features[batch_idx] - network.center).T @ hidden_error
            + WEIGHT_DECAY * network.hidden_weights,
            hidden_error.sum(0),
            hidden.T @ output_error + WEIGHT_DECAY * network.output_weights,
            output_error.sum(),
        ]
        step_size = (
            LEARNING_RATE * np.sqrt(1 - _SMOOTHING**step) / (1 - _MOMENTUM**step)
        )
        for param, first_moment, second_moment, gradient in zip(
            params, first_moments, second_moments, gradients
        ):
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SMOOTHING) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def fit_network(
    features: np.ndarray, targets: np.ndarray, seed: int = 0
) -> MLPClassifier:
    """Train a classifier, holding out every fifth row for calibration. Given no rows, it always predicts 0.5."""
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    network = MLPClassifier(
        center=features.sum(0, dtype=np.float64) / max(len(features), 1),
        hidden_weights=rng.normal(
            0, np.sqrt(2 / n_features), (n_features, HIDDEN_UNITS)
        ),
        hidden_bias=np.zeros(HIDDEN_UNITS),
        output_weights=np.zeros(HIDDEN_UNITS),
        output_bias=np.zeros(1),
    )
    is_holdout = np.arange(1, len(targets) + 1) % CALIBRATION_STRIDE == 0
    if len(targets):
        _train_with_adam(network, features[~is_holdout], targets[~is_holdout], rng)
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(features[is_holdout]), targets[is_holdout]
        ),
    )

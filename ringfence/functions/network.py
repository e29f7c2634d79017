"""Forward pass, loss and backpropagation for the embedding network on a single batch."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from ringfence.model import Layer

MIN_NORM = 1e-6
"""Lower bound on the L2 norm. Prevents division by zero when a ReLU layer outputs all zeros."""


def forward(inputs: np.ndarray, layers: Sequence[Layer]) -> np.ndarray:
    """Compute embeddings from scaled inputs.

    Unlike a BLAS matmul, ``einsum`` uses the same summation order for every row, so a session's embedding is
    bitwise identical regardless of the other rows in its batch.
    """
    activations = np.ascontiguousarray(inputs)
    for weights, bias in layers:
        activations = np.maximum(
            np.einsum("ri,oi->ro", activations, weights) + bias, 0.0
        )
    return activations


def l2_normalize(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and a column vector of their norms, clamped to at least ``MIN_NORM``."""
    norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), MIN_NORM)
    return vectors / norms, norms


def npairs_loss(
    embeddings: np.ndarray, labels: np.ndarray, temperature: float
) -> tuple[float, np.ndarray]:
    """Compute a batch's supervised N-pairs loss (Sohn 2016) and its gradient with respect to the embeddings.

    With ``s`` the cosine similarity divided by the temperature, a row's loss is the log-sum-exp of ``s``
    over the batch, minus the mean ``s`` over rows with the same label. Both terms include the row itself.
    """
    normalized, norms = l2_normalize(embeddings)
    loss, class_means, affinity, row_sums = _compute_loss_terms(
        normalized, labels, temperature
    )
    repulsion = affinity @ normalized / row_sums + affinity @ (normalized / row_sums)
    grad_normalized = (repulsion - 2.0 * class_means) / (temperature * len(normalized))
    grad_radial = (grad_normalized * normalized).sum(axis=1, keepdims=True) * (
        norms > MIN_NORM
    )
    return loss, (grad_normalized - grad_radial * normalized) / norms


def network_loss(
    inputs: np.ndarray, labels: np.ndarray, layers: Sequence[Layer], temperature: float
) -> float:
    """Compute the same loss as :func:`compute_loss_and_gradient`, skipping the backward pass."""
    normalized, _ = l2_normalize(_compute_activations(inputs, layers)[-1])
    return _compute_loss_terms(normalized, labels, temperature)[0]


def compute_loss_and_gradient(
    inputs: np.ndarray, labels: np.ndarray, layers: Sequence[Layer], temperature: float
) -> tuple[float, list[Layer]]:
    """Compute the batch loss and its gradient with respect to every weight and bias in ``layers``."""
    activations = _compute_activations(inputs, layers)
    loss, delta = npairs_loss(activations[-1], labels, temperature)

    gradients = []
    for layer_index in reversed(range(len(layers))):
        delta = delta * (activations[layer_index + 1] > 0.0)
        gradients.append(Layer(delta.T @ activations[layer_index], delta.sum(axis=0)))
        if layer_index > 0:
            delta = delta @ layers[layer_index].weights
    return loss, gradients[::-1]


def flatten_layers(layers: Sequence[Layer]) -> np.ndarray:
    """Flatten all weights and biases into a single parameter vector."""
    return np.concatenate([param.ravel() for layer in layers for param in layer])


def unflatten_layers(vector: np.ndarray, widths: Sequence[int]) -> tuple[Layer, ...]:
    """Invert :func:`flatten_layers`. ``widths`` is the input width followed by the layer sizes."""
    layers = []
    for n_inputs, n_outputs in zip(widths, widths[1:]):
        weights, bias, vector = np.split(
            vector, [n_outputs * n_inputs, n_outputs * (n_inputs + 1)]
        )
        layers.append(Layer(weights.reshape(n_outputs, n_inputs), bias))
    return tuple(layers)


def _compute_activations(
    inputs: np.ndarray, layers: Sequence[Layer]
) -> list[np.ndarray]:
    activations = [inputs]
    for weights, bias in layers:
        activations.append(np.maximum(activations[-1] @ weights.T + bias, 0.0))
    return activations


def _compute_loss_terms(
    normalized: np.ndarray, labels: np.ndarray, temperature: float
) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Return the N-pairs loss, each row's class mean, the pairwise affinity matrix and its row sums."""
    class_means = np.empty_like(normalized)
    for label in np.unique(labels):
        class_means[labels == label] = normalized[labels == label].mean(axis=0)

    # Subtract the maximum possible similarity to prevent overflow in exp while keeping the matrix symmetric.
    affinity = (normalized / temperature) @ normalized.T
    affinity -= 1.0 / temperature
    np.exp(affinity, out=affinity)
    row_sums = affinity.sum(axis=1, keepdims=True)
    loss = (
        np.log(row_sums).mean()
        + (1.0 - (normalized * class_means).sum(axis=1).mean()) / temperature
    )
    return float(loss), class_means, affinity, row_sums

"""NumPy arithmetic of a dense ReLU network, for one block of rows inside a task.

A network is a flat parameter vector: layer by layer and unit by unit, the bias and then the
weights. Inputs are shaped ``(..., features, rows)``. Leading axes broadcast, so a single call
serves a whole stack of shards, batches or candidate models.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np


def layers_of(parameters: np.ndarray, widths: Sequence[int]) -> list[np.ndarray]:
    """One view of shape ``(..., units, 1 + inputs)`` per layer; column 0 holds the biases."""
    layers, start = [], 0
    for inputs, units in pairwise(widths):
        end = start + units * (1 + inputs)
        layers.append(
            parameters[..., start:end].reshape(
                *parameters.shape[:-1], units, 1 + inputs
            )
        )
        start = end
    return layers


def activations(layers: list[np.ndarray], inputs: np.ndarray) -> list[np.ndarray]:
    """The inputs followed by every layer's output. The last entry holds the raw logits."""
    values = [np.asarray(inputs, np.float64)]
    for layer in layers:
        output = layer[..., 1:] @ values[-1]
        output += layer[..., :1]
        if len(values) < len(layers):
            np.maximum(output, 0.0, out=output)
        values.append(output)
    return values


def logits(
    parameters: np.ndarray, widths: Sequence[int], inputs: np.ndarray
) -> np.ndarray:
    """Raw outputs, shaped ``(..., classes, rows)``."""
    return activations(layers_of(parameters, widths), inputs)[-1]


def predict(outputs: np.ndarray) -> np.ndarray:
    """Each row's class: the index of its first largest logit."""
    return outputs.argmax(axis=-2)


def cross_entropy(
    outputs: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The loss summed over the rows, and its derivative by every logit. Neither can overflow.

    A row with a negative target is padding, and counts for nothing.
    """
    is_row = targets[..., None, :] >= 0
    is_target = targets[..., None, :] == np.arange(outputs.shape[-2])[:, None]
    shifted = outputs - outputs.max(axis=-2, keepdims=True)
    error = np.exp(shifted)
    total = error.sum(axis=-2, keepdims=True)
    loss = (np.log(total) * is_row).sum(axis=(-2, -1)) - (shifted * is_target).sum(
        axis=(-2, -1)
    )
    error *= is_row / total
    error -= is_target
    return loss, error


def backpropagate(
    parameters: np.ndarray,
    widths: Sequence[int],
    inputs: np.ndarray,
    targets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cross-entropy and its gradient, both summed over the rows, and the rows' logits."""
    layers = layers_of(parameters, widths)
    *hidden, outputs = activations(layers, inputs)
    loss, error = cross_entropy(outputs, targets)
    gradient = np.empty((*outputs.shape[:-2], parameters.shape[-1]))
    for depth, slopes in reversed(list(enumerate(layers_of(gradient, widths)))):
        slopes[..., 0] = error.sum(axis=-1)
        slopes[..., 1:] = error @ hidden[depth].swapaxes(-1, -2)
        if depth:
            error = layers[depth][..., 1:].swapaxes(-1, -2) @ error
            error *= hidden[depth] > 0.0
    return loss, gradient, outputs

"""A four-layer ReLU classifier with its weights and its feature and class metadata."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from itertools import pairwise
from typing import Self

import numpy as np

from coldframe.model import kernels

N_LAYERS = 4


class ModelError(ValueError):
    """Raised when a model is missing, malformed, or incompatible with the input data."""


def standard_widths(n_features: int, n_classes: int) -> tuple[int, ...]:
    """Return the default layer widths, with hidden layers of 2x, 2x and 1x the input width."""
    return (n_features, 2 * n_features, 2 * n_features, n_features, n_classes)


def count_parameters(widths: Sequence[int]) -> int:
    """Return the number of weights and biases in a network with the given layer widths."""
    return sum(n_units * (1 + n_inputs) for n_inputs, n_units in pairwise(widths))


def init_parameters(widths: Sequence[int], seed: int, n_candidates: int) -> np.ndarray:
    """Sample one row of initial parameters per candidate, uniform in ``+/- 1 / sqrt(n_inputs)``."""
    rng = np.random.default_rng(seed)
    layers = [
        rng.uniform(-1, 1, (n_candidates, n_units * (1 + n_inputs))) / np.sqrt(n_inputs)
        for n_inputs, n_units in pairwise(widths)
    ]
    return np.concatenate(layers, axis=1)


@dataclass(frozen=True, eq=False)
class Classifier:
    """An immutable classifier model.

    ``features`` is the column order used in training; if unset, the model uses a table's feature
    columns in schema order. ``origin`` identifies the run that produced the model. ``name``,
    ``version`` and ``created_at`` are set by the model store.
    """

    widths: tuple[int, ...]
    parameters: np.ndarray
    classes: tuple[str, ...]
    features: tuple[str, ...] | None = None
    origin: str | None = None
    name: str = ""
    version: int = 0
    created_at: datetime | None = None

    def __post_init__(self) -> None:
        expected = count_parameters(self.widths)
        if (
            self.parameters.shape != (expected,)
            or not np.isfinite(self.parameters).all()
        ):
            raise ModelError(f"widths {self.widths} need {expected} finite parameters")
        if len(self.classes) != self.n_classes:
            raise ModelError(
                f"{len(self.classes)} class names for {self.n_classes} outputs"
            )
        if self.features is not None:
            self.require_fit(self.features)

    @classmethod
    def from_layers(
        cls, weights: Sequence[Sequence], biases: Sequence[Sequence], **metadata
    ) -> Self:
        """Build a model from each layer's ``weights[unit][input]`` and ``biases[unit]``."""
        widths = (len(weights[0][0]), *map(len, biases))
        for layer, (matrix, (n_inputs, n_units)) in enumerate(
            zip(weights, pairwise(widths)), 1
        ):
            if len(matrix) != n_units or any(len(row) != n_inputs for row in matrix):
                raise ModelError(
                    f"layer {layer} must have {n_units} units of {n_inputs} weights each"
                )
        layers = [
            np.column_stack([b, w]).ravel()
            for w, b in zip(weights, biases, strict=True)
        ]
        return cls(widths, np.concatenate(layers).astype(np.float64), **metadata)

    @property
    def n_features(self) -> int:
        return self.widths[0]

    @property
    def n_classes(self) -> int:
        return self.widths[-1]

    @property
    def layers(self) -> list[np.ndarray]:
        """One matrix per layer, where each row holds a unit's bias followed by its weights."""
        return kernels.unpack_layers(self.parameters, self.widths)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return logits of shape ``(classes, rows)`` for inputs of shape ``(features, rows)``."""
        return kernels.logits(self.parameters, self.widths, inputs)

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return predicted class indices for inputs of shape ``(features, rows)``."""
        return kernels.predict(self.logits(inputs))

    def with_parameters(self, parameters: np.ndarray) -> Self:
        """Return an unsaved copy of the model with the given parameters."""
        return replace(
            self, parameters=parameters, origin=None, version=0, created_at=None
        )

    def require_fit(self, features: Sequence[str]) -> None:
        """Raise :class:`ModelError` unless the feature count matches the model's input width."""
        if len(features) != self.n_features:
            raise ModelError(
                f"model {self.name!r} version {self.version} takes {self.n_features} features, "
                f"but got {len(features)}: {list(features)}"
            )

    def parameter_addresses(self) -> dict[str, np.ndarray]:
        """Return each parameter's ``layer`` (1-based), ``unit`` and ``input_index`` (-1 = bias)."""
        indices = [
            (layer, unit, input_index)
            for layer, (n_inputs, n_units) in enumerate(pairwise(self.widths), 1)
            for unit in range(n_units)
            for input_index in range(-1, n_inputs)
        ]
        return dict(
            zip(("layer", "unit", "input_index"), np.array(indices, np.int32).T)
        )

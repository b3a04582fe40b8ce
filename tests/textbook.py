"""Single-process reference training and statistics, implemented independently of the library."""

import hashlib

import numpy as np
import pandas as pd


class Network:
    """Multilayer perceptron with separate weight and bias arrays and one example per input row."""

    def __init__(self, arrays):
        self.arrays = [np.array(array, np.float64) for array in arrays]
        self.reset_optimizer()

    @classmethod
    def stored(cls, data_dir):
        models = pd.read_parquet(f"{data_dir}/model_store.parquet")
        model = models.query("model_name == 'flower' and model_version == 1").iloc[0]
        return cls(
            list(model[f"{prefix}{layer}"]) for layer in "1234" for prefix in "wb"
        )

    @classmethod
    def from_table(cls, params_df):
        arrays = []
        for _, layer_params in params_df.toPandas().groupby("layer"):
            param_matrix = layer_params.pivot(
                index="unit", columns="input_index", values="weight"
            )
            arrays += [param_matrix.drop(columns=-1), param_matrix[-1]]
        return cls(arrays)

    def reset_optimizer(self):
        self.t, self.m, self.v = 0, [0] * 8, [0] * 8

    def forward(self, x):
        activations = [x]
        for layer in range(4):
            z = activations[-1] @ self.arrays[2 * layer].T + self.arrays[2 * layer + 1]
            activations.append(z if layer == 3 else z.clip(min=0))
        return activations

    def predict(self, x):
        return self.forward(x)[-1].argmax(axis=1)

    def accuracy(self, x, y):
        return (self.predict(x) == y).mean()

    def loss(self, x, y):
        logits = self.forward(x)[-1]
        return (
            np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(y)), y]
        ).mean()

    def step(self, x, y, learning_rate=0.001):
        *activations, logits = self.forward(x)
        probabilities = np.exp(
            logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
        )
        delta = (probabilities - np.eye(logits.shape[1])[y]) / len(y)
        gradients = []
        for layer in (3, 2, 1, 0):
            gradients = [delta.T @ activations[layer], delta.sum(axis=0), *gradients]
            delta = delta @ self.arrays[2 * layer] * (activations[layer] > 0)
        self.t += 1
        for i, gradient in enumerate(gradients):
            self.m[i] = 0.9 * self.m[i] + 0.1 * gradient
            self.v[i] = 0.999 * self.v[i] + 0.001 * gradient**2
            m_hat = self.m[i] / (1 - 0.9**self.t)
            v_hat = self.v[i] / (1 - 0.999**self.t)
            self.arrays[i] = self.arrays[i] - learning_rate * m_hat / (
                np.sqrt(v_hat) + 1e-8
            )

    def flat(self):
        return np.concatenate([array.ravel() for array in self.arrays])


def read_usable_rows(data_dir, table_name, n_classes=3):
    """Read a table, keeping rows with finite float32 features and a valid class label."""
    rows = pd.read_parquet(f"{data_dir}/{table_name}.parquet")
    is_finite = (_select_features(rows).abs() <= np.finfo(np.float32).max).all(axis=1)
    return rows[is_finite & rows.target.isin(range(n_classes))]


def to_examples(rows):
    """Convert usable rows to a feature matrix and a target vector."""
    return _select_features(rows).to_numpy(np.float32).astype(
        np.float64
    ), rows.target.to_numpy(np.int64)


def shuffle_rows(rows):
    digests = [
        hashlib.md5(f"0:{row_id}".encode()).hexdigest() for row_id in rows.row_id
    ]
    return rows.iloc[np.argsort(digests)]


def split_into_chunks(rows, size):
    return [
        rows.iloc[start : start + size] for start in range(0, len(rows), max(size, 1))
    ]


def nearest_mean_accuracy(train_rows, validation_rows):
    """Fit a nearest-centroid classifier on the training rows and return its validation accuracy."""
    (x, y), (val_x, val_y) = to_examples(train_rows), to_examples(validation_rows)
    centroids = np.stack([x[y == label].mean(axis=0) for label in range(y.max() + 1)])
    return (
        np.linalg.norm(val_x[:, None] - centroids, axis=2).argmin(axis=1) == val_y
    ).mean()


def sorted_finite_values(column):
    """Return the column's values that are finite as float32, in ascending order."""
    return np.sort(
        column[column.abs() <= np.finfo(np.float32).max].to_numpy(np.float64)
    )


def ks_statistic(reference, current):
    """Compute the Kolmogorov-Smirnov statistic for two sorted samples."""
    points = np.concatenate([reference, current])
    reference_cdf, current_cdf = (
        sample.searchsorted(points, "right") / sample.size
        for sample in (reference, current)
    )
    return np.abs(reference_cdf - current_cdf).max()


def _select_features(rows):
    return rows.drop(
        columns=["row_id", "source_id", "target", "ingested_at"], errors="ignore"
    )

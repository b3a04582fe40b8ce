"""Compute loss and gradients at fixed weights, for a whole dataset or per training step."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from coldframe.model import kernels
from coldframe.model.classifier import Classifier
from coldframe.operators.batching import assign_steps, shuffle_rows
from coldframe.operators.blocks import Block, CachedBlocks, Term
from coldframe.operators.examples import stack_examples, to_usable_examples
from coldframe.operators.tally import condense, sum_over_examples


@dataclass(frozen=True)
class BatchMetrics:
    """Metrics averaged over a batch. For stacked models, each field has one entry per model."""

    loss: np.ndarray
    accuracy: np.ndarray
    gradient: np.ndarray


def evaluate_batches(
    blocks: CachedBlocks, widths: Sequence[int], parameters: Mapping[int, np.ndarray]
) -> dict[int, BatchMetrics]:
    """Evaluate each requested batch with its own parameters, in a single pass.

    Tasks return sums rather than means, so rows are weighted equally regardless of partitioning.
    """

    def compute_partial_sums(partition: Iterator[Block]) -> Iterator[Term]:
        for batch, inputs, targets in partition:
            loss, gradient, logits = kernels.backpropagate(
                parameters[batch], widths, inputs, targets
            )
            n_correct = (kernels.predict(logits) == targets).sum(axis=-1)
            yield batch, np.concatenate(
                [np.stack([loss, n_correct], axis=-1), gradient], axis=-1
            )

    metrics = {}
    for batch, total in blocks.sum_per_batch(
        compute_partial_sums, list(parameters)
    ).items():
        means = total / blocks.batch_sizes[batch]
        metrics[batch] = BatchMetrics(means[..., 0], means[..., 1], means[..., 2:])
    return metrics


def evaluate_batch(
    blocks: CachedBlocks, widths: Sequence[int], parameters: np.ndarray, batch: int
) -> BatchMetrics:
    """Compute the loss, accuracy and gradient of one batch with the given parameters."""
    return evaluate_batches(blocks, widths, {batch: parameters})[batch]


def mean_gradient(df: DataFrame, model: Classifier) -> DataFrame:
    """Return each parameter's mean cross-entropy gradient over usable rows, or null if none exist."""

    def compute_gradient_sums(inputs: np.ndarray, targets: np.ndarray) -> dict:
        _, gradient, _ = kernels.backpropagate(
            model.parameters, model.widths, inputs, targets
        )
        return {"total": gradient, "n_rows": np.full(gradient.size, targets.size)}

    parameter_keys = model.parameter_addresses()
    sums_df = sum_over_examples(
        to_usable_examples(df, model),
        model.n_features,
        parameter_keys,
        compute_gradient_sums,
    )
    return sums_df.select(
        *parameter_keys, try_divide("total", "n_rows").alias("gradient")
    )


def gradients_per_step(
    df: DataFrame,
    model: Classifier,
    workers: int = 2,
    batch_size: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Compute ``n_rows``, mean ``loss`` and ``gradient_norm`` for each step of an epoch.

    A step's gradient is the mean over its workers' batches. An unusually large norm indicates
    rows that would destabilize training.

    The shuffle gives each partition a contiguous range of positions, so most steps are computed
    within one task. Only steps that span partitions emit partial gradients to be summed.
    """
    rows_per_step = workers * batch_size

    def compute_step_sums(
        inputs: np.ndarray, targets: np.ndarray, steps: np.ndarray
    ) -> dict:
        starts = np.flatnonzero(np.diff(steps, prepend=-1))
        sizes = np.diff(starts, append=steps.size)
        losses = np.empty(starts.size)
        gradients = np.empty(starts.size, object)
        for size in np.unique(sizes):
            segments = np.flatnonzero(sizes == size)
            x, y = stack_examples(
                inputs, targets, starts[segments, None] + np.arange(size)
            )
            losses[segments], segment_gradients, _ = kernels.backpropagate(
                model.parameters, model.widths, x, y
            )
            if size == rows_per_step:
                segment_gradients = np.linalg.norm(
                    segment_gradients, axis=-1, keepdims=True
                )
            for segment, gradient in zip(segments, segment_gradients):
                gradients[segment] = gradient
        return {
            "step": steps[starts],
            "n_rows": sizes,
            "loss": losses,
            "gradient": gradients,
        }

    examples_df = to_usable_examples(df, model)
    batched_df = assign_steps(
        shuffle_rows(examples_df, seed=seed, contiguous=True), workers, batch_size
    )
    schema = "step bigint, n_rows bigint, loss double, gradient array<double>"
    sum_sql = """reduce(collect_list(gradient), array(0D),
                      (total, part) -> zip_with(total, part, (a, b) -> coalesce(a, 0D) + b))"""
    norm = expr(f"sqrt(reduce({sum_sql}, 0D, (total, slope) -> total + slope * slope))")
    return (
        condense(batched_df, model.n_features, compute_step_sums, schema, col("step"))
        .groupBy("step")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("loss") / F.sum("n_rows")).alias("loss"),
            (norm / F.sum("n_rows")).alias("gradient_norm"),
        )
    )

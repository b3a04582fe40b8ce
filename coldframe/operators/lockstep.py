"""Synchronous training: every Adam step uses the mean gradient of a batch that spans all workers.

Results are independent of the cluster and of data partitioning. Each step runs a Spark job, so
this suits large batches; use :mod:`coldframe.operators.averaging` for small ones.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, unix_date

from coldframe.functions.periods import utc_week
from coldframe.model.adam import Adam
from coldframe.model.classifier import Classifier
from coldframe.operators.batching import ShuffledRows, assign_steps, shuffle_rows
from coldframe.operators.blocks import WHOLE_DATASET, packed
from coldframe.operators.examples import to_usable_examples
from coldframe.operators.gradients import BatchMetrics, evaluate_batch, evaluate_batches
from coldframe.session import choose_num_partitions

# Below this row count, task startup takes longer than computing the gradient.
MIN_ROWS_PER_TASK = 50_000


def train_minibatches(
    df: DataFrame,
    model: Classifier,
    batches_per_epoch: int,
    epochs: int,
    learning_rate: float,
    seed: int = 0,
) -> Classifier:
    """Shuffle the usable rows once, split them into minibatches, and train on those each epoch."""
    shuffled = shuffle_rows(to_usable_examples(df, model), seed=seed)
    batch_size = max(1, math.ceil(shuffled.n_rows / batches_per_epoch))
    return _train_steps(shuffled, model, 1, batch_size, epochs, learning_rate)


def train_data_parallel(
    df: DataFrame,
    model: Classifier,
    workers: int,
    batch_size: int,
    epochs: int,
    learning_rate: float,
    seed: int = 0,
) -> Classifier:
    """Run data-parallel training equivalent to ``workers`` replicas of ``batch_size`` rows per step.

    Replica batches have equal size, so their mean gradient equals that of the combined batch.
    The number of Spark tasks can therefore differ from ``workers``. Each step is a Spark job that
    takes at least 100 ms, so large datasets need many workers.
    """
    shuffled = shuffle_rows(to_usable_examples(df, model), seed=seed)
    return _train_steps(shuffled, model, workers, batch_size, epochs, learning_rate)


def _train_steps(
    shuffled: ShuffledRows,
    model: Classifier,
    workers: int,
    batch_size: int,
    epochs: int,
    learning_rate: float,
) -> Classifier:
    n_partitions = choose_num_partitions(
        shuffled.rows.sparkSession, shuffled.n_rows, MIN_ROWS_PER_TASK
    )
    batched_df = assign_steps(shuffled, workers, batch_size).coalesce(n_partitions)
    parameters = model.parameters
    optimizer = Adam(learning_rate)
    with packed(batched_df, model.n_features, col("step")) as blocks:
        for step in list(blocks.batch_sizes) * epochs:
            metrics = evaluate_batch(blocks, model.widths, parameters, step)
            parameters = optimizer.step(parameters, metrics.gradient)
    return model.with_parameters(parameters)


@dataclass(frozen=True)
class EpochState:
    """Checkpoint for resuming training after an epoch. Epoch 0 is the state before training."""

    epoch: int
    parameters: np.ndarray
    optimizer: Adam
    fit: BatchMetrics

    def to_record(self) -> dict:
        """Serialize the state to JSON-compatible values without losing precision."""

        def serialize(values: dict) -> dict:
            return {name: np.asarray(value).tolist() for name, value in values.items()}

        return {
            "epoch": self.epoch,
            "parameters": self.parameters.tolist(),
            "optimizer": serialize(vars(self.optimizer)),
            "fit": serialize(vars(self.fit)),
        }

    @classmethod
    def from_record(cls, record: dict) -> Self:
        def deserialize(values: dict) -> dict:
            return {
                k: np.array(v) if isinstance(v, list) else v for k, v in values.items()
            }

        optimizer = Adam(**deserialize(record["optimizer"]))
        metrics = BatchMetrics(**deserialize(record["fit"]))
        return cls(record["epoch"], np.array(record["parameters"]), optimizer, metrics)


def train_full_batch(
    df: DataFrame,
    model: Classifier,
    epochs: int,
    learning_rate: float,
    state: EpochState | None = None,
) -> Iterator[EpochState]:
    """Run one optimizer step per epoch on all usable rows, yielding the state after each.

    Pass the last ``state`` of a previous run to resume with the remaining epochs.
    """
    if state is not None and state.epoch >= epochs:
        return
    with packed(to_usable_examples(df, model), model.n_features) as blocks:
        if not blocks.batch_sizes:
            return
        if state is None:
            metrics = evaluate_batch(
                blocks, model.widths, model.parameters, WHOLE_DATASET
            )
            state = EpochState(0, model.parameters, Adam(learning_rate), metrics)
            yield state
        while state.epoch < epochs:
            optimizer = replace(state.optimizer)
            parameters = optimizer.step(state.parameters, state.fit.gradient)
            metrics = evaluate_batch(blocks, model.widths, parameters, WHOLE_DATASET)
            state = EpochState(state.epoch + 1, parameters, optimizer, metrics)
            yield state


@dataclass(frozen=True)
class Trial:
    """The trained model and final training loss for one learning rate."""

    learning_rate: float
    model: Classifier
    train_loss: float


def sweep_learning_rates(
    df: DataFrame, model: Classifier, learning_rates: Sequence[float], steps: int
) -> list[Trial]:
    """Run full-batch training at each rate, sharing the initial weights and every data pass."""
    stacked_parameters = np.tile(model.parameters, (len(learning_rates), 1))
    optimizer = Adam(np.array(learning_rates)[:, None])
    with packed(to_usable_examples(df, model), model.n_features) as blocks:
        if not blocks.batch_sizes:
            return []
        metrics = evaluate_batch(
            blocks, model.widths, stacked_parameters, WHOLE_DATASET
        )
        for _ in range(steps):
            stacked_parameters = optimizer.step(stacked_parameters, metrics.gradient)
            metrics = evaluate_batch(
                blocks, model.widths, stacked_parameters, WHOLE_DATASET
            )
    return list(
        map(
            Trial,
            learning_rates,
            map(model.with_parameters, stacked_parameters),
            metrics.loss.tolist(),
        )
    )


@dataclass(frozen=True)
class WeeklyResult:
    """The metrics and resulting model for one week of periodic retraining."""

    start: date
    n_rows: int
    accuracy_before: float
    loss_before: float
    loss_after: float
    model: Classifier


def train_week_by_week(
    df: DataFrame, model: Classifier, steps: int, learning_rate: float
) -> list[WeeklyResult]:
    """Evaluate and then train the model on each ``ingested_at`` week in order.

    Weights carry over between weeks, but the optimizer is reset each week.
    """
    if steps < 1:
        raise ValueError("a week needs at least one step")
    examples_df = to_usable_examples(df.where(isnotnull("ingested_at")), model)
    week_start = unix_date(utc_week(col("ingested_at")))
    parameters = model.parameters
    metrics_before = {}
    parameters_by_week = {}
    with packed(examples_df, model.n_features, week_start) as blocks:
        for week in blocks.batch_sizes:
            optimizer = Adam(learning_rate)
            for _ in range(steps):
                metrics = evaluate_batch(blocks, model.widths, parameters, week)
                metrics_before.setdefault(week, metrics)
                parameters = optimizer.step(parameters, metrics.gradient)
            parameters_by_week[week] = parameters
        metrics_after = evaluate_batches(blocks, model.widths, parameters_by_week)
    return [
        WeeklyResult(
            date(1970, 1, 1) + timedelta(days=week),
            n_rows,
            float(metrics_before[week].accuracy),
            float(metrics_before[week].loss),
            float(metrics_after[week].loss),
            model.with_parameters(parameters_by_week[week]),
        )
        for week, n_rows in blocks.batch_sizes.items()
    ]

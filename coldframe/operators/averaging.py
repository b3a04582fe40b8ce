"""Parallel mini-batch training across shards, with periodic weight averaging.

Synchronizing gradients every 64 rows would require one Spark job per step. Instead, each shard runs
Adam locally from the global weights, which are then replaced by the mean across shards, weighted by
row count (McMahan et al., 2017). This is a different algorithm from
:mod:`coldframe.operators.lockstep`, and its job count does not grow with the data. The result
depends only on the rows and the schedule, not on the cluster.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit, pmod

from coldframe.functions.columns import column
from coldframe.model import kernels
from coldframe.model.adam import Adam
from coldframe.model.classifier import Classifier, init_parameters, standard_widths
from coldframe.operators.batching import with_shuffle_key, shuffle_rows
from coldframe.operators.blocks import WHOLE_DATASET, Block, Term, packed
from coldframe.operators.examples import (
    assemble_examples,
    is_usable,
    get_input_columns,
    to_usable_examples,
    filter_usable_rows,
)
from coldframe.schema import feature_columns
from coldframe.session import choose_num_partitions

PILOT_STEPS, PILOT_RATE = 20, 0.01

# Approximate number of feature values in each stack of shards that a task trains together.
VALUES_PER_STACK = 2**20

# Weighted shard deltas are rounded to a multiple of this, so their sum is exact in any order.
CHANGE_UNIT = 2.0**-44

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Schedule:
    """Training hyperparameters.

    Every epoch uses each row once. Shards hold at most roughly ``shard_rows`` rows. Their weights
    are averaged ``averagings`` times per run, but at most once per epoch. Initial weights are the
    best of ``draws`` random initializations.
    """

    learning_rate: float = 0.001
    epochs: int = 100
    batch_size: int = 64
    shard_rows: int = 2048
    averagings: int = 5
    draws: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.learning_rate,
            self.epochs,
            self.batch_size,
            self.shard_rows,
            self.averagings,
        )
        if min(*values, self.draws) <= 0:
            raise ValueError(f"rate and sizes must be positive: {self}")


# A higher learning rate gives similar results in fewer epochs, even on a few hundred rows.
SHORT_SCHEDULE = Schedule(learning_rate=0.01, epochs=40, averagings=4)


def init_classifier(
    rows: DataFrame,
    classes: Sequence[str],
    features: Sequence[str] | None = None,
    seed: int = 0,
    draws: int = Schedule.draws,
) -> Classifier:
    """Create an untrained model sized to the table's feature columns.

    On unscaled inputs, about one initialization in fifteen never learns because its narrowest ReLU
    layer dies. To avoid this, sample several and keep the one that separates the class means fastest.
    """
    return _init_classifier_and_count(rows, classes, features, seed, draws)[0]


def train_from_scratch(
    rows: DataFrame,
    classes: Sequence[str],
    schedule: Schedule = Schedule(),
    features: Sequence[str] | None = None,
) -> Classifier:
    """Train a new model (see :func:`init_classifier`) on all usable rows, in random shards."""
    model, n_rows = _init_classifier_and_count(
        rows, classes, features, schedule.seed, schedule.draws
    )
    return _train_random_shards(rows, n_rows, model, schedule)


def train(
    rows: DataFrame, model: Classifier, schedule: Schedule = Schedule()
) -> Classifier:
    """Continue training a model on all usable rows, in random shards, with a new optimizer."""
    model = replace(model, features=get_input_columns(rows, model))
    return _train_random_shards(
        rows, filter_usable_rows(rows, model).count(), model, schedule
    )


def train_in_key_order(
    rows: DataFrame, model: Classifier, schedule: Schedule
) -> Classifier:
    """Like :func:`train`, but each shard has exactly ``shard_rows`` rows (the last may have fewer).

    Shards are contiguous ranges of the deterministic shuffle by ``row_id``, which must be unique.
    """
    shuffled = shuffle_rows(to_usable_examples(rows, model), seed=schedule.seed)
    shard = expr(f"position div {schedule.shard_rows}")
    examples = shuffled.rows.withColumns({"shard": shard, "lot": col("position")})
    return _train_shards(examples, shuffled.n_rows, model, schedule)


def _init_classifier_and_count(
    rows: DataFrame,
    classes: Sequence[str],
    features: Sequence[str] | None,
    seed: int,
    draws: int,
) -> tuple[Classifier, int]:
    features = tuple(features or feature_columns(rows))
    widths = standard_widths(len(features), len(classes))
    by_class = rows.where(is_usable(features, len(classes))).groupBy("target")
    class_stats = sorted(
        by_class.agg(*map(avg, map(column, features)), count("*")).collect()
    )

    candidates = init_parameters(widths, seed, draws)
    best_idx = (
        _select_best_init(candidates, widths, np.array(class_stats).T[:-1])
        if class_stats
        else 0
    )
    return Classifier(widths, candidates[best_idx], tuple(classes), features), sum(
        row[-1] for row in class_stats
    )


def _select_best_init(
    candidates: np.ndarray, widths: Sequence[int], means: np.ndarray
) -> int:
    """Return the index of the candidate with the lowest loss after a few steps on the class means.

    The first row of ``means`` holds the class indices.
    """
    optimizer = Adam(PILOT_RATE)
    for _ in range(PILOT_STEPS):
        loss, gradient, _ = kernels.backpropagate(
            candidates, widths, means[1:], means[0]
        )
        candidates = optimizer.step(candidates, gradient / means.shape[1])
    return loss.argmin()


def _train_random_shards(
    rows: DataFrame, n_rows: int, model: Classifier, schedule: Schedule
) -> Classifier:
    aliases = [f"x{i}" for i in range(model.n_features)]
    input_cols = (column(name).cast("float") for name in model.features)
    usable_df = filter_usable_rows(rows, model).select(
        *input_cols, col("target").cast("bigint")
    )
    examples = assemble_examples(
        with_shuffle_key(usable_df.toDF(*aliases, "target"), schedule.seed), aliases
    )
    shard = pmod("lot", lit(max(1, math.ceil(n_rows / schedule.shard_rows))))
    return _train_shards(examples.withColumn("shard", shard), n_rows, model, schedule)


def _train_shards(
    examples: DataFrame, n_rows: int, model: Classifier, schedule: Schedule
) -> Classifier:
    """Train on examples grouped by ``shard`` and sorted by ``lot`` within each shard."""
    if not n_rows:
        log.warning(
            "there are no usable training rows, so the weights stay as they are"
        )
        return model.with_parameters(model.parameters)
    n_partitions = choose_num_partitions(
        examples.sparkSession, n_rows, schedule.shard_rows
    )
    partitioned = examples.repartitionById(
        n_partitions, (col("shard") % n_partitions).cast("int")
    )
    rounds = np.array_split(
        range(schedule.epochs), min(schedule.averagings, schedule.epochs)
    )
    sorted_df = partitioned.sortWithinPartitions("shard", "lot")
    with packed(sorted_df, model.n_features, col("shard")) as cached_blocks:
        for round_epochs in rounds:
            compute_deltas = partial(
                _compute_weighted_deltas,
                model,
                replace(schedule, epochs=len(round_epochs)),
                n_rows,
            )
            means = cached_blocks.sum_per_batch(compute_deltas)[WHOLE_DATASET]
            log.info(
                "epoch %d of %d: loss %.4f",
                round_epochs[-1] + 1,
                schedule.epochs,
                means[0],
            )
            model = model.with_parameters(model.parameters + means[1:])
    return model


def _compute_weighted_deltas(
    common: Classifier, schedule: Schedule, n_rows: int, blocks: Iterator[Block]
) -> Iterator[Term]:
    """Train a partition's shards, starting from the global model ``common``.

    Each yielded term holds one stack's contribution to the last epoch's mean loss, followed by
    its contribution to the mean parameter delta.
    """
    shards = (list(shard_blocks) for _, shard_blocks in groupby(blocks, itemgetter(0)))
    shards_per_stack = max(
        1, VALUES_PER_STACK // (common.n_features * schedule.shard_rows)
    )
    while stack := list(islice(shards, shards_per_stack)):
        batches = _stack_shard_batches(stack, common.n_features, schedule.batch_size)
        parameters = np.tile(common.parameters, (len(stack), 1))
        optimizer = Adam(schedule.learning_rate, steps=np.zeros((len(stack), 1), int))
        for _ in range(schedule.epochs):
            loss, parameters = _run_epoch(parameters, common.widths, optimizer, batches)
        weighted_deltas = (
            (parameters - common.parameters)
            * sum(sizes for _, _, sizes in batches)
            / n_rows
        )
        total_delta = np.rint(weighted_deltas / CHANGE_UNIT).sum(axis=0) * CHANGE_UNIT
        yield WHOLE_DATASET, np.append(loss / n_rows, total_delta)


def _run_epoch(
    parameters: np.ndarray,
    widths: Sequence[int],
    optimizer: Adam,
    batches: Sequence[tuple],
) -> tuple[float, np.ndarray]:
    total_loss = 0.0
    for inputs, targets, sizes in batches:
        loss, gradient, _ = kernels.backpropagate(parameters, widths, inputs, targets)
        parameters = optimizer.step_some(
            parameters, gradient / np.maximum(sizes, 1), sizes > 0
        )
        total_loss += loss.sum()
    return total_loss, parameters


def _stack_shard_batches(
    shards: list[list[Block]], n_features: int, batch_size: int
) -> list[tuple]:
    """Return the stacked inputs, targets and row counts for each step. Padding has target -1."""
    sizes = [sum(len(targets) for _, _, targets in blocks) for blocks in shards]
    n_steps = math.ceil(max(sizes) / batch_size)
    inputs = np.zeros((len(shards), n_features, n_steps * batch_size))
    targets = np.full((len(shards), n_steps * batch_size), -1)
    for i, (blocks, size) in enumerate(zip(shards, sizes)):
        _, inputs[i, :, :size], targets[i, :size] = map(np.hstack, zip(*blocks))
    steps = zip(np.split(inputs, n_steps, axis=2), np.split(targets, n_steps, axis=1))
    return [(x.copy(), y.copy(), (y >= 0).sum(axis=1, keepdims=True)) for x, y in steps]

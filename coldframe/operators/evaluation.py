"""Evaluate classifiers on labelled rows.

Single-model reports run entirely in the JVM. Multi-version reports score each batch with every
version in turn, so the table is scanned once and rows are never duplicated per version.
"""

from collections.abc import Sequence
from itertools import pairwise, product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
)

from coldframe.functions.classes import class_name, cross_entropy
from coldframe.functions.columns import column
from coldframe.model import kernels
from coldframe.model.classifier import Classifier, ModelError
from coldframe.operators.examples import (
    get_input_columns,
    to_usable_examples,
    filter_usable_rows,
)
from coldframe.operators.scoring import score_rows
from coldframe.operators.tally import sum_over_examples


def classify_valid_rows(df: DataFrame, model: Classifier) -> DataFrame:
    """Score the rows that have finite features and a target among the model's classes."""
    return score_rows(filter_usable_rows(df, model), model)


def overall_accuracy(df: DataFrame, model: Classifier) -> DataFrame:
    """Return one row with ``n_rows`` (usable), ``n_skipped``, ``n_correct`` and ``accuracy``."""
    is_usable = isnotnull("predicted") & col("target").between(0, model.n_classes - 1)
    counts_df = score_rows(df, model).agg(
        count_if(is_usable).alias("n_rows"),
        (count("*") - count_if(is_usable)).alias("n_skipped"),
        _n_correct(),
    )
    return counts_df.withColumn("accuracy", try_divide("n_correct", "n_rows"))


def per_class_accuracy(df: DataFrame, model: Classifier) -> DataFrame:
    """Compute counts, recall and precision per class, including classes with no rows."""
    confusion_df = classify_valid_rows(df, model).groupBy("target", "predicted").count()
    # Each confusion matrix cell contributes to both its actual and its predicted class.
    class_counts_df = confusion_df.selectExpr(
        "stack(2, target, count, 0L, if(target = predicted, count, 0L), predicted, 0L, count, 0L) "
        "AS (code, n_actual, n_predicted, n_correct)"
    )
    zero_counts_df = df.sparkSession.range(model.n_classes, numPartitions=1).selectExpr(
        "id", *["0L"] * 3
    )
    count_cols = ("n_actual", "n_predicted", "n_correct")
    totals_df = (
        class_counts_df.union(zero_counts_df)
        .groupBy("code")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    return totals_df.select(
        class_name(col("code"), model.classes).alias("class_name"),
        *count_cols,
        try_divide("n_correct", "n_actual").alias("class_recall"),
        try_divide("n_correct", "n_predicted").alias("class_precision"),
    )


def per_source_accuracy(
    df: DataFrame, sources_df: DataFrame, model: Classifier
) -> DataFrame:
    """Compute per-source and overall accuracy. ``below_overall`` compares exact fractions."""
    counts_df = (
        classify_valid_rows(df, model)
        .groupBy("source_id")
        .agg(count("*").alias("n_rows"), _n_correct())
    )
    exact_sums = (
        F.sum(col(name).cast("decimal(19)")).alias(name)
        for name in counts_df.columns[1:]
    )
    overall_counts = counts_df.select(struct(*exact_sums)).scalar()
    joined_df = counts_df.join(
        sources_df.select("source_id", "source_name"), "source_id", "left"
    )
    return joined_df.withColumn("overall", overall_counts).selectExpr(
        "source_id",
        "source_name",
        "n_rows",
        "n_correct / n_rows AS accuracy",
        "double(overall.n_correct) / double(overall.n_rows) AS overall_accuracy",
        "n_correct * overall.n_rows < overall.n_correct * n_rows AS below_overall",
    )


def highest_losses(
    df: DataFrame, model: Classifier, rows_per_class: int = 100
) -> DataFrame:
    """Return the highest-loss rows of each class, with a 1-based ``loss_rank``.

    Losses equal to six decimal places are ordered by row id to keep the ranking deterministic.
    Spark applies the limit per task before the shuffle, so large classes shuffle no extra rows.
    """
    loss = cross_entropy(col("logits"), col("target"), model.n_classes)
    rank_window = Window.partitionBy("target").orderBy(
        F.round("loss", 6).desc(), "row_id"
    )
    return (
        classify_valid_rows(df, model)
        .withColumn("loss", loss)
        .withColumn("loss_rank", row_number().over(rank_window))
        .where(col("loss_rank") <= rows_per_class)
        .select("target", "loss_rank", "row_id", "predicted", "loss")
    )


def version_metrics(df: DataFrame, models: Sequence[Classifier]) -> DataFrame:
    """Compute ``n_rows``, ``n_correct``, ``accuracy`` and mean ``cross_entropy`` per version."""

    def compute_metric_sums(inputs: np.ndarray, targets: np.ndarray) -> dict:
        sums = {"n_rows": [targets.size] * len(models), "n_correct": [], "loss": []}
        for model in models:
            logits = model.logits(inputs)
            sums["n_correct"].append((kernels.predict(logits) == targets).sum())
            sums["loss"].append(kernels.cross_entropy(logits, targets)[0])
        return sums

    keys = {
        "model_name": [model.name for model in models],
        "model_version": [model.version for model in models],
    }
    means = {
        "accuracy": try_divide("n_correct", "n_rows"),
        "cross_entropy": try_divide("loss", "n_rows"),
    }
    return (
        _aggregate_by_version(df, models, keys, compute_metric_sums)
        .withColumns(means)
        .drop("loss")
    )


def confusion_matrices(df: DataFrame, models: Sequence[Classifier]) -> DataFrame:
    """Return ``n_rows`` per version, ``target`` and ``predicted`` class, including zero counts."""
    n_classes = models[0].n_classes

    def count_cells(inputs: np.ndarray, targets: np.ndarray) -> dict:
        cells = (targets * n_classes + model.predict(inputs) for model in models)
        return {
            "n_rows": np.concatenate(
                [np.bincount(c, minlength=n_classes**2) for c in cells]
            )
        }

    grid = product(
        (model.version for model in models), range(n_classes), range(n_classes)
    )
    keys = dict(zip(("model_version", "target", "predicted"), np.array(list(grid)).T))
    return _aggregate_by_version(df, models, keys, count_cells)


def version_changes(df: DataFrame, models: Sequence[Classifier]) -> DataFrame:
    """Count changed, corrected and regressed predictions between consecutive model versions."""

    def count_changes(inputs: np.ndarray, targets: np.ndarray) -> dict:
        counts = np.zeros((len(models) - 1, 3), np.int64)
        for i, (old, new) in enumerate(
            pairwise(model.predict(inputs) for model in models)
        ):
            changed = old != new
            corrected = changed & (new == targets)
            regressed = changed & (old == targets)
            counts[i] = changed.sum(), corrected.sum(), regressed.sum()
        return dict(zip(("n_changed", "n_repaired", "n_broken"), counts.T))

    versions = np.array([model.version for model in models])
    keys = {"model_version": versions[1:], "previous_version": versions[:-1]}
    return _aggregate_by_version(df, models, keys, count_changes)


def sample_file_rows(df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample each row of a Parquet scan with probability ``fraction``.

    Sampling hashes the row's position in its file, so duplicates are sampled independently. Unlike
    ``DataFrame.sample``, the result does not depend on the core count or split size.
    """
    row_hash = xxhash64(
        lit(seed), "_metadata.file_name", "_metadata.row_index", column("row_id")
    )
    return df.where(shiftrightunsigned(row_hash, 11) < fraction * 2**53)


def _n_correct() -> Column:
    return count_if(col("predicted") == col("target")).alias("n_correct")


def _aggregate_by_version(
    df: DataFrame, models: Sequence[Classifier], keys, metrics_fn
) -> DataFrame:
    if len({(get_input_columns(df, model), model.n_classes) for model in models}) != 1:
        raise ModelError(
            "versions can only be compared if they share features and classes"
        )
    return sum_over_examples(
        to_usable_examples(df, models[0]), models[0].n_features, keys, metrics_fn
    )

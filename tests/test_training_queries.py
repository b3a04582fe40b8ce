"""Test training queries against a single-process reference trainer or a baseline classifier."""

import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from coldframe.queries import training
from tests.support import collect_sorted
from tests.textbook import (
    Network,
    to_examples,
    nearest_mean_accuracy,
    split_into_chunks,
    shuffle_rows,
    read_usable_rows,
)


def assert_same_rows(result, expected):
    actual = collect_sorted(result)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == [
            approx(v, rel=1e-8) if isinstance(v, float) else v for v in expected_row
        ]


def test_sync_minibatch_training_matches_single_process(spark, data_dir):
    rows = shuffle_rows(read_usable_rows(data_dir, "lake_rows"))
    network = Network.stored(data_dir)
    for batch in split_into_chunks(rows, math.ceil(len(rows) / 8)) * 2:
        network.step(*to_examples(batch))
    result = Network.from_table(training.sync_minibatch_training(spark, data_dir))
    assert result.flat() == approx(network.flat(), abs=1e-9)


def test_averaged_shard_training_matches_single_process(spark, data_dir):
    shards, global_model = split_into_chunks(
        shuffle_rows(read_usable_rows(data_dir, "lake_rows")), 2048
    ), Network.stored(data_dir)
    for _ in range(3 if shards else 0):
        replicas = [Network(global_model.arrays) for _ in shards]
        for replica, shard in zip(replicas, shards):
            for batch in split_into_chunks(shard, 64):
                replica.step(*to_examples(batch))
        replica_params = zip(*(replica.arrays for replica in replicas))
        global_model = Network(
            np.average(params, 0, list(map(len, shards))) for params in replica_params
        )
    result = Network.from_table(training.averaged_shard_training(spark, data_dir))
    assert result.flat() == approx(global_model.flat(), abs=1e-9)


def test_resumed_training_matches_uninterrupted_learning_curve(spark, data_dir):
    (x, y), network = to_examples(
        read_usable_rows(data_dir, "lake_rows")
    ), Network.stored(data_dir)
    expected_curve = [(epoch, None, None) for epoch in range(11)]
    for epoch in range(11 if y.size else 0):
        expected_curve[epoch] = (epoch, network.loss(x, y), network.accuracy(x, y))
        network.step(x, y)
    assert_same_rows(training.resume_training(spark, data_dir), expected_curve)


def test_learning_rate_sweep_matches_independent_runs(spark, data_dir):
    lake, holdout = (
        to_examples(read_usable_rows(data_dir, table_name))
        for table_name in ("lake_rows", "holdout_rows")
    )
    trials = []
    for learning_rate in (0.0001, 0.001, 0.01) if lake[1].size else ():
        network = Network.stored(data_dir)
        for _ in range(10):
            network.step(*lake, learning_rate)
        trials.append((learning_rate, network.loss(*lake), network.accuracy(*holdout)))
    best_trial = max(trials, key=lambda trial: (trial[2], -trial[0]), default=None)
    expected = [(*trial, trial is best_trial) for trial in trials]
    assert_same_rows(training.learning_rate_sweep(spark, data_dir), expected)


def test_weekly_retraining_matches_single_process(spark, data_dir):
    rows = read_usable_rows(data_dir, "staged_rows")
    network = Network.stored(data_dir)
    expected = []
    for week, week_rows in rows.groupby(
        rows.ingested_at.dt.tz_localize(None).dt.to_period("W")
    ):
        x, y = to_examples(week_rows)
        metrics_before = network.accuracy(x, y), network.loss(x, y)
        network.reset_optimizer()
        for _ in range(3):
            network.step(x, y)
        expected.append(
            (week.start_time.date(), len(y), *metrics_before, network.loss(x, y))
        )
    assert_same_rows(training.weekly_warm_start(spark, data_dir), expected)


def test_train_job_fits_training_data(spark, delivered_dir):
    lake = read_usable_rows(delivered_dir, "lake_rows")
    network = Network.from_table(training.train_job(spark, delivered_dir))
    assert network.flat().size == 163
    assert (
        network.accuracy(*to_examples(lake)) >= nearest_mean_accuracy(lake, lake) - 0.05
    )


def test_train_validate_job_generalizes_to_holdout(spark, delivered_dir):
    lake = read_usable_rows(delivered_dir, "lake_rows")
    holdout = read_usable_rows(delivered_dir, "holdout_rows")
    result = training.train_validate_job(spark, delivered_dir).toPandas()
    accuracy = (result.predicted == result.target).mean()
    assert sorted(result.row_id) == sorted(holdout.row_id)
    assert set(result.accuracy) == {accuracy}
    assert accuracy >= nearest_mean_accuracy(lake, holdout) - 0.05


def test_wide_classifier_meets_nearest_centroid_baseline(spark, delivered_dir):
    rows = read_usable_rows(delivered_dir, "wide_rows", 5)
    holdout = read_usable_rows(delivered_dir, "wide_holdout", 5)
    result = training.train_wide_classifier(spark, delivered_dir).toPandas()
    assert sorted(result.row_id) == sorted(holdout.row_id)
    assert (result.predicted == result.target).mean() >= nearest_mean_accuracy(
        rows, holdout
    )


def test_warm_start_learns_from_new_rows(spark, delivered_dir):
    staged = read_usable_rows(delivered_dir, "staged_rows")
    lake = pd.read_parquet(f"{delivered_dir}/lake_rows.parquet")
    new_rows = staged[~staged.row_id.isin(lake.row_id)]
    holdout = read_usable_rows(delivered_dir, "holdout_rows").sort_values("row_id")
    result = (
        training.warm_start_training(spark, delivered_dir)
        .toPandas()
        .sort_values("row_id")
    )
    base_predictions = Network.stored(delivered_dir).predict(to_examples(holdout)[0])
    assert list(result.predicted_before) == list(base_predictions)
    accuracy = (result.predicted_after == result.target).mean()
    assert accuracy >= nearest_mean_accuracy(new_rows, holdout) - 0.05


def test_daily_run_deploys_next_version_with_acceptable_accuracy(spark, delivered_dir):
    dataset = read_usable_rows(delivered_dir, "staged_rows").dropna(subset="source_id")
    holdout = read_usable_rows(delivered_dir, "holdout_rows")
    result = training.daily_run_job(spark, delivered_dir).toPandas()
    assert sorted(result.row_id) == sorted(holdout.row_id)
    assert set(zip(result.model_version, result.deployed)) == {(9, True)}
    accuracy = (result.predicted == result.target).mean()
    assert accuracy >= nearest_mean_accuracy(dataset, holdout) - 0.05


def test_daily_retraining_deploys_unless_accuracy_regresses(spark, delivered_dir):
    staged = read_usable_rows(delivered_dir, "staged_rows")
    holdout = read_usable_rows(delivered_dir, "holdout_rows")
    delivery_days = 1 + sum(
        (staged.ingested_at >= start_time).astype(int)
        for start_time in training.DELIVERY_STARTS
    )
    runs = training.daily_retrain_job(spark, delivered_dir).toPandas().groupby("run_no")
    assert runs.size().to_dict() == dict.fromkeys((1, 2, 3), len(holdout))
    serving_version = 1
    for run_no, rows in runs:
        accuracy_before, accuracy_after = (
            rows[["predicted_before", "predicted_after"]].eq(rows.target, axis=0).mean()
        )
        alert = accuracy_before - accuracy_after > 0.02
        expected = (
            serving_version,
            8 + run_no,
            alert,
            not alert and accuracy_after >= 0.8,
        )
        assert set(
            zip(rows.base_version, rows.model_version, rows.alert, rows.deployed)
        ) == {expected}
        serving_version = 8 + run_no if expected[-1] else serving_version
        assert (
            run_no == 2
            or accuracy_after
            >= nearest_mean_accuracy(staged[delivery_days == run_no], holdout) - 0.05
        )


@pytest.mark.parametrize(
    ("query", "holdout", "n_classes"),
    [
        (training.train_validate_job, "holdout_rows", 3),
        (training.warm_start_training, "holdout_rows", 3),
        (training.daily_run_job, "holdout_rows", 3),
        (training.train_wide_classifier, "wide_holdout", 5),
    ],
)
def test_every_usable_validation_row_is_classified(
    spark, data_dir, query, holdout, n_classes
):
    result = query(spark, data_dir).toPandas()
    assert sorted(result.row_id) == sorted(
        read_usable_rows(data_dir, holdout, n_classes).row_id
    )
    assert result.notna().all(axis=None)

"""Tests that training is numerically correct and independent of cluster configuration."""

import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pytest import approx

from coldframe import session
from coldframe.estimator import DenseClassifier
from coldframe.jobs import training
from coldframe.model import kernels
from coldframe.model.classifier import ModelError
from coldframe.operators import averaging, batching, blocks, lockstep
from coldframe.operators.averaging import Schedule
from coldframe.schema import FLOWER_CLASSES, FLOWER_FEATURES
from coldframe.sources.files import RecordLog
from coldframe.sources.model_store import ModelAddress
from tests.support import (
    Stop,
    make_flower_rows,
    load_model_versions,
    random_model,
    collect_sorted,
    rule_based_model,
    fail_once,
)
from tests.textbook import Network, to_examples, split_into_chunks, shuffle_rows


def test_gradient_matches_finite_differences():
    model = random_model()
    rng = np.random.default_rng(0)
    inputs = rng.normal(0, 2, (4, 30))
    targets = rng.integers(0, 3, 30)
    perturbations = 1e-6 * np.eye(model.parameters.size)
    loss_plus, loss_minus = (
        kernels.backpropagate(
            model.parameters + sign * perturbations, model.widths, inputs, targets
        )[0]
        for sign in (1, -1)
    )
    _, gradient, _ = kernels.backpropagate(
        model.parameters, model.widths, inputs, targets
    )
    assert gradient == approx((loss_plus - loss_minus) / 2e-6, abs=1e-6)
    assert np.count_nonzero(gradient) > 100


@pytest.mark.parametrize("seed", range(5))
def test_initial_weights_are_within_bounds_and_no_layer_is_dead(spark, seed):
    df = make_flower_rows(spark, [0, 1, 2])
    model = averaging.init_classifier(df, FLOWER_CLASSES, seed=seed)
    assert (model.widths, model.features) == ((4, 8, 8, 4, 3), FLOWER_FEATURES)
    assert all(
        np.abs(layer).max() <= (layer.shape[1] - 1) ** -0.5 for layer in model.layers
    )
    inputs = np.array(df.select(*FLOWER_FEATURES).collect()).T
    for activations in kernels.forward_pass(model.layers, inputs)[1:-1]:
        assert (activations > 0).sum(axis=0).min() >= 2


def test_minibatch_training_is_independent_of_partitioning_and_tree_depth(
    spark, settings, monkeypatch
):
    df = make_flower_rows(spark, [0, 1, 2, 2] * 25)
    baseline_model = lockstep.train_minibatches(
        df.coalesce(1), random_model(), 3, 1, 0.01
    )
    settings({"spark.sql.shuffle.partitions": "11"})
    monkeypatch.setattr(session, "ROWS_PER_FULL_TASK", 1)
    monkeypatch.setattr(lockstep, "MIN_ROWS_PER_TASK", 1)
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    tree_reduced_model = lockstep.train_minibatches(
        df.repartition(5), random_model(), 3, 1, 0.01
    )
    assert tree_reduced_model.parameters == approx(baseline_model.parameters, abs=1e-9)


def test_data_parallel_training_matches_single_process_on_global_batches(
    spark, tmp_path
):
    df = make_flower_rows(spark, [0, 1, 2] * 7)
    initial_address = ModelAddress(f"{tmp_path}/store", "m").save(spark, random_model())
    trained = training.train_as_workers(
        spark, df, initial_address.at(2), initial_address, batch_size=4, epochs=2
    )

    network = Network.from_table(initial_address.parameters(spark))
    shuffled_df = shuffle_rows(df.toPandas())
    for batch in split_into_chunks(shuffled_df.iloc[[*range(21), 0]], 8) * 2:
        network.step(*to_examples(batch))
    assert Network.from_table(trained.parameters(spark)).flat() == approx(
        network.flat(), abs=1e-9
    )


def test_fixed_shard_training_is_independent_of_shard_stacking(
    spark, settings, monkeypatch
):
    df = make_flower_rows(spark, [0, 1, 2, 2] * 25)
    schedule = Schedule(epochs=2, batch_size=4, shard_rows=9)
    distributed_model = averaging.train_in_key_order(df, random_model(), schedule)
    settings({"spark.sql.shuffle.partitions": "1"})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(averaging, "VALUES_PER_STACK", 3 * 9 * 4)
    stacked_model = averaging.train_in_key_order(df, random_model(), schedule)
    assert stacked_model.parameters == approx(distributed_model.parameters, abs=1e-9)


def test_shuffle_key_preserves_rows_and_distributes_duplicates_evenly(
    spark, monkeypatch
):
    df = spark.range(30_000).selectExpr("greatest(id, 9999) x")
    keyed_rows = collect_sorted(batching.with_shuffle_key(df))
    values, shuffle_keys = np.array(keyed_rows).T
    assert values.tolist() == [max(number, 9999) for number in range(30_000)]
    assert all(
        0.2 < np.mean(values[shuffle_keys % 60 == shard] == 9999) < 0.47
        for shard in range(60)
    )
    monkeypatch.setattr(batching, "COPIES_PER_RUN", 700)
    assert collect_sorted(batching.with_shuffle_key(df.repartition(3))) == keyed_rows


def test_random_shard_training_matches_sequential_reference_for_given_epochs(
    spark, tmp_path
):
    df = make_flower_rows(spark, [0, 1, 2, 2] * 25)
    initial_address = ModelAddress(f"{tmp_path}/store", "m").save(spark, random_model())
    schedule = Schedule(epochs=3, batch_size=4, shard_rows=20, averagings=1)
    trained = training.train(
        spark, df, initial_address.at(2), initial_address, schedule=schedule
    )

    examples_df = df.selectExpr(
        *(f"float({name}) {name}" for name in FLOWER_FEATURES), "target"
    )
    shuffled_df = batching.with_shuffle_key(examples_df).toPandas().sort_values("lot")
    shards = [
        shard.drop(columns="lot")
        for _, shard in shuffled_df.groupby(shuffled_df.lot % 5)
    ]
    replicas = [Network.from_table(initial_address.parameters(spark)) for _ in shards]
    for replica, shard in zip(replicas, shards):
        for batch in split_into_chunks(shard, 4) * 3:
            replica.step(*to_examples(batch))
    mean_parameters = np.average(
        [replica.flat() for replica in replicas], 0, list(map(len, shards))
    )
    assert len({len(shard) // 4 for shard in shards}) > 1
    assert Network.from_table(trained.parameters(spark)).flat() == approx(
        mean_parameters, abs=1e-9
    )


def test_averaging_unequal_shards_preserves_parameters_at_negligible_learning_rate(
    spark,
):
    schedule = Schedule(learning_rate=1e-300, epochs=3, shard_rows=64)
    trained = averaging.train(
        make_flower_rows(spark, [0, 1, 2] * 111), random_model(), schedule
    )
    assert trained.parameters == approx(random_model().parameters, abs=1e-12)


def test_model_is_identical_across_task_counts(spark, settings):
    df = make_flower_rows(spark, [0, 1, 2] * 400)
    schedule = Schedule(0.01, 20, 16, shard_rows=100)
    multi_task_model = averaging.train_from_scratch(
        df.repartition(5), FLOWER_CLASSES, schedule
    )
    settings({"spark.sql.shuffle.partitions": "1"})
    single_task_model = averaging.train_from_scratch(
        df.coalesce(1), FLOWER_CLASSES, schedule
    )
    assert np.array_equal(multi_task_model.parameters, single_task_model.parameters)


@pytest.mark.parametrize("train", [averaging.train, averaging.train_in_key_order])
def test_training_recovers_from_lost_cache_and_shuffle_files(spark, monkeypatch, train):
    df = make_flower_rows(spark, [0, 1, 2] * 1500)
    schedule = Schedule(epochs=3)
    baseline_model = train(df, random_model(), schedule)
    original_sum = blocks.CachedBlocks.sum_per_batch
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def sum_after_executor_loss(self, *args):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return original_sum(self, *args)

    monkeypatch.setattr(blocks.CachedBlocks, "sum_per_batch", sum_after_executor_loss)
    recovered_model = train(df, random_model(), schedule)
    assert recovered_model.parameters == approx(baseline_model.parameters, abs=1e-12)


def test_pickled_model_runs_without_coldframe_installed(tmp_path):
    script = (
        "import pickle, sys; sys.modules['coldframe'] = None; "
        "print(pickle.load(sys.stdin.buffer).predict([[2], [0], [0], [0]]))"
    )
    pickled_model = cloudpickle.dumps(rule_based_model())
    output = subprocess.check_output(
        [sys.executable, "-c", script], input=pickled_model, cwd=tmp_path
    )
    assert output.strip() == b"[2]"


def test_interrupted_run_resumes_without_repeating_an_epoch(
    spark, tmp_path, monkeypatch
):
    df = make_flower_rows(spark, [0, 1, 2] * 5)
    initial_address = ModelAddress(f"{tmp_path}/store", "m").save(spark, random_model())

    def run(checkpoint_dir, version):
        path = f"{tmp_path}/{checkpoint_dir}"
        return collect_sorted(
            training.train_resumably(
                spark, df, path, initial_address, initial_address.at(version), 3
            )
        )

    expected = run("whole", 2)
    for _ in range(2):
        fail_once(monkeypatch, RecordLog, "write", after=True)
        with pytest.raises(Stop):
            run("stopped", 3)
    assert RecordLog(spark, f"{tmp_path}/stopped").last_number() == 1
    assert run("stopped", 3) == expected
    assert np.array_equal(
        initial_address.at(2).load(spark).parameters,
        initial_address.at(3).load(spark).parameters,
    )


def test_warm_start_adds_a_version_and_requires_matching_features(spark, tmp_path):
    address = ModelAddress(f"{tmp_path}/store", "m")
    initial_address = address.save(spark, random_model())
    df = make_flower_rows(spark, [0, 1, 2])
    unchanged = training.train_on_unseen(spark, df, df, address, initial_address)
    trained = training.train(
        spark, df, address, initial_address, schedule=Schedule(epochs=1)
    )
    assert (unchanged.version, trained.version) == (2, 3)
    v1_params, v2_params, v3_params = (
        model.parameters for model in load_model_versions(spark, address)
    )
    assert np.array_equal(v1_params, random_model().parameters) and np.array_equal(
        v1_params, v2_params
    )
    assert np.abs(v3_params - v1_params).max() == approx(0.001)
    with pytest.raises(ModelError, match="takes 4 features"):
        training.train(spark, df.drop("petal_width"), address, initial_address)


def test_estimator_can_be_tuned_by_spark(spark):
    df = make_flower_rows(spark, [0, 1, 2] * 60).withColumnRenamed("target", "label")
    estimator = DenseClassifier(labelCol="label", epochs=60, averagings=1)
    grid = ParamGridBuilder().addGrid(estimator.learning_rate, [1e-7, 0.02]).build()
    evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
    search = TrainValidationSplit(
        estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator
    )
    low_lr_accuracy, high_lr_accuracy = search.fit(df).validationMetrics
    assert low_lr_accuracy < high_lr_accuracy == 1.0


def test_estimator_and_model_support_pipeline_persistence(spark, tmp_path):
    df = make_flower_rows(spark, [0, 1, 2])
    estimator = DenseClassifier(
        inputCols=["petal_length"], predictionCol="guess", epochs=2
    )
    Pipeline(stages=[estimator]).save(f"{tmp_path}/untrained")
    pipeline_model = Pipeline.load(f"{tmp_path}/untrained").fit(df)
    pipeline_model.save(f"{tmp_path}/trained")
    scored_df = PipelineModel.load(f"{tmp_path}/trained").transform(df)
    assert pipeline_model.stages[0].classifier.widths == (1, 2, 2, 1, 3)
    assert "guess" in scored_df.columns
    assert collect_sorted(scored_df) == collect_sorted(pipeline_model.transform(df))

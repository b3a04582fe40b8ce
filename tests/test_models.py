"""Tests for model scoring, storage and release."""

import math
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col
from pytest import approx

from coldframe.functions.classes import argmax_class, cross_entropy
from coldframe.jobs import serving, validation
from coldframe.model.classifier import Classifier, ModelError
from coldframe.operators import requests
from coldframe.operators.examples import feature_vector
from coldframe.operators.gate import Thresholds, validate_versions
from coldframe.operators.scoring import score_rows, score_vectors
from coldframe.schema import FLOWER_CLASSES
from coldframe.queries.catalog import QUERIES
from coldframe.sources import model_store
from coldframe.sources.frames import from_pandas, from_rows
from coldframe.sources.model_store import ModelAddress, ModelStore
from coldframe.sources.releases import ReleaseStore
from coldframe.sources.tables import read_table
from tests.support import (
    make_flower_rows,
    load_model_versions,
    random_model,
    collect_sorted,
    rule_based_model,
)


def test_argmax_picks_first_tie_and_loss_is_finite_for_large_logits(spark):
    cases = [(0, [1000.0, 0.0, 0.0]), (1, [1.0, 3.0, 3.0]), (2, [4000.0, 0.0, -1000.0])]
    logits, target = col("logits"), col("target")
    result_df = from_rows(spark, cases, "target long, logits array<double>").select(
        target, argmax_class(logits), cross_entropy(logits, target, 3)
    )
    tied_loss = approx(math.log(2 + math.e**-2))
    assert collect_sorted(result_df) == [(0, 0, 0.0), (1, 1, tied_loss), (2, 0, 5000.0)]


def test_inlined_and_matrix_scoring_agree(spark):
    feature_names = ("a.b", "size (cm)", "c`d", "e")
    values = np.random.default_rng(0).normal(0, 50, (200, 4)).tolist()
    values += [
        [invalid, 1.0, 1.0, 1.0] for invalid in (None, math.nan, -math.inf, 1e39)
    ]
    df = from_pandas(spark, dict(zip(feature_names, zip(*values))))
    model = random_model()
    inlined_rows = score_rows(df, model).collect()
    matrix_rows = score_vectors(
        df.withColumn("v", feature_vector(feature_names)), model, "v"
    ).collect()
    assert [row.class_name for row in inlined_rows] == [
        row.class_name for row in matrix_rows
    ]
    assert np.allclose(
        [row.logits for row in inlined_rows[:200]],
        [row.logits for row in matrix_rows[:200]],
    )
    assert [row.logits for row in inlined_rows[200:] + matrix_rows[200:]] == [None] * 8


def test_model_feature_order_overrides_column_order(spark):
    model = rule_based_model(features=("d", "a", "b", "c"))
    df = from_pandas(
        spark, {"a": [0.0], "b": [0.0], "c": [0.0], "d": [2.0], "note": ["x"]}
    )
    assert score_rows(df, model).first().class_name == "virginica"
    with pytest.raises(ModelError, match="needs the columns \\['d'\\]"):
        score_rows(df.drop("d"), model)


def test_model_round_trips_exactly_and_overwrite_affects_one_version(spark, tmp_path):
    address = ModelAddress(f"{tmp_path}/store", "odd name/1")
    original = random_model(2, ("no", "yes"), features=("y (cm)", "x"), origin="a test")
    assert address.save(spark, original, original).version == 2
    address.at(2).save(spark, random_model(seed=2))
    loaded = address.at(1).load(spark)
    assert (loaded.classes, loaded.features) == (original.classes, original.features)
    assert loaded.origin == "a test"
    assert np.array_equal(loaded.parameters, original.parameters)
    assert np.array_equal(
        address.load(spark).parameters, random_model(seed=2).parameters
    )
    assert [model.version for model in load_model_versions(spark, address)] == [1, 2]


def test_rejects_mismatched_layer_shapes(spark, tmp_path):
    with pytest.raises(ModelError, match="layer 2"):
        Classifier.from_layers([[[1.0]], [[1.0, 1.0]]], [[0.0], [0.0]], classes=("a",))
    store = ModelStore(spark, f"{tmp_path}/store")
    store.save("m", [random_model()])
    with pytest.raises(Exception, match="m version 1 do not fit"):
        store.save_table(store.table().withColumn("w3", col("w1")))
    assert np.array_equal(store.load("m").parameters, random_model().parameters)


@pytest.mark.parametrize(
    "name",
    [
        "validate_deploy_job",
        "compare_versions",
        "score_requested_version",
        "replay_requests_as_of",
    ],
)
def test_versions_exceeding_parameter_limit_are_loaded_in_batches(
    spark, tables_root, monkeypatch, name
):
    data_dir = f"{tables_root}/sf0.001"
    unbatched_rows = collect_sorted(QUERIES[name](spark, data_dir))
    monkeypatch.setattr(model_store, "MAX_LOADED_PARAMETERS", 3 * 163)
    assert (
        len(
            ModelStore(spark, f"{data_dir}/model_store.parquet").version_groups(
                "flower"
            )
        )
        == 3
    )
    assert collect_sorted(QUERIES[name](spark, data_dir)) == unbatched_rows


def test_validation_raises_on_missing_or_incompatible_model(spark, tmp_path):
    address = ModelAddress(f"{tmp_path}/store", "m")
    holdout_df = make_flower_rows(spark, [0])
    with pytest.raises(ModelError, match="any version of model 'm'"):
        validation.validate(spark, holdout_df, address)
    address.save(spark, random_model(5))
    with pytest.raises(ModelError, match="version 7"):
        validation.validate(spark, holdout_df, address.at(7))
    with pytest.raises(ModelError, match="takes 5 features, but got 4"):
        validation.validate(spark, holdout_df, address)


def test_validation_thresholds_are_inclusive(spark):
    counts = [
        ("m", version, 1000, n)
        for version, n in enumerate([799, 800, 900, 880, 879], 1)
    ]
    schema = "model_name string, model_version long, n_rows long, n_correct long"
    validated_df = validate_versions(from_rows(spark, counts, schema))
    assert collect_sorted(
        validated_df.select("model_version", "alert", "valid", "promoted")
    ) == [
        (1, False, False, False),
        (2, False, True, False),
        (3, False, True, False),
        (4, False, True, True),
        (5, True, False, False),
    ]


def test_release_alerts_once_and_keeps_deployment_when_no_version_is_valid(
    spark, tmp_path
):
    address = ModelAddress(f"{tmp_path}/store", "m")
    releases_dir = f"{tmp_path}/releases"
    release_store = ReleaseStore(spark, releases_dir)
    holdout_df = make_flower_rows(spark, [0, 1, 2, 2])
    address.save(
        spark, rule_based_model(), rule_based_model(), rule_based_model(shift=1)
    )
    with pytest.raises(ModelError, match="no deployment"):
        serving.score_deployed(
            spark, holdout_df, releases_dir, "m", f"{tmp_path}/scores"
        )
    for thresholds in (Thresholds(), Thresholds(min_accuracy=1.5)):
        validation.release(spark, holdout_df, address, releases_dir, thresholds)
        assert release_store.deployment("m").version == 2
        assert collect_sorted(release_store.alerts()) == [("m", 3, 0.5, 1.0)]

    validation.deploy(spark, address.at(1), releases_dir)
    scores_df = serving.score_deployed(
        spark, holdout_df, releases_dir, "m", f"{tmp_path}/scores"
    )
    assert collect_sorted(scores_df.select("model_version", "predicted")) == [
        (1, 0),
        (1, 1),
        (1, 2),
        (1, 2),
    ]


def test_overwriting_stored_version_does_not_change_deployed_model(spark, tmp_path):
    address = ModelAddress(f"{tmp_path}/store", "m", 1)
    releases_dir = f"{tmp_path}/releases"
    validated = random_model(2, ("no", "yes"), features=("b", "a"))
    for _ in range(2):
        validation.deploy(spark, address.save(spark, validated), releases_dir)
    address.save(spark, random_model())
    deployed = ReleaseStore(spark, releases_dir).require_deployment("m")
    assert (deployed.classes, deployed.features) == (
        validated.classes,
        validated.features,
    )
    assert np.array_equal(deployed.parameters, validated.parameters)
    assert len(list(tmp_path.glob("releases/deployments/m/*.json"))) == 1


def test_metrics_are_upserted_by_version(spark, tmp_path):
    address = ModelAddress(f"{tmp_path}/store", "m")
    releases_dir = f"{tmp_path}/releases"
    address.save(spark, rule_based_model(), rule_based_model(shift=1))
    validation.record_metrics(
        spark, make_flower_rows(spark, [0, 2]), address, releases_dir
    )
    metrics_df = validation.record_metrics(
        spark, make_flower_rows(spark, [0, 0, 0, 2]), address.at(2), releases_dir
    )
    assert collect_sorted(metrics_df.drop("cross_entropy")) == [
        ("m", 1, 2, 1.0),
        ("m", 2, 4, 0.25),
    ]


def test_invalid_requests_return_errors_and_are_quarantined(spark, tmp_path):
    address = ModelAddress(f"{tmp_path}/store", "m").save(spark, rule_based_model())
    # The payloads are synthetic test data.
    request_log = {
        "request_id": [1, 1, 2, 3],
        "payload": [*["[[2,0,0,0],[0,0,0,0]]"] * 2, "[[2]]", None],
    }
    paths = f"{tmp_path}/responses", f"{tmp_path}/quarantine"
    responses_df = serving.answer_requests(
        spark, from_pandas(spark, request_log), address, *paths
    )
    assert collect_sorted(responses_df) == [
        (1, '["virginica","setosa"]', None),
        (2, None, requests.ERROR_MESSAGES["bad_instance"]),
        (3, None, requests.ERROR_MESSAGES["not_json"]),
    ]
    quarantined_df = read_table(spark, paths[1]).select("request_id", "payload")
    assert collect_sorted(quarantined_df) == [(2, "[[2]]"), (3, None)]


def test_replay_selects_model_by_creation_time_not_version_number(spark):
    start = datetime(2025, 3, 1, tzinfo=UTC)
    microsecond = timedelta(microseconds=1)
    creation_times = {3: start, 1: start + 2 * microsecond, 2: start + 2 * microsecond}
    models = [
        replace(rule_based_model(v - 2), version=v, created_at=ts)
        for v, ts in creation_times.items()
    ]
    request_log = {
        "received_at": [start + n * microsecond for n in (-1, 0, 1, 2)],
        "payload": ["[[0,0,0,0]]"] * 4,
    }
    as_of_version = requests.version_at_arrival(
        [(model.created_at, model.version) for model in models]
    )
    responses_df = requests.serve_by_version(
        from_pandas(spark, request_log), models, as_of_version
    ).sort("received_at")
    setosa_response, versicolor_response = (
        f'["{name}"]' for name in FLOWER_CLASSES[:2]
    )
    assert [(row.model_version, row.response) for row in responses_df.collect()] == [
        (None, None),
        (3, versicolor_response),
        (3, versicolor_response),
        (2, setosa_response),
    ]

"""Tests for pipeline orchestration: skips, retries and restarts."""

import numpy as np
import pandas as pd
import pytest

from coldframe.jobs import training
from coldframe.operators.averaging import Schedule
from coldframe.plans.daily import run_daily
from coldframe.plans.experiment import serve_from_csv
from coldframe.plans.refresh import refresh_lake
from coldframe.plans.stages import PipelineRun
from coldframe.sources.dataset import Dataset
from coldframe.sources.frames import from_pandas
from coldframe.sources.model_store import ModelAddress
from coldframe.sources.releases import ReleaseStore
from tests.support import (
    Stop,
    make_flower_rows,
    load_model_versions,
    collect_sorted,
    rule_based_model,
    fail_once,
)

CONVERGING_SCHEDULE = Schedule(learning_rate=0.02, epochs=150, averagings=1)


@pytest.fixture
def daily(spark, tmp_path):
    """Return a function that runs the daily pipeline for a given day and staged row count."""

    def run_pipeline(day, n_rows, schedule=CONVERGING_SCHEDULE, retries=1, **options):
        return run_daily(
            spark,
            staging=make_flower_rows(spark, [n % 3 for n in range(n_rows)]),
            lake=f"{tmp_path}/lake",
            holdout=make_flower_rows(spark, [0, 1, 2]),
            output=ModelAddress(f"{tmp_path}/models", "m"),
            releases=f"{tmp_path}/releases",
            run=PipelineRun(f"{tmp_path}/runs/{day}", retries),
            drift_reports=f"{tmp_path}/drift/{day}",
            schedule=schedule,
            **options,
        )

    return run_pipeline


def test_daily_pipeline_skips_without_new_data_and_deploys_only_valid_models(
    spark, daily, tmp_path
):
    converged_run = daily("monday", 30)
    assert (
        converged_run.model.version,
        converged_run.accuracy,
        converged_run.deployed,
    ) == (1, 1.0, True)
    assert daily("tuesday", 30) is None
    assert Dataset(spark, f"{tmp_path}/lake").snapshot().number == 1

    underfit_run = daily("wednesday", 31, Schedule(learning_rate=1e-9, epochs=1))
    release_store = ReleaseStore(spark, f"{tmp_path}/releases")
    assert (underfit_run.model.version, underfit_run.deployed) == (2, False)
    assert release_store.deployment("m").version == converged_run.model.version
    assert release_store.metrics().count() == 2
    report_df = spark.read.parquet(f"{tmp_path}/drift/wednesday/report")
    assert (
        collect_sorted(report_df.select("n_baseline", "n_current", "drifted"))
        == [(30, 31, False)] * 4
    )


def test_pipeline_warm_starts_from_deployed_model_and_alerts_once_on_accuracy_drop(
    spark, daily, tmp_path
):
    options = {"warm_start": True, "max_drop": 0.02, "min_accuracy": 0.0}
    low_lr_schedule = Schedule(1e-9, epochs=1)
    release_store = ReleaseStore(spark, f"{tmp_path}/releases")
    first_run = daily("monday", 30, **options)
    second_run = daily("tuesday", 31, low_lr_schedule, **options)
    assert (second_run.previous_version, second_run.deployed, second_run.alert) == (
        1,
        True,
        False,
    )
    initial_model, retrained_model = load_model_versions(spark, first_run.model)
    assert retrained_model.parameters == pytest.approx(
        initial_model.parameters, abs=1e-8
    )

    for _ in range(2):
        degraded_run = daily(
            "wednesday", 32, low_lr_schedule, **options | {"warm_start": False}
        )
    assert (degraded_run.model.version, degraded_run.deployed, degraded_run.alert) == (
        3,
        False,
        True,
    )
    assert collect_sorted(release_store.alerts()) == [
        ("m", 3, degraded_run.accuracy, 1.0)
    ]
    assert release_store.deployment("m").version == 2
    assert daily("thursday", 32, on_any_change=True, **options) is None
    assert (
        daily(
            "friday", 29, low_lr_schedule, on_any_change=True, **options
        ).previous_version
        == 2
    )


def test_restarted_pipeline_skips_completed_stages_and_adds_one_version(
    spark, daily, tmp_path, monkeypatch
):
    address = ModelAddress(f"{tmp_path}/models", "m")
    address.at(4).save(spark, rule_based_model())
    fail_once(monkeypatch, training, "train", after=True)
    with pytest.raises(Stop):
        daily("monday", 30, retries=0)
    resumed_run = daily("monday", 30)
    assert resumed_run.deployed and resumed_run == daily("monday", 30)
    assert [model.version for model in load_model_versions(spark, address)] == [4, 5]
    assert Dataset(spark, f"{tmp_path}/lake").snapshot().number == 1


def test_stage_is_retried_only_once(spark, tmp_path):
    attempts = []

    def fail_three_times():
        attempts.append(len(attempts))
        if len(attempts) <= 3:
            raise Stop
        return "done"

    run = PipelineRun(str(tmp_path))
    with pytest.raises(Stop):
        run.stage(spark, "work", fail_three_times)
    assert len(attempts) == 2
    assert [run.stage(spark, "work", fail_three_times) for _ in range(2)] == [
        "done"
    ] * 2
    assert len(attempts) == 4


def test_model_trained_from_csv_serves_csv_class_labels(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    lines = ["a,b,c,size", *["1,1,1,small", "5,6,7,large", "9,9,9,unsure"] * 10]
    (tmp_path / "raw/rows.csv").write_text("\n".join(lines))
    holdout_df = from_pandas(spark, {"c": [7.0], "b": [6.0], "a": [5.0], "target": [1]})
    requests_df = from_pandas(
        spark, {"request_id": [1], "payload": ["[[5,6,7],[1,1,1]]"]}
    )
    options = {
        "label": "size",
        "classes": ("small", "large"),
        "schedule": CONVERGING_SCHEDULE,
    }
    work_dir = str(tmp_path)
    responses_df = serve_from_csv(
        spark, f"{work_dir}/raw", holdout_df, requests_df, work_dir, **options
    )
    assert collect_sorted(responses_df) == [(1, '["large","small"]', None)]
    assert ReleaseStore(spark, f"{tmp_path}/releases").metrics().first().accuracy == 1.0

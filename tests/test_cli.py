"""Tests for the command-line interface."""

from datetime import UTC, datetime

import pytest

from coldframe import cli
from coldframe.sources.model_store import ModelAddress
from tests.support import make_flower_rows, collect_sorted


def run_cli(spark, command):
    return cli.parse(command.split())(spark)


def test_stages_run_individually_from_paths(spark, tmp_path):
    df = make_flower_rows(spark, [0, 1, 2] * 10)
    df.drop("target").write.parquet(f"{tmp_path}/features")
    df.select("row_id", "target").write.parquet(f"{tmp_path}/labels")
    lake_path, model_ref = f"{tmp_path}/lake", f"{tmp_path}/models#m"

    input_args = f"--features {tmp_path}/features --labels {tmp_path}/labels"
    staged_df = run_cli(
        spark,
        f"collect {input_args} --staging {tmp_path}/staged --ingested-at 2025-05-12",
    )
    assert set(staged_df.toArrow()["ingested_at"].to_pylist()) == {
        datetime(2025, 5, 12, tzinfo=UTC)
    }
    (tmp_path / "process.conf").write_text(
        f"--staging {tmp_path}/staged\n--n-files 2\n"
    )
    lake_df = run_cli(spark, f"process @{tmp_path}/process.conf --lake {lake_path}")
    assert len(lake_df.inputFiles()) == 2
    train_args = "--learning-rate 0.02 --epochs 150 --averagings 1 --classes a,b,c"
    address = run_cli(
        spark, f"train --dataset {lake_path} --output {model_ref}@3 {train_args}"
    )
    assert address == ModelAddress(f"{tmp_path}/models", "m", 3)
    assert address.load(spark).classes == ("a", "b", "c")
    assert collect_sorted(
        run_cli(spark, f"validate --holdout {lake_path} --model {model_ref}")
    ) == [(30, 0, 30, 1.0)]


def test_runs_project_query_by_name(spark, delivered_dir, tmp_path):
    path_args = f"--data-dir {delivered_dir} --output {tmp_path}"
    run_cli(spark, f"run-query --name accuracy_per_class {path_args}")
    assert spark.read.parquet(str(tmp_path)).count() == 3


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("process --staging a", "--lake"),
        ("validate --holdout a --model no-name", "--model"),
    ],
)
def test_rejects_invalid_options_before_spark_starts(capsys, command, complaint):
    with pytest.raises(SystemExit):
        cli.parse(command.split())
    assert complaint in capsys.readouterr().err.splitlines()[-1]

"""Tests for per-step gradients: shuffle behavior and handling of duplicate or invalid rows."""

import hashlib
import math
import re

import numpy as np
import pytest

from coldframe.model import kernels
from coldframe.operators import batching, gradients
from coldframe.operators.gradients import gradients_per_step
from coldframe.operators.tally import condense
from coldframe.schema import LAKE_SCHEMA
from coldframe.sources.frames import from_rows
from tests.support import make_flower_rows, random_model, collect_sorted
from tests.test_preparation import digest_order


def test_only_key_target_and_features_are_shuffled(spark):
    steps_df = gradients_per_step(make_flower_rows(spark, [0, 1, 2]), random_model())
    plan = spark._jvm.PythonSQLUtils.explainString(
        steps_df._jdf.queryExecution(), "formatted"
    )
    shuffle_input = re.search(r"\) Exchange\nInput \[\d+\]: (.*)", plan)[1]
    assert re.findall(r"(\w+)#", shuffle_input) == ["row_id", "target", "features"]


@pytest.mark.parametrize(("n_rows", "n_tasks"), [(5, 1), (25, 3), (1000, 8)])
def test_task_count_scales_with_rows_up_to_shuffle_partitions(
    spark, monkeypatch, n_rows, n_tasks
):
    monkeypatch.setattr(batching, "MIN_ROWS_PER_TASK", 10)
    assert (
        batching.shuffle_rows(spark.range(n_rows), "id").rows.rdd.getNumPartitions()
        == n_tasks
    )


@pytest.mark.parametrize("tasks", [1, 7, 8])
def test_contiguous_partitions_preserve_global_order(
    spark, settings, monkeypatch, tasks
):
    settings({"spark.sql.shuffle.partitions": str(tasks)})
    monkeypatch.setattr(batching, "MIN_ROWS_PER_TASK", 1)
    shuffled_df = batching.shuffle_rows(spark.range(5000), "id", contiguous=True).rows
    partitions = shuffled_df.select("position", "id").rdd.glom().collect()
    assert [row for partition in partitions for row in partition] == list(
        enumerate(digest_order(5000))
    )
    assert max(map(len, partitions)) < 1.2 * 5000 / tasks


def test_only_steps_spanning_partitions_emit_partial_gradients(spark, monkeypatch):
    partial_dfs = []

    def condense_spy(*args):
        partial_dfs.append(condense(*args))
        return partial_dfs[-1]

    monkeypatch.setattr(gradients, "condense", condense_spy)
    monkeypatch.setattr(batching, "MIN_ROWS_PER_TASK", 640)
    gradients_per_step(make_flower_rows(spark, [0, 1] * 1280), random_model())
    assert partial_dfs[0].rdd.getNumPartitions() == 4
    assert partial_dfs[0].where("size(gradient) > 1").count() <= 2 * 3


@pytest.mark.parametrize("n_ids", [0, 1, 1001])
def test_steps_include_duplicates_and_exclude_invalid_rows(spark, monkeypatch, n_ids):
    monkeypatch.setattr(batching, "MIN_ROWS_PER_TASK", 200)
    rng = np.random.default_rng(0)
    model = random_model()
    valid_rows = [
        (key - 9, None, *rng.normal(size=4).tolist(), key % 3) for key in range(n_ids)
    ]
    valid_rows += valid_rows[:1] * 300
    invalid_rows = [
        (5, 1, value, 1.0, 1.0, 1.0, 0) for value in (None, math.nan, math.inf, 1e300)
    ]
    invalid_rows += [(None, 1, 1.0, 1.0, 1.0, 1.0, target) for target in (None, -1, 3)]
    results = collect_sorted(
        gradients_per_step(
            from_rows(spark, valid_rows + invalid_rows, LAKE_SCHEMA), model
        )
    )

    valid_rows.sort(key=lambda row: hashlib.md5(f"0:{row[0]}".encode()).hexdigest())
    valid_rows += valid_rows[: len(valid_rows) % 2]
    assert len(results) == math.ceil(len(valid_rows) / 128)
    for step, actual in enumerate(results):
        batch = np.array(
            [row[2:] for row in valid_rows[128 * step :][:128]], np.float32
        )
        inputs = batch[:, :4].T
        targets = batch[:, 4]
        n = len(batch)
        loss, gradient, _ = kernels.backpropagate(
            model.parameters, model.widths, inputs, targets
        )
        assert actual == pytest.approx(
            (step, n, loss / n, np.linalg.norm(gradient) / n), 1e-9
        )


def test_valid_row_with_null_key_is_rejected(spark):
    df = from_rows(spark, [(None, 1, 1.0, 1.0, 1.0, 1.0, 0)], LAKE_SCHEMA)
    with pytest.raises(ValueError, match="1 rows have no row_id"):
        gradients_per_step(df, random_model())

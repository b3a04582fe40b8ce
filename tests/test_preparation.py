"""Edge-case tests for label decoding, example assembly, sharding and batching."""

import hashlib
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from coldframe.functions.classes import class_name
from coldframe.operators import batching
from coldframe.operators.cleaning import union_by_name
from coldframe.operators.examples import assemble_examples
from coldframe.schema import FLOWER_CLASSES, feature_columns
from coldframe.sources.frames import from_pandas, from_rows
from tests.support import collect_sorted


def digest_order(n_rows, seed=0):
    return sorted(
        range(n_rows), key=lambda key: hashlib.md5(f"{seed}:{key}".encode()).hexdigest()
    )


@pytest.mark.parametrize("code", [-1, 3, None, 2**32])
def test_unknown_class_id_returns_null_or_raises_in_strict_mode(spark, code):
    df = from_rows(spark, [(2,), (code,)], "target bigint")
    lenient, strict = (
        class_name(col("target"), FLOWER_CLASSES, is_strict)
        for is_strict in (False, True)
    )
    assert collect_sorted(df.select(lenient)) == [(None,), ("virginica",)]
    with pytest.raises(PySparkException, match="unknown class id"):
        df.select(strict).collect()


def test_examples_preserve_column_order_regardless_of_names(spark):
    schema = "`z (cm)` double, target int, `a.b` int, features double, row_id long, `[c]` double"
    df = from_rows(
        spark, [(0.5, 1, 2, 1e300, 7, None), (0.5, None, 2, 1.0, 8, 1.0)], schema
    )
    examples_df = assemble_examples(df)
    assert examples_df.columns == ["target", "row_id", "features"]
    assert [dtype for _, dtype in examples_df.dtypes] == [
        "bigint",
        "bigint",
        "array<float>",
    ]
    (example,) = examples_df.collect()
    assert example.features[:3] == [0.5, 2.0, math.inf] and math.isnan(
        example.features[3]
    )


def test_feature_columns_exclude_strings_and_timestamps(spark):
    df = spark.range(1).selectExpr("'setosa' species", "now() at", "1.5 x", "0 target")
    assert feature_columns(df) == ("x",)


def test_union_aligns_columns_by_name(spark):
    dfs = from_pandas(spark, {"a": [1, 1], "b": [2, 2]}), from_pandas(
        spark, {"c": [3], "a": [4]}
    )
    assert collect_sorted(union_by_name(*dfs)) == [
        (1, 2, None),
        (1, 2, None),
        (4, None, 3),
    ]


@pytest.mark.parametrize(("tasks", "seed"), [(1, 0), (7, 0), (300, 5)])
def test_shuffled_order_depends_only_on_seed_and_keys(spark, settings, tasks, seed):
    settings({"spark.sql.shuffle.partitions": str(tasks)})
    shuffled = batching.shuffle_rows(spark.range(1000).repartition(3), "id", seed)
    expected = list(enumerate(digest_order(1000, seed)))
    assert collect_sorted(shuffled.rows.select("position", "id")) == expected


def test_shuffle_rejects_null_keys(spark):
    with pytest.raises(ValueError, match="1 rows have no row_id"):
        batching.shuffle_rows(from_pandas(spark, {"row_id": [1, None]}))


@pytest.mark.parametrize(
    ("n_rows", "workers"), [(5, 2), (6, 3), (2, 5), (1, 4), (0, 2)]
)
def test_shards_are_padded_by_repeating_leading_rows(spark, n_rows, workers):
    sharded_df = batching.assign_shards(
        batching.shuffle_rows(spark.range(n_rows), "id"), workers
    )
    shuffled_ids = digest_order(n_rows)
    n_positions = math.ceil(n_rows / workers) * workers
    expected = [
        (p, shuffled_ids[p % n_rows], p % workers, p >= n_rows)
        for p in range(n_positions)
    ]
    assert (
        collect_sorted(sharded_df.select("position", "id", "shard", "padded"))
        == expected
    )


def test_batches_contain_features_and_targets_in_position_order(spark):
    examples_df = assemble_examples(
        spark.range(150).selectExpr("id row_id", "-id x", "id target")
    )
    batches = batching.collect_batches(
        batching.assign_steps(batching.shuffle_rows(examples_df))
    ).collect()
    assert sorted(batch.n_rows for batch in batches) == [11, 11, 64, 64]
    for batch in batches:
        expected_ids = digest_order(150)[batch.shard :: 2][64 * batch.step :][:64]
        assert (batch.targets, batch.features) == (
            expected_ids,
            [[-row_id] for row_id in expected_ids],
        )

"""Scalability tests for query plan shape and partition balance on large tables."""

import re
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    lit,
    spark_partition_id,
    timestamp_seconds,
)

from coldframe.jobs import incremental
from coldframe.operators import changes, joins
from coldframe.operators.cleaning import clean_staged
from coldframe.operators.evaluation import classify_valid_rows
from coldframe.operators.scoring import score_rows
from coldframe.queries import catalog
from coldframe.queries.project import EMBEDDED_DATABASE, table
from coldframe.schema import FLOWER_FEATURES
from coldframe.sources.jdbc import SqlTable
from tests.support import (
    make_flower_rows,
    get_executed_plan,
    random_model,
    collect_sorted,
)

N_ROWS = 60_000


@pytest.fixture
def skewed(spark, many_partitions):
    """Return a DataFrame where a third of the rows have ``row_id`` 0 and the rest are unique."""
    return spark.range(N_ROWS, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id) row_id", "id"
    )


def largest_partition_fraction(df):
    sizes = [n_rows for _, n_rows in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", ["0", "-5", "NULL"])
def test_salted_join_matches_plain_join(spark, skewed, how, hot):
    df = skewed.withColumn("row_id", expr(f"if(row_id = 0, {hot}, row_id)"))
    lookup_df = spark.range(1000).selectExpr("id div 2 AS row_id", "id AS found")
    assert len(joins.find_hot_keys(df, "row_id")) == 1
    joined_df = joins.salted_join(df, lookup_df, "row_id", how)
    assert collect_sorted(joined_df) == collect_sorted(
        df.join(lookup_df, "row_id", how)
    )


def test_find_hot_keys_returns_all_keys_exceeding_task_capacity(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOTTEST_KEYS", 1)
    # Three keys have a quarter of the rows each; a fourth is frequent, but fits into a task.
    key = (
        "CASE WHEN id % 4 < 3 THEN id % 4 WHEN id % 16 = 3 THEN 3 ELSE id END AS row_id"
    )
    assert sorted(
        joins.find_hot_keys(spark.range(400_000).selectExpr(key), "row_id")
    ) == [0, 1, 2]


def test_get_latest_versions_handles_hot_key(skewed):
    staged_df = skewed.withColumn(
        "ingested_at", timestamp_seconds(-F.abs(col("id") - 300))
    )
    latest_df = changes.get_latest_versions(staged_df).select("row_id", "id")
    assert collect_sorted(latest_df) == [
        (0, 300),
        *((n, n) for n in range(N_ROWS) if n % 3),
    ]


@pytest.mark.parametrize("limit", ["MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"])
def test_watermarks_are_broadcast_only_within_size_limits(
    spark, skewed, monkeypatch, limit
):
    now = lit(datetime.now(UTC))
    staged_df = skewed.toDF("source_id", "row_id").withColumn("ingested_at", now)
    watermarks_df = spark.range(50).selectExpr(
        "id source_id", "timestamp(NULL) processed_until"
    )
    broadcast_df = changes.filter_after_watermarks(staged_df, watermarks_df)
    monkeypatch.setattr(joins, limit, 49)
    shuffled_df = changes.filter_after_watermarks(staged_df, watermarks_df)
    assert "Broadcast" in get_executed_plan(
        broadcast_df
    ) and "Broadcast" not in get_executed_plan(shuffled_df)
    assert collect_sorted(broadcast_df) == collect_sorted(shuffled_df)


def test_min_watermark_and_null_watermark_filters_are_pushed_down(
    spark, settings, delivered_dir
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    watermarks_df = spark.range(3).selectExpr(
        "id source_id", "timestamp_seconds(nullif(id, 0)) at"
    )
    staged_df = table(spark, delivered_dir, "staged_rows")
    plan = get_executed_plan(
        changes.filter_after_watermarks(
            staged_df, watermarks_df.toDF("source_id", "processed_until")
        )
    )
    assert re.search(
        r"PushedFilters: .*Or\(GreaterThan\(ingested_at,.*EqualTo\(source_id,0", plan
    )


@pytest.mark.parametrize(
    ("job", "n_scans"), [(incremental.upsert, 1), (incremental.append_unseen, 2)]
)
def test_incremental_jobs_avoid_redundant_staging_scans(spark, tmp_path, job, n_scans):
    staged_df = make_flower_rows(spark, [0] * 100).withColumn(
        "ingested_at", current_timestamp()
    )
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    job(spark, staged_df.limit(50), str(tmp_path))
    assert (
        job(
            spark, staged_df.mapInArrow(count_rows, staged_df.schema), str(tmp_path)
        ).count()
        == 100
    )
    assert n_read.value == 100 * n_scans


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("assemble_examples", 0),
        ("score_wide_table", 0),
        ("validate_job", 1),
        ("confusion_matrix", 1),
        ("dataset_gradient", 1),
        ("shard_examples", 1),
        ("replay_requests_as_of", 1),
        ("worst_predictions", 1),
    ],
)
def test_query_has_single_scan_and_expected_shuffle_count(
    spark, delivered_dir, name, n_shuffles
):
    plan = get_executed_plan(catalog.QUERIES[name](spark, delivered_dir))
    assert (plan.count("FileScan"), plan.count("Exchange ")) == (1, n_shuffles)
    assert not re.search("Join|Cartesian|BatchEvalPython", plan)


def test_worst_predictions_applies_partial_limit_before_shuffle(spark, delivered_dir):
    plan = get_executed_plan(catalog.QUERIES["worst_predictions"](spark, delivered_dir))
    assert re.search("WindowGroupLimit.*Partial", plan.split("Exchange")[1])


def test_small_network_is_evaluated_once_in_jvm_when_filtered(spark, delivered_dir):
    scored_df = score_rows(table(spark, delivered_dir, "lake_rows"), random_model())
    plan = get_executed_plan(scored_df.where("predicted = 1").select("row_id"))
    assert "Python" not in plan and "source_id" not in plan
    assert plan.count("greatest(") == 8 + 8 + 4


@pytest.mark.parametrize("n_extra", [0, 9, 10, 60])
def test_scoring_codegen_stays_below_jit_method_size_limit(spark, tmp_path, n_extra):
    extra_columns = {f"note{i}": lit("text") for i in range(n_extra)}
    make_flower_rows(spark, [0]).withColumns(extra_columns).write.parquet(
        f"{tmp_path}/rows"
    )
    model = random_model(features=FLOWER_FEATURES)
    scored_df = classify_valid_rows(spark.read.parquet(f"{tmp_path}/rows"), model)
    code = spark._jvm.PythonSQLUtils.explainString(
        scored_df._jdf.queryExecution(), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


@pytest.mark.parametrize("hot", ["7", "NULL"])
@pytest.mark.parametrize("split_by", ["row_id", "source_id"])
def test_jdbc_partitions_are_balanced_with_hot_key_and_clustered_ids(
    spark, hot, split_by
):
    df = spark.range(N_ROWS, numPartitions=1).selectExpr(
        "if(id < 30000, 4 * id, 1000000000000 + id) row_id",
        f"if(id % 3 = 0, {hot}, pmod(hash(id), 200)) source_id",
    )
    staging = SqlTable("skewed", EMBEDDED_DATABASE)
    staging.replace(df)
    result_df = staging.read(spark, split_by)
    assert largest_partition_fraction(result_df) < 0.2
    assert collect_sorted(result_df) == collect_sorted(df)


def test_cleaning_pushes_filters_and_column_pruning_to_jdbc(spark):
    staging = SqlTable("pushdown", EMBEDDED_DATABASE)
    staging.replace(spark.range(9).selectExpr("id", "id / 2 x", "now() ingested_at"))
    plan = get_executed_plan(clean_staged(staging.read(spark)))
    assert "*IsNotNull(x)" in plan and "ingested_at" not in plan

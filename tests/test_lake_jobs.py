"""Tests for lake ingestion and maintenance jobs: output, failure recovery and idempotency."""

import math
from datetime import UTC, datetime

import pandas as pd
import pytest
from pyspark.sql.functions import assert_true, col, lit

from coldframe.jobs import incremental, maintenance
from coldframe.queries.project import EMBEDDED_DATABASE
from coldframe.sources.dataset import Dataset
from coldframe.sources.frames import from_rows
from coldframe.sources.jdbc import SqlTable
from coldframe.sources.tables import read_table
from tests.support import Stop, collect_sorted, fail_once

STAGED_SCHEMA = "row_id bigint, source_id bigint, x double, ingested_at timestamp"


def day(day_of_month):
    return datetime(2025, 3, day_of_month, tzinfo=UTC)


def test_failed_write_leaves_dataset_unchanged(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    dataset.replace(spark.range(3))
    with pytest.raises(Exception, match="lost"):
        dataset.replace(
            spark.range(99).where(assert_true(col("id") < 98, "lost").isNull())
        )
    assert collect_sorted(dataset.read()) == [(0,), (1,), (2,)]


def test_append_rejects_stale_snapshot_or_schema_mismatch(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    stale_snapshot = dataset.snapshot()
    dataset.append(spark.range(1), stale_snapshot)
    with pytest.raises(FileExistsError):
        dataset.append(spark.range(1), stale_snapshot)
    with pytest.raises(ValueError, match="columns"):
        dataset.append(spark.range(1).toDF("other"), dataset.snapshot())
    assert collect_sorted(dataset.read()) == [(0,)]


def test_failure_before_watermark_commit_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    watermarks_df = from_rows(
        spark, [(1, day(2)), (2, None)], incremental.WATERMARKS_SCHEMA
    )
    first_batch = [
        (1, 1, 0.0, day(2)),
        (2, 1, 0.0, day(3)),
        (3, 2, 0.0, day(1)),
        (4, 2, None, day(5)),
    ]
    second_batch = [
        (5, 2, 0.0, day(4)),
        (6, 1, 0.0, day(4)),
        (7, 9, 0.0, day(9)),
        (8, 1, 0.0, None),
    ]

    def ingest(rows):
        staged_df = from_rows(spark, rows, STAGED_SCHEMA)
        lake_df = incremental.append_since_marks(
            spark, staged_df, watermarks_df, str(tmp_path)
        )
        return [row_id for row_id, *_ in collect_sorted(lake_df)]

    assert ingest(first_batch) == [2, 3]
    fail_once(monkeypatch, Dataset, "commit")
    with pytest.raises(Stop):
        ingest(first_batch + second_batch)
    assert (
        ingest(first_batch + second_batch)
        == ingest(first_batch + second_batch)
        == [2, 3, 6]
    )


def test_row_staged_in_sql_mid_run_is_ingested_exactly_once(
    spark, tmp_path, monkeypatch
):
    staging_table = SqlTable("moving", EMBEDDED_DATABASE)
    lake_path = str(tmp_path)
    watermarks_df = from_rows(spark, [(1, None)], incremental.WATERMARKS_SCHEMA)
    rows = [(1, 1, 0.0, day(1)), (2, 1, 0.0, day(2))]
    write_watermarks = Dataset.write_side_table
    staging_table.replace(from_rows(spark, rows[:1], STAGED_SCHEMA))

    def write_then_stage_new_row(self, df):
        monkeypatch.undo()
        name = write_watermarks(self, df)
        staging_table.replace(from_rows(spark, rows, STAGED_SCHEMA))
        return name

    monkeypatch.setattr(Dataset, "write_side_table", write_then_stage_new_row)
    assert (
        incremental.append_since_marks(
            spark, staging_table, watermarks_df, lake_path
        ).count()
        == 1
    )
    result_df = incremental.append_since_marks(
        spark, staging_table, watermarks_df, lake_path
    )
    assert collect_sorted(result_df) == [(1, 1, 0.0), (2, 1, 0.0)]


def test_upsert_rewrites_only_files_with_matching_ids(spark, tmp_path, many_partitions):
    lake_path = str(tmp_path)
    initial_df = from_rows(
        spark, [(row_id, 1, 0.0, day(1)) for row_id in range(800)], STAGED_SCHEMA
    )
    incremental.upsert(spark, initial_df, lake_path)
    initial_files = set(tmp_path.glob("*.parquet"))
    updates = [
        (5, 1, 1.0, day(3)),
        (5, 1, 2.0, day(2)),
        (6, 1, 0.0, None),
        (900, 1, 0.0, None),
    ]
    merged_df = incremental.upsert(
        spark, from_rows(spark, updates, STAGED_SCHEMA), lake_path
    )
    assert len(initial_files) == 8
    assert len(initial_files - set(tmp_path.glob("*.parquet"))) == 1
    assert merged_df.count() == 801
    changed_df = merged_df.where("outcome != 'unchanged'")
    assert collect_sorted(changed_df) == [
        (5, 1, 1.0, "updated"),
        (900, 1, 0.0, "inserted"),
    ]

    rerun_df = incremental.upsert(
        spark, from_rows(spark, updates, STAGED_SCHEMA), lake_path
    )
    assert collect_sorted(rerun_df) == collect_sorted(
        merged_df.withColumn("outcome", lit("unchanged"))
    )
    assert read_table(spark, lake_path).columns == ["row_id", "source_id", "x"]


def test_upsert_rejects_duplicate_ids_in_lake(spark, tmp_path):
    lake_path = str(tmp_path)
    rows = [(1, 1, 1.0, None), (1, 1, 2.0, None), (2, 1, 0.0, None)]
    initial_df = incremental.append_unseen(
        spark, from_rows(spark, rows, STAGED_SCHEMA).coalesce(1), lake_path
    )
    with pytest.raises(Exception, match="row_id 1 is stored more than once"):
        incremental.upsert(
            spark, from_rows(spark, [(2, 1, 5.0, None)], STAGED_SCHEMA), lake_path
        )
    assert collect_sorted(read_table(spark, lake_path)) == collect_sorted(initial_df)


def test_compaction_preserves_rows_and_metadata_and_lists_only_superseded_files(
    spark, tmp_path
):
    lake_path = f"{tmp_path}/lake"
    dataset = Dataset(spark, f"{tmp_path}/lake")
    for first_id in (0, 8):
        dataset.append(
            spark.range(first_id, first_id + 8).toDF("row_id"),
            dataset.snapshot(),
            at=first_id,
        )

    compacted_df = maintenance.compact(spark, lake_path)
    assert collect_sorted(compacted_df) == [(row_id,) for row_id in range(16)]
    assert (len(compacted_df.inputFiles()), dataset.snapshot().notes) == (1, {"at": 8})
    assert collect_sorted(maintenance.list_superseded(spark, lake_path, keep=1)) == []
    ((superseded_path,),) = collect_sorted(
        maintenance.list_superseded(spark, lake_path, keep=0)
    )
    assert collect_sorted(spark.read.parquet(superseded_path)) == collect_sorted(
        compacted_df
    )

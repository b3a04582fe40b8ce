"""Tests for pandas, Parquet, CSV and JDBC sources."""

import math
import subprocess
import sys
from contextlib import suppress
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from coldframe.queries.project import EMBEDDED_DATABASE, sql_table
from coldframe.session import materialize, new_scratch_path, temporary_table
from coldframe.sources import csv, files, parquet
from coldframe.sources.dataset import Dataset
from coldframe.sources.files import RecordLog
from coldframe.sources.frames import from_pandas, from_rows
from coldframe.sources.jdbc import SqlTable
from coldframe.sources.parquet import (
    read_parquet_tree,
    rebalance,
    replace_parquet,
    count_rows_per_file,
)
from coldframe.sources.swaps import SwapArea
from coldframe.sources.tables import read_table, overwrite_table
from tests.support import Stop, get_executed_plan, collect_sorted


def test_from_pandas_infers_schema_and_converts_missing_values_to_null(spark):
    pandas_df = pd.DataFrame(
        {
            "code": pd.Series([1, None], dtype="Int8"),
            "sepal length (cm)": [5.1, math.nan],
            "species": pd.Categorical(["sétosa", None]),
            "seen": pd.to_datetime(["2025-03-30 01:30:00.000007", None]),
        }
    )
    df = from_pandas(spark, pandas_df)
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "timestamp",
    ]
    assert [list(row.values()) for row in df.toArrow().to_pylist()] == [
        [1, 5.1, "sétosa", datetime(2025, 3, 30, 1, 30, 0, 7, tzinfo=UTC)],
        [None] * 4,
    ]


def test_read_parquet_tree_unions_by_name_and_ignores_other_files(spark, tmp_path):
    (tmp_path / "a" / "b").mkdir(parents=True)
    pd.DataFrame({"x": [1], "y": [2]}).to_parquet(tmp_path / "top.parquet")
    pd.DataFrame({"y": [4], "x": [3]}).to_parquet(tmp_path / "a" / "swapped.parquet")
    pd.DataFrame({"x": [5, 5]}).to_parquet(tmp_path / "a" / "b" / "narrow.parquet")
    pd.DataFrame({"x": [6]}).to_parquet(tmp_path / "old.parquet.bak")
    (tmp_path / "notes.txt").write_text("not data")
    combined_df = read_parquet_tree(spark, str(tmp_path)).select("x", "y")
    assert collect_sorted(combined_df) == [(1, 2), (3, 4), (5, None), (5, None)]


def test_missing_or_corrupt_dataset_fails_fast(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_table(spark, f"{tmp_path}/nowhere")
    (tmp_path / "broken.parquet").write_text(
        "made up for the test: this is not Parquet"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_table(spark, str(tmp_path))


def test_second_write_replaces_the_first(spark, tmp_path):
    replace_parquet(rebalance(spark.range(100), 5), str(tmp_path))
    written_df = replace_parquet(
        rebalance(spark.range(2, numPartitions=1), 4), str(tmp_path)
    )
    assert collect_sorted(written_df) == [(0,), (1,)]
    assert sorted(
        n_rows for _, n_rows in collect_sorted(count_rows_per_file(written_df, 4))
    ) == [0, 0, 1, 1]


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="thesis.txt"):
        replace_parquet(spark.range(1), str(tmp_path))
    assert (tmp_path / "thesis.txt").exists()


def test_overwrite_can_read_from_its_target_path(spark, tmp_path):
    path = f"{tmp_path}/my lake"
    original_df = replace_parquet(spark.range(2), path)
    assert collect_sorted(replace_parquet(original_df.where("id > 0"), path)) == [(1,)]
    assert collect_sorted(read_table(spark, path)) == [(1,)]
    assert list(pd.read_parquet(path).id) == [1]
    assert collect_sorted(
        spark.read.parquet(f"{SwapArea(spark, path).change(2)}/old")
    ) == [(0,), (1,)]


def test_failed_overwrite_preserves_existing_rows(spark, tmp_path):
    replace_parquet(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="lost"):
        replace_parquet(
            spark.range(9).where("assert_true(id < 8, 'lost') IS NULL"), str(tmp_path)
        )
    assert collect_sorted(read_table(spark, str(tmp_path))) == [(0,), (1,)]


def _replace_partition(rows, path):
    parquet.overwrite_partitions(rows.selectExpr("id", "1 AS part"), path, ["part"])


def _read_partition(spark, path):
    return parquet.read_partitions(spark, path, "id long, part int", ["part"]).select(
        "id"
    )


def _replace_dataset(rows, path):
    Dataset(rows.sparkSession, path).replace(rows)


def _replace_files(rows, path):
    dataset = Dataset(rows.sparkSession, path)
    snapshot = dataset.snapshot()
    file_names = [file.name for file in Path(path).glob("*.parquet")]
    dataset.append(rows.coalesce(2), snapshot, file_names)


@pytest.mark.parametrize(
    ("write", "read", "n_renames"),
    [
        (replace_parquet, read_table, 3),
        (_replace_partition, _read_partition, 3),
        (_replace_dataset, read_table, 4),
        (_replace_files, read_table, 6),
    ],
)
def test_overwrite_is_atomic_when_any_rename_fails(
    spark, tmp_path, monkeypatch, write, read, n_renames
):
    old_df = spark.range(8, numPartitions=8)
    new_df = spark.range(8, 16, 1, 8)
    original_move = files.move
    results = []
    for fail_at in range(n_renames + 1):
        path, rename_counter = f"{tmp_path}/{fail_at}", count()
        write(old_df, path)

        def move_or_fail(*args):
            if next(rename_counter) == fail_at:
                raise Stop
            original_move(*args)

        with monkeypatch.context() as patch, suppress(Stop):
            patch.setattr(files, "move", move_or_fail)
            write(new_df, path)
            assert next(rename_counter) == n_renames == fail_at
        results.append(collect_sorted(read(spark, path)))
    assert results[0] == collect_sorted(old_df) and results[-1] == results[
        -2
    ] == collect_sorted(new_df)
    assert all(rows in (results[0], results[-1]) for rows in results)


def test_csv_schema_is_inferred_from_all_rows_of_all_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n,"gap (cm)",a.b\n1,1,1\n\n2,NA,2\r\n')
    (tmp_path / "b.csv").write_text('n,"gap (cm)",a.b\n3, 3 ,"x, ""y"""\n')
    (tmp_path / "c.csv").write_text('n,"gap (cm)",a.b\n')
    df = csv.read_csv(spark, str(tmp_path))
    assert df.dtypes == [("n", "bigint"), ("gap (cm)", "double"), ("a.b", "string")]
    assert collect_sorted(df) == [(1, 1.0, "1"), (2, None, "2"), (3, 3.0, 'x, "y"')]


def test_header_only_csv_returns_empty_dataframe(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n")
    df = csv.read_csv(spark, str(tmp_path))
    assert (df.columns, collect_sorted(df)) == (["x", "y"], [])


def test_csv_row_with_extra_fields_fails_by_default(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n1,2,3\n")
    with pytest.raises(PySparkException, match="too many fields: 1,2,3"):
        csv.read_csv(spark, str(tmp_path)).collect()
    assert collect_sorted(csv.read_csv(spark, str(tmp_path), "more")) == [
        (1, 2, None),
        (1, 2, "3"),
    ]


def test_csv_files_with_reordered_headers_are_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",a,b\n0,1,2\n")
    (tmp_path / "b.csv").write_text('"","a",b\n0,1,2\n')
    assert collect_sorted(csv.read_csv(spark, str(tmp_path))) == [(0, 1, 2)] * 2
    (tmp_path / "c.csv").write_text(",b,a\n0,2,1\n")
    with pytest.raises(PySparkException, match="expected the header"):
        csv.read_csv(spark, str(tmp_path))


def test_csv_bigint_overflow_widens_column_to_double(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"a,b\n1,1\n{2**63},{2**63 - 1}\n")
    df = csv.read_csv(spark, str(tmp_path))
    assert df.dtypes == [("a", "double"), ("b", "bigint")]
    assert collect_sorted(df) == [(1.0, 1), (2.0**63, 2**63 - 1)]


def test_csv_split_across_partitions_skips_only_the_header(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    lines = [f' {n},"a\\b",# ' for n in range(1000)]
    (tmp_path / "large.csv").write_text("\n".join(["x,y,z", *lines]))
    lines_df = csv.read_data_lines(spark.read, str(tmp_path), ["x", "y", "z"])
    assert collect_sorted(lines_df) == sorted((line,) for line in lines)


@pytest.mark.parametrize("bounds", [None, (40, 60), (1000, 2000)])
def test_partitioned_jdbc_read_returns_each_row_once(spark, bounds):
    df = spark.range(100).selectExpr(
        "nullif(id, 7) AS `site.id`", "id / 7 AS `length (cm)`"
    )
    table = SqlTable("ranges", EMBEDDED_DATABASE)
    table.replace(df)
    result_df = table.read(spark, "site.id", ranges=8, bounds=bounds)
    assert collect_sorted(result_df) == collect_sorted(df)
    assert "numPartitions=8" in get_executed_plan(result_df)


def test_jdbc_write_converts_non_finite_values_to_null(spark, settings):
    settings({"spark.coldframe.jdbc.url": EMBEDDED_DATABASE["url"]})
    df = from_rows(spark, [(math.nan,), (-math.inf,), (1e300,)], "x double")
    assert collect_sorted(overwrite_table(df, "sql:extremes")) == [
        (None,),
        (None,),
        (1e300,),
    ]


def test_jdbc_load_is_rerun_when_task_retry_duplicates_rows(spark, monkeypatch):
    table = SqlTable("doubled", EMBEDDED_DATABASE)
    original_aggregate = SqlTable._aggregate

    def duplicate_then_aggregate(self, *args):
        monkeypatch.undo()
        spark.range(3).write.jdbc(self.options["url"], self.name, mode="append")
        return original_aggregate(self, *args)

    monkeypatch.setattr(SqlTable, "_aggregate", duplicate_then_aggregate)
    table.replace(spark.range(5))
    assert collect_sorted(table.read(spark)) == [(n,) for n in range(5)]


def test_jdbc_credentials_come_from_session_config_and_repr_hides_password(
    spark, settings
):
    with pytest.raises(ValueError, match="spark.coldframe.jdbc.url"):
        SqlTable.configured(spark, "staging")
    # The URL and credentials are dummy test values.
    options = {
        "url": "jdbc:example://db.invalid",
        "user": "someone",
        "password": "made-up",
    }
    settings(
        {
            f"spark.coldframe.jdbc.{k}": v
            for k, v in {**options, "table": "staging"}.items()
        }
    )
    table = SqlTable.configured(spark)
    assert (table.name, table.options) == ("staging", options)
    assert "made-up" not in repr(table)


@pytest.mark.parametrize("master", ["local", "local[4]", "local[*]", "local[4,2]"])
def test_local_mode_falls_back_to_embedded_database(spark, monkeypatch, master):
    monkeypatch.setattr(spark.sparkContext, "master", master)
    assert sql_table(spark, "staging") == SqlTable("staging", EMBEDDED_DATABASE)


def test_record_log_rejects_overwrite(spark, tmp_path):
    log = RecordLog(spark, f"{tmp_path}/log")
    assert log.latest() is None
    log.append({"value": 0.1 + 0.2})
    with pytest.raises(FileExistsError):
        log.write(1, {"value": 0})
    assert (log.last_number(), log.latest()) == (1, {"value": 0.1 + 0.2})


def test_record_log_finds_latest_record_at_any_length(spark, tmp_path):
    log = RecordLog(spark, f"{tmp_path}/log")
    for number in range(20):
        log.write(number, {"n": number})
        assert (log.last_number(), log.latest()) == (number, {"n": number})


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(new_scratch_path(spark, "a")).parent == checkpoint_dir
    assert all(
        str(checkpoint_dir) in name
        for name in materialize(spark.range(3), "b").inputFiles()
    )


def test_temporary_table_cleanup_preserves_other_tables(spark):
    materialized_df = materialize(spark.range(3), "kept")
    with temporary_table(materialized_df, "passing") as temp_df:
        assert temp_df.count() == 3
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("passing-*"))
    assert materialized_df.count() == 3


def test_application_removes_only_its_own_tables_on_exit(tmp_path, pytestconfig):
    script = (
        "import sys; from coldframe.session import build_session, materialize; "
        "spark = build_session('short', {'spark.checkpoint.dir': sys.argv[1]}); "
        "print(materialize(spark.range(3), 'own').count())"
    )
    (tmp_path / "own-by-name-only").mkdir()
    command = [sys.executable, "-c", script, str(tmp_path)]
    # The JVM holds stdout open, so check_output also waits for the JVM to exit.
    assert subprocess.check_output(command, cwd=pytestconfig.rootpath).split() == [b"3"]
    assert [path.name for path in tmp_path.glob("own-*")] == ["own-by-name-only"]


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(spark, "a")

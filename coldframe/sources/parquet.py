"""Read and write plain Parquet directories that other tools can read directly.

Spark's overwrite mode deletes the old files before writing the new ones, so a failed job loses
data. This module stages the new files first and then swaps whole directories (see
:mod:`coldframe.sources.swaps`).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_extract
from pyspark.sql.types import StructType

from coldframe.sources import files
from coldframe.sources.frames import from_rows
from coldframe.sources.swaps import SwapArea

# File name prefixes expected in the output directory of a Spark batch job.
_SPARK_OUTPUT_PREFIXES = ("part-", "_SUCCESS", "_temporary")


def read_parquet_tree(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all ``*.parquet`` files under ``path``, merging schemas by column name.

    Other files are ignored. Columns missing from a file are null for that file's rows.
    """
    SwapArea(spark, path).settle()
    if not files.exists(spark, path):
        raise FileNotFoundError(f"there is no dataset at {path}")
    return spark.read.parquet(
        path, recursiveFileLookup=True, pathGlobFilter="*.parquet", mergeSchema=True
    )


def read_partitions(
    spark: SparkSession, path: str, schema: StructType | str, keys: Sequence[str]
) -> DataFrame:
    """Read a table written by :func:`overwrite_partitions`. A missing table reads as empty."""
    SwapArea(spark, path, len(keys)).settle()
    if files.exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return from_rows(spark, [], schema)


def rebalance(rows: DataFrame, n_files: int | None) -> DataFrame:
    """Repartition rows round-robin into ``n_files`` partitions, regardless of keys or layout.

    Without ``n_files``, Spark sizes the partitions adaptively, which suits a growing table.
    """
    return rows.repartition(n_files) if n_files else rows.hint("rebalance")


def replace_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet dataset at ``path`` with ``rows`` and read it back.

    Fails if the directory contains anything but Spark output, as the path is probably mistyped.
    """
    spark = rows.sparkSession
    for name in files.list_dir(spark, path):
        if not name.startswith(_SPARK_OUTPUT_PREFIXES):
            raise FileExistsError(
                f"{path} holds {name}, so it is not a dataset to be replaced"
            )
    overwrite_partitions(rows, path, keys=())
    return spark.read.schema(rows.schema).parquet(path)


def overwrite_partitions(rows: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Overwrite the partitions present in ``rows``, leaving all others unchanged."""
    swap_area = SwapArea(rows.sparkSession, path, len(keys))
    with swap_area.drafting() as staging_dir:
        rows.write.partitionBy(list(keys)).parquet(staging_dir)
        swap_area.swap_in(staging_dir)


def count_rows_per_file(df: DataFrame, n_files: int) -> DataFrame:
    """Return ``(file_no, n_rows)`` for the output of a single write, with 0 for unwritten files."""
    counts_df = df.groupBy("_metadata.file_name").agg(count("*").alias("n_rows"))
    file_number = regexp_extract("file_name", r"^part-(\d+)", 1).cast("int")
    all_files_df = df.sparkSession.range(n_files, numPartitions=1)
    return (
        counts_df.select(file_number.alias("file_no"), "n_rows")
        .union(all_files_df.select(col("id").cast("int"), lit(0)))
        .groupBy("file_no")
        .agg(F.sum("n_rows").alias("n_rows"))
    )

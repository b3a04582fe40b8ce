"""Maintenance jobs for datasets written by incremental and streaming jobs."""

import math

from pyspark.sql import DataFrame, SparkSession

from coldframe.sources import files
from coldframe.sources.dataset import Dataset
from coldframe.sources.frames import from_rows
from coldframe.sources.swaps import SwapArea


def compact(
    spark: SparkSession, lake: str, rows_per_file: int = 8_000_000
) -> DataFrame:
    """Compact a dataset's files, range-partitioning by ``row_id`` if that column exists.

    Preserves watermarks and stream positions. Fails if another job commits concurrently.
    """
    dataset = Dataset(spark, lake)
    base_snapshot = dataset.snapshot()
    df = dataset.read()
    n_files = max(1, math.ceil(df.count() / rows_per_file))
    if "row_id" in df.columns:
        # Salt with the in-file row index so that a skewed ID can be split across several files.
        salted_df = df.withColumn("_place", df["_metadata"]["row_index"])
        partitioned_df = salted_df.repartitionByRange(n_files, "row_id", "_place").drop(
            "_place"
        )
        dataset.replace(partitioned_df.sortWithinPartitions("row_id"), base_snapshot)
    else:
        dataset.replace(df.repartition(n_files), base_snapshot)
    return dataset.read()


def list_superseded(spark: SparkSession, lake: str, keep: int = 7) -> DataFrame:
    """List a table's superseded data directories, excluding those from the last ``keep`` changes.

    The library never deletes data; pass this list to your storage retention process.
    """
    swap_area = SwapArea(spark, lake)
    swap_area.settle()
    paths = (
        f"{swap_area.change(i + 1)}/old" for i in range(swap_area.last_change() - keep)
    )
    return from_rows(
        spark, [(path,) for path in paths if files.exists(spark, path)], "path string"
    )

"""Prepare raw rows for staging and clean staged rows for the lake."""

import math
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    current_timestamp,
    inline,
    lit,
    struct,
    when,
)

from coldframe.functions.columns import column, all_not_null

INGEST_TIME_COLUMN = "ingested_at"


def with_ingest_time(
    df: DataFrame,
    ingest_time: datetime | None = None,
    timestamp_col: str = INGEST_TIME_COLUMN,
) -> DataFrame:
    """Set ``timestamp_col`` on all rows to the current time, or ``ingest_time`` for a replay."""
    return df.withColumn(
        timestamp_col, current_timestamp() if ingest_time is None else lit(ingest_time)
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, since a SQL table cannot store them."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {
            name: when(F.abs(column(name)) < math.inf, column(name))
            for name in float_cols
        }
    )


def drop_incomplete(
    df: DataFrame, timestamp_col: str = INGEST_TIME_COLUMN
) -> DataFrame:
    """Drop rows with a null in any column other than the ingestion timestamp."""
    return df.where(all_not_null(df.drop(timestamp_col).columns))


def clean_staged(
    staged_df: DataFrame, timestamp_col: str = INGEST_TIME_COLUMN
) -> DataFrame:
    """Drop incomplete rows and the ingestion timestamp column for the processing job."""
    return drop_incomplete(staged_df, timestamp_col).drop(timestamp_col)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_report(
    staged_df: DataFrame, timestamp_col: str = INGEST_TIME_COLUMN
) -> DataFrame:
    """Count the nulls that cause :func:`clean_staged` to drop rows, in a single aggregation.

    For each column, ``n_null`` counts rows where it is null and ``n_only`` counts rows where it is
    the only null. ``n_dropped`` and ``n_kept`` are totals for the whole table.
    """
    value_cols = staged_df.drop(timestamp_col).columns
    nulls_per_row = sum(
        (column(name).isNull().cast("int") for name in value_cols), lit(0)
    )
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count_if(column(name).isNull()).alias("n_null"),
            count_if(column(name).isNull() & (col("_gaps") == 1)).alias("n_only"),
        )
        for name in value_cols
    ]
    totals_df = staged_df.withColumn("_gaps", nulls_per_row).agg(
        array(*column_stats).alias("columns"),
        count_if(col("_gaps") > 0).alias("n_dropped"),
        count_if(col("_gaps") == 0).alias("n_kept"),
    )
    return totals_df.select(inline("columns"), "n_dropped", "n_kept")

"""Detect new staged rows and upsert them into the lake."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_distinct,
    format_string,
    isnotnull,
    isnull,
    lit,
    raise_error,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from coldframe.functions.columns import all_of, column
from coldframe.operators.cleaning import union_by_name
from coldframe.operators.joins import broadcast_or_salted_join, salted_join, profile_key

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

# Maximum number of sources with a null watermark to list in a pushdown filter.
MAX_LISTED_SOURCES = 1000


def get_unseen_rows(staged_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return staged rows whose ``row_id`` is not in ``seen_df``, reading only its id column."""
    profile = profile_key(staged_df, "row_id")
    seen_ids = seen_df.select("row_id").where(
        col("row_id").between(profile.low, profile.high)
    )
    return salted_join(
        staged_df, seen_ids.distinct(), "row_id", "left_anti", profile.hot
    )


def has_unseen_ids(staged_df: DataFrame, seen_df: DataFrame) -> bool:
    """Check whether any staged ``row_id`` is missing from ``seen_df``, scanning each table once."""
    staged_ids, seen_ids = (
        df.select("row_id").distinct() for df in (staged_df, seen_df)
    )
    return not staged_ids.join(seen_ids, "row_id", "left_anti").isEmpty()


def has_same_rows(staged_df: DataFrame, seen_df: DataFrame) -> bool:
    """Check whether two tables contain the same rows by comparing row counts and checksums."""
    row_hash = xxhash64(*map(column, staged_df.columns)).cast("decimal(20)")
    return (
        len(
            {df.agg(count("*"), F.sum(row_hash)).first() for df in (staged_df, seen_df)}
        )
        == 1
    )


def filter_after_watermarks(
    staged_df: DataFrame, watermarks_df: DataFrame
) -> DataFrame:
    """Return each source's rows ingested after its ``processed_until``, or all if that is null.

    Rows with a null ingestion time or a source missing from ``watermarks_df`` are excluded. The
    minimum watermark is pushed down to the scan to skip already processed data.
    """
    is_pending = isnull("processed_until") | (
        col("ingested_at") > col("processed_until")
    )
    candidates_df = staged_df.where(
        isnotnull("ingested_at") & _after_min_watermark(watermarks_df)
    )
    joined_df = broadcast_or_salted_join(
        candidates_df,
        watermarks_df.select("source_id", "processed_until"),
        "source_id",
        "inner",
    )
    return joined_df.where(is_pending).select(*map(column, staged_df.columns))


def advance_watermarks(watermarks_df: DataFrame, pending_df: DataFrame) -> DataFrame:
    """Advance each source's watermark to the latest ingestion time among its pending rows."""
    ingest_times_df = pending_df.select("source_id", "ingested_at")
    timestamps_df = watermarks_df.select("source_id", "processed_until").union(
        ingest_times_df
    )
    return timestamps_df.groupBy("source_id").agg(
        F.max("processed_until").alias("processed_until")
    )


def new_data_report(staged_df: DataFrame, watermarks_df: DataFrame) -> DataFrame:
    """Summarize the rows after each source's watermark, including sources with no new data."""
    backlog_df = (
        filter_after_watermarks(staged_df, watermarks_df)
        .groupBy("source_id")
        .agg(
            count("*").alias("n_new_rows"),
            count_distinct("row_id").alias("n_new_ids"),
            F.max("ingested_at").alias("newest_at"),
        )
    )
    return (
        watermarks_df.select("source_id")
        .join(backlog_df, "source_id", "left")
        .fillna(0, ["n_new_rows", "n_new_ids"])
        .withColumn("has_new_data", col("n_new_rows") > 0)
    )


def get_latest_versions(staged_df: DataFrame) -> DataFrame:
    """Deduplicate by ``row_id``, keeping the latest ingested row. Null timestamps sort oldest.

    Ties are broken by the greatest values in column order. This is a total order, so partitioning
    and duplicates do not affect the result. Rows are partially aggregated before the shuffle.
    """
    latest_df = (
        _pack_versions(staged_df, "winner")
        .groupBy("row_id")
        .agg(F.max("winner").alias("winner"))
    )
    return latest_df.select("row_id", "winner.*").select(
        *map(column, staged_df.columns)
    )


def upsert_by_id(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert the output of :func:`get_latest_versions` into the stored rows and add ``outcome``.

    The result is range-partitioned by id. Fails if ``stored_df`` has duplicate ids, since merging
    by id would silently drop rows.
    """
    value_cols = stored_df.drop("row_id").columns
    old, new = col("old"), col("new")
    old_df = _pack_versions(stored_df, "old").withColumn("n_stored", lit(1))
    agg_exprs = (
        F.max(old).alias("old"),
        F.max(new).alias("new"),
        F.sum("n_stored").alias("n_stored"),
    )
    duplicate_error = raise_error(
        format_string("row_id %s is stored more than once", "row_id")
    )
    outcome = (
        when(col("n_stored") > 1, duplicate_error)
        .when(old.isNull(), INSERTED)
        .when(
            new.isNull()
            | all_of(old[name].eqNullSafe(new[name]) for name in value_cols),
            UNCHANGED,
        )
        .otherwise(UPDATED)
    )
    merged_cols = (
        when(new.isNull(), old[name]).otherwise(new[name]).alias(name)
        for name in value_cols
    )
    # Each id has at most two rows, so partial aggregation before the shuffle would not help.
    combined_df = union_by_name(
        old_df, _pack_versions(updates_df, "new")
    ).repartitionByRange("row_id")
    merged_df = combined_df.groupBy("row_id").agg(*agg_exprs)
    return merged_df.select("row_id", *merged_cols, outcome.alias("outcome"))


def _pack_versions(df: DataFrame, struct_name: str) -> DataFrame:
    """Pack all columns except ``row_id`` into a struct that sorts by ingestion time first."""
    ordered_cols = sorted(
        df.drop("row_id").columns, key=lambda name: name != "ingested_at"
    )
    return df.select("row_id", struct(*map(column, ordered_cols)).alias(struct_name))


def _after_min_watermark(watermarks_df: DataFrame) -> Column:
    """Build a pushdown predicate from literals that every pending row satisfies."""
    sorted_df = watermarks_df.orderBy(asc_nulls_first("processed_until"))
    micros_df = sorted_df.select("source_id", unix_micros("processed_until"))
    unprocessed_sources = []
    for source_id, watermark in micros_df.take(MAX_LISTED_SOURCES + 1):
        if watermark is not None:
            is_later = col("ingested_at") > timestamp_micros(lit(watermark))
            return (
                is_later | col("source_id").isin(unprocessed_sources)
                if unprocessed_sources
                else is_later
            )
        unprocessed_sources.append(source_id)
    return lit(True)

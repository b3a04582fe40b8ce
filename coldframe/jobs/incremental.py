"""Incremental loads of new or updated rows into the lake. Each is safe to interrupt and rerun."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from coldframe.operators import changes
from coldframe.operators.cleaning import clean_staged, drop_incomplete
from coldframe.session import materialize, temporary_table
from coldframe.sources.dataset import Dataset, Snapshot
from coldframe.sources.files import list_dir
from coldframe.sources.merge import find_affected_files
from coldframe.sources.tables import Source, read_table, stable_table

WATERMARKS_SCHEMA = "source_id bigint, processed_until timestamp"


def append_unseen(spark: SparkSession, staging: Source, lake: str) -> DataFrame:
    """Append complete staged rows whose IDs are not yet in the lake, and return the full table."""
    dataset = Dataset(spark, lake)
    base_snapshot = dataset.snapshot()
    with stable_table(spark, staging) as staged_df:
        cleaned_df = clean_staged(staged_df)
        existing_df = dataset.read(if_absent=cleaned_df.schema)
        dataset.append(changes.get_unseen_rows(cleaned_df, existing_df), base_snapshot)
    return dataset.read()


def append_since_marks(
    spark: SparkSession, staging: Source, sources: Source, lake: str
) -> DataFrame:
    """Append complete rows past each source's watermark, advance it, and return the full table.

    A source's initial watermark is its ``processed_until`` in ``sources``. Rows and watermarks are
    committed atomically, so rerunning an interrupted job neither loses nor duplicates rows.
    """
    dataset = Dataset(spark, lake)
    base_snapshot = dataset.snapshot()
    watermarks_df = get_current_watermarks(
        dataset, base_snapshot, read_table(spark, sources)
    )
    with temporary_table(
        changes.filter_after_watermarks(read_table(spark, staging), watermarks_df),
        "due",
    ) as new_df:
        watermarks_table = dataset.write_side_table(
            changes.advance_watermarks(watermarks_df, new_df)
        )
        dataset.append(clean_staged(new_df), base_snapshot, marks=watermarks_table)
    return dataset.read()


def get_current_watermarks(
    dataset: Dataset, snapshot: Snapshot, sources: DataFrame
) -> DataFrame:
    """Return each source's watermark from the snapshot, falling back to its initial value."""
    initial_df = sources.select("source_id", "processed_until")
    if "marks" not in snapshot.notes:
        return initial_df
    stored_df = dataset.read_side_table(snapshot.notes["marks"], WATERMARKS_SCHEMA)
    return stored_df.union(initial_df.join(stored_df, "source_id", "left_anti"))


def upsert(spark: SparkSession, staging: Source, lake: str) -> DataFrame:
    """Upsert the latest complete version of each staged row into the lake, keyed on ``row_id``.

    Returns the full table with an ``outcome`` column: inserted, updated or unchanged.
    """
    dataset = Dataset(spark, lake)
    complete_df = drop_incomplete(read_table(spark, staging))
    with temporary_table(
        changes.get_latest_versions(complete_df), "winners"
    ) as latest_df:
        affected_files = find_affected_files(
            dataset, complete_df.drop("ingested_at").schema, latest_df
        )
        merged_df = materialize(
            changes.upsert_by_id(affected_files.rows, latest_df), "merged"
        )
    old_file_names = set(list_dir(spark, lake))
    affected_files.replace_by(merged_df.drop("outcome"))
    if affected_files.names is None:
        return merged_df
    new_file_names = [
        name for name in list_dir(spark, lake) if name not in old_file_names
    ]
    unaffected_df = dataset.read().where(
        ~col("_metadata.file_name").isin(new_file_names)
    )
    return merged_df.unionByName(
        unaffected_df.withColumn("outcome", lit(changes.UNCHANGED))
    )

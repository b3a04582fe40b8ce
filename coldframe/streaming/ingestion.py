"""Streaming jobs that ingest incoming files into the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coldframe.functions.classes import class_index
from coldframe.functions.columns import column
from coldframe.operators.changes import get_latest_versions
from coldframe.operators.cleaning import clean_staged, drop_incomplete
from coldframe.schema import FLOWER_CLASSES, STAGED_SCHEMA
from coldframe.session import temporary_table
from coldframe.sources import csv
from coldframe.sources.csv import CsvLayout
from coldframe.sources.dataset import Dataset
from coldframe.sources.merge import find_affected_files
from coldframe.streaming.runner import StreamRunner


def process_arrivals(
    spark: SparkSession,
    landing: str,
    lake: str,
    runner: StreamRunner,
    schema: str = STAGED_SCHEMA,
) -> StreamingQuery:
    """Append complete rows from incoming staged files to the lake, processing each file once.

    Other jobs may append to, compact or overwrite the lake between micro-batches.
    """
    cleaned_df = clean_staged(runner.read_parquet(spark, landing, schema))
    return runner.append_to_dataset(cleaned_df, Dataset(spark, lake))


def ingest_csv_arrivals(
    spark: SparkSession,
    landing: str,
    lake: str,
    quarantine: str,
    runner: StreamRunner,
    layout: CsvLayout = CsvLayout(),
    classes: tuple[str, ...] = FLOWER_CLASSES,
) -> StreamingQuery:
    """Append valid rows from incoming CSV files to the lake and quarantine invalid lines.

    ``target`` is the label's index in ``classes``, or -1, so new labels never change existing codes.
    """
    target = class_index(column(layout.label), classes)

    def write_batch(validated_df: DataFrame, batch_id: int) -> None:
        validated_df.persist()
        try:
            accepted_df = csv.accepted_rows(validated_df, layout).withColumn(
                "target", target
            )
            runner.append_batch(accepted_df, batch_id, Dataset(spark, lake))
            runner.append_batch(
                csv.rejected_lines(validated_df), batch_id, Dataset(spark, quarantine)
            )
        finally:
            validated_df.unpersist()

    lines_df = csv.read_data_lines(runner.reader(spark), landing, layout.columns)
    return runner.for_each_batch(csv.validate_lines(lines_df, layout), write_batch)


def upsert_arrivals(
    spark: SparkSession,
    landing: str,
    table: str,
    runner: StreamRunner,
    schema: str = STAGED_SCHEMA,
) -> StreamingQuery:
    """Upsert the latest complete version of each incoming row into a dataset.

    Stored rows keep their ingestion time and are ranked together with incoming rows. A late, older
    version therefore never overwrites a newer one, replays are idempotent, and no state is needed.
    """
    dataset = Dataset(spark, table)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with temporary_table(get_latest_versions(batch_df), "winners") as updates_df:
            affected = find_affected_files(dataset, batch_df.schema, updates_df)
            combined_df = affected.rows.unionByName(updates_df).repartitionByRange(
                "row_id"
            )
            affected.replace_by(get_latest_versions(combined_df))

    incoming_df = runner.read_parquet(spark, landing, schema)
    return runner.for_each_batch(drop_incomplete(incoming_df), upsert_batch)

"""Ingestion and processing pipeline that replaces the lake atomically."""

from pyspark.sql import DataFrame, SparkSession

from coldframe.jobs import ingestion
from coldframe.operators.cleaning import clean_staged
from coldframe.plans.stages import PipelineRun
from coldframe.sources.dataset import Dataset
from coldframe.sources.tables import Location, Source, read_table


def refresh_lake(
    spark: SparkSession,
    features: Source,
    labels: Source,
    staging: Location,
    lake: str | Dataset,
    run: PipelineRun,
) -> DataFrame:
    """Stage the source rows, overwrite the lake with the complete ones, and return the lake.

    Readers see the previous data until the write is committed. If the second stage fails or is
    interrupted, the pipeline resumes there without repeating ingestion.
    """
    dataset = Dataset(spark, lake) if isinstance(lake, str) else lake

    def ingest() -> None:
        ingestion.collect(spark, features, labels, staging)

    run.stage(spark, "collect", ingest)
    run.stage(
        spark,
        "process",
        lambda: dataset.replace(clean_staged(read_table(spark, staging))),
    )
    return dataset.read()

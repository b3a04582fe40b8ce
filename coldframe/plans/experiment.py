"""Manually triggered pipelines: train and evaluate a model, or run from CSV files to serving."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from coldframe.jobs import ingestion, serving, training, validation
from coldframe.operators.averaging import Schedule
from coldframe.schema import FLOWER_CLASSES
from coldframe.sources.model_store import ModelAddress
from coldframe.sources.releases import ReleaseStore
from coldframe.sources.tables import Source, read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluatedVersion:
    """A saved model version and its accuracy, which is None if no validation row was usable."""

    model: ModelAddress
    accuracy: float | None


def train_and_validate(
    spark: SparkSession,
    dataset: Source,
    holdout: Source,
    output: ModelAddress,
    releases: str,
    classes: tuple[str, ...] = FLOWER_CLASSES,
    schedule: Schedule = Schedule(),
) -> EvaluatedVersion:
    """Train and save a new model, then reload it and record its holdout metrics."""
    holdout_df = read_table(spark, holdout)
    address = training.train(spark, dataset, output, classes=classes, schedule=schedule)
    validation.record_metrics(spark, holdout_df, address, releases)
    accuracy = ReleaseStore(spark, releases).accuracy_of(address)
    log.info("%s version %s has accuracy %s", address.name, address.version, accuracy)
    return EvaluatedVersion(address, accuracy)


def serve_from_csv(
    spark: SparkSession,
    files: str,
    holdout: Source,
    requests: Source,
    folder: str,
    name: str = "flower",
    label: str = "species",
    classes: tuple[str, ...] = FLOWER_CLASSES,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Ingest CSV files, train, validate, deploy regardless of the result, and serve requests.

    All outputs are written under ``folder``, where each stage's job can also be run on its own.
    Returns the deployed model's responses.
    """
    lake_path = f"{folder}/lake"
    releases_path = f"{folder}/releases"
    encoded_df = ingestion.ingest_csv(
        spark,
        files,
        lake_path,
        f"{folder}/rejected_lines",
        f"{folder}/dictionary",
        label,
        classes,
    )
    output = ModelAddress(f"{folder}/models", name)
    evaluated = train_and_validate(
        spark, encoded_df, holdout, output, releases_path, classes, schedule
    )
    validation.deploy(spark, evaluated.model, releases_path)
    deployed_model = ReleaseStore(spark, releases_path).require_deployment(name)
    return serving.answer_requests(
        spark,
        requests,
        deployed_model,
        f"{folder}/responses",
        f"{folder}/rejected_requests",
    )

"""Batch inference jobs that apply a stored model to tables and logged requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from coldframe.functions.columns import column
from coldframe.operators.requests import serve_with_model, deduplicate_requests
from coldframe.operators.scoring import score_rows
from coldframe.session import temporary_table
from coldframe.sources.model_store import Model, load_model
from coldframe.sources.releases import ReleaseStore
from coldframe.sources.tables import (
    Location,
    Source,
    read_table,
    overwrite_table,
    resolve_location,
)


def score(
    spark: SparkSession,
    rows: Source,
    model: Model,
    output: Location,
    keep: tuple[str, ...] = ("row_id",),
) -> DataFrame:
    """Write and return each row's raw logits, predicted class and model version.

    ``keep`` lists the ID columns to pass through. Rows with a non-finite feature get null scores.
    """
    classifier = load_model(spark, model)
    scores_df = score_rows(read_table(spark, rows), classifier).select(
        *map(column, keep),
        lit(classifier.version).cast("bigint").alias("model_version"),
        *(col("logits")[i].alias(f"logit_{i}") for i in range(classifier.n_classes)),
        "predicted",
        "class_name",
    )
    return overwrite_table(scores_df, output)


def score_deployed(
    spark: SparkSession, rows: Source, releases: str, name: str, output: Location
) -> DataFrame:
    """Score rows with the deployed version of a model. Fails if none has been deployed."""
    return score(
        spark, rows, ReleaseStore(spark, releases).require_deployment(name), output
    )


def answer_requests(
    spark: SparkSession,
    requests: Source,
    model: Model,
    output: Location,
    quarantine: Location,
) -> DataFrame:
    """Deduplicate requests, then write and return a ``response`` or ``error`` for each.

    Invalid requests never fail the job; they are also written to ``quarantine`` with their payload.
    """
    output = resolve_location(spark, output)
    quarantine = resolve_location(spark, quarantine)
    deduped_df = deduplicate_requests(
        read_table(spark, requests).select("request_id", "payload")
    )
    payload_if_invalid = when(isnotnull("error"), col("payload")).alias("payload")
    responses_df = serve_with_model(deduped_df, load_model(spark, model))
    responses_df = responses_df.select(
        "request_id", "response", "error", payload_if_invalid
    )
    with temporary_table(responses_df, "answers") as materialized_df:
        overwrite_table(
            materialized_df.where(isnotnull("error")).drop("response"), quarantine
        )
        return overwrite_table(materialized_df.drop("payload"), output)

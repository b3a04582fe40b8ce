"""Queries for batch scoring and for serving and analyzing logged requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, coalesce, col, lit

from coldframe.jobs import serving, validation
from coldframe.model.classifier import Classifier
from coldframe.operators import requests
from coldframe.operators.gate import validate_versions
from coldframe.operators.scoring import score_rows, score_vectors
from coldframe.queries.project import stored_model_address, table
from coldframe.schema import FLOWER_FEATURES
from coldframe.session import new_scratch_path
from coldframe.sources.frames import from_rows
from coldframe.sources.model_store import ModelStore

DEFAULT_VERSION = 1


def score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score measurements with the default model and return the saved logits, class and its name."""
    df = table(spark, data_dir, "measurements")
    address = stored_model_address(data_dir, DEFAULT_VERSION)
    return serving.score(spark, df, address, new_scratch_path(spark, "scores")).drop(
        "model_version"
    )


def score_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest wide model's predicted class and top logit for each wide-dataset row."""
    model = stored_model_address(data_dir, name="wide").load(spark)
    return score_rows(table(spark, data_dir, "wide_rows"), model).select(
        "row_id",
        lit(model.version).cast("bigint").alias("model_version"),
        "predicted",
        array_max("logits").alias("top_logit"),
    )


def score_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's predicted class and top logit, or nulls for a malformed vector."""
    model = stored_model_address(data_dir, DEFAULT_VERSION, name="embed").load(spark)
    scored_df = score_vectors(table(spark, data_dir, "embeddings"), model, "embedding")
    return scored_df.select(
        "vec_id", "predicted", array_max("logits").alias("top_logit")
    )


def score_with_promoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify measurements with the latest valid version, or return no rows if none is valid."""
    address = stored_model_address(data_dir)
    metrics_df = validation.history_metrics(
        spark, table(spark, data_dir, "holdout_rows"), address
    )
    promoted = validate_versions(metrics_df).where("promoted").first()
    if promoted is None:
        return from_rows(
            spark, [], "row_id bigint, model_version bigint, class_name string"
        )
    df = table(spark, data_dir, "measurements")
    output_path = new_scratch_path(spark, "scores")
    scored_df = serving.score(
        spark, df, address.at(promoted.model_version), output_path
    )
    return scored_df.select("row_id", "model_version", "class_name")


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse deduplicated requests into one typed feature row per instance."""
    parsed_df = requests.parse_payloads(
        _read_distinct_requests(spark, data_dir), len(FLOWER_FEATURES)
    )
    return requests.flatten_instances(parsed_df, FLOWER_FEATURES)


def request_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by source and status to show which callers send invalid payloads and why."""
    return requests.status_report(
        table(spark, data_dir, "serving_requests"), len(FLOWER_FEATURES)
    )


def score_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score distinct requests with the default model and return each saved response or error."""
    requests_df = table(spark, data_dir, "serving_requests")
    address = stored_model_address(data_dir, DEFAULT_VERSION)
    output_dir = new_scratch_path(spark, "serving")
    return serving.answer_requests(
        spark,
        requests_df,
        address,
        f"{output_dir}/responses",
        f"{output_dir}/quarantine",
    )


def score_requested_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with its requested model version, or the default if unspecified."""
    requests_df = _read_distinct_requests(spark, data_dir)

    def serve_requests(models: list[Classifier], versions: range) -> DataFrame:
        return requests.serve_requested_version(
            _filter_by_requested_version(requests_df, versions), models, DEFAULT_VERSION
        )

    responses_df = stored_model_address(data_dir).over_history(spark, serve_requests)
    return responses_df.select("request_id", "model_version", "status", "response")


def replay_requests_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each request against the latest model version as of its arrival time."""
    address = stored_model_address(data_dir)
    creation_times = ModelStore(spark, address.store).creation_times(address.name)
    as_of_version = requests.version_at_arrival(creation_times)
    version_col = col("model_version")
    requests_df = _read_distinct_requests(spark, data_dir).withColumn(
        "model_version", as_of_version
    )

    def serve_requests(models: list[Classifier], versions: range) -> DataFrame:
        return requests.serve_by_version(
            _filter_by_requested_version(requests_df, versions), models, version_col
        )

    return address.over_history(spark, serve_requests).select(
        "request_id", "model_version", "response"
    )


def shadow_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest and default model versions' predictions on logged requests."""
    current = stored_model_address(data_dir, DEFAULT_VERSION).load(spark)
    candidate = stored_model_address(data_dir).load(spark)
    return requests.shadow_report(
        table(spark, data_dir, "serving_requests"), current, candidate
    )


def _read_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.deduplicate_requests(table(spark, data_dir, "serving_requests"))


def _filter_by_requested_version(requests_df: DataFrame, versions: range) -> DataFrame:
    """Filter requests to a range of model versions, treating a null version as the default."""
    requested_version = coalesce("model_version", lit(DEFAULT_VERSION))
    return requests_df.where(requested_version.between(versions[0], versions[-1]))

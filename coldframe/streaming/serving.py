"""Streaming jobs that score each request exactly once."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import StreamingQuery

from coldframe.operators.requests import serve_with_model, deduplicate_requests
from coldframe.schema import REQUEST_SCHEMA
from coldframe.sources.dataset import Dataset
from coldframe.sources.model_store import Model, load_model
from coldframe.sources.releases import ReleaseStore
from coldframe.streaming.runner import StreamRunner

RESPONSE_COLUMNS = ("request_id", "model_version", "response", "error")


def read_distinct_requests(
    spark: SparkSession,
    landing: str,
    runner: StreamRunner,
    max_lateness: str | None = None,
) -> DataFrame:
    """Read the requests under ``landing`` as a deduplicated stream.

    By default, state holds only the ids and retains them indefinitely, so duplicates are dropped
    however late they arrive. Setting ``max_lateness`` (e.g. "14 days") adds a watermark that bounds
    the state by evicting older ids, and drops requests that arrive later than that.
    """
    incoming_df = runner.read_parquet(spark, landing, REQUEST_SCHEMA)
    requests_df = _deduplicate_within_batches(
        incoming_df.select("request_id", "received_at", "payload")
    )
    if max_lateness is None:
        return deduplicate_requests(requests_df)
    watermarked_df = requests_df.withWatermark("received_at", max_lateness)
    return watermarked_df.dropDuplicates(["request_id", "received_at"])


def answer_arrivals(
    spark: SparkSession,
    landing: str,
    model: Model,
    output: str,
    runner: StreamRunner,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Score requests with one stored model, appending a ``response`` or an ``error`` for each."""
    requests_df = read_distinct_requests(spark, landing, runner, max_lateness)
    responses_df = serve_with_model(requests_df, load_model(spark, model))
    return runner.append_to(responses_df.select(*RESPONSE_COLUMNS), output)


def answer_with_deployed(
    spark: SparkSession,
    landing: str,
    releases: str,
    name: str,
    output: str,
    runner: StreamRunner,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Score incoming requests with the model version deployed when the stream starts.

    To change the version, deploy it and restart the stream. Earlier requests are never rescored.
    """
    deployed_model = ReleaseStore(spark, releases).require_deployment(name)
    return answer_arrivals(spark, landing, deployed_model, output, runner, max_lateness)


def answer_following_deployments(
    spark: SparkSession,
    landing: str,
    releases: str,
    name: str,
    output: str,
    runner: StreamRunner,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Score incoming requests, switching to each newly deployed model version without a restart.

    The deployment is looked up before every micro-batch, so each batch uses a single version.
    """
    release_store = ReleaseStore(spark, releases)
    release_store.require_deployment(name)

    def score_batch(requests_df: DataFrame, batch_id: int) -> None:
        responses_df = serve_with_model(
            requests_df, release_store.require_deployment(name)
        )
        runner.append_batch(
            responses_df.select(*RESPONSE_COLUMNS), batch_id, Dataset(spark, output)
        )

    return runner.for_each_batch(
        read_distinct_requests(spark, landing, runner, max_lateness), score_batch
    )


def _deduplicate_within_batches(requests_df: DataFrame) -> DataFrame:
    """Deduplicate requests by id within each Arrow batch.

    Spark deduplicates map-side in batch queries but not in streams, so all duplicates of a hot
    request id would otherwise be shuffled to the one task that holds its state.
    """

    @arrow_udf("boolean")
    def is_first_occurrence(ids: pa.Array) -> pa.Array:
        mask = np.zeros(len(ids), bool)
        mask[
            np.unique(ids.dictionary_encode("encode").indices, return_index=True)[1]
        ] = True
        return pa.array(mask)

    return requests_df.where(is_first_occurrence.asNondeterministic()("request_id"))

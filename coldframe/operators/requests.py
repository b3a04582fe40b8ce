"""Payload validation, serving and reporting for scoring requests.

A request's instances stay in a single array from payload to response. Serving is therefore
stateless, needs no shuffle, and works on both batch and streaming DataFrames.
"""

from collections.abc import Sequence
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    count,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    sequence,
    to_json,
    transform,
    when,
)

from coldframe.functions import payloads
from coldframe.functions.classes import class_name
from coldframe.functions.columns import evaluate_once, is_finite
from coldframe.model.classifier import Classifier, ModelError
from coldframe.operators.examples import to_matrix

OK = "ok"
ERROR_MESSAGES = {
    "not_json": "the payload is not well-formed JSON",
    "no_instances": "the payload holds no list of instances",
    "bad_instance": "an instance is not a list with one finite number per feature",
}


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. Map-side aggregation prevents skew from heavy redelivery."""
    return requests_df.dropDuplicates(["request_id"])


def parse_payloads(requests_df: DataFrame, n_features: int) -> DataFrame:
    """Add ``status`` (``ok`` or an ``ERROR_MESSAGES`` key) and, for valid payloads, ``values``.

    ``values`` is a flat float32 array of all instances' features in row-major order.
    """
    payload = col("payload")
    is_plain = col("_plain")
    instances_json = col("_found")
    matrix_json = when(is_plain, payload).when(
        payloads.is_numeric_matrix(instances_json, n_features), instances_json
    )
    unparsed = when(~is_plain & instances_json.isNull(), payload)
    status = (
        when(is_finite(array_min("_numbers")) & is_finite(array_max("_numbers")), OK)
        .when(
            is_plain | (instances_json.startswith("[") & (instances_json != "[]")),
            "bad_instance",
        )
        .when(instances_json.isNull(), "not_json")
        .otherwise("no_instances")
    )
    return (
        requests_df.withColumn("_plain", payloads.is_plain_payload(payload, n_features))
        .withColumn("_sealed", when(~is_plain, payloads.parse_with_sentinel(payload)))
        .withColumn("_document", payloads.unwrap_payload(col("_sealed"), payload))
        .withColumn(
            "_found", evaluate_once(payloads.extract_instances(col("_document")))
        )
        .withColumn(
            "_found",
            coalesce(instances_json, payloads.extract_instances_fallback(unparsed)),
        )
        .withColumn("_numbers", payloads.extract_numbers(matrix_json))
        .withColumn("status", evaluate_once(status))
        .withColumn("values", when(col("status") == OK, col("_numbers")))
        .drop("_plain", "_sealed", "_document", "_found", "_numbers")
    )


def flatten_instances(parsed_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode into one row of feature columns per instance; invalid requests get one null row."""
    starts = sequence(lit(1), array_size("values"), lit(len(features)))
    instances = transform(starts, lambda start: F.slice("values", start, len(features)))
    exploded = posexplode_outer(instances).alias("instance_no", "row")
    return parsed_df.select("request_id", exploded).select(
        "request_id",
        "instance_no",
        *(col("row")[i].alias(name) for i, name in enumerate(features)),
        isnotnull("instance_no").alias("valid"),
    )


def predict_codes_by_version(models: Sequence[Classifier], version: Column) -> Column:
    """Predict a class code for each instance of a parsed request, using the given model version.

    Returns null if the request is invalid or the version is not in ``models``.
    """
    models_by_version = {model.version: model for model in models}
    n_features = models[0].n_features

    @arrow_udf("array<int>")
    def classify(values: pa.Array, versions: pa.Array) -> pa.Array:
        is_known_version = pc.is_in(
            versions, pa.array(list(models_by_version), pa.int64())
        )
        is_scorable = pc.and_(values.is_valid(), is_known_version)
        instance_counts = (
            pc.if_else(is_scorable, pc.list_value_length(values), 0).to_numpy()
            // n_features
        )
        inputs = to_matrix(values.filter(is_scorable), n_features)
        instance_versions = np.repeat(versions.fill_null(0).to_numpy(), instance_counts)
        codes = np.empty(instance_versions.size, np.int32)
        for v in np.unique(instance_versions):
            codes[instance_versions == v] = models_by_version[v].predict(
                inputs[:, instance_versions == v]
            )
        offsets = np.append(0, instance_counts.cumsum()).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, codes, mask=pc.invert(is_scorable))

    return classify("values", version.cast("bigint"))


def predict_codes(model: Classifier) -> Column:
    """Predict a class code for each instance of a parsed request, using a single model."""
    return predict_codes_by_version([model], lit(model.version))


def serve_by_version(
    requests_df: DataFrame, models: Sequence[Classifier], version: Column
) -> DataFrame:
    """Score each request with the model selected by ``version``.

    Adds ``model_version``, ``status``, and either ``response`` (a JSON list of class names) or
    the payload's ``error``. The response is null if the version is not in ``models``.
    """
    if len({(model.n_features, model.classes) for model in models}) != 1:
        raise ModelError(
            "versions can only serve together if they share features and classes"
        )
    parsed_df = parse_payloads(requests_df, models[0].n_features)
    parsed_df = parsed_df.withColumn("model_version", version.cast("bigint"))
    codes = predict_codes_by_version(models, col("model_version"))
    class_names = transform("_codes", lambda code: class_name(code, models[0].classes))
    error_map = create_map(
        *(lit(text) for entry in ERROR_MESSAGES.items() for text in entry)
    )
    response_cols = {
        "response": to_json(class_names),
        "error": error_map[col("status")],
    }
    return (
        parsed_df.withColumn("_codes", codes)
        .withColumns(response_cols)
        .drop("_codes", "values")
    )


def serve_with_model(requests_df: DataFrame, model: Classifier) -> DataFrame:
    """Score all requests with one model, ignoring the requested version."""
    return serve_by_version(requests_df, [model], lit(model.version))


def serve_requested_version(
    requests_df: DataFrame, models: Sequence[Classifier], default_version: int
) -> DataFrame:
    """Score with the requested model version; ``status`` is ok, invalid or unknown_version."""
    requested_version = coalesce("model_version", lit(default_version))
    is_known = col("model_version").isin([model.version for model in models])
    status = (
        when(~is_known, "unknown_version")
        .when(isnull("error"), OK)
        .otherwise("invalid")
    )
    return serve_by_version(requests_df, models, requested_version).withColumn(
        "status", status
    )


def version_at_arrival(history: Sequence[tuple[datetime, int]]) -> Column:
    """Return the latest version as of ``received_at``, or null if none existed yet.

    ``history`` contains ``(created_at, version)`` pairs.
    """
    # Binary search over the creation times to avoid a range join.
    history, mid = sorted(history), len(history) // 2
    created_at, version = history[mid]
    is_available = col("received_at") >= created_at
    if not mid:
        return when(is_available, version)
    older = version_at_arrival(history[:mid])
    newer = version_at_arrival(history[mid:])
    return when(is_available, newer).otherwise(older)


def status_report(requests_df: DataFrame, n_features: int) -> DataFrame:
    """Count distinct requests by source and status, with their ``share`` of the source's total."""
    # Parse first so that deduplication shuffles the status instead of the full payload.
    status_df = parse_payloads(requests_df, n_features).select(
        "request_id", "source_id", "status"
    )
    grouped = status_df.distinct().groupBy("source_id", "status")
    counts_df = grouped.agg(count("*").alias("n_requests"))
    source_total = F.sum("n_requests").over(Window.partitionBy("source_id"))
    return counts_df.withColumn("share", col("n_requests") / source_total)


def shadow_report(
    requests_df: DataFrame, current: Classifier, candidate: Classifier
) -> DataFrame:
    """Count instances and requests for each (current, candidate) pair of predicted classes."""
    if current.n_features != candidate.n_features:
        raise ModelError("the two models do not take the same number of features")
    parsed_df = parse_payloads(
        deduplicate_requests(requests_df.select("request_id", "payload")),
        current.n_features,
    )
    scored_df = parsed_df.select(
        predict_codes(current).alias("old"), predict_codes(candidate).alias("new")
    )
    # Pre-aggregate within each request to avoid a distinct count of request IDs.
    per_request_df = (
        scored_df.select(arrays_zip("old", "new").alias("pairs"))
        .select("pairs", explode(array_distinct("pairs")).alias("pair"))
        .selectExpr("pair", "size(pairs) - size(array_remove(pairs, pair)) AS n")
    )
    return per_request_df.groupBy(
        class_name(col("pair.old"), current.classes).alias("current_class"),
        class_name(col("pair.new"), candidate.classes).alias("candidate_class"),
    ).agg(F.sum("n").alias("n_instances"), count("*").alias("n_requests"))

"""Streaming jobs that maintain monitoring reports for a deployed model.

Aggregates are daily or hourly, so their state stays small without a watermark, and a late row
simply updates the period it belongs to.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    posexplode,
    sequence,
    size,
)
from pyspark.sql.streaming import StreamingQuery

from coldframe.functions.columns import column, long_array
from coldframe.functions.distributions import array_sum
from coldframe.functions.periods import utc_day, utc_hour
from coldframe.operators import drift
from coldframe.operators.drift import DRIFT_THRESHOLD, Bins
from coldframe.operators.evaluation import classify_valid_rows
from coldframe.operators.requests import predict_codes, parse_payloads
from coldframe.schema import STAGED_SCHEMA, feature_columns
from coldframe.sources.model_store import Model, load_model
from coldframe.sources.tables import Source, read_table
from coldframe.streaming.runner import StreamRunner
from coldframe.streaming.serving import read_distinct_requests


def watch_accuracy(
    spark: SparkSession,
    landing: str,
    model: Model,
    report: str,
    runner: StreamRunner,
    window_days: int = 7,
    min_accuracy: float = 0.75,
    schema: str = STAGED_SCHEMA,
) -> StreamingQuery:
    """Track model accuracy on incoming labelled rows over windows that slide by one UTC day.

    ``alert`` flags windows below ``min_accuracy``. Rows are pre-aggregated by day, so only the
    daily totals are exploded into windows.
    """
    labelled_df = runner.read_parquet(spark, landing, schema).where(
        isnotnull("ingested_at")
    )
    daily_counts_df = (
        classify_valid_rows(labelled_df, load_model(spark, model))
        .groupBy(utc_day(col("ingested_at")).alias("day"))
        .agg(
            count("*").alias("n_rows"),
            expr("count_if(predicted = target) AS n_correct"),
        )
    )

    def build_accuracy_report(totals_df: DataFrame) -> DataFrame:
        window_starts = sequence(date_sub("day", window_days - 1), "day")
        return (
            totals_df.withColumn("window_start", explode(window_starts))
            .groupBy("window_start")
            .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_correct").alias("n_correct"))
            .withColumn("accuracy", col("n_correct") / col("n_rows"))
            .withColumn("alert", col("accuracy") < min_accuracy)
        )

    return runner.keep_report(daily_counts_df, build_accuracy_report, report)


def watch_request_drift(
    spark: SparkSession,
    landing: str,
    baseline: Source,
    report: str,
    runner: StreamRunner,
    bins: Bins = Bins(),
    threshold: float = DRIFT_THRESHOLD,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Track request drift from a baseline (population stability index) per UTC day and feature.

    The baseline is read once at startup and cast to float32 to match the requests.
    """
    baseline_df = read_table(spark, baseline)
    features = feature_columns(baseline_df)
    float32_df = baseline_df.withColumns(
        {name: column(name).cast("float") for name in features}
    )
    baseline_histograms = dict(
        drift.feature_histograms(float32_df, features, bins).collect()
    )
    expected = array(
        *(
            long_array(baseline_histograms.get(name, [0] * bins.n_bins))
            for name in features
        )
    )

    bin_counts_df = (
        parse_payloads(
            read_distinct_requests(spark, landing, runner, max_lateness), len(features)
        )
        .select(utc_day(col("received_at")).alias("request_day"), posexplode("values"))
        .selectExpr("request_day", f"pos % {len(features)} AS place", "col AS value")
        .groupBy("request_day", "place", bins.of(col("value")).alias("bin"))
        .count()
    )

    def build_drift_report(totals_df: DataFrame) -> DataFrame:
        observed = drift.histogram(bins.n_bins).alias("seen")
        histograms_df = totals_df.groupBy("request_day", "place").agg(observed)
        return drift.with_drift_flag(
            histograms_df, get(expected, "place"), col("seen"), threshold
        ).select(
            "request_day",
            get(lit(list(features)), "place").alias("feature"),
            array_sum(col("seen")).alias("n_values"),
            "psi",
            "drifted",
        )

    return runner.keep_report(bin_counts_df, build_drift_report, report)


def count_traffic(
    spark: SparkSession,
    landing: str,
    model: Model,
    report: str,
    runner: StreamRunner,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Count requests, invalid requests and instances of each predicted class per UTC hour."""
    classifier = load_model(spark, model)
    requests_df = read_distinct_requests(spark, landing, runner, max_lateness)
    codes = coalesce(predict_codes(classifier), array())
    class_counts = (
        F.sum(size("codes") - size(array_remove("codes", code))).alias(f"n_{name}")
        for code, name in enumerate(classifier.classes)
    )
    hourly_counts_df = (
        parse_payloads(requests_df, classifier.n_features)
        .withColumn("codes", codes)
        .groupBy(utc_hour(col("received_at")).alias("hour_start"))
        .agg(
            count("*").alias("n_requests"),
            count_if(size("codes") == 0).alias("n_invalid"),
            *class_counts,
        )
    )
    return runner.keep_report(hourly_counts_df, lambda df: df, report)

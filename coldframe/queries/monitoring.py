"""Drift queries comparing new rows and requests with the training data in the lake."""

from pyspark.sql import DataFrame, SparkSession

from coldframe.jobs import monitoring
from coldframe.operators import drift
from coldframe.operators.rank_drift import ks_distance
from coldframe.queries.project import stored_model_address, table
from coldframe.schema import FLOWER_CLASSES, FLOWER_FEATURES
from coldframe.session import new_scratch_path


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the PSI of each staged feature, binned by the lake's deciles."""
    lake_df, staged_df = _read_lake_and_staged(spark, data_dir)
    output_dir = new_scratch_path(spark, "drift")
    return monitoring.report_drift(
        spark, lake_df, staged_df, f"{output_dir}/report", f"{output_dir}/alerts"
    )


def drift_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature drift between each source's staged rows and its rows in the lake."""
    return drift.source_drift(*_read_lake_and_staged(spark, data_dir), FLOWER_FEATURES)


def drift_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one alert per run of consecutive days on which a feature drifted."""
    lake_df, staged_df = _read_lake_and_staged(spark, data_dir)
    return monitoring.alert_on_episodes(
        spark, lake_df, staged_df, new_scratch_path(spark, "alerts")
    )


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weekly class distribution of the staged rows with the lake's."""
    return drift.weekly_label_drift(
        *_read_lake_and_staged(spark, data_dir), FLOWER_CLASSES
    )


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each week's predicted class distribution with the lake's; no labels are needed."""
    lake_df = table(spark, data_dir, "lake_rows")
    requests_df = table(spark, data_dir, "serving_requests")
    return drift.weekly_prediction_drift(
        lake_df, requests_df, stored_model_address(data_dir, 1).load(spark)
    )


def drift_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact Kolmogorov-Smirnov distance between lake and staged rows."""
    return ks_distance(*_read_lake_and_staged(spark, data_dir), FLOWER_FEATURES)


def drift_distance_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's weekly KS distance from a saved quantile summary of the lake."""
    lake_df, staged_df = _read_lake_and_staged(spark, data_dir)
    summary_df = monitoring.store_summary(
        spark, lake_df, new_scratch_path(spark, "summary")
    )
    return monitoring.check_against_summary(spark, summary_df, staged_df)


def baseline_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a profile of every feature in the wide dataset."""
    wide_df = table(spark, data_dir, "wide_rows")
    return monitoring.store_profile(spark, wide_df, new_scratch_path(spark, "profile"))


def _read_lake_and_staged(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "lake_rows"), table(spark, data_dir, "staged_rows")

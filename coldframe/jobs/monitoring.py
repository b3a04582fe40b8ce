"""Jobs that monitor new data for drift from the training data and write reports and alerts."""

from pyspark.sql import DataFrame, SparkSession

from coldframe.operators import drift, profiles
from coldframe.operators.drift import DRIFT_THRESHOLD, Bins
from coldframe.operators.rank_drift import decile_drift
from coldframe.schema import feature_columns
from coldframe.sources.tables import Location, Source, read_table, overwrite_table


def report_drift(
    spark: SparkSession,
    baseline: Source,
    current: Source,
    report: Location,
    alerts: Location,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Write and return each feature's PSI, and write an alert for each drifted feature."""
    baseline_df = read_table(spark, baseline)
    current_df = read_table(spark, current)
    report_df = overwrite_table(
        decile_drift(baseline_df, current_df, feature_columns(baseline_df), threshold),
        report,
    )
    overwrite_table(report_df.where("drifted").select("feature", "psi"), alerts)
    return report_df


def alert_on_episodes(
    spark: SparkSession,
    baseline: Source,
    current: Source,
    alerts: Location,
    bins: Bins = Bins(),
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Write and return one alert per run of consecutive days on which a feature drifted."""
    baseline_df = read_table(spark, baseline)
    current_df = read_table(spark, current)
    daily_df = drift.daily_drift(
        baseline_df, current_df, feature_columns(baseline_df), bins, threshold
    )
    return overwrite_table(drift.drift_episodes(daily_df), alerts)


def store_profile(spark: SparkSession, dataset: Source, profile: Location) -> DataFrame:
    """Write and return the counts, range, moments and quantiles of every feature."""
    df = read_table(spark, dataset)
    return overwrite_table(profiles.profile_features(df, feature_columns(df)), profile)


def store_summary(spark: SparkSession, dataset: Source, summary: Location) -> DataFrame:
    """Write and return per-feature quantiles so later drift checks need not rescan the dataset."""
    df = read_table(spark, dataset)
    return overwrite_table(profiles.quantile_summary(df, feature_columns(df)), summary)


def check_against_summary(
    spark: SparkSession, summary: Source, current: Source
) -> DataFrame:
    """Estimate each feature's weekly KS distance from a stored summary of the training data."""
    df = read_table(spark, current)
    return profiles.weekly_ks_distance(
        read_table(spark, summary), df, feature_columns(df)
    )

"""Feature profiles computed in a single pass using mergeable quantile sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    percentile_approx,
    stddev_pop,
    when,
)

from coldframe.functions.columns import column, is_finite
from coldframe.functions.distributions import ks_distance
from coldframe.functions.periods import utc_week
from coldframe.operators.drift import unpivot_finite_values
from coldframe.operators.rank_drift import fill_missing_features

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000
N_QUANTILES = 500


def profile_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's counts, min, max, mean, standard deviation and percentiles.

    ``p10``, ``p50`` and ``p90`` are approximate; the rest are exact. Statistics cover finite
    values only, and ``n_unusable`` counts the null and non-finite values.
    """
    double_cols = [column(name).cast("double").alias(name) for name in features]
    values_df = df.unpivot([], double_cols, "feature", "value")
    values_df = values_df.withColumn(
        "value", when(is_finite(col("value")), col("value"))
    )
    percentiles = (10, 50, 90)
    quantiles = percentile_approx(
        "value", [p / 100 for p in percentiles], SKETCH_ACCURACY
    )
    profile_df = values_df.groupBy("feature").agg(
        count("value").alias("n_values"),
        count_if(isnull("value")).alias("n_unusable"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean_value"),
        stddev_pop("value").alias("std_value"),
        *(
            quantiles[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
    )
    return fill_missing_features(profile_df, features, "n_values", "n_unusable")


def quantile_summary(
    df: DataFrame, features: Sequence[str], *group_cols: str
) -> DataFrame:
    """Summarize each feature's distribution per group as evenly spaced approximate quantiles.

    Returns the columns ``(<group_cols>, feature, n_values, quantiles)``.
    """
    probabilities = ", ".join(f"{(i + 0.5) / N_QUANTILES}D" for i in range(N_QUANTILES))
    quantiles = percentile_approx(
        "value", expr(f"array({probabilities})"), SKETCH_ACCURACY
    )
    grouped = unpivot_finite_values(df, features, *group_cols).groupBy(
        *group_cols, "feature"
    )
    return grouped.agg(count("*").alias("n_values"), quantiles.alias("quantiles"))


def weekly_ks_distance(
    summary_df: DataFrame, current_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Estimate the weekly Kolmogorov-Smirnov ``distance`` from a baseline :func:`quantile_summary`.

    Each CDF's error is at most half a quantile step plus the sketch error, so the estimate is
    within 0.004 of the exact distance. It is null where the baseline has no values.
    """
    timestamped_df = current_df.where(isnotnull("ingested_at"))
    weekly_df = timestamped_df.withColumn("week_start", utc_week(col("ingested_at")))
    baseline_df = summary_df.select("feature", col("quantiles").alias("baseline"))
    return (
        quantile_summary(weekly_df, features, "week_start")
        .join(baseline_df, "feature", "left")
        .select(
            "feature",
            "week_start",
            col("n_values").alias("n_current"),
            ks_distance(col("baseline"), col("quantiles")).alias("distance"),
        )
    )

"""Detect feature, label and prediction drift with the population stability index (PSI).

Rows are aggregated into fixed bins before any shuffle. Later stages operate on histograms, so they
are unaffected by table size or by skew toward one source or day.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    row_number,
)

from coldframe.functions.columns import all_finite, column, is_finite
from coldframe.functions.distributions import array_sum, population_stability_index
from coldframe.functions.periods import utc_day, utc_week
from coldframe.model.classifier import Classifier
from coldframe.operators.examples import get_input_columns
from coldframe.operators.requests import (
    predict_codes,
    deduplicate_requests,
    parse_payloads,
)
from coldframe.operators.scoring import score_rows

# Conventional PSI threshold above which a distribution shift is considered significant.
DRIFT_THRESHOLD = 0.2


@dataclass(frozen=True)
class Bins:
    """Equal-width bins. Out-of-range values are clamped to the first or last bin."""

    bin_start: float = 0.0
    bin_width: float = 0.5
    n_bins: int = 16

    def of(self, value: Column) -> Column:
        """Return the bin index of a finite value."""
        position = (value - self.bin_start) / self.bin_width
        return floor(least(greatest(position, lit(0.0)), lit(self.n_bins - 1.0)))


def unpivot_finite_values(
    df: DataFrame, features: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot the features to ``(<id_cols>, feature, value)``, keeping only finite values."""
    double_cols = [column(name).cast("double").alias(name) for name in features]
    return df.unpivot(list(id_cols), double_cols, "feature", "value").where(
        is_finite(col("value"))
    )


def histogram(n_bins: int) -> Column:
    """Aggregate ``(bin, count)`` rows into an array of counts, with 0 for missing bins."""
    counts_sql = "map_from_entries(collect_list(struct(bigint(bin), count)))"
    return expr(
        f"transform(sequence(0L, {n_bins - 1}L), place -> coalesce({counts_sql}[place], 0L))"
    )


def feature_histograms(
    df: DataFrame, features: Sequence[str], bins: Bins, *group_cols: str
) -> DataFrame:
    """Return ``(<group_cols>, feature, counts)`` for each group and feature with finite values."""
    values_df = unpivot_finite_values(df, features, *group_cols)
    counts_df = values_df.groupBy(
        *group_cols, "feature", bins.of(col("value")).alias("bin")
    ).count()
    return counts_df.groupBy(*group_cols, "feature").agg(
        histogram(bins.n_bins).alias("counts")
    )


def with_drift_flag(
    df: DataFrame, baseline: Column, current: Column, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Add the ``psi`` of two histograms and a ``drifted`` flag for values above ``threshold``."""
    psi_df = df.withColumn("psi", population_stability_index(baseline, current))
    return psi_df.withColumn("drifted", col("psi") > threshold)


def source_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str],
    bins: Bins = Bins(),
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Compute each source's feature drift from its own baseline, where both sides have values."""
    baseline_hist, current_hist = (
        feature_histograms(
            df.where(isnotnull("source_id")), features, bins, "source_id"
        )
        for df in (baseline_df, current_df)
    )
    joined_df = current_hist.join(
        baseline_hist.withColumnRenamed("counts", "baseline"), ["source_id", "feature"]
    )
    return with_drift_flag(joined_df, col("baseline"), col("counts"), threshold).select(
        "source_id",
        "feature",
        array_sum(col("baseline")).alias("n_baseline"),
        array_sum(col("counts")).alias("n_current"),
        "psi",
        "drifted",
    )


def daily_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str],
    bins: Bins = Bins(),
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Return ``(feature, day, n_values, psi, drifted)`` for each ingestion day with values."""
    timestamped_df = current_df.where(isnotnull("ingested_at"))
    dated_df = timestamped_df.withColumn("day", utc_day(col("ingested_at")))
    baseline_hist = feature_histograms(baseline_df, features, bins).withColumnRenamed(
        "counts", "baseline"
    )
    joined_df = feature_histograms(dated_df, features, bins, "day").join(
        baseline_hist, "feature"
    )
    return with_drift_flag(joined_df, col("baseline"), col("counts"), threshold).select(
        "feature", "day", array_sum(col("counts")).alias("n_values"), "psi", "drifted"
    )


def drift_episodes(daily_drift_df: DataFrame) -> DataFrame:
    """Group :func:`daily_drift` output into one row per feature and run of consecutive drift days."""
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    episode_key = date_sub(
        "day", row_number().over(Window.partitionBy("feature").orderBy("day"))
    )
    return (
        daily_drift_df.where("drifted")
        .withColumn("run", episode_key)
        .groupBy("feature", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("n_days"),
            F.max("psi").alias("peak_psi"),
        )
        .drop("run")
    )


def weekly_label_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    classes: Sequence[str],
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Compare the label distribution of each ``ingested_at`` week with the baseline."""
    is_known_class = col("target").between(0, len(classes) - 1)
    baseline_labels = baseline_df.where(is_known_class).selectExpr("target AS bin")
    current_labels = current_df.where(is_known_class).selectExpr(
        "target AS bin", "ingested_at AS at"
    )
    return _weekly_class_drift(baseline_labels, current_labels, classes, threshold)


def weekly_prediction_drift(
    baseline_df: DataFrame,
    requests_df: DataFrame,
    model: Classifier,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Compare the predicted class distribution of each week's requests with the baseline's."""
    scorable_df = baseline_df.where(all_finite(get_input_columns(baseline_df, model)))
    baseline_predictions = score_rows(scorable_df, model).selectExpr("predicted AS bin")
    deduplicated_df = deduplicate_requests(
        requests_df.select("request_id", "received_at", "payload")
    )
    current_predictions = parse_payloads(deduplicated_df, model.n_features).select(
        explode(predict_codes(model)).alias("bin"), col("received_at").alias("at")
    )
    return _weekly_class_drift(
        baseline_predictions, current_predictions, model.classes, threshold
    )


def _weekly_class_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    classes: Sequence[str],
    threshold: float,
) -> DataFrame:
    counts = histogram(len(classes)).alias("counts")
    weekly_df = (
        current_df.where(isnotnull("at"))
        .groupBy(utc_week(col("at")).alias("week_start"), "bin")
        .count()
        .groupBy("week_start")
        .agg(counts)
        .withColumn("baseline", baseline_df.groupBy("bin").count().agg(counts).scalar())
    )
    return with_drift_flag(weekly_df, col("baseline"), col("counts"), threshold).select(
        "week_start",
        *(col("counts")[code].alias(f"n_{name}") for code, name in enumerate(classes)),
        "psi",
        "drifted",
    )

"""Validate model versions and select which to promote for serving."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when


@dataclass(frozen=True)
class Thresholds:
    """Minimum accuracy and maximum allowed accuracy drop from the best earlier version."""

    min_accuracy: float = 0.8
    max_drop: float = 0.02


def validate_versions(
    metrics_df: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add ``best_earlier``, ``alert``, ``valid`` and ``promoted`` to per-version metrics.

    All versions of a model must have been evaluated on the same rows. ``promoted`` marks the
    highest valid version. Comparisons use exact counts rather than doubles, so a result exactly
    on a threshold passes.
    """
    model_window = Window.partitionBy("model_name")
    preceding_window = model_window.orderBy("model_version").rowsBetween(
        Window.unboundedPreceding, -1
    )
    best_n_correct = F.max("n_correct").over(preceding_window)
    has_regressed = (
        _scaled_ratio_diff(best_n_correct - col("n_correct"), thresholds.max_drop) > 0
    )
    meets_min_accuracy = (col("n_rows") > 0) & (
        _scaled_ratio_diff(col("n_correct"), thresholds.min_accuracy) >= 0
    )
    latest_valid_version = F.max(when(col("valid"), col("model_version"))).over(
        model_window
    )
    return (
        metrics_df.withColumn("best_earlier", try_divide(best_n_correct, "n_rows"))
        .withColumn("alert", has_regressed.eqNullSafe(True))
        .withColumn("valid", meets_min_accuracy & ~col("alert"))
        .withColumn("promoted", latest_valid_version.eqNullSafe(col("model_version")))
    )


def _scaled_ratio_diff(count: Column, threshold: float) -> Column:
    """Return an integer value with the same sign as ``count / n_rows - threshold``."""
    fraction = Fraction(str(threshold))
    count = count.cast("decimal(19)")
    n_rows = col("n_rows").cast("decimal(19)")
    return count * fraction.denominator - n_rows * fraction.numerator

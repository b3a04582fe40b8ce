"""Exact rank-based drift metrics: Kolmogorov-Smirnov distance and PSI over decile bins.

Ranking every value would require sorting both tables. Instead, a first pass counts values in a
bounded number of narrow histogram cells, with minimal shuffle. The counts identify the few cells
where individual values can affect the result, and a second pass ranks only those values.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    signum,
    try_divide,
    when,
)

from coldframe.operators.drift import (
    DRIFT_THRESHOLD,
    unpivot_finite_values,
    with_drift_flag,
)
from coldframe.operators.joins import MAX_BROADCAST_ROWS
from coldframe.operators.ordering import add_prefix_sums
from coldframe.session import materialize

SIDES = ("baseline", "current")
N_DECILES = 10

# A cell's width is about 0.1% of its value. Fewer than 200,000 cells cover the float32 range.
CELLS_PER_LOG_UNIT = 1024


def decile_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str],
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Compute each feature's population stability index, binned by the exact baseline deciles.

    ``psi`` and ``drifted`` are null unless both sides have finite values.
    """

    def get_decile_bin(count_below_sql: str) -> Column:
        # A value exceeds the k-th decile if and only if it exceeds k tenths of the baseline.
        decile = expr(f"{N_DECILES} * ({count_below_sql}) div nullif(n_baseline, 0)")
        return least(decile, lit(N_DECILES - 1))

    lowest_bin = get_decile_bin("baseline_below")
    contains_decile = lowest_bin != get_decile_bin("baseline_below + baseline")
    steps_df = _build_cdf_steps(
        baseline_df, current_df, features, contains_decile
    ).withColumn("bin", lowest_bin)
    histograms = (
        array(
            *(expr(f"sum(if(bin = {n}, {side}, 0))") for n in range(N_DECILES))
        ).alias(side)
        for side in SIDES
    )
    binned_df = steps_df.groupBy("feature", "n_baseline", "n_current").agg(*histograms)
    baseline_hist = when(expr("n_baseline > 0 AND n_current > 0"), col("baseline"))
    report_df = with_drift_flag(
        binned_df, baseline_hist, col("current"), threshold
    ).drop(*SIDES)
    return fill_missing_features(report_df, features, "n_baseline", "n_current")


def ks_distance(
    baseline_df: DataFrame, current_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's Kolmogorov-Smirnov distance, the largest gap between empirical CDFs.

    ``distance`` is null unless both sides have finite values.
    """
    cdf_start = {side: try_divide(f"{side}_below", f"n_{side}") for side in SIDES}
    cdf_end = {
        side: try_divide(expr(f"{side}_below + {side}"), f"n_{side}") for side in SIDES
    }
    gap_at_end = F.abs(cdf_end["baseline"] - cdf_end["current"])
    # Within a cell, the gap is largest when all values of one side sort before the other's.
    gap_upper_bound = greatest(
        cdf_end["baseline"] - cdf_start["current"],
        cdf_end["current"] - cdf_start["baseline"],
    )
    may_exceed_max = gap_upper_bound > F.max(gap_at_end).over(
        Window.partitionBy("feature")
    )
    steps_df = _build_cdf_steps(baseline_df, current_df, features, may_exceed_max)
    report_df = steps_df.groupBy("feature", "n_baseline", "n_current").agg(
        F.max(gap_at_end).alias("distance")
    )
    return fill_missing_features(report_df, features, "n_baseline", "n_current")


def fill_missing_features(
    report_df: DataFrame, features: Sequence[str], *count_cols: str
) -> DataFrame:
    """Add a report row for each missing feature, with 0 in ``count_cols`` and null elsewhere."""
    features_df = report_df.sparkSession.createDataFrame(
        pa.table({"feature": list(features)})
    )
    return features_df.join(report_df, "feature", "left").fillna(0, list(count_cols))


def _build_cdf_steps(
    baseline_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str],
    should_refine: Column,
) -> DataFrame:
    """Build both CDFs, with a step per value in cells matching ``should_refine``, else per cell.

    For each side, a step has its count ``<side>``, the cumulative count before it
    ``<side>_below``, and the total ``n_<side>``.
    """
    baseline_values, current_values = (
        unpivot_finite_values(df, features) for df in (baseline_df, current_df)
    )
    signed_log = signum("value") * log1p(F.abs("value"))
    values_df = (
        baseline_values.withColumn("is_new", lit(False))
        .union(current_values.withColumn("is_new", lit(True)))
        .withColumn("cell", floor(signed_log * CELLS_PER_LOG_UNIT))
    )
    counts = (
        count_if(~col("is_new")).alias("baseline"),
        count_if("is_new").alias("current"),
    )

    window = Window.partitionBy("feature")
    rank_cols = {f"n_{side}": F.sum(side).over(window) for side in SIDES}
    rank_cols |= {
        f"{s}_below": F.sum(s).over(window.orderBy("cell")) - col(s) for s in SIDES
    }
    cells_df = (
        values_df.groupBy("feature", "cell")
        .agg(*counts, F.min("value").alias("value"), F.max("value").alias("highest"))
        .withColumns(rank_cols)
        .withColumn(
            "open", (should_refine & (col("value") < col("highest"))).eqNullSafe(True)
        )
    )
    cells_df = materialize(cells_df, "cells")
    keys = ("feature", "n_baseline", "n_current")
    cells_to_refine = cells_df.where("open").select(*keys, "cell")
    n_to_refine = cells_to_refine.count()
    if not n_to_refine:
        return cells_df

    cells_to_refine = (
        broadcast(cells_to_refine)
        if n_to_refine <= MAX_BROADCAST_ROWS
        else cells_to_refine
    )
    steps_df = (
        values_df.join(cells_to_refine, ["feature", "cell"])
        .groupBy(*keys, "value")
        .agg(*counts)
    )
    steps_df = steps_df.union(cells_df.where("NOT open").select(*steps_df.columns))
    prefix_sum_cols = {f"{side}_below": col(side) for side in SIDES}
    return add_prefix_sums(steps_df, "value", prefix_sum_cols, per=["feature"])

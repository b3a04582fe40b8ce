"""Tests that compare approximate queries with exact brute-force results."""

import math

import numpy as np
import pandas as pd
from pytest import approx

from coldframe.queries import monitoring, validation, validation_sql
from coldframe.schema import FLOWER_FEATURES
from tests.support import collect_sorted, run_sql
from tests.textbook import sorted_finite_values, ks_statistic


def test_sampled_accuracy_is_within_tolerance_and_deterministic(spark, data_dir):
    exact_pdf = (
        run_sql(data_dir, validation_sql.STAGED_ACCURACY)
        .to_pandas()
        .set_index("model_version")
    )
    estimates = collect_sorted(validation.sampled_accuracy(spark, data_dir))
    assert estimates == collect_sorted(validation.sampled_accuracy(spark, data_dir))
    assert [version for version, _, _ in estimates] == list(range(1, 9))
    for version, n_sampled, accuracy in estimates:
        if exact_pdf.empty:
            assert (n_sampled, accuracy) == (0, None)
        else:
            n_rows = exact_pdf.n_rows[version]
            assert n_sampled == approx(n_rows / 10, abs=2 * math.sqrt(n_rows))
            assert accuracy == approx(
                exact_pdf.accuracy[version], abs=2.5 / math.sqrt(n_sampled)
            )


def test_approximate_ks_distance_is_within_tolerance(spark, data_dir):
    lake_pdf = pd.read_parquet(f"{data_dir}/lake_rows.parquet")
    staged_pdf = pd.read_parquet(f"{data_dir}/staged_rows.parquet")
    baseline = {name: sorted_finite_values(lake_pdf[name]) for name in FLOWER_FEATURES}
    weekly_groups = staged_pdf.groupby(
        staged_pdf.ingested_at.dt.tz_localize(None).dt.to_period("W")
    )
    expected = [
        (
            name,
            week.start_time.date(),
            current.size,
            approx(ks_statistic(baseline[name], current), abs=0.004),
        )
        for name in sorted(FLOWER_FEATURES)
        for week, week_pdf in weekly_groups
        if (current := sorted_finite_values(week_pdf[name])).size
    ]
    assert collect_sorted(monitoring.drift_distance_approx(spark, data_dir)) == expected


def test_profile_has_exact_moments_and_approximate_quantiles(spark, data_dir):
    wide_pdf = pd.read_parquet(f"{data_dir}/wide_rows.parquet")
    profile = collect_sorted(monitoring.baseline_profile(spark, data_dir))
    assert [row[0] for row in profile] == [f"f{number:02d}" for number in range(1, 17)]
    for name, n_values, n_invalid, *statistics in profile:
        values = sorted_finite_values(wide_pdf[name])
        assert (n_values, n_invalid) == (values.size, len(wide_pdf) - values.size)
        if not values.size:
            assert statistics == [None] * 7
            continue
        assert statistics[:4] == approx(
            [values.min(), values.max(), values.mean(), values.std()]
        )
        for probability, quantile in zip((0.1, 0.5, 0.9), statistics[4:], strict=True):
            assert np.mean(values < quantile) <= probability + 0.005
            assert np.mean(values <= quantile) >= probability - 0.005

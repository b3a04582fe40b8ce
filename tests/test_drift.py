"""Tests for drift metrics on distributions not covered by the project's tables."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pytest import approx

from coldframe.jobs import monitoring
from coldframe.operators.drift import drift_episodes
from coldframe.operators.rank_drift import decile_drift, ks_distance
from coldframe.sources.frames import from_pandas, from_rows
from coldframe.sources.tables import read_table
from tests.support import collect_sorted
from tests.textbook import ks_statistic


def make_samples(seed, size, shift):
    rng = np.random.default_rng(seed)
    return {
        "continuous": rng.normal(shift, 1, size),
        "in one cell": 1e9 + rng.normal(shift, 1, size),
        "mostly.zero": (rng.random(size) >= 0.6) * rng.normal(shift, 1e-5, size),
        "same": np.linspace(-1, 1, size),
        "wide": rng.choice([-1, 1], size) * 10 ** rng.uniform(-30, 30 + shift, size),
    }


def reference_decile_psi(baseline, current):
    edges = [
        np.sort(baseline)[math.ceil(k * baseline.size / 10) - 1] for k in range(1, 10)
    ]
    histograms = (
        np.bincount(np.searchsorted(edges, sample), minlength=10) + 1
        for sample in (baseline, current)
    )
    p, q = (counts / counts.sum() for counts in histograms)
    return ((p - q) * np.log(p / q)).sum()


@pytest.mark.parametrize(("n_old", "n_new"), [(3001, 2000), (3, 500), (1000, 1000)])
def test_rank_metrics_are_exact_on_unrounded_values(
    spark, many_partitions, n_old, n_new
):
    baseline = make_samples(0, n_old, 0.0)
    current = make_samples(1, n_new, 0.2)
    dfs = from_pandas(spark, baseline), from_pandas(spark, current)
    assert collect_sorted(ks_distance(*dfs, list(baseline))) == [
        (
            name,
            n_old,
            n_new,
            approx(
                ks_statistic(np.sort(baseline[name]), np.sort(current[name])), abs=1e-12
            ),
        )
        for name in baseline
    ]
    assert collect_sorted(
        decile_drift(*dfs, list(baseline)).select("feature", "psi")
    ) == [
        (name, approx(reference_decile_psi(baseline[name], current[name]), abs=1e-12))
        for name in baseline
    ]


def test_drift_is_null_when_either_sample_has_no_finite_values(spark):
    baseline_df = from_pandas(spark, {"a": [1.0], "b": [math.inf]})
    current_df = from_pandas(spark, {"a": [math.nan], "b": [1.0]})
    assert collect_sorted(ks_distance(baseline_df, current_df, "ab")) == [
        ("a", 1, 0, None),
        ("b", 0, 1, None),
    ]
    assert (
        collect_sorted(
            decile_drift(baseline_df, current_df, "ab").select("psi", "drifted")
        )
        == [(None, None)] * 2
    )


def test_only_the_shifted_feature_raises_an_alert(spark, tmp_path):
    values = np.linspace(0, 1, 500)
    baseline_df, current_df = (
        from_pandas(spark, {"steady": values, "moved": values + shift})
        for shift in (0, 0.3)
    )
    for _ in range(2):
        monitoring.report_drift(
            spark, baseline_df, current_df, f"{tmp_path}/report", f"{tmp_path}/alerts"
        )
    assert collect_sorted(
        read_table(spark, f"{tmp_path}/alerts").select("feature")
    ) == [("moved",)]


def test_episode_ends_on_missing_or_drift_free_day(spark):
    dates = [date(2025, 2, 27) + timedelta(n) for n in range(7)]
    psi_by_day = {0: 0.3, 1: 0.5, 2: 0.4, 3: 0.1, 4: 0.6, 6: 0.7}
    rows = [("a", dates[n], psi, psi > 0.2) for n, psi in psi_by_day.items()]
    schema = "feature string, day date, psi double, drifted boolean"
    assert collect_sorted(drift_episodes(from_rows(spark, rows, schema))) == [
        ("a", dates[0], dates[2], 3, 0.5),
        ("a", dates[4], dates[4], 1, 0.6),
        ("a", dates[6], dates[6], 1, 0.7),
    ]

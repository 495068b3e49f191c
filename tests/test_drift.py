from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from holdfast.operators import drift
from holdfast.operators.observations import Monitor
from holdfast.operators.sketches import sketch_drift
from holdfast.operators.skew import ROWS_PER_TASK
from holdfast.plans import drift as jobs
from holdfast.plans.drift_sql import DAILY_DRIFT
from tests.helpers import create_df, collect_rows, session_settings, query_duckdb

NUMERIC_MONITOR = Monitor(time_col="day", numeric=["x"])
CATEGORICAL_MONITOR = Monitor(time_col="day", categorical=["x"])
KS_ERROR, WASSERSTEIN_ERROR = 0.01, 0.002


def make_log_and_baseline(
    spark, dtype: str, baseline: Sequence, windows: Sequence[Sequence]
):
    log_rows = [
        (date(2025, 1, day), x) for day, values in enumerate(windows, 1) for x in values
    ]
    log_df = create_df(spark, f"day date, x {dtype}", log_rows)
    return log_df, create_df(spark, f"x {dtype}", [(x,) for x in baseline])


def compute_drift(spark, monitor: Monitor, baseline: Sequence, *windows: Sequence):
    log_df, baseline_df = make_log_and_baseline(
        spark, "double" if monitor.numeric else "string", baseline, windows
    )
    return sorted(drift.all_drift(log_df, baseline_df, monitor).collect())


def cdf_distances(
    baseline: Sequence[float], window: Sequence[float]
) -> tuple[float, float]:
    points = np.union1d(baseline, window)
    baseline_cdf, window_cdf = (
        np.sort(s).searchsorted(points, "right") / len(s) for s in (baseline, window)
    )
    abs_diffs = np.abs(baseline_cdf - window_cdf)
    return abs_diffs.max(), abs_diffs[:-1] @ np.diff(points)


def expand_category_counts(counts: Sequence[int]) -> list[str]:
    return [str(level) for level, count in enumerate(counts) for _ in range(count)]


def test_numeric_drift_matches_known_values(spark):
    (row,) = compute_drift(
        spark, NUMERIC_MONITOR, range(1, 11), [3, 4, 4, 6, 7, 8, 9, 10, 12, 15]
    )
    assert (row.ks_statistic, row.ks_pvalue) == pytest.approx((0.2, 0.988261), abs=1e-6)
    distances = row.wasserstein_distance, row.psi, row.js_distance, row.tv_distance
    assert distances == pytest.approx((2.3, 2.359291, 0.447214, 0.3), abs=1e-6)


@pytest.mark.parametrize(
    "baseline, window, expected",
    [
        (
            [50, 25, 25],
            [85, 8, 7],
            (27.956650, 8.4975e-7, 0.608558, 0.324039, 0.35, 0.35),
        ),
        (
            [25] * 4,
            [35, 35, 15, 15],
            (8.333333, 0.039602, 0.169460, 0.174084, 0.2, 0.1),
        ),
        ([5], [9], (0, 1, 0, 0, 0, 0)),
        ([5], [0, 5], (10, 0.001565, 18.418839, 1, 1, 1)),
    ],
)
def test_categorical_drift_matches_known_values(spark, baseline, window, expected):
    (row,) = compute_drift(
        spark,
        CATEGORICAL_MONITOR,
        expand_category_counts(baseline),
        expand_category_counts(window),
    )
    distances = row.psi, row.js_distance, row.tv_distance, row.max_share_gap
    assert (row.test_statistic, row.test_pvalue, *distances) == pytest.approx(
        expected, abs=1e-6
    )


def test_drift_for_identical_shifted_and_all_null_windows(spark, small_tasks):
    baseline = np.random.default_rng(0).gamma(2, 30, 300).round(1)
    identical, shifted, all_null = compute_drift(
        spark, NUMERIC_MONITOR, baseline, [*baseline] * 2, baseline - 2.5, [None]
    )
    assert (
        identical.ks_statistic,
        identical.wasserstein_distance,
        identical.psi,
        identical.js_distance,
    ) == (0,) * 4
    assert shifted.wasserstein_distance == pytest.approx(2.5, rel=1e-12)
    assert (all_null.window_count, all_null.ks_statistic, all_null.psi) == (
        0,
        None,
        None,
    )


@pytest.mark.parametrize("rows_per_task", ["250000", "20"])
def test_wasserstein_is_exact_with_extreme_outliers(spark, rows_per_task):
    rng = np.random.default_rng(1)
    outliers = {"a": -1e15, "b": 1e15, "c": -(2.0**63), "d": 2.0**63}
    baseline, window, larger_window = (
        rng.normal(mean, 9, size).round(1)
        for mean, size in ((0, 299), (5, 299), (5, 300))
    )

    def make_rows(
        values: Sequence[float], day: int, with_outlier: bool = True
    ) -> list[tuple]:
        value_rows = [[float(value)] * 4 for value in values] + [
            list(outliers.values())
        ] * with_outlier
        return [(date(2025, 1, day), *row) for row in value_rows]

    schema = "day date, a double, b double, c double, d double"
    monitor = Monitor("day", list(outliers))
    log_rows = (
        make_rows(window, 1)
        + make_rows(larger_window, 2)
        + make_rows(window, 3, with_outlier=False)
    )
    with session_settings(spark, {ROWS_PER_TASK: rows_per_task}):
        actual = drift.cdf_drift(
            create_df(spark, schema, log_rows),
            create_df(spark, schema, make_rows(baseline, 1)),
            monitor,
        ).collect()
    assert len(actual) == 12
    for row in actual:
        column_index = 1 + list(outliers).index(row.column_name)
        values = [
            log_row[column_index]
            for log_row in log_rows
            if log_row[0] == row.window_day
        ]
        _, expected = cdf_distances([*baseline, outliers[row.column_name]], values)
        assert row.wasserstein_distance == pytest.approx(expected, rel=1e-9)


samples = st.lists(
    st.integers(-20, 20).map(float) | st.floats(-1e3, 1e3), min_size=1, max_size=60
)


@given(samples, st.lists(samples, min_size=8, max_size=8))
def test_cdf_distances_match_numpy_reference(spark, small_tasks, baseline, windows):
    for row, window in zip(
        compute_drift(spark, NUMERIC_MONITOR, baseline, *windows), windows, strict=True
    ):
        actual = row.ks_statistic, row.wasserstein_distance
        assert actual == pytest.approx(
            cdf_distances(baseline, window), rel=1e-9, abs=1e-9
        )


def test_status_and_alert_thresholds_are_exclusive(spark):
    cases = [(0.21, 0.5), (0.2, 0.5), (0.1, 0.049), (0.1, 0.05), (None, None)]
    schema = "column_name string, psi double, test_pvalue double"
    metrics_df = create_df(
        spark, schema, [(str(i), *case) for i, case in enumerate(cases)]
    ).selectExpr(
        "*",
        "current_date() AS window_day",
        "0D AS wasserstein_distance",
        "0D AS js_distance",
    )
    statuses = sorted(drift.statuses(metrics_df, NUMERIC_MONITOR).collect())
    assert [row.drift_status for row in statuses] == [
        *drift.STATUS_NAMES,
        "STABLE",
        "STABLE",
    ]
    assert [row.psi_rank for row in statuses] == [1, 2, 3, 3, 5]
    alerts = sorted(drift.alerts(metrics_df, NUMERIC_MONITOR).collect())
    assert tuple(row.status for row in alerts) == drift.ALERT_NAMES


def test_alerts_are_sorted_by_psi_descending(spark, tiny_dir):
    psi_values = [row.psi for row in jobs.drift_alerts(spark, tiny_dir).collect()]
    assert psi_values == sorted(psi_values, reverse=True)


def test_approximate_drift_is_within_error_bounds_on_large_windows(spark):
    rng = np.random.default_rng(3)
    baseline = rng.normal(0, 1, 60_000)
    windows = [
        rng.normal(0.1, 1.2, 80_000),
        np.append(rng.lognormal(0, 1, 50_000), 1e6),
        np.append(np.zeros(40_000), rng.normal(0, 1e-9, 30_000)),
        rng.choice([-4.0, 4.0], 50_001),
    ]
    log_df, baseline_df = make_log_and_baseline(spark, "double", baseline, windows)
    estimates = sorted(
        sketch_drift(
            NUMERIC_MONITOR.observe(log_df.repartition(9), baseline_df), NUMERIC_MONITOR
        ).collect()
    )
    for row, window in zip(estimates, windows, strict=True):
        ks, wasserstein = cdf_distances(baseline, window)
        tolerance = WASSERSTEIN_ERROR * np.ptp(np.append(baseline, window))
        assert (row.baseline_count, row.window_count) == (len(baseline), len(window))
        assert row.ks_statistic == pytest.approx(ks, abs=KS_ERROR)
        assert row.wasserstein_distance == pytest.approx(wasserstein, abs=tolerance)


def test_approximate_drift_matches_duckdb_on_edge_cases(spark, awkward_dir):
    key_cols = ["model_id", "window_day", "column_name"]
    query = f"FROM ({DAILY_DRIFT}) WHERE is_numeric ORDER BY {', '.join(key_cols)}"
    expected = query_duckdb(awkward_dir, query)
    actual = collect_rows(
        jobs.numeric_drift_approx(spark, awkward_dir).orderBy(*key_cols)
    )
    for estimate, exact in zip(actual, expected, strict=True):
        for name in (*key_cols, "baseline_count", "window_count"):
            assert estimate[name] == exact[name]
        assert estimate["ks_statistic"] == pytest.approx(
            exact["ks_statistic"], abs=KS_ERROR
        )
        assert (estimate["wasserstein_distance"] is None) == (
            exact["wasserstein_distance"] is None
        )

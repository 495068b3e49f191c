"""Exact drift metrics between each window and its baseline, with derived statuses and alerts.

Results have one row per window and column. ``baseline_count`` and ``window_count`` are the two
sample sizes, and every drift metric is null if either is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, try_divide, when, zeroifnull

from holdfast.functions.numeric import round_half_up
from holdfast.functions.significance import chi_squared_pvalue, ks_pvalue
from holdfast.operators import binning
from holdfast.operators.keys import union_all
from holdfast.operators.observations import WINDOW, Monitor
from holdfast.operators.ordering import rank_rows
from holdfast.operators.skew import join_summary
from holdfast.session import materialize

PSI_SHARE_FLOOR = 0.0001

# Thresholds for the three drift severity levels, and their status and alert labels.
MAJOR_PSI = 0.2
MODERATE_PSI = 0.1
SIGNIFICANCE_LEVEL = 0.05
STATUS_NAMES = ("MAJOR DRIFT", "MODERATE DRIFT", "SIGNIFICANT")
STABLE = "STABLE"
ALERT_NAMES = (
    "CRITICAL — major distribution shift",
    "WARNING — moderate drift",
    "ALERT — statistically significant drift",
)

_COMPARABLE_CONDITION = "baseline_count > 0 AND window_count > 0"


def share_drift(log: DataFrame, baseline: DataFrame, monitor: Monitor) -> DataFrame:
    """Compute PSI, Jensen-Shannon distance, total variation distance and chi-squared.

    The log only needs to be scanned and counted.
    """
    edges = binning.decile_edges(monitor.baseline(baseline), monitor)
    bins = binning.distribution_bins(monitor.observe(log, baseline), monitor, edges)
    return compare_bins(materialize(bins), monitor)


def cdf_drift(
    log: DataFrame, baseline: DataFrame, monitor: Monitor, wasserstein: bool = True
) -> DataFrame:
    """Compute Kolmogorov-Smirnov and, optionally, Wasserstein distance for numeric columns.

    Wasserstein distance requires a second shuffle.
    """
    counts = binning.ValueCounts.of(
        monitor.observe(log, baseline), monitor.watching(monitor.numeric)
    )
    bins = binning.cdf_bins(counts, monitor, wasserstein)
    return _with_ks_pvalue(_window_totals(bins, monitor))


def all_drift(
    log: DataFrame, baseline: DataFrame, monitor: Monitor, wasserstein: bool = True
) -> DataFrame:
    """Compute both the ``share_drift`` and ``cdf_drift`` metrics, reading each column once."""
    counts = binning.ValueCounts.of(monitor.observe(log, baseline), monitor)
    return drift_from_counts(counts, monitor, wasserstein)


def drift_from_counts(
    counts: binning.ValueCounts, monitor: Monitor, wasserstein: bool = True
) -> DataFrame:
    """Compute the ``all_drift`` metrics from precomputed value counts."""
    bins = [counts.levels] if monitor.categorical else []
    if monitor.numeric:
        bins.append(binning.cdf_bins(counts, monitor, wasserstein))
    return compare_bins(materialize(union_all(bins)), monitor)


def compare_bins(bins: DataFrame, monitor: Monitor) -> DataFrame:
    """Compute all drift metrics that a bin table supports, plus the window mean ``avg_value``.

    ``test_statistic`` and ``test_pvalue`` come from the chi-squared test for categorical columns
    and, if the bins are ordered, from the Kolmogorov-Smirnov test for numeric columns.
    ``bins`` is read twice, so it should be stored or materialized.
    """
    join_keys = [*monitor.series, "column_name"]
    totals = _window_totals(bins, monitor)
    # Aggregate to one row per bin. Each map has at most one entry per window.
    window_counts = (
        f"collect_list(struct({WINDOW}, n)) FILTER (WHERE {WINDOW} IS NOT NULL)"
    )
    bin_counts = bins.groupBy(*join_keys, "bin").agg(
        expr(f"sum(if({WINDOW} IS NULL, n, 0)) AS a"),
        expr(f"map_from_entries({window_counts}) AS by_window"),
    )
    # a and b are a bin's baseline and window counts; p and q are the corresponding proportions.
    proportions = (
        join_summary(bin_counts, totals, join_keys)
        .selectExpr("*", f"zeroifnull(try_element_at(by_window, {WINDOW})) AS b")
        .selectExpr(
            "*",
            "try_divide(a, baseline_count) AS p",
            "try_divide(b, window_count) AS q",
        )
    )
    p, q = (f"greatest({share}, {PSI_SHARE_FLOOR}D)" for share in "pq")
    divergence = " + ".join(
        f"if({s} > 0, {s} * log2(2 * {s} / (p + q)), 0)" for s in "pq"
    )
    metrics = {
        "psi": f"sum(({q} - {p}) * ln({q} / {p}))",
        "js_distance": f"sqrt(least(greatest(sum({divergence}) / 2, 0), 1))",
        "tv_distance": "least(greatest(sum(abs(p - q)) / 2, max(abs(p - q))), 1)",
        "max_share_gap": "max(abs(p - q))",
    }
    # Simplified form of Pearson's chi-squared statistic for a 2 x k contingency table.
    chi_squared = {
        "chi2_statistic": "sum(try_divide(pow(p - q, 2), a + b)) * baseline_count * window_count",
        "degrees_of_freedom": "int(count_if(a + b > 0) - 1)",
    }
    is_comparable = expr(_COMPARABLE_CONDITION)
    supports_chi2 = is_comparable & col("column_name").isin(*monitor.categorical)
    drift = proportions.groupBy(*totals.columns).agg(
        *[when(is_comparable, expr(sql)).alias(name) for name, sql in metrics.items()],
        *[
            when(supports_chi2, expr(sql)).alias(name)
            for name, sql in chi_squared.items()
        ],
    )
    drift = drift.withColumn(
        "chi2_pvalue", chi_squared_pvalue("chi2_statistic", "degrees_of_freedom")
    )
    return _with_ks_pvalue(drift).selectExpr(
        "*",
        "coalesce(ks_statistic, chi2_statistic) AS test_statistic",
        "coalesce(ks_pvalue, chi2_pvalue) AS test_pvalue",
    )


def statuses(drift: DataFrame, monitor: Monitor) -> DataFrame:
    """Assign a drift status to each ``all_drift`` row and rank by descending rounded PSI."""
    status_df = drift.select(
        *monitor.group,
        "column_name",
        round_half_up(zeroifnull("psi"), 4).alias("psi"),
        round_half_up(zeroifnull("wasserstein_distance"), 4).alias("wasserstein"),
        round_half_up(zeroifnull("js_distance"), 4).alias("js_distance"),
        round_half_up("test_pvalue", 6).alias("test_pvalue"),
        _classify_severity(STATUS_NAMES).otherwise(STABLE).alias("drift_status"),
    )
    return rank_rows(status_df, "psi_rank", -col("psi"))


def alerts(drift: DataFrame, monitor: Monitor) -> DataFrame:
    """Return the ``all_drift`` rows that breach a drift threshold, with their alert messages."""
    return drift.select(
        *monitor.group,
        "column_name",
        round_half_up(zeroifnull("psi"), 4).alias("psi"),
        round_half_up("test_pvalue", 6).alias("test_pvalue"),
        _classify_severity(ALERT_NAMES).alias("status"),
    ).filter(isnotnull("status"))


def _classify_severity(labels: Sequence[str]) -> Column:
    major, moderate, significant = labels
    return (
        when(col("psi") > MAJOR_PSI, major)
        .when(col("psi") > MODERATE_PSI, moderate)
        .when(col("test_pvalue") < SIGNIFICANCE_LEVEL, significant)
    )


def _window_totals(bins: DataFrame, monitor: Monitor) -> DataFrame:
    """Compute sample sizes, the mean and, for ordered bins, CDF metrics per window and column."""
    missing_cols = dict.fromkeys(
        sorted({"gap", "area"} - set(bins.columns)), expr("double(null)")
    )
    totals = (
        bins.withColumns(missing_cols)
        .groupBy(*monitor.group, "column_name")
        .agg(
            F.sum("n").alias("window_count"),
            F.sum("total").alias("total"),
            F.max("gap").alias("gap"),
            F.sum("area").alias("area"),
        )
    )
    series_window = Window.partitionBy(*monitor.series, "column_name")
    baseline_count = expr(f"sum(if({WINDOW} IS NULL, window_count, 0))").over(
        series_window
    )
    return (
        totals.withColumn("baseline_count", baseline_count)
        .filter(isnotnull(WINDOW))
        .select(
            *monitor.group,
            "column_name",
            "baseline_count",
            "window_count",
            try_divide("total", "window_count").alias("avg_value"),
            expr(f"if({_COMPARABLE_CONDITION}, gap, null) AS ks_statistic"),
            expr(f"if({_COMPARABLE_CONDITION}, area, null) AS wasserstein_distance"),
        )
    )


def _with_ks_pvalue(drift: DataFrame) -> DataFrame:
    pvalue = ks_pvalue("ks_statistic", "baseline_count", "window_count")
    return drift.withColumn("ks_pvalue", pvalue)

"""DuckDB queries for the drift reports, which replicate the baseline for each window."""

from holdfast.plans.common_sql import finite, round_half_up, long_form
from holdfast.plans.monitoring_sql import (
    MEASURED_COLUMNS,
    OBSERVED,
    OBSERVED_LONG_FORM,
    explode_slices,
)


def _drift_measures_sql(
    observations_sql: str, series_key: str, numeric_predicate: str
) -> str:
    """Build a query for all drift metrics per series, window and column of ``long_form`` rows.

    ``series_key`` is a struct of the columns that join a window to its baseline, and
    ``numeric_predicate`` determines which columns are compared numerically.
    """
    return f"""
    WITH readings AS MATERIALIZED (
        SELECT {series_key} AS series, window_day, column_name, {numeric_predicate} AS is_numeric, number,
               coalesce(text, (number + 0)::VARCHAR) AS level
        FROM ({observations_sql})),
    windows AS (
        SELECT DISTINCT series, window_day, column_name, is_numeric
        FROM readings WHERE window_day IS NOT NULL),
    baseline AS (
        SELECT series, column_name, number, level
        FROM readings WHERE window_day IS NULL AND level IS NOT NULL),
    edges AS (
        SELECT series, column_name,
               list_distinct([ascending[ceil(k * len(ascending) / 10)::BIGINT]
                              FOR k IN range(1, 10)]) AS edges
        FROM (SELECT series, column_name, list(number ORDER BY number) AS ascending
              FROM baseline GROUP BY ALL)),
    points AS (
        SELECT series, window_day, column_name, is_numeric, number, level,
               sum(side)::DOUBLE AS a, sum(1 - side)::DOUBLE AS b
        FROM (SELECT *, 1 AS side FROM baseline JOIN windows USING (series, column_name)
              UNION ALL BY NAME
              SELECT *, 0 AS side FROM readings WHERE window_day IS NOT NULL AND level IS NOT NULL)
        GROUP BY ALL),
    steps AS MATERIALIZED (
        SELECT *, sum(a) OVER whole AS n, sum(b) OVER whole AS m,
               abs(sum(a) OVER upward / sum(a) OVER whole - sum(b) OVER upward / sum(b) OVER whole)
                   AS gap,
               coalesce(lead(number) OVER upward - number, 0) AS width
        FROM points
        WINDOW whole AS (PARTITION BY series, window_day, column_name),
               upward AS (PARTITION BY series, window_day, column_name ORDER BY number)),
    sizes AS (SELECT DISTINCT series, window_day, column_name, n, m FROM steps),
    ordered AS (
        SELECT series, window_day, column_name, max(gap) AS ks_statistic,
               max(gap) * sqrt(n * m / (n + m)) AS scaled, sum(gap * width) AS wasserstein_distance
        FROM steps WHERE is_numeric AND n > 0 AND m > 0
        GROUP BY series, window_day, column_name, n, m),
    bins AS (
        SELECT series, window_day, column_name, is_numeric, n, m,
               if(is_numeric, len(list_filter(edges, lambda e: e < number))::VARCHAR, level) AS bin,
               sum(a) AS a, sum(b) AS b
        FROM steps JOIN edges USING (series, column_name) WHERE m > 0 GROUP BY ALL),
    binned AS (
        SELECT series, window_day, column_name,
               sum((greatest(q, 1e-4) - greatest(p, 1e-4))
                   * ln(greatest(q, 1e-4) / greatest(p, 1e-4))) AS psi,
               sqrt(greatest(0, sum(if(p = 0, 0, p * log2(2 * p / (p + q)))
                                  + if(q = 0, 0, q * log2(2 * q / (p + q)))) / 2)) AS js_distance,
               sum(abs(p - q)) / 2 AS tv_distance, max(abs(p - q)) AS max_share_gap,
               if(is_numeric, NULL, sum(pow(a - n * pooled, 2) / (n * pooled)
                                      + pow(b - m * pooled, 2) / (m * pooled))) AS chi2_statistic,
               if(is_numeric, NULL, count(*) - 1)::INT AS degrees_of_freedom
        FROM (SELECT *, a / n AS p, b / m AS q, (a + b) / (n + m) AS pooled FROM bins)
        GROUP BY series, window_day, column_name, is_numeric),
    tested AS (
        SELECT *, coalesce(n, 0)::BIGINT AS baseline_count, coalesce(m, 0)::BIGINT AS window_count,
               CASE WHEN scaled < 0.2 THEN 1
                    WHEN scaled >= 0.2 THEN least(1, greatest(0, 2 * list_sum(
                        [pow(-1, k - 1) * exp(-2 * k * k * scaled * scaled)
                         FOR k IN range(1, 101)]))) END AS ks_pvalue,
               CASE WHEN degrees_of_freedom = 0 OR chi2_statistic = 0 THEN 1
                    WHEN chi2_statistic > 1000 THEN 0
                    WHEN chi2_statistic > 0 THEN greatest(0, 1 - list_sum(
                        [exp((degrees_of_freedom / 2 + k) * ln(chi2_statistic / 2)
                             - chi2_statistic / 2 - lgamma(degrees_of_freedom / 2 + k + 1))
                         FOR k IN range(1000)])) END AS chi2_pvalue
        FROM windows
        LEFT JOIN sizes USING (series, window_day, column_name)
        LEFT JOIN ordered USING (series, window_day, column_name)
        LEFT JOIN binned USING (series, window_day, column_name))
    SELECT unnest(series), *, coalesce(ks_statistic, chi2_statistic) AS test_statistic,
           coalesce(ks_pvalue, chi2_pvalue) AS test_pvalue
    FROM tested"""


def _rounded_columns_sql(decimals: int, *col_names: str) -> str:
    return ", ".join(
        f"{round_half_up(f'd.{name}', decimals)} AS {name}" for name in col_names
    )


DAILY_DRIFT = _drift_measures_sql(
    OBSERVED_LONG_FORM, "struct_pack(model_id)", f"column_name IN {MEASURED_COLUMNS}"
)

_KEY = "model_id, window_day, column_name"
_COUNTS = "baseline_count, window_count"

DRIFT_KS = f"""
    SELECT {_KEY}, {_COUNTS}, ks_statistic, {_rounded_columns_sql(6, 'ks_pvalue')}
    FROM ({DAILY_DRIFT}) d WHERE is_numeric"""

DRIFT_WASSERSTEIN = f"""
    SELECT {_KEY}, {_COUNTS}, wasserstein_distance FROM ({DAILY_DRIFT}) WHERE is_numeric"""

DRIFT_PSI = f"SELECT {_KEY}, {_COUNTS}, psi FROM ({DAILY_DRIFT})"

DRIFT_CHI_SQUARED = f"""
    SELECT {_KEY}, {_COUNTS}, chi2_statistic, degrees_of_freedom, {_rounded_columns_sql(6, 'chi2_pvalue')}
    FROM ({DAILY_DRIFT}) d WHERE NOT is_numeric"""

DRIFT_JS = f"SELECT {_KEY}, js_distance FROM ({DAILY_DRIFT})"

DRIFT_TV = f"SELECT {_KEY}, tv_distance, max_share_gap FROM ({DAILY_DRIFT})"

_SLICED_SCORES = f"""
    SELECT *, 'score' AS column_name, {finite('churn_probability')} AS number,
           NULL::VARCHAR AS text
    FROM ({explode_slices(OBSERVED)})"""

SLICED_DRIFT = f"""
    SELECT model_id, window_day, slice_key, slice_value, {_COUNTS}, ks_statistic, psi
    FROM ({_drift_measures_sql(_SLICED_SCORES, 'struct_pack(model_id, slice_key, slice_value)', 'true')})"""

_EVENT_LONG_FORM = f"""
    WITH dated AS (SELECT *, if(ts < '2024-01-08', NULL, ts::DATE) AS window_day
                   FROM events WHERE ts IS NOT NULL)
    {long_form('dated', 'window_day', ['value'], ['event_type'])}"""
_EVENT_DRIFT = _drift_measures_sql(
    _EVENT_LONG_FORM, "struct_pack(source := 1)", "column_name = 'value'"
)

EVENT_TABLE_DRIFT = f"""
    SELECT window_day, column_name, {_COUNTS}, psi, js_distance, test_statistic,
           {_rounded_columns_sql(6, 'test_pvalue')}
    FROM ({_EVENT_DRIFT}) d"""

DRIFT_STATUS = f"""
    SELECT *, rank() OVER (ORDER BY psi DESC)::INT AS psi_rank
    FROM (SELECT {_KEY}, {round_half_up('coalesce(d.psi, 0)', 4)} AS psi,
                 {round_half_up('coalesce(wasserstein_distance, 0)', 4)} AS wasserstein,
                 {round_half_up('coalesce(d.js_distance, 0)', 4)} AS js_distance,
                 {_rounded_columns_sql(6, 'test_pvalue')},
                 CASE WHEN d.psi > 0.2 THEN 'MAJOR DRIFT' WHEN d.psi > 0.1 THEN 'MODERATE DRIFT'
                      WHEN d.test_pvalue < 0.05 THEN 'SIGNIFICANT' ELSE 'STABLE' END AS drift_status
          FROM ({DAILY_DRIFT}) d)"""

DRIFT_ALERTS = f"""
    SELECT {_KEY}, psi, test_pvalue, status
    FROM ({DRIFT_STATUS})
    JOIN (VALUES ('MAJOR DRIFT', 'CRITICAL — major distribution shift'),
                 ('MODERATE DRIFT', 'WARNING — moderate drift'),
                 ('SIGNIFICANT', 'ALERT — statistically significant drift'))
        texts(drift_status, status) USING (drift_status)"""

NUMERIC_DRIFT_REPORT = f"""
    SELECT {_KEY}, {round_half_up('wasserstein_distance', 4)} AS wasserstein,
           {_rounded_columns_sql(4, 'ks_statistic')}, {_rounded_columns_sql(6, 'ks_pvalue')}, {_rounded_columns_sql(4, 'psi')}
    FROM ({DAILY_DRIFT}) d
    WHERE column_name IN ('monthly_charges', 'total_charges', 'tenure_months')"""

CATEGORICAL_DRIFT_REPORT = f"""
    SELECT {_KEY}, {_rounded_columns_sql(4, 'chi2_statistic')}, {_rounded_columns_sql(6, 'chi2_pvalue')},
           {_rounded_columns_sql(4, 'js_distance', 'tv_distance')}
    FROM ({DAILY_DRIFT}) d
    WHERE column_name IN ('contract_type', 'internet_service', 'payment_method', 'prediction')"""

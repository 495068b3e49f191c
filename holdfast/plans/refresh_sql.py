"""DuckDB queries for the metric tables and reports produced by monitor refreshes."""

from holdfast.plans.common_sql import round_half_up
from holdfast.plans.drift_sql import DAILY_DRIFT
from holdfast.plans.monitoring_sql import (
    ACCURACY,
    COLUMN_PROFILE,
    HIGH_RISK,
    MODEL_QUALITY,
    OBSERVED,
    WINDOWS,
)

_PROFILE_WITH_DRIFT = f"""
    SELECT log_type, model_id, window_day, column_name, value_count, avg_value, psi,
           {round_half_up('d.test_pvalue', 6)} AS test_pvalue
    FROM ({COLUMN_PROFILE}) LEFT JOIN ({DAILY_DRIFT}) d USING (model_id, window_day, column_name)"""

MONITOR_REFRESH = f"""
    SELECT log_type, model_id, window_day, ':table' AS column_name, count(*) AS value_count,
           NULL::DOUBLE AS avg_value, {ACCURACY} AS accuracy_score,
           {HIGH_RISK} AS high_risk_percentage
    FROM ({OBSERVED}) GROUP BY log_type, model_id, window_day
    UNION ALL BY NAME
    {_PROFILE_WITH_DRIFT}"""

METRIC_COVERAGE = f"""
    SELECT count(DISTINCT column_name) FILTER (WHERE log_type = 'BASELINE') AS baseline_columns,
           count(DISTINCT window_day) AS input_windows,
           count(DISTINCT window_day) FILTER (WHERE psi IS NOT NULL) AS drift_windows
    FROM ({_PROFILE_WITH_DRIFT})"""

METRIC_MANIFEST = f"""
    SELECT DISTINCT log_type, window_day, '1 day' AS granularity, model_id FROM ({OBSERVED})"""

FEATURE_PROFILE_REPORT = f"""
    SELECT column_name, window_day, model_id, value_count, avg_value, stddev_value, min_value,
           max_value, percent_zeros
    FROM ({COLUMN_PROFILE})
    WHERE window_day IS NOT NULL
      AND column_name IN ('monthly_charges', 'tenure_months', 'contract_type', 'prediction')"""

QUALITY_REPORT = f"""
    SELECT model_id, window_day, {round_half_up('accuracy_score', 4)} AS accuracy,
           {round_half_up('q.precision_weighted', 4)} AS precision_weighted,
           {round_half_up('q.recall_weighted', 4)} AS recall_weighted,
           {round_half_up('f1_weighted', 4)} AS f1_score_weighted, {round_half_up('q.log_loss', 4)} AS log_loss
    FROM ({MODEL_QUALITY}) q"""

MONITOR_INCREMENTAL_REFRESH = f"""
    SELECT model_id, window_day, column_name, value_count, avg_value, psi, last_refresh
    FROM ({_PROFILE_WITH_DRIFT})
    JOIN (SELECT model_id, window_day,
                 max(CASE WHEN logged_at < '2025-12-15' THEN 1
                          WHEN logged_at < '2025-12-24' THEN 2 ELSE 3 END) AS last_refresh
          FROM ({WINDOWS}) GROUP BY ALL) USING (model_id, window_day)"""

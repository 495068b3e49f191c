"""DuckDB reference queries for the served-traffic jobs."""

from holdfast.plans.common_sql import (
    INPUT_LIST,
    count_where,
    finite,
    round_half_up,
    score_rows,
)
from holdfast.plans.drift_sql import DRIFT_ALERTS, DRIFT_PSI
from holdfast.plans.refresh_sql import MONITOR_REFRESH
from holdfast.plans.scoring_sql import BASELINE_TABLE_BUILD
from holdfast.plans.serving_sql import SCORED_RECORDS

_CALLS = f"""
    SELECT call_no, model_id AS served_by, churn_probability AS logged, prediction AS logged_class,
           {INPUT_LIST}
    FROM calls WHERE isfinite(churn_probability)"""

SERVED_MODEL_AUDIT = f"""
    WITH calls AS MATERIALIZED (SELECT *, row_number() OVER () AS call_no FROM inference_log),
    replayed AS (
        SELECT call_no, abs(churn_probability - logged) AS gap,
               logged_class IN (0, 1) AND logged_class <> prediction AS other_class
        FROM ({score_rows(_CALLS, 'SELECT model_id FROM calls')}) WHERE model_id = served_by),
    champions AS (
        SELECT call_no, first(a.model_id ORDER BY set_at DESC, change_id DESC) AS champion
        FROM calls JOIN model_versions v USING (model_id)
        JOIN model_aliases a ON a.model_name = v.model_name AND set_at <= inference_timestamp
        WHERE alias_name = 'Champion' GROUP BY call_no)
    SELECT model_id, inference_timestamp::DATE AS window_day, count(*) AS row_count,
           {count_where('champion IS DISTINCT FROM model_id')} AS off_champion_rows,
           count(gap) AS compared_rows, {count_where('gap > 0.000001')} AS score_mismatches,
           {count_where('other_class')} AS class_mismatches,
           {round_half_up('max(gap)', 6)} AS max_score_gap
    FROM calls LEFT JOIN replayed USING (call_no) LEFT JOIN champions USING (call_no)
    GROUP BY ALL"""

_ROUNDED_HOURS = f"* REPLACE ({round_half_up(finite('avg_resolution_hours'), 6)} AS avg_resolution_hours)"

SERVED_TRAFFIC_MONITOR = f"""
    WITH served AS (
        SELECT records.*, received_at AS inference_timestamp, (churn = 'Yes')::DOUBLE AS churn_label
        FROM ({SCORED_RECORDS}) records
        JOIN (SELECT DISTINCT request_id, received_at, customer_ids FROM serving_requests)
            USING (request_id)
        LEFT JOIN churn_labels ON customer_id = customer_ids[record_no + 1]),
    inference_log AS MATERIALIZED (SELECT {_ROUNDED_HOURS} FROM served),
    baseline_log AS MATERIALIZED (SELECT {_ROUNDED_HOURS} FROM ({BASELINE_TABLE_BUILD})),
    refreshed AS MATERIALIZED ({MONITOR_REFRESH})
    SELECT drift.*, own.test_pvalue, coalesce(status, 'OK') AS status,
           whole.accuracy_score, whole.high_risk_percentage
    FROM ({DRIFT_PSI}) drift
    JOIN refreshed own USING (model_id, window_day, column_name)
    LEFT JOIN ({DRIFT_ALERTS}) USING (model_id, window_day, column_name)
    JOIN (FROM refreshed WHERE column_name = ':table') whole USING (model_id, window_day)"""

"""DuckDB reference queries for the inference log and baseline jobs."""

from holdfast.plans.common_sql import count_where, finite, round_half_up, long_form
from holdfast.plans.features_sql import CUSTOMER_INPUTS
from holdfast.sources.schemas import NUMERIC_INPUTS, TEXT_INPUTS

PREDICTION_SUMMARY = f"""
    SELECT model_id, prediction, count(*) AS row_count,
           {round_half_up(f'favg({finite("monthly_charges")})', 2)} AS avg_monthly_charges,
           {round_half_up('avg(tenure_months)', 1)} AS avg_tenure
    FROM baseline_log GROUP BY model_id, prediction"""

LOG_MANIFEST = f"""
    SELECT inference_timestamp::DATE AS window_day, count(*) AS row_count,
           {round_half_up(f'100 * avg({finite("prediction")})', 1)} AS pct_predicted_churn,
           {count_where('isfinite(churn_label)')} AS labelled_rows,
           {count_where('logged_at > inference_timestamp + INTERVAL 24 HOURS')} AS late_rows
    FROM inference_log GROUP BY window_day"""

LATE_LABEL_MERGE = """
    SELECT customer_id, model_id, inference_timestamp, prediction,
           coalesce(l.churn_label, (churn = 'Yes')::DOUBLE) AS churn_label,
           CASE WHEN l.churn_label IS NOT NULL THEN 'log' WHEN churn IS NOT NULL THEN 'merged'
                ELSE 'none' END AS label_source
    FROM inference_log l LEFT JOIN churn_labels USING (customer_id)"""

TRAINING_SERVING_SKEW = f"""
    WITH inputs AS MATERIALIZED ({CUSTOMER_INPUTS}),
    offline AS ({long_form('inputs', 'customer_id', NUMERIC_INPUTS, TEXT_INPUTS)}),
    logged AS ({long_form('inference_log', 'customer_id, model_id', NUMERIC_INPUTS, TEXT_INPUTS)})
    SELECT model_id, column_name AS input_name, count(*) AS matched_rows,
           count(*) FILTER (WHERE (l.number IS NULL AND l.text IS NULL)
                               <> (o.number IS NULL AND o.text IS NULL)) AS one_missing,
           {count_where('l.text <> o.text OR abs(l.number - o.number) > 1e-9')} AS differing,
           avg(abs(l.number - o.number)) AS mean_abs_difference
    FROM logged l JOIN offline o USING (customer_id, column_name)
    GROUP BY model_id, column_name"""

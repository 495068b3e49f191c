"""DuckDB reference queries for the scoring jobs."""

from holdfast.plans.common_sql import CHALLENGER, INPUT_LIST, count_where, score_rows
from holdfast.plans.features_sql import (
    CUSTOMER_INPUTS,
    FEATURE_TABLE_UPSERT,
    split_inputs,
)

BATCH_INFERENCE = f"""
    SELECT customer_id, {INPUT_LIST}, prediction, churn_probability
    FROM ({score_rows(split_inputs('test'))})"""

BASELINE_TABLE_BUILD = f"""
    SELECT customer_id, {INPUT_LIST}, prediction, churn_probability, churn_label,
           TIMESTAMP '2025-12-06' AS inference_timestamp, model_id
    FROM ({score_rows(split_inputs('train'))})"""

TOP_RISK_CUSTOMERS = f"""
    SELECT customer_id, contract_type,
           row_number() OVER (PARTITION BY contract_type
                              ORDER BY churn_probability DESC, customer_id)::INT AS risk_rank,
           churn_probability, monthly_charges
    FROM ({score_rows(CUSTOMER_INPUTS)}) QUALIFY risk_rank <= 100"""

_SCENARIO_INPUTS = f"""
    SELECT * REPLACE (
        if(tenure_months > 0, monthly_charges / tenure_months, 0) AS avg_price_increase)
    FROM (SELECT * REPLACE (monthly_charges * monthly AS monthly_charges,
                            total_charges * total AS total_charges,
                            tenure_months + months AS tenure_months,
                            coalesce(new_type, contract_type) AS contract_type)
          FROM ({CUSTOMER_INPUTS}),
               (VALUES ('current', 1, 1, 0, NULL), ('price', 1.15, 1.2, 0, NULL),
                       ('ageing', 1, 1, 6, NULL), ('contract', 1, 1, 0, 'Month-to-month'),
                       ('all', 1.15, 1.2, 6, 'Month-to-month'))
                   scenarios(scenario, monthly, total, months, new_type))"""

WHAT_IF_SHIFT_IMPACT = f"""
    SELECT scenario, count(*) AS customer_count, avg(churn_probability) AS mean_probability,
           {count_where('prediction = 1')} AS high_risk_customers,
           {count_where('prediction = 1 AND today = 0')} AS newly_high_risk,
           {count_where('prediction = 0 AND today = 1')} AS no_longer_high_risk
    FROM (SELECT *, max(prediction) FILTER (WHERE scenario = 'current')
                        OVER (PARTITION BY customer_id) AS today
          FROM ({score_rows(_SCENARIO_INPUTS)}))
    GROUP BY scenario"""

_LOGGED_CALLS = f"""
    SELECT model_id AS served_by, inference_timestamp::DATE AS window_day, prediction AS served,
           churn_label, {INPUT_LIST}
    FROM inference_log"""

CHALLENGER_SHADOW_SCORING = f"""
    SELECT served_by AS model_id, window_day, count(*) AS row_count,
           avg(churn_probability) AS challenger_mean_probability,
           {count_where('served IN (0, 1)')} AS compared_rows,
           {count_where('served = 1 - prediction')} AS disagreements,
           {count_where('served IN (0, 1) AND churn_label IN (0, 1)')} AS labelled_rows,
           {count_where('served IN (0, 1) AND served = churn_label')} AS served_correct,
           {count_where('served IN (0, 1) AND prediction = churn_label')} AS challenger_correct
    FROM ({score_rows(_LOGGED_CALLS, CHALLENGER)}) GROUP BY served_by, window_day"""


def _scores_before(cutoff_date: str) -> str:
    """Build a query that scores all customers using the tickets loaded before ``cutoff_date``."""
    tickets_cte = f"service_tickets AS (FROM main.service_tickets WHERE loaded_at < '{cutoff_date}')"
    return score_rows(f"WITH {tickets_cte} {CUSTOMER_INPUTS}")


FEATURE_STORE_RESCORING = f"""
    SELECT customer_id, latest.model_id, latest.total_tickets, last_batch,
           published.churn_probability AS first_probability,
           latest.churn_probability, latest.prediction,
           (published.prediction <> merged.prediction)::INT
               + (merged.prediction <> latest.prediction)::INT AS class_changes
    FROM ({_scores_before('2025-11-01')}) published
    JOIN ({_scores_before('2025-12-01')}) merged USING (customer_id)
    JOIN ({score_rows(CUSTOMER_INPUTS)}) latest USING (customer_id)
    JOIN ({FEATURE_TABLE_UPSERT}) USING (customer_id)"""

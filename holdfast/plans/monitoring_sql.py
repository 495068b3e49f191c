"""DuckDB queries for the profile and quality reports."""

from holdfast.plans.common_sql import count_where, finite, round_half_up, long_form
from holdfast.plans.evaluation_sql import CONFUSION_COUNTS, LABELLED, LOG_LOSS
from holdfast.sources.schemas import NUMERIC_INPUTS, TEXT_INPUTS

MEASURED_COLUMNS = (*NUMERIC_INPUTS, "churn_probability")
NUMBER_COLUMNS = (*MEASURED_COLUMNS, "prediction", "churn_label")

WINDOWS = """
    SELECT *, inference_timestamp::DATE AS window_day FROM inference_log
    WHERE inference_timestamp::DATE BETWEEN '2025-12-01' AND '2025-12-30'"""

OBSERVED = f"""
    SELECT *, 'INPUT' AS log_type FROM ({WINDOWS})
    UNION ALL BY NAME
    SELECT *, 'BASELINE' AS log_type FROM baseline_log"""

HIGH_RISK = f"100 * {count_where('prediction = 1')} / count(*)"
ACCURACY = f"avg((prediction = churn_label)::INT) FILTER (WHERE {LABELLED})"
HEADLINE_METRICS = f"""
    count(*) AS row_count, avg({finite('churn_probability')}) AS mean_probability,
    {HIGH_RISK} AS high_risk_percentage, {count_where(LABELLED)} AS labelled_rows,
    {ACCURACY} AS accuracy_score"""

OBSERVED_LONG_FORM = f"""
    WITH observed AS MATERIALIZED ({OBSERVED})
    {long_form('observed', 'log_type, model_id, window_day', NUMBER_COLUMNS, TEXT_INPUTS)}"""


def explode_slices(source_sql: str) -> str:
    return f"""
        SELECT *, unnest([NULL, 'contract_type', 'internet_service']) AS slice_key,
               unnest([NULL, contract_type, internet_service]) AS slice_value
        FROM ({source_sql})"""


COLUMN_PROFILE = f"""
    SELECT log_type, model_id, window_day, column_name, count(number) + count(text) AS value_count,
           100 * (count(*) - count(number) - count(text)) / count(*) AS percent_null,
           if(column_name IN {TEXT_INPUTS}, NULL, 100 * {count_where('number = 0')} / count(*))
               AS percent_zeros,
           avg(number) AS avg_value, stddev_samp(number) AS stddev_value,
           min(number) AS min_value, max(number) AS max_value
    FROM ({OBSERVED_LONG_FORM}) GROUP BY log_type, model_id, window_day, column_name"""

SORTED_VALUES = f"""
    SELECT log_type, model_id, window_day, column_name, count(number) AS value_count,
           list(number ORDER BY number) FILTER (WHERE number IS NOT NULL) AS ascending
    FROM ({OBSERVED_LONG_FORM}) WHERE column_name IN {MEASURED_COLUMNS} GROUP BY ALL"""

PROFILE_QUANTILES = f"""
    SELECT * EXCLUDE (ascending),
           if(value_count = 0, NULL,
              [ascending[ceil(k * value_count / 100)::BIGINT] FOR k IN range(1, 100)]) AS quantiles
    FROM ({SORTED_VALUES})"""


def _class_averages_sql(metric: str, positive_sql: str, negative_sql: str) -> str:
    positive = f"coalesce({positive_sql}, 0)"
    negative = f"coalesce({negative_sql}, 0)"
    return f"""
        ({positive} + {negative}) / 2 AS {metric}_macro, (tp + tn) / labelled_rows AS {metric}_micro,
        ({positive} * (tp + fn) + {negative} * (tn + fp)) / labelled_rows AS {metric}_weighted"""


_F1 = "2 * {0} / nullif(2 * {0} + fp + fn, 0)"

MODEL_QUALITY = f"""
    SELECT model_id, window_day, labelled_rows, (tp + tn) / labelled_rows AS accuracy_score,
           {_class_averages_sql('precision', 'tp / nullif(tp + fp, 0)', 'tn / nullif(tn + fn, 0)')},
           {_class_averages_sql('recall', 'tp / nullif(tp + fn, 0)', 'tn / nullif(tn + fp, 0)')},
           {_class_averages_sql('f1', _F1.format('tp'), _F1.format('tn'))}, log_loss
    FROM (SELECT model_id, window_day, count(*) AS labelled_rows, {CONFUSION_COUNTS},
                 {LOG_LOSS} AS log_loss
          FROM ({WINDOWS}) WHERE {LABELLED} GROUP BY model_id, window_day)"""

SLICED_METRICS = f"""
    SELECT model_id, window_day, slice_key, slice_value, {HEADLINE_METRICS}
    FROM ({explode_slices(WINDOWS)}) GROUP BY ALL"""

HIGH_RISK_PERCENTAGE = f"""
    SELECT model_id, window_day, count(*) AS row_count, {round_half_up(HIGH_RISK, 2)} AS high_risk_pct
    FROM ({WINDOWS}) GROUP BY ALL"""

MONITOR_HISTORY_ROLLUP = f"""
    SELECT '1 ' || unit AS granularity, date_trunc(unit, inference_timestamp)::DATE AS window_start,
           model_id, count(*) AS row_count, count(DISTINCT customer_id) AS customer_count,
           {HIGH_RISK} AS high_risk_percentage, {ACCURACY} AS accuracy_score
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS unit FROM inference_log) GROUP BY ALL"""

"""DuckDB queries for the live monitoring tables after the entire log has been processed."""

from holdfast.plans.drift_sql import DRIFT_ALERTS
from holdfast.plans.monitoring_sql import HEADLINE_METRICS

STREAM_WINDOW_METRICS = f"""
    SELECT model_id, inference_timestamp::DATE AS window_day, {HEADLINE_METRICS}
    FROM inference_log GROUP BY ALL"""

STREAM_DRIFT_ALERTS = DRIFT_ALERTS

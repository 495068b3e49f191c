"""Shared constants and defaults for the churn jobs."""

from __future__ import annotations

from datetime import date

from holdfast.operators.observations import CustomMetric, Monitor
from holdfast.sources.schemas import NUMERIC_INPUTS, TEXT_INPUTS

KEY = "customer_id"
MODEL_NAME = "churn_risk"
RUN_DATE = date(2025, 12, 31)

HIGH_RISK_PERCENTAGE = CustomMetric(
    name="high_risk_percentage",
    definition="100 * count_if({{prediction_col}} = 1) / count(*)",
    output_type="double",
)

# Predictions and labels are stored as doubles but treated as categorical for drift detection.
CHURN_MONITOR = Monitor(
    time_col="inference_timestamp",
    numeric=(*NUMERIC_INPUTS, "churn_probability"),
    categorical=(*TEXT_INPUTS, "prediction", "churn_label"),
    model_col="model_id",
    prediction_col="prediction",
    probability_col="churn_probability",
    label_col="churn_label",
    run_date=RUN_DATE,
    custom_metrics=(HIGH_RISK_PERCENTAGE,),
)
CUSTOMER_SLICES = ("contract_type", "internet_service")

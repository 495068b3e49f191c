"""DuckDB reference query for the inference table after all requests have been processed."""

from holdfast.plans.serving_sql import SCORED_RECORDS

STREAM_REQUEST_SCORING = f"""
    SELECT request_id, record_no, customer_ids[record_no + 1] AS customer_id,
           received_at AS inference_timestamp, model_id, churn_probability, prediction
    FROM ({SCORED_RECORDS})
    JOIN (SELECT DISTINCT request_id, received_at, customer_ids FROM serving_requests)
        USING (request_id)"""

"""Schemas of the telecom tables, as ordered mappings from column name to SQL type."""

from __future__ import annotations

from collections.abc import Mapping

from holdfast.functions.columns import quoted

Schema = Mapping[str, str]

ADD_ONS = (
    "streaming_tv",
    "streaming_movies",
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
)

CUSTOMERS = {
    "customer_id": "string",
    "name": "string",
    "gender": "string",
    "senior_citizen": "bigint",
    "age": "bigint",
    "partner": "string",
    "dependents": "string",
    "tenure_months": "bigint",
    "contract_type": "string",
    "monthly_charges": "double",
    "total_charges": "double",
    "payment_method": "string",
    "internet_service": "string",
    "phone_service": "string",
    **dict.fromkeys(ADD_ONS, "string"),
    "paperless_billing": "string",
    "churn": "string",
}

TICKETS = {
    "ticket_id": "string",
    "customer_id": "string",
    "created_date": "timestamp_ntz",
    "category": "string",
    "priority": "string",
    "status": "string",
    "resolution_time_hours": "double",
    "description": "string",
}

LABELS = {
    "customer_id": "string",
    "churn": "string",
    "label_date": "timestamp_ntz",
    "split": "string",
}

# Input features of a churn model, in order.
MODEL_INPUTS = {
    "tenure_months": "bigint",
    "contract_type": "string",
    "monthly_charges": "double",
    "total_charges": "double",
    "payment_method": "string",
    "internet_service": "string",
    "phone_service": "string",
    "paperless_billing": "string",
    "partner": "string",
    "dependents": "string",
    "senior_citizen": "bigint",
    "num_optional_services": "int",
    "total_tickets": "bigint",
    "billing_tickets": "bigint",
    "technical_tickets": "bigint",
    "cancellation_tickets": "bigint",
    "high_priority_tickets": "bigint",
    "avg_resolution_hours": "double",
    "avg_price_increase": "double",
}
TEXT_INPUTS = tuple(name for name, dtype in MODEL_INPUTS.items() if dtype == "string")
NUMERIC_INPUTS = tuple(name for name in MODEL_INPUTS if name not in TEXT_INPUTS)

SCORED_CALLS = {
    "customer_id": "string",
    **MODEL_INPUTS,
    "prediction": "double",
    "churn_probability": "double",
    "inference_timestamp": "timestamp_ntz",
    "model_id": "string",
    "churn_label": "double",
}

TABLES: Mapping[str, Schema] = {
    "customers": CUSTOMERS,
    "service_tickets": {**TICKETS, "loaded_at": "timestamp_ntz"},
    "churn_labels": LABELS,
    "upload_lines": {
        "line_id": "bigint",
        "upload_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "serving_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "caller": "string",
        "customer_ids": "array<string>",
        "payload": "string",
    },
    "inference_log": {**SCORED_CALLS, "logged_at": "timestamp_ntz"},
    "baseline_log": SCORED_CALLS,
    "tuning_trials": {
        "run_id": "string",
        "parent_run_id": "string",
        "trial_no": "bigint",
        "started_at": "timestamp_ntz",
        "status": "string",
        "params": "array<struct<key:string,value:string>>",
        "metrics": "array<struct<key:string,value:double>>",
    },
    "model_versions": {
        "model_id": "string",
        "model_name": "string",
        "model_version": "bigint",
        "created_at": "timestamp_ntz",
        "description": "string",
        "base_margin": "double",
    },
    "model_aliases": {
        "change_id": "bigint",
        "model_name": "string",
        "alias_name": "string",
        "model_id": "string",
        "set_at": "timestamp_ntz",
    },
    "model_trees": {
        "tree_id": "bigint",
        "model_id": "string",
        "nodes": (
            "array<struct<input_name:string,threshold:double,match_level:string,"
            "missing_left:boolean,left_at:int,right_at:int,leaf_value:double,cover:bigint>>"
        ),
    },
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())

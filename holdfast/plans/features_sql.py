"""DuckDB reference queries for the feature jobs."""

from holdfast.plans.common_sql import count_where, finite


def ticket_features(
    predicate: str = "ticket_id IS NOT NULL", default_mean: str = "0"
) -> str:
    """Return SQL for the six ticket aggregates over rows matching ``predicate``."""
    conditions = {
        "total_tickets": "true",
        "billing_tickets": "category = 'billing'",
        "technical_tickets": "category = 'technical'",
        "cancellation_tickets": "category = 'cancellation'",
        "high_priority_tickets": "(priority = 'high' OR priority = 'critical')",
    }
    counts = [
        f"{count_where(f'{predicate} AND {c}')} AS {name}"
        for name, c in conditions.items()
    ]
    mean = f"avg({finite('resolution_time_hours')}) FILTER (WHERE {predicate})"
    return ", ".join(
        [*counts, f"coalesce({mean}, {default_mean}) AS avg_resolution_hours"]
    )


_PRICE_RATIO = """
    CASE WHEN tenure_months IS NULL OR tenure_months <= 0 THEN 0
         ELSE monthly_charges / tenure_months END AS avg_price_increase"""

CUSTOMER_FEATURES = f"""
    SELECT customer_id, tenure_months, contract_type, monthly_charges, total_charges,
           payment_method, internet_service, phone_service, paperless_billing, partner, dependents,
           senior_citizen,
           len(list_filter([streaming_tv, streaming_movies, online_security, online_backup,
                            device_protection, tech_support], lambda held: held = 'Yes'))::INT
               AS num_optional_services,
           t.* EXCLUDE (customer_id)
    FROM customers
    JOIN (SELECT customer_id, {ticket_features()}
          FROM customers LEFT JOIN service_tickets USING (customer_id) GROUP BY customer_id) t
        USING (customer_id)"""

CUSTOMER_INPUTS = f"SELECT *, {_PRICE_RATIO} FROM ({CUSTOMER_FEATURES})"

TICKET_ACTIVITY_FEATURES = f"""
    SELECT customer_id, {ticket_features('true', 'NULL')}, max(created_date) AS last_ticket_date
    FROM service_tickets GROUP BY customer_id"""

ON_DEMAND_PRICE_RATIO = f"""
    SELECT customer_id, monthly_charges, tenure_months, {_PRICE_RATIO} FROM customers"""

TRAINING_SET_LOOKUP = f"""
    SELECT customer_id, split, (churn = 'Yes')::DOUBLE AS label, f.* EXCLUDE (customer_id),
           {_PRICE_RATIO}
    FROM churn_labels LEFT JOIN ({CUSTOMER_FEATURES}) f USING (customer_id)
    WHERE split IN ('train', 'val')"""

POINT_IN_TIME_FEATURES = f"""
    SELECT customer_id, label_date, {ticket_features('created_date < label_date')},
           count(ticket_id) - {count_where('created_date < label_date')} AS excluded_tickets
    FROM churn_labels LEFT JOIN service_tickets USING (customer_id)
    GROUP BY customer_id, label_date"""

FEATURE_HISTORY_BACKFILL = f"""
    SELECT customer_id, month::DATE AS as_of, {ticket_features('created_date < month')}
    FROM (SELECT customer_id,
                 unnest(generate_series(DATE '2025-02-01', DATE '2026-01-01', INTERVAL 1 MONTH))
                     AS month
          FROM customers)
    LEFT JOIN service_tickets USING (customer_id)
    GROUP BY customer_id, month"""

FEATURE_TABLE_UPSERT = f"""
    SELECT f.*, CASE WHEN last_load >= '2025-12-01' THEN 2 WHEN last_load >= '2025-11-01' THEN 1
                     ELSE 0 END AS last_batch
    FROM ({CUSTOMER_FEATURES}) f
    LEFT JOIN (SELECT customer_id, max(loaded_at) AS last_load FROM service_tickets GROUP BY ALL)
        USING (customer_id)"""


def split_inputs(split: str) -> str:
    return f"""
        SELECT i.*, (churn = 'Yes')::DOUBLE AS churn_label
        FROM ({CUSTOMER_INPUTS}) i JOIN churn_labels USING (customer_id) WHERE split = '{split}'"""

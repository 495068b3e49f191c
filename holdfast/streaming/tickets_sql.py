"""DuckDB reference queries for the live ticket tables after all tickets have been processed."""

from holdfast.plans.features_sql import ticket_features
from holdfast.plans.ingest_sql import parsed_lines

STREAM_TICKET_FEATURES = f"""
    SELECT customer_id, {ticket_features()}
    FROM customers LEFT JOIN service_tickets USING (customer_id) GROUP BY customer_id"""

STREAM_TICKET_UPLOAD_UPSERT = f"""
    SELECT * EXCLUDE (upload_id, file_name, line_id, problem), line_id
    FROM ({parsed_lines('service_tickets.csv')}) WHERE problem IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY ticket_id)"""

"""DuckDB reference queries for the request scoring jobs."""

from holdfast.plans.common_sql import score_rows
from holdfast.sources.schemas import MODEL_INPUTS

_SIGNATURE = ", ".join(f"('{name}', '{dtype}')" for name, dtype in MODEL_INPUTS.items())

# Reject NaN, Infinity and trailing commas, which DuckDB accepts but are not valid JSON.
_REQUESTS = r"""
    SELECT request_id, received_at, customer_ids,
           CASE WHEN json_type(document, '$.dataframe_records') = 'ARRAY'
                THEN json_extract(document, '$.dataframe_records[*]') END AS records
    FROM (SELECT DISTINCT request_id, received_at, customer_ids,
                 CASE WHEN json_valid(payload) AND NOT regexp_matches(
                          regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'),
                          '(?i)nan|inf|,\s*[\]}]')
                      THEN payload END AS document
          FROM serving_requests)"""

_DECODED = f"""
    requests AS MATERIALIZED ({_REQUESTS}),
    records AS (
        SELECT request_id, generate_subscripts(records, 1)::INT - 1 AS record_no,
               unnest(records) AS record
        FROM requests),
    fields AS MATERIALIZED (
        SELECT request_id, record_no, f.key AS input_name, f.type AS json_kind,
               f.value ->> '$' AS text
        FROM records, json_each(record) f WHERE json_type(record) = 'OBJECT'
        QUALIFY f.id = max(f.id) OVER (PARTITION BY request_id, record_no, f.key)),
    violations AS (
        SELECT request_id, NULL::INT AS record_no, NULL::VARCHAR AS input_name,
               'bad_payload' AS problem
        FROM requests WHERE records IS NULL
        UNION ALL
        SELECT request_id, record_no, NULL, 'not_object'
        FROM records WHERE json_type(record) IS DISTINCT FROM 'OBJECT'
        UNION ALL
        SELECT request_id, record_no, input_name, if(json_kind IS NULL, 'missing', 'wrong_type')
        FROM (SELECT * FROM records, (VALUES {_SIGNATURE}) signature(input_name, kind)
              WHERE json_type(record) = 'OBJECT')
        LEFT JOIN fields USING (request_id, record_no, input_name)
        WHERE CASE WHEN json_kind = 'NULL' THEN true
                   WHEN kind = 'string' THEN json_kind = 'VARCHAR'
                   WHEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN kind = 'double'
                       OR try_cast(text AS DOUBLE)
                          = if(kind = 'int', try_cast(text AS INT), try_cast(text AS BIGINT))
              END IS NOT TRUE)"""

_TYPED_INPUTS = ", ".join(
    f"try_cast(max(text) FILTER (WHERE input_name = '{name}') AS {dtype}) AS {name}"
    for name, dtype in MODEL_INPUTS.items()
)

SCORED_RECORDS = score_rows(
    f"""
    WITH {_DECODED}
    SELECT request_id, record_no, {_TYPED_INPUTS}
    FROM fields ANTI JOIN violations USING (request_id) GROUP BY request_id, record_no"""
)

REQUEST_SIGNATURE_CHECK = f"WITH {_DECODED} SELECT * FROM violations"

REQUEST_SCORING = f"""
    WITH {_DECODED}
    SELECT request_id,
           CASE WHEN records IS NULL THEN 'bad_payload'
                WHEN faults IS NOT NULL THEN 'bad_record' ELSE 'ok' END AS status,
           len(records)::INT AS record_count,
           if(len(records) = 0, [], answers) AS predictions
    FROM requests
    LEFT JOIN (SELECT request_id, count(*) AS faults FROM violations GROUP BY request_id)
        USING (request_id)
    LEFT JOIN (SELECT request_id, list(prediction ORDER BY record_no) AS answers
               FROM ({SCORED_RECORDS}) GROUP BY request_id) USING (request_id)"""

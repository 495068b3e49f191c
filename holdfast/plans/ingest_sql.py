"""DuckDB reference queries for the ingestion and data quality jobs."""

from holdfast.plans.common_sql import count_where, union_all
from holdfast.sources.schemas import CUSTOMERS, LABELS, TABLES, TICKETS, Schema

_FIELD = '"(?:[^"]|"")*"|[^",]*'
_FILES = {
    "customers.csv": CUSTOMERS,
    "service_tickets.csv": TICKETS,
    "churn_labels.csv": LABELS,
}
_TYPE_PATTERNS = {
    "bigint": "-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?",
    "timestamp": "[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?",
}

_SPLIT_LINES = f"""
    SELECT *, CASE WHEN regexp_full_match(line_text, '({_FIELD})(,({_FIELD}))*') THEN
        list_transform(regexp_extract_all(line_text || ',', '({_FIELD}),', 1), lambda f:
            nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, ''))
        END AS fields
    FROM upload_lines"""


def _strict_cast_sql(expr: str, data_type: str) -> str:
    data_type = data_type.removesuffix("_ntz")
    if data_type == "string":
        return expr
    matches_pattern = f"regexp_full_match({expr}, '{_TYPE_PATTERNS[data_type]}')"
    return f"CASE WHEN {matches_pattern} THEN try_cast({expr} AS {data_type}) END"


def parsed_lines(file_name: str) -> str:
    schema: Schema = _FILES[file_name]
    casts = {
        name: _strict_cast_sql(f"fields[{i}]", schema[name])
        for i, name in enumerate(schema, 1)
    }
    any_cast_failed = " OR ".join(
        f"(fields[{i}] IS NOT NULL AND ({expr}) IS NULL)"
        for i, expr in enumerate(casts.values(), 1)
    )
    columns = ", ".join(
        f"if(problem IS NULL, {expr}, NULL) AS {name}" for name, expr in casts.items()
    )
    return f"""
        SELECT upload_id, file_name, line_id, problem, {columns}
        FROM (SELECT *, CASE WHEN fields IS NULL THEN 'bad_quoting'
                             WHEN len(fields) <> {len(schema)} THEN 'field_count'
                             WHEN fields[1] IS NULL THEN 'no_key'
                             WHEN {any_cast_failed} THEN 'bad_value' END AS problem
              FROM ({_SPLIT_LINES}) WHERE file_name = '{file_name}' AND line_no > 1)"""


def _column_audit(table: str, column: str, data_type: str) -> str:
    value = f"nullif({column}, '')" if data_type == "string" else column
    total_chars = (
        f"coalesce(sum(length({column})), 0)" if data_type == "string" else "NULL"
    )
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name,
               '{data_type.removesuffix("_ntz")}' AS data_type, count(*) AS row_count,
               count({value}) AS filled_count, count(DISTINCT {value}) AS distinct_count,
               {total_chars}::BIGINT AS total_chars
        FROM {table}"""


def _key_audit(table: str, *keys: str) -> str:
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    key_counts = f"SELECT count(*) AS n FROM {table} WHERE {keys_not_null} GROUP BY {', '.join(keys)}"
    return f"""
        SELECT '{table}' AS table_name, count(*) AS row_count,
               {count_where(f'NOT ({keys_not_null})')} AS null_key_rows,
               (SELECT count(*) FROM ({key_counts}) WHERE n > 1) AS repeated_keys,
               {count_where(keys_not_null)} - (SELECT count(*) FROM ({key_counts})) AS surplus_rows,
               (SELECT count(*) FROM {table} t ANTI JOIN customers c USING (customer_id))
                   AS orphan_rows
        FROM {table}"""


RAW_TABLES_LOAD = union_all(
    _column_audit(table, column, data_type)
    for table in ("customers", "service_tickets", "churn_labels")
    for column, data_type in TABLES[table].items()
)

CUSTOMER_CSV_PARSE = f"""
    SELECT * EXCLUDE (upload_id, file_name) FROM ({parsed_lines('customers.csv')})"""

_PROBLEMS = union_all(
    f"SELECT upload_id, file_name, problem FROM ({parsed_lines(name)})"
    for name in _FILES
)

UPLOAD_LOAD_REPORT = f"""
    WITH expected AS (
        SELECT upload_id, unnest({list(_FILES)}) AS file_name, sent,
               list_has_all(sent, {list(_FILES)}) AS complete
        FROM (SELECT upload_id, list(DISTINCT file_name) AS sent FROM upload_lines GROUP BY ALL)),
    counts AS (
        SELECT upload_id, file_name, count(*) AS total, count(problem) AS bad
        FROM ({_PROBLEMS}) GROUP BY ALL)
    SELECT upload_id, file_name,
           CASE WHEN complete THEN 'loaded' WHEN list_contains(sent, file_name) THEN 'refused'
                ELSE 'missing' END AS status,
           coalesce(total, 0) AS data_lines,
           if(complete, coalesce(total - bad, 0), 0) AS loaded_rows,
           if(complete, coalesce(bad, 0), 0) AS rejected_rows
    FROM expected LEFT JOIN counts USING (upload_id, file_name)"""

_TYPE_INFERENCE_CASES = " ".join(
    f"WHEN count({_strict_cast_sql('text', data_type)}) = count(text) THEN '{data_type}'"
    for data_type in _TYPE_PATTERNS
)

CSV_SCHEMA_INFERENCE = f"""
    WITH lines AS ({_SPLIT_LINES}),
    header AS (
        SELECT upload_id, file_name, len(fields) AS width, unnest(fields) AS column_name,
               generate_subscripts(fields, 1)::INT AS column_no
        FROM lines WHERE line_no = 1),
    cells AS (
        SELECT h.*, l.line_id, l.fields[h.column_no] AS text
        FROM header h LEFT JOIN lines l ON l.upload_id = h.upload_id AND l.file_name = h.file_name
            AND l.line_no > 1 AND len(l.fields) = h.width)
    SELECT upload_id, file_name, column_no, column_name,
           CASE WHEN count(text) = 0 THEN 'string' {_TYPE_INFERENCE_CASES} ELSE 'string' END
               AS data_type,
           count(text) AS filled_count, count(line_id) - count(text) AS null_count
    FROM cells GROUP BY upload_id, file_name, column_no, column_name"""

_KEY_AUDITS = union_all(
    [
        _key_audit("customers", "customer_id"),
        _key_audit("service_tickets", "ticket_id"),
        _key_audit("churn_labels", "customer_id"),
        _key_audit("inference_log", "customer_id", "model_id", "inference_timestamp"),
    ]
)

KEY_INTEGRITY_AUDIT = f"""
    SELECT *, null_key_rows = 0 AND repeated_keys = 0 AS key_ok FROM ({_KEY_AUDITS})"""

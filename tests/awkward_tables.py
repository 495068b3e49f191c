"""Build a copy of the tiny test tables with synthetic hot keys and edge-case values injected."""

from __future__ import annotations

from pathlib import Path

from tests.helpers import copy_tables

_EDGE_CASE_NUMBERS = [
    "'NaN'::DOUBLE",
    "'inf'::DOUBLE",
    "'-inf'::DOUBLE",
    "'-0'::DOUBLE",
    "NULL",
]
_EDGE_CASE_STRINGS = [
    "''",
    "' '",
    "'it''s \\ \"odd\"'",
    "'ｚ'",
    "'😀'",
    "'${spark.app.name}'",
    "NULL",
]
_EDGE_CASE_CLASSES = ["2", "'NaN'::DOUBLE", "'-0'::DOUBLE", "NULL"]
_EDGE_CASE_TIMESTAMPS = [
    "'2025-06-01'",
    "'2025-05-31 23:59:59.999999'",
    "'2024-01-01'",
    "'2026-01-01'",
]

_TICKET_LINES = [
    "TKT-A,C1,2025-02-29,billing,low,open,,no such day",
    'TKT-B,C1,2024-02-29,billing,low,open,1e3,"leap, ""day"""',
    'TKT-B,,,,,,,""',
    "TKT-B,C1,2025-01-01 24:00:00,billing,low,open,,late",
    "TKT-C,C1,2025-01-01T10:00:00,billing,low,open,,iso",
    '"",C1,2025-01-01,billing,low,open,,no key',
    "TKT-D,C1,2025-01-01,billing,low,open,.5,bare point",
    'TKT-E,C1,2025-01-01,billing,low,open,"-0.0", padded ',
    'TKT-F,C1,2025-01-01,billing,low,open,1,"a"b',
    'TKT-G,C1,2025-01-01,billing,low,open,1,"two\nlines"',
    "TKT-H,C1,2025-01-01,billing,low,open,1\n,number with a line break",
    "",
]
_UNEXPECTED_FILE_LINES = [
    'id,"",when,"a,b",big',
    "1,1.5,2025-01-01,x,9223372036854775807",
    "-007,2,2025-01-01 00:00:00,,9223372036854775808",
    "too,short",
    '3,"open',
]


def _inject_values(column: str, values: list[str], salt: str, period: int = 60) -> str:
    cases = " ".join(f"WHEN {i} THEN {value}" for i, value in enumerate(values))
    return f"CASE hash('{column}' || {salt}) % {period} {cases} ELSE {column} END AS {column}"


def _inject_hot_key(column: str, value: str, salt: str) -> str:
    return _inject_values(column, [value], salt, period=3)


def _upload_lines_sql(
    upload_id: int, file_name: str, first_line_no: int, lines: list[str]
) -> str:
    rows = (
        f"({upload_id * 1000 + line_no}, {upload_id}, '{file_name}', {line_no}, '{text}')"
        for line_no, text in enumerate(lines, first_line_no)
    )
    return "VALUES " + ", ".join(rows)


def _edge_case_predictions_sql(table: str, *extra_changes: str) -> str:
    salt = "concat(customer_id, inference_timestamp, total_charges)"
    changes = [
        _inject_values("monthly_charges", _EDGE_CASE_NUMBERS, salt),
        _inject_values("total_charges", ["-1e9", "1e12"], salt, period=400),
        _inject_values("contract_type", _EDGE_CASE_STRINGS, salt),
        _inject_values("prediction", _EDGE_CASE_CLASSES, salt),
        _inject_values("churn_label", _EDGE_CASE_CLASSES, salt),
        _inject_values(
            "churn_probability", [*_EDGE_CASE_NUMBERS, "0", "1", "1.5", "0.5"], salt
        ),
        *extra_changes,
    ]
    return f"SELECT * REPLACE ({', '.join(changes)}) FROM {table}"


def write_edge_case_tables(source: str, target: Path) -> None:
    customer_changes = [
        _inject_values("monthly_charges", _EDGE_CASE_NUMBERS, "customer_id"),
        _inject_values("total_charges", _EDGE_CASE_NUMBERS, "customer_id"),
        _inject_values("tenure_months", ["0", "-1", "-6", "NULL"], "customer_id"),
        _inject_values("payment_method", _EDGE_CASE_STRINGS, "customer_id"),
        _inject_values("contract_type", ["NULL", "''"], "customer_id"),
        _inject_values(
            "name",
            ["'a' || chr(13) || chr(10)", "chr(13)", "'#x'", "'\"'"],
            "customer_id",
        ),
        _inject_values("churn", ["NULL", "'yes'"], "customer_id"),
        "1::BIGINT AS senior_citizen",
    ]
    ticket_changes = [
        _inject_hot_key("customer_id", "'CUST-00007'", "ticket_id"),
        _inject_values("resolution_time_hours", _EDGE_CASE_NUMBERS, "ticket_id"),
        _inject_values("category", _EDGE_CASE_STRINGS, "ticket_id"),
        _inject_values("created_date", ["NULL", *_EDGE_CASE_TIMESTAMPS], "ticket_id"),
        _inject_values("loaded_at", ["'2025-11-01'", "'2025-12-01'"], "ticket_id"),
    ]
    label_changes = [
        _inject_values("churn", ["NULL", "'yes'"], "customer_id || 'label'"),
        _inject_values("split", ["NULL", "'Train'"], "customer_id"),
        _inject_values(
            "label_date", ["'2025-08-15 13:30:00'"], "customer_id", period=4
        ),
    ]
    payloads = [
        "NULL",
        "payload || ' trailing'",
        "'[' || payload || ']'",
        "'{\"dataframe_records\": []}'",
        '\'{"dataframe_records": [null, 3, "{}", {}]}\'',
        "replace(payload, '}]', ', \"tenure_months\": 1.2e1}]')",
        "replace(payload, '}]', ', \"num_optional_services\": 2147483648}]')",
        'replace(payload, \'}]\', \', "partner": true, "monthly_charges": "71.20"}]\')',
        "replace(payload, '}]', ', \"total_charges\": NaN}]')",
    ]
    inference_salt = "concat(inference_timestamp, total_charges)"
    copy_tables(
        source,
        target,
        customers=f"SELECT * REPLACE ({', '.join(customer_changes)}) FROM customers",
        service_tickets=f"SELECT * REPLACE ({', '.join(ticket_changes)}) FROM service_tickets",
        churn_labels=f"SELECT * REPLACE ({', '.join(label_changes)}) FROM churn_labels",
        inference_log=_edge_case_predictions_sql(
            "inference_log",
            _inject_hot_key("customer_id", "'CUST-00007'", inference_salt),
        ),
        baseline_log=_edge_case_predictions_sql(
            "baseline_log", "NULL::BIGINT AS billing_tickets"
        ),
        serving_requests=f"""
            SELECT * REPLACE ({_inject_values('payload', payloads, 'request_id', period=14)},
                              {_inject_values('customer_ids', ['NULL', '[]'], 'request_id', period=9)})
            FROM serving_requests""",
        tuning_trials=f"""
            SELECT * REPLACE ({_inject_hot_key('parent_run_id', "'one large search'", 'run_id')})
            FROM (FROM tuning_trials UNION ALL FROM tuning_trials)""",
        upload_lines=f"""
            FROM upload_lines
            UNION ALL {_upload_lines_sql(901, 'service_tickets.csv', 2, _TICKET_LINES)}
            UNION ALL {_upload_lines_sql(902, 'stray.csv', 1, _UNEXPECTED_FILE_LINES)}""",
        events=f"""
            SELECT * REPLACE ({_inject_values('value', _EDGE_CASE_NUMBERS, 'event_id')},
                              {_inject_values('event_type', _EDGE_CASE_STRINGS, 'event_id')},
                              {_inject_values('ts', ['NULL'], 'event_id')})
            FROM events""",
    )

"""Tests for request decoding. All payloads, including the malformed ones, are synthetic."""

from __future__ import annotations

import json
import math

from holdfast.operators.requests import decode_requests
from holdfast.plans import features_sql, serving
from holdfast.sources.schemas import MODEL_INPUTS
from tests.helpers import assert_same_rows, create_df, query_duckdb

SIGNATURE = {"n": "int", "x": "double", "t": "string"}


def decode_payloads(spark, payloads, signature=SIGNATURE):
    requests_df = create_df(
        spark, "request_id bigint, payload string", enumerate(payloads)
    )
    return sorted(decode_requests(requests_df, signature).collect())


def request(fields: str) -> str:
    return '{"dataframe_records": [{"n": 1, "x": 1, "t": "a", ' + fields + "}]}"


def test_payload_must_be_json_object_with_records_list(spark):
    payloads = [
        None,
        "",
        "[]",
        '{"dataframe_records": {}}',
        '{"dataframe_records": [], "dataframe_records": null}',
        '{"Dataframe_Records": []}',
        '{"dataframe_records": []} x',
        "{'dataframe_records': []}",
        '{"dataframe_records": [NaN]}',
        '{"dataframe_records": [1,]}',
        "[" * 100_000,
    ]
    for row in decode_payloads(spark, payloads):
        assert row[1:] == ("bad_payload", None, None, [(None, None, "bad_payload")])


def test_values_are_validated_without_type_coercion(spark):
    valid_cases = {
        '"n": 1.20e1': (12, 1.0, "a"),
        '"n": -2147483648, "t": null': (-(2**31), 1.0, None),
        '"n": "no", "n": 0e99999999999999999999': (0, 1.0, "a"),
        '"x": 1e999, "extra": [{}]': (1, math.inf, "a"),
        '"x": ' + "9" * 5_000: (1, math.inf, "a"),
        r'"t": "é\ud800"': (1, 1.0, "é?"),
    }
    actual = decode_payloads(spark, map(request, valid_cases))
    assert [(row.status, *row.records) for row in actual] == [
        ("ok", r) for r in valid_cases.values()
    ]

    invalid_cases = [
        '"n": 2147483648',
        '"n": 1.0000000000000000001',
        '"n": true',
        '"n": 1e-999',
    ]
    invalid_cases += [
        '"n": 1e99999999999999999999',
        '"x": "71.20"',
        '"x": [1]',
        '"t": 12',
        '"t": true',
    ]
    for row, fields in zip(
        decode_payloads(spark, map(request, invalid_cases)), invalid_cases, strict=True
    ):
        assert row[1:] == ("bad_record", 1, None, [(0, fields[1], "wrong_type")])


def test_all_request_violations_are_reported(spark):
    (row,) = decode_payloads(
        spark, ['{"dataframe_records": [null, "{}", {"N": 1, "x": null, "t": 5}]}']
    )
    assert row.violations == [
        (0, None, "not_object"),
        (1, None, "not_object"),
        (2, "n", "missing"),
        (2, "t", "wrong_type"),
    ]


def test_exported_payloads_match_model_inputs_and_pass_validation(spark, awkward_dir):
    payloads = dict(serving.request_payload_export(spark, awkward_dir).collect())
    actual = []
    for customer_id, payload in payloads.items():
        ((field, (record,)),) = json.loads(payload).items()
        assert field == "dataframe_records"
        actual.append({"customer_id": customer_id, **record})
    expected = [
        {
            k: None if isinstance(v, float) and not math.isfinite(v) else v
            for k, v in row.items()
        }
        for row in query_duckdb(awkward_dir, features_sql.CUSTOMER_INPUTS)
    ]
    assert_same_rows(actual, expected)
    assert {
        row.status for row in decode_payloads(spark, payloads.values(), MODEL_INPUTS)
    } == {"ok"}

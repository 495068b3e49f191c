"""Tests that the JVM and Python decoders agree on synthetic payloads, including malformed ones."""

from __future__ import annotations

import random

from pyspark.sql.functions import lit

from holdfast.operators import requests
from tests.test_requests import decode_payloads

VALUES = (
    "null",
    "true",
    "[]",
    "{}",
    '"a"',
    '"é 1"',
    r'"\u00e9\n"',
    '"\t"',
    '""',
    "0",
    "-7",
    "01",
    "12.0",
    "12.5",
    "1.",
    "1e2",
    "0.1234567890123456789",
    "999999999",
    "2147483647",
    "2147483648",
    "9223372036854775808",
    "NaN",
)


def payload(rng: random.Random) -> str:
    def generate_record() -> str:
        defaults = {"n": "3", "x": "2.5", "t": '"b"'}
        fields = [
            f'"{name}" : {rng.choice(VALUES) if rng.random() < 0.25 else value}'
            for name, value in defaults.items()
        ]
        if rng.random() < 0.2:
            fields = rng.choices([*fields, '"other": 1'], k=rng.randint(0, 5))
        return (
            "{" + ",\n".join(fields) + "}"
            if rng.random() < 0.95
            else rng.choice(VALUES)
        )

    records = ", ".join(generate_record() for _ in range(rng.choice([0, 1, 1, 1, 2])))
    return f'{{"dataframe_records":[{records}]}}' + rng.choice(
        [""] * 9 + [" \n", "]", ', "x"]', "}"]
    )


def test_all_decode_paths_match_python_decoder(spark, monkeypatch):
    rng = random.Random(0)
    large_batch = ", ".join(['{"n": 1, "x": 2, "t": "c"}'] * 20_000)
    payloads = [
        *(payload(rng) for _ in range(3_000)),
        f'{{"dataframe_records": [{large_batch}]}}',
    ]
    actual = decode_payloads(spark, payloads)
    assert {row.status for row in actual} == {"ok", "bad_record", "bad_payload"}

    monkeypatch.setattr(requests, "_standard_layout", lambda _: "(?!)")
    monkeypatch.setattr(
        requests,
        "_with_variant_verdict",
        lambda df, _: df.withColumn("_verdict", lit(None)),
    )
    assert actual == decode_payloads(spark, payloads)

"""All keys and passwords in this module are synthetic test data."""

from __future__ import annotations

import base64
import hashlib
import random
import re

import pyspark.ml.feature
import pyspark.sql.functions
import pytest

from holdfast.llm import queries, secret_scan
from tests.helpers import create_df, get_query_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passthrough_columns_preserved,
    documents,
    generate_text,
    table,
    with_passthrough_columns,
)


def reference_matches(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    matches += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    matches += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(matches, key=lambda match: match[1])


@pytest.fixture(scope="module")
def log_ratios(spark):
    docs_df = documents(spark, [generate_text(seed, 80) for seed in range(100)])
    return secret_scan.fit_log_ratios(secret_scan.generate_labelled_samples(docs_df))


def detection_rate(spark, log_ratios, values: list[str]) -> float:
    findings_df = secret_scan.find_secrets(
        documents(spark, [f"é {value} ." for value in values]), log_ratios
    )
    return sum(bool(row.findings) for row in findings_df.collect()) / len(values)


def test_rule_matches_equal_reference_regexes(spark, log_ratios):
    rng = random.Random(2)
    parts = [
        *"==:: '\"é",
        "Token",
        "token",
        "API_KEY",
        "ſecret",
        "AKIA",
        "AB12CD34",
        "0123abcd" * 2,
    ]
    texts = [
        "token=token=abcdefgh",
        "token=token: abcdefgh",
        "passwd = 'secret':12345678",
    ]
    texts += ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(4_000)]
    for row in secret_scan.find_secrets(documents(spark, texts), log_ratios).collect():
        assert [f[:3] for f in row.findings if f.by_rule] == reference_matches(row.text)


def test_held_out_keys_are_flagged_and_real_identifiers_are_not(spark, log_ratios):
    rng = random.Random(7)
    encoders = [
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    ]
    keys = [
        encode(rng.randbytes(rng.randint(15, 40))).decode() for encode in encoders * 100
    ]
    modules = (
        pyspark.sql.functions,
        pyspark.ml.feature,
        pyspark.sql.DataFrame,
        pyspark.errors,
    )
    identifiers = [
        name for module in modules for name in dir(module) if len(name) >= 16
    ]
    assert detection_rate(spark, log_ratios, keys) > 0.97
    assert (
        len(identifiers) > 80 and detection_rate(spark, log_ratios, identifiers) < 0.02
    )
    assert (
        detection_rate(spark, log_ratios, [str(rng.getrandbits(70)) for _ in range(20)])
        == 0
    )


def test_edge_case_and_duplicate_rows_are_scanned_independently(spark, log_ratios):
    key = "q7Zx0Kp3Vb9Lm2Xw8Rt5Jh"
    texts = [
        *EDGE_CASE_TEXTS,
        f"😀 {key}",
        f"😀 {key}",
        EDGE_CASE_TEXTS[-1] + key,
        f"token={key}",
    ]
    docs_df = with_passthrough_columns(
        documents(spark, texts, [*range(7), 8, 8, None, 9]), "findings"
    )
    findings_df = secret_scan.find_secrets(docs_df, log_ratios)
    assert [row.findings for row in findings_df.collect()] == [
        *[[]] * len(EDGE_CASE_TEXTS),
        *[[("random", 2, 24, False)]] * 2,
        [("random", 300_000, 300_022, False)],
        [("assign", 0, 28, True)],
    ]
    assert_passthrough_columns_preserved(collect_rows(findings_df))
    assert "Exchange" not in get_query_plan(findings_df)


def test_single_class_samples_produce_zero_log_ratios(spark):
    samples_df = create_df(
        spark,
        "sample string, is_random boolean",
        [("ab", True), (None, False), ("c", None)],
    )
    assert not secret_scan.fit_log_ratios(samples_df).any()


def test_report_counts_and_hashes_rule_matches(spark, data_dir):
    report = {
        row["doc_id"]: row
        for row in collect_rows(queries.secrets_report(spark, data_dir))
    }
    for doc in table(data_dir, "documents"):
        row, matches = report.pop(doc["doc_id"]), reference_matches(doc["text"] or "")
        rule_spans = [":".join(map(str, match)) for match in matches]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(rule_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(m[0] == kind for m in matches)
            for kind in secret_scan.RULES
        )
        assert set(rule_spans) <= set(row["spans"].split(","))
        assert re.search("[0-9=:]", doc["text"] or "") or not row["spans"]
    assert not report

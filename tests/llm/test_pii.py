"""All addresses and numbers in this module are synthetic test data."""

from __future__ import annotations

import hashlib
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import lstm_crf, pii, queries, viterbi
from holdfast.llm.pii_examples import generate_weak_examples
from holdfast.llm.pii_rules import match_rules
from tests.helpers import create_df, get_query_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passthrough_columns_preserved,
    documents,
    generate_text,
    table,
    with_passthrough_columns,
)


def passes_luhn(digits: str) -> bool:
    doubled = "".join(str(int(digit) * 2) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def reference_matches(text: str) -> list[tuple]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda m, d: True,
        ),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m, d: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m, d: 16 <= len(d) <= 19 and passes_luhn(d),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m, d: 8 <= len(d) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.bootstrap_tagger(
        documents(spark, [generate_text(seed, 60) for seed in range(300)])
    )


@settings(max_examples=1_500)
@given(
    st.lists(
        st.sampled_from(
            [*"a@.-_+ (é07", "b.c", "1.2", "256", "0001", "4111 1111", "11111111"]
        )
    )
)
def test_rule_matches_equal_reference_regexes(parts):
    text = "".join(parts)
    assert [finding[:3] for finding in match_rules(text)] == reference_matches(text)
    assert not reference_matches(text) or re.search(pii.PREFILTER_PATTERN, text)


def test_rules_run_in_linear_time_on_repeated_characters():
    start_time = time.process_time()
    assert (
        match_rules("a" * 500_000 + "@ " + "7" * 500_000 + ".1.1.1 +1" + " " * 500_000)
        == []
    )
    assert time.process_time() - start_time < 5


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = lstm_crf.Network(
        *(w.astype(float) for w in lstm_crf.init_network(rng, 3, 4, 2))
    )
    windows = rng.integers(2, size=(7, 5))
    tags = rng.integers(3, size=(7, 5))
    loss, grads = lstm_crf.compute_gradients(network, windows, tags)
    for name, grad in grads._asdict().items():
        perturbation = 1e-7 * rng.normal(size=grad.shape)
        perturbed = network._replace(**{name: getattr(network, name) + perturbation})
        loss_delta = lstm_crf.compute_gradients(perturbed, windows, tags)[0] - loss
        assert loss_delta == pytest.approx((grad * perturbation).sum(), rel=1e-3)


def test_decoding_only_ambiguous_segments_matches_full_viterbi():
    rng = np.random.default_rng(2)
    lengths = np.array([900, 0, 1, 400])
    transitions = rng.normal(size=(4, 4))
    scores = rng.normal(size=(4, lengths.sum()))
    scores[0] += rng.choice([0, 3, 12], lengths.sum())
    expected = viterbi.decode_paths(
        scores.T, lengths, viterbi.make_transition_step(transitions)
    )
    assert (
        expected.any()
        and lstm_crf.decode(
            np.array_split(scores, 3, axis=1), lengths, transitions
        ).tolist()
        == expected.tolist()
    )


def test_scores_are_independent_of_other_texts_in_batch(tagger):
    texts = pa.array(
        [generate_text(1, 90), "", "é (555) 010-9999 " + generate_text(2, 70)],
        pa.large_string(),
    )
    batch_scores = np.hstack(
        [*lstm_crf.tag_scores(tagger, *lstm_crf.encode_texts(texts))]
    )
    single_scores = np.hstack(
        [*lstm_crf.tag_scores(tagger, *lstm_crf.encode_texts(texts[2:]))]
    )
    assert np.allclose(
        batch_scores[:, -single_scores.shape[1] :], single_scores, atol=1e-3
    )


def test_detects_held_out_spans_with_exact_boundaries(spark, tagger):
    examples = generate_weak_examples(
        [generate_text(seed, 30) for seed in range(500, 900)], 400, seed=9
    )
    rows = collect_rows(
        pii.find_pii(documents(spark, [t for t, _ in examples]), tagger)
    )
    actual = {
        (r["doc_id"], f["kind"], f["start"], f["end"])
        for r in rows
        for f in r["findings"]
    }
    expected = {
        (i, *span[:3]) for i, (_, spans) in enumerate(examples) for span in spans
    }
    rule_match_count = sum(f["by_rule"] for row in rows for f in row["findings"])
    assert len(actual & expected) > 0.93 * max(len(actual), len(expected))
    assert rule_match_count < 0.6 * len(expected)


def test_detects_full_span_across_window_boundaries(spark, tagger):
    phone = "(555) 010-4477"
    filler = generate_text(4, 200)
    texts = [f"{filler[:offset]} {phone} {filler}" for offset in range(125, 160)]
    for row in collect_rows(pii.find_pii(documents(spark, texts), tagger)):
        assert [row["text"][f["start"] : f["end"]] for f in row["findings"]] == [phone]


def test_dates_amounts_and_versions_are_not_flagged(spark, tagger):
    texts = [
        "On 2024-03-17 at 10:45:00 we paid $1,250.00 for version 3.11.4, see pp. 120-135."
    ]
    texts += [
        "Between 1998-2004 the town grew by 12.5% to 1,204,311 people (order 48213977)."
    ]
    findings_df = pii.find_pii(documents(spark, texts), tagger)
    assert [row.findings for row in findings_df.collect()] == [[], []]
    assert "Exchange" not in get_query_plan(findings_df)


def test_redacts_only_findings_in_edge_case_and_duplicate_rows(spark, tagger):
    text = "é😀 to jo@mail.example.com or call 555-010-2233 today"
    texts = [text, text, EDGE_CASE_TEXTS[-1] + "10.0.0.1", *EDGE_CASE_TEXTS]
    docs_df = with_passthrough_columns(
        documents(spark, texts, [1, 1, None, *range(2, 9)])
    )
    rows = collect_rows(pii.redact_pii(docs_df, tagger))
    redacted = "é😀 to <email> or call <phone> today"
    assert [row["text"] for row in rows] == [
        redacted,
        redacted,
        EDGE_CASE_TEXTS[-1] + "<ip>",
        *EDGE_CASE_TEXTS,
    ]
    assert list(rows[0]) == docs_df.columns
    assert_passthrough_columns_preserved(rows)


def test_tagger_learns_new_format_from_labelled_texts(spark):
    def make_example(seed: int) -> tuple:
        prefix = generate_text(seed, 50) + " "
        phone = f"{seed % 89 + 10}/{seed * 7919 % 900 + 100}/{seed + 10_000}"
        span = {"kind": "phone", "start": len(prefix), "end": len(prefix + phone)}
        return f"{prefix}{phone} {generate_text(-seed, 20)}", [span]

    schema = "text string, spans array<struct<kind:string,start:int,end:int>>"
    labelled_df = create_df(
        spark, schema, [*map(make_example, range(300)), (None, None), ("plain", [])]
    )
    fitted_tagger = pii.fit_tagger(labelled_df, steps=150)
    rows = collect_rows(
        pii.find_pii(
            create_df(spark, schema, map(make_example, range(400, 420))), fitted_tagger
        )
    )
    assert all(
        row["findings"] == [row["spans"][0] | {"by_rule": False}] for row in rows
    )


def test_report_counts_and_hashes_rule_matches(spark, data_dir):
    report = {
        row["doc_id"]: row
        for row in collect_rows(queries.personal_data_report(spark, data_dir))
    }
    for doc in table(data_dir, "documents"):
        row, matches = report.pop(doc["doc_id"]), reference_matches(doc["text"] or "")
        rule_spans = [":".join(map(str, match)) for match in matches]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(rule_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(m[0] == kind for m in matches) for kind in pii.KINDS
        )
        assert set(rule_spans) <= set(row["spans"].split(","))
        assert re.search("[0-9@]", doc["text"] or "") or not row["spans"]
    assert not report

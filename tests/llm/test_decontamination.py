from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import decontamination, ragged
from holdfast.llm.fm_index import FmIndex
from tests.helpers import create_df, get_query_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passthrough_columns_preserved,
    documents,
    generate_text,
    with_passthrough_columns,
)

BENCHMARK_TEXT = " ".join(f"w{i}" for i in range(20))


def benchmark(spark, *items):
    return create_df(spark, "item_id bigint, text string", items)


@settings(max_examples=200)
@given(
    st.lists(st.integers(1, 5), max_size=150),
    st.lists(
        st.lists(st.integers(1, 9), min_size=1, max_size=3), min_size=1, max_size=6
    ),
)
def test_fm_index_matches_linear_scan(symbols, phrases):
    index = FmIndex(np.array([*symbols, 0]))
    lengths = np.array(list(map(len, phrases)))
    bounds = index.search(
        np.concatenate(phrases), ragged.lengths_to_offsets(lengths)[1:], lengths
    )
    for phrase, (low, high) in zip(phrases, bounds.T):
        expected = [
            i for i in range(len(symbols)) if symbols[i : i + len(phrase)] == phrase
        ]
        assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 64])
def test_contamination_results_are_independent_of_block_size(spark, block_bytes):
    words = BENCHMARK_TEXT.split()
    ngram = " ".join(words[2:15])
    texts = [
        f"é {ngram.upper().replace(' ', ', ')}! Short-item w0",
        " ".join(words[:12]),
        " ".join(words[12:]),
        f"{ngram} {generate_text(1, 247)}",
        f"{ngram} {generate_text(1, 248)}",
        f"{BENCHMARK_TEXT} and {BENCHMARK_TEXT}",
    ]
    items = [
        (10, BENCHMARK_TEXT),
        (9, "short item"),
        (2, ngram),
        (2, ngram),
        (None, "and"),
        (7, None),
        (8, "?!"),
    ]
    result_df = decontamination.find_contamination(
        documents(spark, texts).coalesce(1),
        benchmark(spark, *items),
        block_bytes=block_bytes,
    )
    rows = sorted(result_df.collect())
    assert [(r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in rows] == [
        (17, 15, ["10", "2", "9"], True),
        (12, 0, [], False),
        (8, 0, [], False),
        (260, 13, ["10", "2"], True),
        (261, 13, ["10", "2"], False),
        (41, 41, ["10", "2"], True),
    ]
    assert rows[0].hit_spans == [(1, 16, 2, len(texts[0]) - 3)]


def test_detects_each_ngram_of_long_benchmark_item(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words[i : i + length]) for length in (13, 12) for i in range(48)]
    result_df = decontamination.find_contamination(
        documents(spark, texts), benchmark(spark, (1, " ".join(words)))
    )
    assert [row.n_hit for row in result_df.collect()] == [13] * 48 + [0] * 48


def test_handles_edge_case_and_duplicate_rows_without_shuffle(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        BENCHMARK_TEXT,
        BENCHMARK_TEXT,
        f"{EDGE_CASE_TEXTS[-1]}é{chr(10)}{BENCHMARK_TEXT}.",
    ]
    docs = with_passthrough_columns(
        documents(spark, texts, [*range(7), 8, 8, None]), "n_words"
    )
    clean_df = decontamination.decontaminate(
        docs, benchmark(spark, (1, BENCHMARK_TEXT)), cut_spans=True
    )
    assert [row["text"] for row in collect_rows(clean_df)] == [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + "é\n.",
    ]
    assert clean_df.columns == docs.columns and "Exchange" not in get_query_plan(
        clean_df
    )

    rows = collect_rows(decontamination.find_contamination(docs, benchmark(spark)))
    assert [row["n_words"] for row in rows] == [
        0,
        0,
        0,
        1,
        2,
        5,
        60_000,
        20,
        20,
        60_021,
    ]
    assert not any(row["n_hit"] or row["contaminated"] for row in rows)
    assert_passthrough_columns_preserved(rows)

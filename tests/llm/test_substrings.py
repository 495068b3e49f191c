from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import ragged, substrings
from holdfast.llm.lempel_ziv import ReferenceBlock
from tests.helpers import largest_partition_fraction, collect_rows, session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passthrough_columns_preserved,
    documents,
    generate_text,
    with_passthrough_columns,
)


def find_duplicate_word_positions(sequences: list[list], window: int) -> list[set[int]]:
    ngrams_by_sequence = [
        [tuple(s[i : i + window]) for i in range(len(s) - window + 1)]
        for s in sequences
    ]
    counts = Counter(ngram for ngrams in ngrams_by_sequence for ngram in ngrams)
    return [
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        for ngrams in ngrams_by_sequence
    ]


def assert_equals_brute_force(rows: list[dict], window: int) -> None:
    words_by_doc = [(row["text"] or "").encode().split() for row in rows]
    for row, words, removed in zip(
        rows, words_by_doc, find_duplicate_word_positions(words_by_doc, window)
    ):
        expected_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed
        ).decode()
        assert (row["n_words"], row["n_removed"], row["kept_text"]) == (
            len(words),
            len(removed),
            expected_text,
        )


def make_reference_block(passages: list[list[int]]) -> ReferenceBlock:
    return ReferenceBlock(
        np.array(sum(passages, []), int),
        ragged.lengths_to_offsets(list(map(len, passages))),
    )


def test_finds_match_across_factor_boundary():
    block = make_reference_block([[1, 2, 3, 4, 5], [1, 2, 9], [2, 3, 4]])
    factors = block.greedy_factors()
    assert factors[1:, factors[0] == 0].T.tolist() == [[0, 2], [2, 4], [4, 5]]
    assert np.transpose(block.duplicate_spans(3)).tolist() == [[0, 1, 4], [2, 10, 13]]


@settings(max_examples=300)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=25), min_size=1, max_size=5),
    st.integers(2, 6),
)
def test_duplicate_spans_cover_exactly_the_repeated_windows(passages, window):
    block = make_reference_block(passages)
    actual = [set() for _ in passages]
    for passage, start, stop in zip(*block.duplicate_spans(window)):
        actual[passage] |= set(
            range(start - block.starts[passage], stop - block.starts[passage])
        )
    assert actual == find_duplicate_word_positions(passages, window)


@pytest.mark.parametrize(
    ("window", "per_anchor"), [(35, 1_000), (35, 2), (12, 3), (4, 1_000), (1, 50)]
)
def test_removal_matches_brute_force_regardless_of_anchor_splitting(
    spark, window, per_anchor
):
    rng = random.Random(window)
    shared_words = generate_text(0, 120).split()
    texts = [
        "a b " * 18 + "a",
        "z " * 35,
        "y " * 36,
        "c d e " * 90,
        generate_text(1, 40) + "\n" + generate_text(1, 40),
    ]
    for seed in range(2, 80):
        start = rng.randrange(80)
        passage = shared_words[start : start + rng.choice([10, 34, 35, 36, 70])]
        texts.append(
            "\t".join(
                [
                    generate_text(seed, rng.randrange(50)),
                    *passage,
                    generate_text(100 + seed, 20),
                ]
            )
        )
        texts.append(" ".join(rng.choices("01", k=rng.randrange(60))))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        cleaned_df = substrings.remove_repeated_passages(
            documents(spark, texts), window_words=window, passages_per_anchor=per_anchor
        )
        rows = collect_rows(cleaned_df)
    assert len(rows) == len(texts)
    assert_equals_brute_force(rows, window)


def test_removal_handles_edge_cases_duplicates_and_null_ids(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(1, 50)] * 3,
        generate_text(2, 50),
        generate_text(3, 60),
        generate_text(3, 40),
        generate_text(4, 40),
    ]
    docs_df = documents(spark, texts, [*range(7), 8, 8, 8, 8, None, None, None])
    rows = collect_rows(
        substrings.remove_repeated_passages(
            with_passthrough_columns(docs_df, "n_words")
        )
    )
    assert sorted(row["n_removed"] for row in rows) == [0] * 8 + [
        40,
        40,
        50,
        50,
        50,
        60_000,
    ]
    assert_equals_brute_force(rows, 35)
    assert_passthrough_columns_preserved(rows)


@pytest.mark.parametrize("hot", [None, generate_text(0, 40)], ids=["null", "copied"])
def test_skewed_text_is_distributed_across_partitions(spark, small_tasks, hot):
    texts = [hot] * 900 + [generate_text(seed, 40) for seed in range(1, 100)]
    no_aqe_or_broadcast = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, no_aqe_or_broadcast):
        cleaned_df = substrings.remove_repeated_passages(
            documents(spark, texts).repartition(16)
        )
        rows = collect_rows(cleaned_df)
        max_fraction = largest_partition_fraction(cleaned_df)
    assert len(rows) == len(texts) and max_fraction < 0.5
    assert_equals_brute_force(rows, 35)

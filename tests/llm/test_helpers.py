from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import ragged, viterbi
from holdfast.llm.components import connected_components
from holdfast.llm.frames import with_group_row_number
from holdfast.llm.suffixes import build_suffix_array
from holdfast.llm.texts import (
    TokenizedTexts,
    byte_to_character_positions,
    make_word_byte_table,
)
from holdfast.operators.skew import ROWS_PER_TASK
from tests.helpers import create_df, largest_partition_fraction, session_settings
from tests.llm.corpus import reference_connected_components


@settings(max_examples=200)
@given(st.lists(st.text("aB \né中😀", max_size=12), min_size=2, max_size=5))
def test_words_and_offsets_match_str_split(texts):
    array = pa.array(texts, pa.large_string())[1:]
    words = TokenizedTexts.split(array, make_word_byte_table(rb"\n"))
    word_idx = np.arange(words.offsets[-1])
    expected = [word for text in texts[1:] for word in text.split()]
    assert [word.decode() for word in words.phrases(word_idx, word_idx + 1)] == expected
    assert words.counts.tolist() == [len(text.split()) for text in texts[1:]]
    text_idx = words.text_of(word_idx)
    starts, ends = byte_to_character_positions(
        array, text_idx, words.byte_spans(word_idx, word_idx + 1)
    )
    assert [
        texts[i + 1][start:end] for i, start, end in zip(text_idx, starts, ends)
    ] == expected


@settings(max_examples=200)
@given(st.lists(st.sampled_from([1, 2, 3, 2**30]), max_size=40))
def test_suffix_array_sorts_suffixes(symbols):
    symbols = [*symbols, 0]
    suffix_array, rank = build_suffix_array(np.array(symbols))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )
    assert rank[suffix_array].tolist() == list(range(len(symbols)))


@pytest.mark.parametrize("uniform", [False, True])
def test_viterbi_matches_exhaustive_search(uniform):
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 6, 1, 6, 2])
    scores = rng.normal(size=(lengths.sum(), 3))
    transitions = 0.7 * (np.eye(3) - 1) if uniform else rng.normal(size=(3, 3))
    step = (
        viterbi.make_switch_penalty_step(0.7, 3)
        if uniform
        else viterbi.make_transition_step(transitions)
    )
    expected = []
    for emissions in np.split(scores, np.cumsum(lengths)[:-1]):
        expected += max(
            itertools.product(range(3), repeat=len(emissions)),
            key=lambda path: sum(emissions[i, label] for i, label in enumerate(path))
            + sum(transitions[pair] for pair in itertools.pairwise(path)),
        )
    assert viterbi.decode_paths(scores, lengths, step).tolist() == expected


@settings(max_examples=100)
@given(st.lists(st.integers(0, 9), max_size=40), st.integers(1, 7), st.integers(1, 9))
def test_rebatch_by_key_never_splits_a_key_across_batches(keys, batch_rows, max_rows):
    arrow_table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = [
        b["key"].to_pylist()
        for b in ragged.rebatch_by_key(
            arrow_table.to_batches(batch_rows), "key", max_rows
        )
    ]
    assert sum(batches, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in batches) == len(set(keys))
    assert all(len(batch) <= max_rows or len(set(batch)) == 1 for batch in batches)


def test_connected_components_of_chain_star_and_random_edges_across_partitions(spark):
    rng = random.Random(3)
    chain = rng.sample(range(-200, 200), 400)
    edges = [
        *itertools.pairwise(chain),
        *((9_000, leaf) for leaf in range(1_000, 1_300)),
        (5, 5),
    ]
    edges += [
        (rng.randrange(2_000, 2_400), rng.randrange(2_000, 2_400)) for _ in range(250)
    ]
    rng.shuffle(edges)
    edges_df = create_df(
        spark, "a bigint, b bigint", [*edges, *edges[:9], (None, 7)]
    ).repartition(6)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = connected_components(edges_df).collect()
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_row_numbers_are_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(3_000).selectExpr("id", "least(id % 5, 2) AS kind")
    single_partition_rows, multi_partition_rows = (
        sorted(
            with_group_row_number(
                df.repartition(num_partitions), "kind", ["id"], "n", 0
            ).collect()
        )
        for num_partitions in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows
    for kind, size in enumerate([600, 600, 1_800]):
        assert sorted(
            row.n for row in single_partition_rows if row.kind == kind
        ) == list(range(size))


def test_hot_key_is_split_across_partitions_without_changing_row_numbers(spark):
    df = spark.range(0, 4_000, numPartitions=16)
    df = df.selectExpr("if(id % 5 = 0, id, null) AS id", "int(id % 35 = 0) AS kind")
    expected = sorted(
        with_group_row_number(df, "kind", ["id"], "n", 0).collect(), key=repr
    )
    with session_settings(
        spark, {ROWS_PER_TASK: "20", "spark.sql.adaptive.enabled": "false"}
    ):
        numbered_df = with_group_row_number(df, "kind", ["id"], "n", 0)
        assert sorted(numbered_df.collect(), key=repr) == expected
        assert largest_partition_fraction(numbered_df) < 0.5

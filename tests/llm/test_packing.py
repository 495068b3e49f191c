from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.llm import packing, queries, tokens
from tests.helpers import create_df, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passthrough_columns_preserved,
    documents,
    table,
    with_passthrough_columns,
)


def tokenizer_file(name: str = tokens.DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    texts: list, name: str = tokens.DEFAULT_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]


def sequence_lengths(chunks: list[dict]) -> list[int]:
    """Return the unpadded length of each sequence, asserting that its chunks are contiguous."""
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == lengths[chunk["sequence_id"]]
        lengths[chunk["sequence_id"]] += chunk["length"]
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@pytest.mark.parametrize("name", [tokens.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_chunk_token_ids_match_reference_tokenizer(spark, name, monkeypatch):
    # Many small batches make each task both reuse and overflow its word cache.
    monkeypatch.setattr(tokens, "BATCH_BYTES", 500)
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 150)
    rng = random.Random(1)
    parts = [*"  \n\n\t\r.,'é中😀  　\x85\x1f7", "the", "'s", "'ll", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1_500)),
    ]
    ids_by_doc = defaultdict(list)
    for chunk in sorted(
        tokens.tokenize_documents(
            documents(spark, texts), 16, tokenizer_file(name)
        ).collect()
    ):
        assert chunk.start == len(ids_by_doc[chunk.doc_id]) and 0 < chunk.length <= 16
        ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert list(ids_by_doc.values()) == reference_token_ids(texts, name)


def test_plan_patterns_fills_shortest_pack_first():
    patterns = dict(packing.plan_patterns({7: 1, 6: 2, 3: 1, 2: 8}, 10))
    assert patterns == {
        ((6, 1), (3, 1)): 1,
        ((6, 1), (2, 2)): 1,
        ((7, 1), (2, 1)): 1,
        ((2, 5),): 1,
    }


@settings(max_examples=200)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**12) | st.integers(1, 9)))
def test_plan_patterns_uses_every_chunk_once_with_bounded_pattern_count(histogram):
    patterns = packing.plan_patterns(histogram, 32)
    packed_counts = Counter()
    for pattern, count in patterns:
        assert count > 0 and sum(length * copies for length, copies in pattern) <= 32
        packed_counts.update({length: copies * count for length, copies in pattern})
    assert packed_counts == histogram and len(patterns) <= 2 * len(histogram)


def test_packs_and_assembles_chunks_with_duplicate_or_null_doc_ids(spark):
    lengths = [8] * 40 + [5, 5, 3, 2, 1, 1, 7]
    records = [
        (i % 3 or None, 0, n, bytes([i + 1, 0, 0, 0]) * n)
        for i, n in enumerate(lengths)
    ]
    chunks = create_df(
        spark, "doc_id bigint, start bigint, length bigint, ids binary", records
    )
    packed_df = packing.pack_pieces(
        with_passthrough_columns(chunks, "offset", "sequence"), 8
    )
    rows = collect_rows(packed_df)
    assert_passthrough_columns_preserved(rows)
    assert sequence_lengths(rows) == [8] * 43
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df, 8).collect()
    }
    assert sorted(b"".join(sequences.values())) == sorted(
        b"".join(record[3] for record in records)
    )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    records = [(0, 2, 1, b"cccc"), (0, 0, 2, b"aaaabbbb"), (1, 0, 2, b"ddddeeee")]
    packed_df = create_df(
        spark, "sequence_id bigint, offset bigint, length bigint, ids binary", records
    )
    assert sorted(packing.assemble_sequences(packed_df, 4, pad_id=9).collect()) == [
        (0, 3, [0, 2], b"aaaabbbbcccc\x09\0\0\0"),
        (1, 2, [0], b"ddddeeee"),
    ]


def test_rejects_oversized_and_null_length_chunks(spark):
    chunks = create_df(
        spark, "doc_id bigint, start bigint, length bigint", [(1, 0, 9), (2, 0, None)]
    )
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(chunks, 8)


def test_packing_layout_covers_every_token_once_with_little_padding(spark, data_dir):
    docs = table(data_dir, "documents")
    ids_by_doc = dict(
        zip(
            (doc["doc_id"] for doc in docs),
            reference_token_ids([doc["text"] for doc in docs]),
        )
    )
    chunks = collect_rows(queries.packing_layout(spark, data_dir))
    token_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        token_ids, start = ids_by_doc[chunk["doc_id"]], token_counts[chunk["doc_id"]]
        assert (chunk["start"], chunk["doc_tokens"]) == (start, len(token_ids))
        assert chunk["ids_crc32"] == zlib.crc32(
            np.array(token_ids[start : start + chunk["length"]], "<u4")
        )
        token_counts[chunk["doc_id"]] += chunk["length"]
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    lengths = sequence_lengths(chunks)
    assert max(lengths) <= 1024 and sum(lengths) > 0.98 * 1024 * len(lengths)

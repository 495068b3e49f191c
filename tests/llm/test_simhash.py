from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
import xxhash

from holdfast.llm import queries, simhash
from holdfast.llm.gray_index import GrayIndex, gray_rank
from tests.helpers import create_df, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passthrough_columns_preserved,
    documents,
    generate_text,
    reference_connected_components,
    table,
    with_passthrough_columns,
)


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def close_pairs(fingerprints: list[int], max_distance: int) -> list[tuple[int, int]]:
    pairs = itertools.combinations(sorted(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def generate_clustered_hashes(count: int) -> list[int]:
    rng = random.Random(count)
    hashes = [rng.getrandbits(64) for _ in range(6)] + [0, 2**64 - 1]
    while len(hashes) < count:
        bits_to_flip = rng.sample(range(64), rng.randint(1, 4))
        hashes.append(rng.choice(hashes) ^ sum(1 << bit for bit in bits_to_flip))
    return sorted(set(hashes))


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 77, 2**63 + 5], np.uint64)
    assert gray_rank(ranks ^ (ranks >> 1)).tolist() == ranks.tolist()


@pytest.mark.parametrize("distance", [0, 2, 5, 64])
def test_index_finds_each_same_bucket_pair_within_hamming_distance_once(distance):
    fingerprints = generate_clustered_hashes(700)
    buckets = {fp: min(i % 50, 2) for i, fp in enumerate(fingerprints)} | {
        fingerprints[0]: 9
    }
    index = GrayIndex(
        np.array(fingerprints, np.uint64),
        np.array([buckets[fp] for fp in fingerprints]),
    )
    actual = [
        tuple(sorted(pair))
        for left, right in index.close_pairs(distance)
        for pair in zip(index.leaves[left].tolist(), index.leaves[right].tolist())
    ]
    assert sorted(actual) == [
        (a, b)
        for a, b in close_pairs(fingerprints, distance)
        if buckets[a] == buckets[b]
    ]


@pytest.mark.parametrize("max_bucket", [100_000, 16])
def test_splitting_oversized_buckets_preserves_connected_components(spark, max_bucket):
    fingerprints = (
        np.array(generate_clustered_hashes(500), np.uint64).view(np.int64).tolist()
    )
    df = create_df(spark, "fingerprint bigint", zip(fingerprints))
    edges = simhash.find_fingerprint_edges(df, 2, max_bucket).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, close_pairs(fingerprints, 2))


def test_deduplication_handles_edge_cases_duplicates_and_null_ids(spark):
    long_text = generate_text(1, 3_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper().replace(" ", "\n"),
        long_text + " end",
        long_text,
        "alone here",
    ]
    ids = [*range(10, 17), 5, 5, 3, None, None]
    docs_df = with_passthrough_columns(
        documents(spark, texts, ids), "fingerprint", "component_id"
    )
    rows = simhash.find_near_duplicate_groups(docs_df).collect()
    components = [10, 10, 10, 13, 14, 15, 16, 3, 3, 3, 3, None]
    expected = zip(ids, map(plain_fingerprint, texts), components)
    assert sorted(((i, f % 2**64, c) for i, f, c in rows), key=repr) == sorted(
        expected, key=repr
    )

    deduplicated = collect_rows(simhash.drop_near_duplicates(docs_df.union(docs_df)))
    assert sorted((row["doc_id"] for row in deduplicated), key=repr) == [
        10,
        13,
        14,
        15,
        16,
        3,
        None,
    ]
    assert list(deduplicated[0]) == docs_df.columns
    assert_passthrough_columns_preserved(deduplicated)


def test_report_matches_brute_force_pairwise_comparison(spark, data_dir):
    fingerprints = {
        doc["doc_id"]: plain_fingerprint(doc["text"])
        for doc in table(data_dir, "documents")
    }
    pairs = itertools.combinations(fingerprints, 2)
    components = reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
        ],
    )
    expected = [
        (doc, f"{fp:016x}", components[doc]) for doc, fp in fingerprints.items()
    ]
    assert sorted(queries.simhash_groups(spark, data_dir).collect()) == sorted(expected)

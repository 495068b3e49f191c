from __future__ import annotations

import math

import numpy as np
import pytest

from holdfast.llm import embeddings
from tests.helpers import create_df
from tests.llm.corpus import reference_connected_components, with_passthrough_columns

SCHEMA = "vec_id bigint, embedding array<float>, label int"


@pytest.mark.parametrize("block_rows", [512, 16])
def test_link_counts_and_components_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(5)
    # A third of the rows cluster around one centroid, many of them near the similarity threshold.
    cluster_ids = np.append(np.zeros(200, int), rng.integers(1, 120, 400))
    vectors = rng.normal(size=(120, 24))[cluster_ids] + rng.normal(0, 0.14, (600, 24))
    # Two tight groups of near-duplicates lie inside that cluster, with some links between them.
    near_duplicates = vectors[:200].mean(axis=0) + rng.normal(0, 0.1, (2, 24)).repeat(
        120, axis=0
    )
    near_duplicates += rng.normal(0, 0.04, near_duplicates.shape)
    vectors = np.vstack(
        [vectors, near_duplicates, vectors[:40], near_duplicates[:9], 2 * vectors[:5]]
    ).astype(np.float32)
    labels = rng.integers(2, size=len(vectors))
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    components = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, adjacency[i].sum(), root, i == root) for i, root in components.items()
    ]

    df = create_df(
        spark, SCHEMA, zip(range(len(unit_vectors)), vectors.tolist(), labels.tolist())
    )
    result_df = embeddings.find_near_duplicate_vectors(
        df, miss_rate=1e-7, block_rows=block_rows
    )
    assert adjacency.sum() > 1_000 and sorted(result_df.collect()) == expected


def test_counts_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(embeddings, "_close_pairs", lambda *_: iter(()))
    vector_expr = "transform(sequence(1, 16), at -> float(at + pmod(xxhash64(id, at), 100) / 500))"
    df = spark.range(20_000).selectExpr(
        "id AS vec_id", f"{vector_expr} AS embedding", "0 AS label"
    )
    result_df = (
        embeddings.find_near_duplicate_vectors(df)
        .groupBy("n_links", "component_id")
        .count()
    )
    assert result_df.collect() == [(19_999, 0, 20_000)]


def test_edge_case_vectors_are_singletons_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    records = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    records += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in records]
    records += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (None, [1e30, 2e30], 1),
        (None, None, 1),
    ]
    df = with_passthrough_columns(
        create_df(spark, SCHEMA, records), "n_links", "kept", "vector", "content"
    )
    expected = [
        *singletons,
        (30, 2, 30, True),
        (30, 2, 30, True),
        (None, 2, 30, False),
        (None, 0, None, False),
    ]
    actual = map(tuple, embeddings.find_near_duplicate_vectors(df).collect())
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("rows", [0, 10**4, 10**10])
def test_lsh_params_meet_target_miss_rate_for_any_row_count(rows):
    num_tables, num_bits = embeddings.choose_lsh_params(rows, 0.98, 1e-4)
    assert (
        5e-5 * 0.3
        < (1 - (1 - math.acos(0.98) / math.pi) ** num_bits) ** num_tables
        <= 1e-4
    )


def test_vectors_colliding_in_every_lsh_table_are_assigned_to_one_tile(
    spark, monkeypatch
):
    tiles, make_tiles = [], embeddings._tiles
    monkeypatch.setattr(
        embeddings, "_tiles", lambda *a: tiles.append(make_tiles(*a)) or tiles[0]
    )
    records = [
        (i, [sign * i, sign * i * 3.0], 1) for i in (1, 2, 4) for sign in (-1.0, 1.0)
    ]
    result_df = embeddings.find_near_duplicate_vectors(
        create_df(spark, SCHEMA, records)
    )
    assert [row.n_links for row in result_df.collect()] == [2] * 6
    assert sorted(
        row["count"] for row in tiles[0].groupBy("tile").count().collect()
    ) == [3, 3]

"""Near-duplicate vector detection with random-hyperplane LSH, exact cosine and connected components.

Identical vectors are deduplicated into one weighted node. Buckets are built from hashes alone, so a
vector is shuffled only to buckets it shares with other nodes, and only once for buckets with
identical members. Large buckets are split into blocks, and each pair of blocks is a tile processed
by one task. Tasks emit link counts and a spanning forest instead of the pairs themselves.

Tiling alone is still quadratic for a very large group of near-duplicates. However, vectors within
half the threshold angle of a centroid form a clique, so their links are counted without comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    forall,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from holdfast.llm import ragged
from holdfast.llm.components import connected_components, union_components
from holdfast.llm.frames import stored
from holdfast.operators.skew import filter_duplicate_keys, salted_join

_MAX_BITS = 31
_MAX_CLIQUES = 1_024
_NO_CLIQUE = -1
_ROWS_HELD = 8_192
_ROWS_PER_PRODUCT = 128
_TILE_COLUMNS = ["tile", "side", "table_no", "clique"]


def choose_lsh_params(rows: int, threshold: float, miss_rate: float) -> tuple[int, int]:
    """Return the number of hash tables and hyperplanes per table for the given row count.

    Uses about eight buckets per row, and enough tables that a pair exactly at the threshold is
    missed by all of them with probability ``miss_rate``. Closer pairs are missed far less often.
    """
    num_bits = min(max(rows, 1).bit_length() + 3, _MAX_BITS)
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_bits
    num_tables = (
        math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )
    return num_tables, num_bits


def find_near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    threshold: float = 0.98,
    miss_rate: float = 1e-6,
    block_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (minimum id in its component) and ``kept``.

    Two rows are linked when their labels and dimensions match and their double-precision cosine
    similarity is at least ``threshold``. LSH misses a link with probability at most ``miss_rate``.
    A row has no links if its label is null, or its vector is null, empty, zero or contains a null
    or non-finite element. Duplicate rows count as separate vectors and link to each other. A row
    with a null id joins its component but never supplies the component id, and is not kept. Other
    columns are not read. ``block_rows`` limits how much of a bucket one task processes and does
    not affect the result.
    """
    vector = col(vector_col)
    label = col(label_col) if label_col else lit(0)
    content_hash = struct(
        *(xxhash64(lit(salt), label, vector).alias(salt) for salt in "ab")
    )
    hashed_df = vectors.select(
        col(id_col).alias("id"),
        label.alias("label"),
        vector.alias("vector"),
        when(label.isNotNull() & _is_finite_nonzero(vector), content_hash).alias(
            "content"
        ),
    )
    num_tables, num_bits = choose_lsh_params(vectors.count(), threshold, miss_rate)
    by_content = hashed_df.dropna(subset="content").groupBy(
        "content", "label", "vector"
    )
    nodes = stored(
        by_content.agg(count("*").alias("weight"), F.min("id").alias("id")).withColumns(
            {
                "node": monotonically_increasing_id(),
                "codes": _lsh_signatures(num_tables, num_bits, seed),
            }
        )
    )
    nodes = nodes.withColumn("family", xxhash64("label", size("vector")))
    nodes = _with_clique(nodes, threshold, block_rows)
    tiles = (
        _tiles(nodes, block_rows)
        .repartition("tile")
        .sortWithinPartitions("tile", "side")
    )
    verified_edges = tiles.mapInArrow(
        partial(_verify_candidate_pairs, threshold), "node long, root long, links long"
    )
    edges = stored(verified_edges.unionByName(_clique_edges(nodes)))
    roots = connected_components(edges.filter("node != root").select("node", "root"))
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    node_components = stored(
        nodes.join(degrees, "node", "left")
        .join(roots, "node", "left")
        .selectExpr(
            "content",
            "id",
            "coalesce(root, node) AS root",
            "weight - 1 + nvl(links, 0) AS n_links",
        )
    )
    component_ids = stored(
        node_components.groupBy("root").agg(F.min("id").alias("component_id"))
    )
    members = stored(hashed_df.select("id", "content"))
    component_id = coalesce("component_id", "id")
    return salted_join(
        members,
        salted_join(node_components.drop("id"), component_ids, "root"),
        "content",
    ).select(
        col("id").alias(id_col),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("id") == component_id, lit(False)).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return is_finite & exists(vector, lambda x: x != 0)


def _normalize_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalized vectors for each distinct vector dimension."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        row_idx = np.flatnonzero(dims == dim)
        matrix = (
            vectors.take(row_idx)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dim)
        )
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield row_idx, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _lsh_signatures(num_tables: int, num_bits: int, seed: int) -> Column:
    """Hash ``vector`` to one integer signature per table, with one sign bit per hyperplane."""

    def compute_signatures(vectors: pa.Array) -> pa.Array:
        signatures = np.empty((len(vectors), num_tables), np.int32)
        for row_idx, unit_vectors in _normalize_vectors(vectors):
            hyperplanes = np.random.default_rng(seed).normal(
                size=(num_tables, unit_vectors.shape[1], num_bits)
            )
            for table_idx, normals in enumerate(hyperplanes):
                signatures[row_idx, table_idx] = (unit_vectors @ normals > 0) @ (
                    1 << np.arange(num_bits)
                )
        return pa.FixedSizeListArray.from_arrays(signatures.ravel(), num_tables).cast(
            pa.list_(pa.int32())
        )

    return arrow_udf(compute_signatures, "array<int>")("vector")


def _with_clique(nodes: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Add ``clique``: the first centroid, if any, within half the threshold angle of the node.

    Centroids come from the largest buckets of the first hash table, up to ``_MAX_CLIQUES``.
    """
    bucketed = nodes.withColumn("code", col("codes")[0])
    bucket_sizes = (
        bucketed.groupBy("family", "code")
        .count()
        .filter(col("count") > block_rows // 4)
    )
    largest_buckets = broadcast(
        bucket_sizes.orderBy(desc("count"), "family", "code").limit(_MAX_CLIQUES)
    )
    bucket_cols = ["count", "family", "code"]
    centroids = (
        bucketed.join(largest_buckets, ["family", "code"])
        .select(*bucket_cols, posexplode("vector"))
        .groupBy(*bucket_cols, "pos")
        .agg(avg("col").alias("mean"))
        .groupBy(*bucket_cols)
        .agg(sort_array(collect_list(struct("pos", "mean")))["mean"].alias("centre"))
        .filter(_is_finite_nonzero(col("centre")))
        .toArrow()
        .sort_by([(name, "descending") for name in bucket_cols])
    )
    if not len(centroids):
        return nodes.withColumn("clique", lit(_NO_CLIQUE))
    # The margin far exceeds any rounding error, so every pair in a clique meets the threshold.
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
    centroid_families = centroids["family"].to_numpy()
    centroids_by_dim = {
        vecs.shape[1]: (idx, vecs)
        for idx, vecs in _normalize_vectors(centroids["centre"].combine_chunks())
    }

    def assign_cliques(vectors: pa.Array, family: pa.Array) -> pa.Array:
        cliques = np.full(len(vectors), _NO_CLIQUE)
        for row_idx, unit_vectors in _normalize_vectors(vectors):
            if unit_vectors.shape[1] in centroids_by_dim:
                centroid_ids, unit_centroids = centroids_by_dim[unit_vectors.shape[1]]
                in_clique = unit_vectors @ unit_centroids.T >= min_cosine
                in_clique &= (
                    family.to_numpy()[row_idx, None] == centroid_families[centroid_ids]
                )
                cliques[row_idx] = np.where(
                    in_clique.any(axis=1),
                    centroid_ids[in_clique.argmax(axis=1)],
                    _NO_CLIQUE,
                )
        return pa.array(cliques)

    return stored(
        nodes.withColumn(
            "clique", arrow_udf(assign_cliques, "long")("vector", "family")
        )
    )


def _clique_edges(nodes: DataFrame) -> DataFrame:
    members = nodes.filter(col("clique") != _NO_CLIQUE)
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("weight").alias("total")
    )
    return members.join(broadcast(cliques), "clique").selectExpr(
        "node", "root", "total - weight AS links"
    )


def _deduplicate_buckets(entries: DataFrame) -> DataFrame:
    """Return each ``bucket`` and its size ``n``, keeping the earliest table's bucket per member set.

    Near-duplicates collide in most tables, but each pair is counted only in the first.
    """
    member_hashes = (bit_xor(xxhash64(lit(salt), "node")).alias(salt) for salt in "ab")
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("n"), F.min("table_no").alias("table_no"), *member_hashes
    )
    return buckets.groupBy("n", "a", "b").agg(
        min_by("bucket", "table_no").alias("bucket")
    )


def _tiles(nodes: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each node once per tile it belongs to. ``side`` is 0 for a block paired with itself.

    A bucket's ``core`` is its largest clique. Core blocks are numbered after the non-core
    (``loose``) blocks and do not need to be compared with each other.
    """
    entries = nodes.select("*", posexplode("codes").alias("table_no", "code")).select(
        "node",
        "clique",
        "table_no",
        xxhash64("family", "table_no", "code").alias("bucket"),
    )
    entries = stored(filter_duplicate_keys(entries, "bucket", "node"))
    clique_sizes = (
        entries.filter(col("clique") != _NO_CLIQUE).groupBy("bucket", "clique").count()
    )
    largest_cliques = clique_sizes.groupBy("bucket").agg(
        F.max(struct("count", "clique")).alias("core")
    )
    bucket_sizes = _deduplicate_buckets(entries)
    candidate_buckets = (
        bucket_sizes.join(largest_cliques, "bucket", "left")
        .filter("n > nvl(core.count, 1)")
        .selectExpr(
            "bucket",
            "core.clique AS core",
            f"ceil((n - nvl(core.count, 0)) / {block_rows}) AS loose",
            f"ceil(nvl(core.count, 0) / {block_rows}) AS tight",
        )
    )
    node_buckets = salted_join(
        entries.drop("clique"),
        stored(candidate_buckets),
        "bucket",
        "inner",
        row_id="node",
    )
    node_buckets = node_buckets.groupBy("node").agg(
        collect_list(struct("table_no", *candidate_buckets.columns)).alias("visits")
    )
    return (
        nodes.join(node_buckets, "node")
        .selectExpr("node", "clique", "weight", "vector", "codes", "inline(visits)")
        .selectExpr(
            "*",
            "if(clique = core, loose + pmod(hash(node), tight), pmod(hash(node), loose)) AS own",
            "explode(sequence(0, loose + if(clique = core, 0, tight) - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
            "int(sign(own - other)) AS side",
            *("table_no", "clique", "node", "weight", "vector", "codes"),
        )
    )


def _verify_candidate_pairs(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the weighted degree and local component root of each linked node in each tile."""
    for batch in ragged.rebatch_by_key(batches, "tile", _ROWS_HELD):
        for row_idx, unit_vectors in _normalize_vectors(batch["vector"]):
            rows = batch.drop_columns("vector").take(row_idx)
            node_ids = rows["node"].to_numpy()
            weights = rows["weight"].to_numpy()
            degrees = np.zeros(len(rows), np.int64)
            roots = np.arange(len(rows))
            for src, dst in _close_pairs(rows, unit_vectors, threshold):
                np.add.at(degrees, src, weights[dst])
                np.add.at(degrees, dst, weights[src])
                roots = union_components(roots, src, dst)
            result = pa.record_batch(
                {"node": node_ids, "root": node_ids[roots], "links": degrees}
            )
            yield result.filter(degrees > 0)


def _close_pairs(
    rows: pa.RecordBatch, unit_vectors: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's linked pairs, counting a pair only in the first table where it collides."""
    tile, side, table_no, clique = map(np.asarray, rows.select(_TILE_COLUMNS).columns)
    signatures = rows["codes"].flatten().to_numpy().reshape(len(rows), -1).T.copy()
    tile_offsets = np.append(np.flatnonzero(ragged.run_start_mask(tile)), len(rows))
    for chunk in ragged.slices(tile_offsets, _ROWS_PER_PRODUCT):
        row_idx = np.arange(tile_offsets[chunk.start], tile_offsets[chunk.stop])
        left = row_idx[side[row_idx] <= 0]
        right = row_idx[side[row_idx] >= 0]
        is_similar = unit_vectors[left] @ unit_vectors[right].T >= threshold
        left_idx, right_idx = np.nonzero(is_similar & (left[:, None] < right))
        src, dst = left[left_idx], right[right_idx]
        same_clique = (clique[src] == clique[dst]) & (clique[src] != _NO_CLIQUE)
        is_new_pair = (tile[src] == tile[dst]) & ~same_clique
        for table_idx, signature in enumerate(signatures):
            src, dst = src[is_new_pair], dst[is_new_pair]
            if not len(src):
                break
            is_new_pair = (table_no[src] <= table_idx) | (
                signature[src] != signature[dst]
            )
        if len(src):
            yield src, dst

"""Connected components of an edge list, using alternating star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm import ragged
from holdfast.operators.skew import salted_join
from holdfast.session import materialize

_STAR_EDGE_SCHEMA = "node long, root long, changed boolean"
_EDGES_PER_BATCH = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest id in its component.

    Roots have no row of their own, and edges with a null endpoint are ignored. Each iteration
    redirects every edge to the smallest neighbour of its smaller endpoint, then contracts the edges
    within each task to stars. Edges are partitioned by their larger endpoint to avoid skew: the
    centre of a large star is only ever an aggregation key or a salted join key. Each iteration is
    checkpointed.
    """
    edges_df = links.toDF("node", "root").dropna()
    edges_df = edges_df.selectExpr(
        "bigint(node) AS node", "bigint(root) AS root", "true AS changed"
    )
    # Edges often come from a Python UDF. Materialize them so one task does not need two workers.
    edges_df = materialize(edges_df)
    stars_df = materialize(
        edges_df.mapInArrow(
            lambda batches: map(_contract_edges, batches), _STAR_EDGE_SCHEMA
        )
    )
    while not stars_df.filter("changed").isEmpty():
        min_roots_df = materialize(
            stars_df.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
        )
        redirected_df = salted_join(
            stars_df, min_roots_df, "root", row_id="node"
        ).selectExpr(
            "node", "coalesce(lowest, root) AS root", "lowest IS NOT NULL AS changed"
        )
        partitioned_df = redirected_df.repartition("node").sortWithinPartitions("node")
        stars_df = materialize(
            partitioned_df.mapInArrow(_contract_by_node, _STAR_EDGE_SCHEMA)
        )
    return stars_df.drop("changed")


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the graph to one edge from each non-root id to the smallest id in its component."""
    ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = union_components(np.arange(len(ids)), *endpoints.reshape(2, -1))
    non_root_mask = roots != np.arange(len(ids))
    return ids[non_root_mask], ids[roots[non_root_mask]]


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges to the union-find forest ``roots``; return each node's smallest connected index."""
    roots = roots.copy()
    while True:
        src, dst = roots[src], roots[dst]
        roots_differ = src != dst
        if not roots_differ.any():
            return roots
        src, dst = src[roots_differ], dst[roots_differ]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def _contract_by_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(
        _contract_edges, ragged.rebatch_by_key(batches, "node", _EDGES_PER_BATCH)
    )


def _contract_edges(links: pa.RecordBatch) -> pa.RecordBatch:
    """Contract a batch of edges to stars.

    ``changed`` is set if any input edge was redirected or any node had more than one edge.
    """
    input_nodes = links["node"].to_numpy()
    nodes, roots = contract_to_stars(input_nodes, links["root"].to_numpy())
    changed = (
        links["changed"].true_count > 0 or not ragged.run_start_mask(input_nodes).all()
    )
    return pa.record_batch(
        {"node": nodes, "root": roots, "changed": np.full(len(nodes), changed)}
    )

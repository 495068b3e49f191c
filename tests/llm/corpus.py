"""Synthetic documents and shared helpers for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "two words",
    "ÀÉ İß 中文 😀 x\x00y",
    "word " * 60_000,
]

# Names of the operators' temporary columns, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = (
    "_fields",
    "_key",
    "_copy",
    "_hits",
    "_findings",
    "_language",
    "_spans",
    "_lane",
    "_before",
    "_rank",
    "_slot",
    "_unit",
    "_leaf",
    "_weight",
    "_text_hash",
    "_salt",
    "_draw",
    "key",
    "id",
    "count",
    "root",
    "node",
    "value",
    "weight",
    "first",
    "a.b",
    "_cell",
    "_size",
    "_ahead",
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ba de ki lo mu na re si to vu"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, texts: Sequence, ids: Sequence | None = None
) -> DataFrame:
    return create_df(
        spark, "doc_id bigint, text string", zip(ids or range(len(texts)), texts)
    )


def with_passthrough_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_cols)),
    )


def assert_passthrough_columns_preserved(rows: Sequence[dict]) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES
    )


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def reference_connected_components(nodes: Sequence, edges: Sequence[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src].update(components[dst])
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}

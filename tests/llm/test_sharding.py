from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest

from holdfast.llm import queries, sharding
from tests.helpers import create_df, collect_rows, session_settings
from tests.llm.corpus import (
    assert_passthrough_columns_preserved,
    table,
    with_passthrough_columns,
)


def shard_bytes(rows: list[dict]) -> list[int]:
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    sizes, slots = Counter(), defaultdict(list)
    for row in rows:
        sizes[row["shard"]] += row["size"] or 0
        slots[row["shard"]].append(row["slot"])
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return [sizes[shard] for shard in range(max(sizes) + 1)]


def test_nodes_split_at_weighted_median_of_widest_dimension(spark):
    # The first two grid columns have the same total size as the other six.
    grid = [(8 * x + y, x, y, 3 if x < 2 else 1) for x in range(8) for y in range(8)]
    df = create_df(spark, "doc_id bigint, x int, y int, size bigint", grid)
    rows = collect_rows(
        sharding.assign_shards(df, ["x", "y"], ["doc_id"], target_bytes=24)
    )
    assert all(row["shard"] == 2 * (row["x"] >= 2) + (row["y"] >= 4) for row in rows)
    assert shard_bytes(rows) == [24] * 4


def test_splits_hot_key_and_oversized_group_but_colocates_small_groups(
    spark, small_tasks
):
    records = [
        (i, "hot" if i % 4 else None, i // 3 if i % 2 else None, 10)
        for i in range(3_000)
    ]
    df = create_df(
        spark, "doc_id bigint, source string, copy_of bigint, size bigint", records
    )
    sharded_df, repartitioned_df = (
        sharding.assign_shards(
            input_df, ["source"], ["doc_id"], shards=3, group_col="copy_of"
        )
        for input_df in (df, df.repartition(5))
    )
    rows = collect_rows(sharded_df)
    assert all(abs(size - 10_000) <= 40 for size in shard_bytes(rows))
    group_shards = {
        (row["copy_of"], row["shard"]) for row in rows if row["copy_of"] is not None
    }
    assert len(group_shards) == 1_000 and sorted(sharded_df.collect()) == sorted(
        repartitioned_df.collect()
    )


def test_edge_case_and_duplicate_rows_are_assigned_slots_and_written_in_order(
    spark, tmp_path
):
    scores = [None, math.nan, math.inf, -1e308, 1e308, 0.5, 0.5]
    records = [
        (i % 5 or None, s, None, date(2024, 1, i + 1), i or None)
        for i, s in enumerate(scores)
    ]
    schema = "doc_id bigint, score double, lang string, day date, size bigint"
    df = with_passthrough_columns(
        create_df(spark, schema, records * 2), "shard", "slot", "point", "unit"
    )
    sharded_df = sharding.assign_shards(
        df, ["score", "lang", "day"], ["doc_id"], shards=2
    )
    rows = collect_rows(sharded_df)
    assert len(rows) == 14 and sum(shard_bytes(rows)) == 42
    assert_passthrough_columns_preserved(rows)

    sharding.write_shards(sharded_df, f"{tmp_path}/shards")
    slots_by_file = [
        pq.read_table(path)["slot"].to_pylist()
        for path in tmp_path.glob("shards/*/*.parquet")
    ]
    assert len(slots_by_file) == 2 and all(
        slots == list(range(len(slots))) for slots in slots_by_file
    )


def test_requires_shard_count_or_target_bytes(spark):
    with pytest.raises(ValueError, match="either"):
        sharding.assign_shards(spark.range(1), ["id"], ["id"], "id")


def test_layout_has_eight_shards_balanced_by_size(spark, data_dir):
    payloads = {
        doc["doc_id"]: (doc["text"] or "").encode()
        for doc in table(data_dir, "documents")
    }
    rows = collect_rows(queries.shard_layout(spark, data_dir))
    actual = sorted((row["doc_id"], row["size"], row["text_crc32"]) for row in rows)
    assert actual == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in payloads.items()
    )
    sizes = shard_bytes(rows)
    max_doc_size = max(row["size"] for row in rows)
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 2 * max_doc_size


def test_large_shard_is_written_by_multiple_tasks_in_slot_order(spark, tmp_path):
    sharded_df = spark.range(2_000).selectExpr(
        "int(id % 2) AS shard", "id div 2 AS slot"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sharding.write_shards(sharded_df.repartition(5), f"{tmp_path}/shards")
    for shard in range(2):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert len(files) > 2 and slots == list(range(1_000))

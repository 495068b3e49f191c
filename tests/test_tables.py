from __future__ import annotations

import itertools
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from holdfast.sources.files import Folder
from holdfast.sources.inputs import read_table, stream_table
from holdfast.sources.tables import Table
from tests.helpers import SimulatedJobFailure, list_data_files, create_df, stopping_at


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, "k string, v int", rows)


def content(table):
    """Return the table's sorted rows, asserting that a direct Parquet read matches them."""
    rows = sorted(map(tuple, table.read().collect()), key=repr)
    parquet_df = table.spark.read.parquet(table.path).select(table.read().columns)
    assert sorted(map(tuple, parquet_df.collect()), key=repr) == rows
    return rows


def test_replace_changes_rows_schema_and_properties(spark, warehouse, pairs):
    warehouse.table("t").replace(pairs(("a", 1)), note="first")
    warehouse.table("t").replace(spark.range(2))
    assert content(warehouse.table("t")) == [(0,), (1,)]
    assert warehouse.table("t").properties == {}
    assert len(pq.read_table(f"{warehouse.path}/t.parquet")) == 2
    (replaced_dir,) = Path(warehouse.path).glob("_staging/t/*/replaced")
    assert pq.read_table(replaced_dir).to_pylist() == [{"k": "a", "v": 1}]


def test_failed_or_interrupted_write_leaves_table_unchanged(warehouse, pairs):
    table = warehouse.table("t")
    table.replace(pairs(("a", 1)))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            pairs(("b", 2)).withColumn("v", raise_error("broken").cast("int"))
        )
    with stopping_at("t", version=2):
        table.append(pairs(("c", 3)))
    assert content(warehouse.table("t")) == [("a", 1)]


@pytest.mark.parametrize("write", [Table.replace, Table.replace_partitions])
def test_write_is_atomic_when_interrupted_between_renames(warehouse, pairs, write):
    table = warehouse.table("t")
    original_rename = Folder.rename
    write(table, pairs(("a", 0), ("b", 0)), "k", step=0)
    for step in itertools.count(1):
        call_counter = itertools.count(1)

        def rename_or_fail(*args):
            if next(call_counter) == step:
                raise SimulatedJobFailure
            original_rename(*args)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Folder, "rename", rename_or_fail)
            try:
                write(table, pairs(("a", step), ("b", step)), "k", step=step)
                break
            except SimulatedJobFailure:
                pass
        committed_step = table.properties["step"]
        assert content(table) == [("a", committed_step), ("b", committed_step)]
    assert step > 4 and committed_step == step - 1


@pytest.mark.parametrize("partition_by", [None, "k"])
def test_upserts_keep_the_latest_row_per_key(warehouse, pairs, partition_by):
    table, expected = warehouse.table("t"), {}
    for step, keys in enumerate([["a", "b", None], ["b"], [None, "c"], [], ["a", "c"]]):
        expected |= dict.fromkeys(keys, step)
        table.upsert(
            pairs(*[(key, step) for key in keys]), ["k"], partition_by, step=step
        )
        assert content(table) == sorted(expected.items(), key=repr)
    assert table.properties == {"step": 4}


def test_partition_overwrite_and_append_preserve_other_partitions(warehouse, pairs):
    table = warehouse.table("t")
    table.replace_partitions(
        pairs(("a b/c:", 1), ("d", 2), ("d", 3), ("2025-01-01", 0)), "k"
    )
    untouched_files = {
        name for name in list_data_files(table) if name.startswith("k=a")
    }
    table.replace_partitions(pairs(), "k", [date(2025, 1, 1)])
    table.replace_partitions(pairs(("d", 4)), "k")
    table.append(pairs(("d", 5), ("e", 6)), "k")
    assert content(table) == [("a b/c:", 1), ("d", 4), ("d", 5), ("e", 6)]
    assert untouched_files and untouched_files < list_data_files(table)


def test_empty_table_preserves_schema(warehouse, pairs):
    warehouse.table("t").replace_partitions(pairs(), "k")
    assert warehouse.read("t").columns == ["k", "v"]
    assert warehouse.read("t").count() == 0


def test_missing_table_and_schema_mismatch_raise_errors(spark, warehouse, pairs):
    table = warehouse.table("t")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(pairs(("a", 1)), ["k"])
    with pytest.raises(ValueError, match="holds"):
        table.upsert(spark.range(1), ["k"])


def test_replace_does_not_overwrite_input_with_same_name(spark, warehouse, pairs):
    pairs(("theirs", 1)).write.parquet(f"{warehouse.path}/t.parquet")
    with pytest.raises(FileExistsError):
        warehouse.table("t").replace(pairs(("ours", 2)))
    assert read_table(spark, warehouse.path, "t").collect() == [("theirs", 1)]


def test_concurrent_write_conflict_fails_without_data_loss(
    warehouse, pairs, monkeypatch
):
    stale_writer = warehouse.table("t")

    def stage_after_concurrent_commit(*args):
        warehouse.table("t").append(pairs(("first", 1)))
        return Table._stage(stale_writer, *args)

    monkeypatch.setattr(stale_writer, "_stage", stage_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        stale_writer.append(pairs(("second", 2)))
    assert content(stale_writer) == [("first", 1)]


def test_output_dir_is_readable_as_input(spark, warehouse, pairs):
    warehouse.table("t").append(pairs(("a", 1)))
    warehouse.table("t").append(pairs(("a", 1)))
    assert read_table(spark, warehouse.path, "t").count() == 2
    with pytest.raises(FileNotFoundError, match="service_tickets"):
        stream_table(spark, warehouse.path, "service_tickets")


def test_column_names_with_special_characters_round_trip(spark, warehouse):
    df = spark.range(1).selectExpr("id AS `a.b`", "id + 1 AS `c d`")
    assert warehouse.save("t", df).first().asDict() == {"a.b": 0, "c d": 1}

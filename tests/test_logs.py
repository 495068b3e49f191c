from __future__ import annotations

from holdfast.plans import logs, logs_sql
from holdfast.sources.schemas import TABLES
from tests.helpers import (
    assert_same_rows,
    copy_tables,
    list_data_files,
    query_duckdb,
    stopping_at,
)

LOG_TABLE = "labelled_inference_log"


def test_labels_are_merged_exactly_once_across_incremental_loads(
    spark, tiny_dir, warehouse, tmp_path
):
    initial_dir = copy_tables(
        tiny_dir,
        tmp_path / "earlier",
        inference_log="FROM inference_log WHERE logged_at < '2025-12-20'",
        churn_labels="FROM churn_labels WHERE split = 'train'",
    )
    logs.late_label_merge(spark, initial_dir, warehouse.path)
    with stopping_at(LOG_TABLE, version=2):
        logs.late_label_merge(spark, tiny_dir, warehouse.path)
    assert warehouse.read(LOG_TABLE).count() == len(
        query_duckdb(initial_dir, "FROM inference_log")
    )

    logs.late_label_merge(spark, tiny_dir, warehouse.path)
    merged_df = logs.late_label_merge(spark, tiny_dir, warehouse.path)
    assert_same_rows(merged_df, query_duckdb(tiny_dir, logs_sql.LATE_LABEL_MERGE))
    stored_df = warehouse.read(LOG_TABLE)
    assert stored_df.columns == [*TABLES["inference_log"], "label_source", "logged_day"]


def test_merges_late_arriving_rows_with_old_or_tied_timestamps(
    spark, tiny_dir, warehouse, tmp_path
):
    late_predicate = "day(logged_at) IN (5, 31) AND hash(customer_id) % 2 = 0"
    initial_dir = copy_tables(
        tiny_dir,
        tmp_path / "first",
        inference_log=f"FROM inference_log WHERE NOT ({late_predicate})",
    )
    logs.late_label_merge(spark, initial_dir, warehouse.path)
    files_before = list_data_files(warehouse.table(LOG_TABLE))
    merged_df = logs.late_label_merge(spark, tiny_dir, warehouse.path)
    assert_same_rows(merged_df, query_duckdb(tiny_dir, logs_sql.LATE_LABEL_MERGE))
    rewritten_days = {
        name.partition("/")[0][-2:]
        for name in list_data_files(warehouse.table(LOG_TABLE)) - files_before
    }
    assert rewritten_days == {"05", "31"}

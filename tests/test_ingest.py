from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from holdfast.operators.csv_lines import parse_lines
from holdfast.operators.keys import audit_columns
from holdfast.plans import ingest
from holdfast.session import unique_folder_path
from holdfast.sources.csv_files import export_csv, read_csv_tables
from holdfast.sources.schemas import to_ddl
from tests.helpers import assert_same_rows, create_df, collect_rows, session_settings

# Synthetic strings that CSV readers often corrupt.
TRICKY_TEXTS = [" a ", '"', '""', "a\r\nb", "\r", "\n", "\\", '\\"', "#x", "null", "\0"]
TRICKY_TEXTS += ["\N{BYTE ORDER MARK}x"]


@given(
    st.lists(st.text(alphabet=' ,"\\\r\n\t#a😀', min_size=1), min_size=30, max_size=30)
)
def test_csv_round_trip_preserves_values(spark, tmp_path, texts):
    schema = {
        "text": "string",
        "whole": "bigint",
        "real": "double",
        "time": "timestamp_ntz",
    }
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123456)
    texts = [*TRICKY_TEXTS, *texts, "x" * 50_000]
    records = [(text, -(2**63), 0.1 + 0.2, timestamp) for text in texts]
    records += [
        (None, None, value, None) for value in (None, math.nan, math.inf, -math.inf)
    ]
    df = create_df(spark, to_ddl(schema), records)
    csv_dir = unique_folder_path(str(tmp_path), "csv")
    export_csv(df, csv_dir, "t")
    assert_same_rows(
        read_csv_tables(spark, csv_dir, {"t": schema})["t"], collect_rows(df)
    )


def test_integers_are_inferred_as_bigint(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes(b"n,x\r\n1,a\r\n")
    df = read_csv_tables(spark, str(tmp_path), {"t": None})["t"]
    assert df.dtypes == [("n", "bigint"), ("x", "string")]
    assert df.collect() == [(1, "a")]


def test_load_reports_all_missing_files_before_writing(spark, tmp_path, warehouse):
    (tmp_path / "service_tickets.csv").write_text("ticket_id\n")
    with pytest.raises(FileNotFoundError, match="customers.csv, churn_labels.csv"):
        ingest.load_csv_folder(spark, str(tmp_path), warehouse.path)
    assert not Path(warehouse.path).exists()


def test_parse_lines_reports_first_error_per_line(spark):
    # Synthetic lines, most of them deliberately malformed.
    expected = {
        'a,"1","x,""y"""': (None, "a", 1, 'x,"y"'),
        " a ,-007,": (None, " a ", -7, None),
        'a,"","' + 'y""' * 50_000 + '"': (None, "a", None, 'y"' * 50_000),
        'a,1,x"y': ("bad_quoting", None, None, None),
        ',x,"open': ("bad_quoting", None, None, None),
        ",x": ("field_count", None, None, None),
        '"",x,y': ("no_key", None, None, None),
        "a, 1,y": ("bad_value", None, None, None),
        "a,+1,y": ("bad_value", None, None, None),
        "a,9223372036854775808,y": ("bad_value", None, None, None),
    }
    lines_df = create_df(spark, "line_text string", [(line,) for line in expected])
    parsed_df = parse_lines(
        lines_df, {"key": "string", "n": "bigint", "note": "string"}
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected


def test_audit_includes_columns_of_empty_table(spark):
    audit_df = audit_columns({"t": create_df(spark, "a string, b double", [])})
    assert sorted(audit_df.collect()) == [
        ("t", "a", "string", 0, 0, 0, 0),
        ("t", "b", "double", 0, 0, 0, None),
    ]


def test_upload_ingestion_is_idempotent(spark, data_dir, warehouse):
    ingest.upload_load_report(spark, data_dir, warehouse.path)
    report = ingest.upload_load_report(spark, data_dir, warehouse.path).collect()
    assert {row.status for row in report} == {"loaded", "refused", "missing"}
    for table in ingest.UPLOADED_TABLES:
        loaded_count = sum(
            row.loaded_rows for row in report if row.file_name == f"{table}.csv"
        )
        assert warehouse.read(f"uploaded_{table}").count() == loaded_count > 0
    rejected_df = (
        warehouse.read("upload_quarantine")
        .select("line_id", "problem")
        .dropna()
        .distinct()
    )
    assert rejected_df.count() == sum(row.rejected_rows for row in report) > 0


def test_large_csv_is_split_across_tasks_when_multiline_is_disabled(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "id\n" + "".join(f"{number}\n" for number in range(5_000))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        (df,) = read_csv_tables(
            spark, str(tmp_path), {"t": {"id": "bigint"}}, False
        ).values()
        counts_df = df.selectExpr(
            "count(DISTINCT id)", "count(DISTINCT _metadata.file_block_start)"
        )
        assert counts_df.first() == (5_000, 6)

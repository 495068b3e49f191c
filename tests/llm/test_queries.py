from __future__ import annotations

import re

import pytest

from holdfast.llm import queries, queries_sql
from tests.helpers import assert_same_rows, copy_tables, collect_rows, query_duckdb
from tests.llm.corpus import INTERNAL_COLUMN_NAMES

TABLES = ("documents", "embeddings", "pages", "benchmark")

SCHEMAS = {
    queries.personal_data_report: "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,"
    "n_phone:bigint,base_sha256:string,spans:string",
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.embedding_groups: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.contamination_report: "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,"
    "items_sha256:string,contaminated:boolean",
    queries.packing_layout: "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,"
    "doc_tokens:bigint,sequence_id:bigint,offset:bigint",
    queries.archive_round_trip: "page_id:bigint,payload_bytes:bigint,payload_digest:string,"
    "record_type:string,refers_to:bigint",
    queries.secrets_report: "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,"
    "base_sha256:string,spans:string",
    queries.shard_layout: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,"
    "slot:bigint,grown_shard:int",
    queries.repeated_passages_report: "doc_id:bigint,n_words:bigint,n_removed:bigint,"
    "kept_sha256:string",
    queries.language_predictions: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
}


@pytest.fixture(scope="module")
def empty_dir(tiny_dir, tmp_path_factory) -> str:
    empty_queries = {name: f"SELECT * FROM {name} LIMIT 0" for name in TABLES}
    return copy_tables(tiny_dir, tmp_path_factory.mktemp("empty"), **empty_queries)


@pytest.fixture(scope="module")
def damaged_dir(data_dir, tmp_path_factory) -> str:
    """Copy the tables, injecting null IDs, null content and duplicate rows."""

    def build_dirty_query(table_name: str, id_col: str, content_col: str) -> str:
        return f"""
            SELECT * REPLACE (
                if({id_col} % 19 = 3, NULL, {id_col}) AS {id_col},
                if({id_col} % 23 = 5, NULL, {content_col}) AS {content_col})
            FROM (FROM {table_name} UNION ALL FROM {table_name} WHERE {id_col} % 11 = 0
                  UNION ALL SELECT * REPLACE ({id_col} + 1 AS {id_col}) FROM {table_name} WHERE {id_col} % 13 = 0)
        """

    return copy_tables(
        data_dir,
        tmp_path_factory.mktemp("damaged"),
        documents=build_dirty_query("documents", "doc_id", "text"),
        benchmark=build_dirty_query("benchmark", "item_id", "text"),
        embeddings=build_dirty_query("embeddings", "vec_id", "embedding"),
        pages=build_dirty_query("pages", "page_id", "html"),
    )


@pytest.mark.parametrize("report", SCHEMAS, ids=lambda report: report.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_dir, report):
    result_df = report(spark, empty_dir)
    assert result_df.schema.simpleString() == f"struct<{SCHEMAS[report]}>"
    assert result_df.collect() == []


@pytest.mark.parametrize("folder", ["data_dir", "damaged_dir"])
@pytest.mark.parametrize(
    "name", ["contamination_report", "archive_round_trip", "repeated_passages_report"]
)
def test_reports_match_reference_sql(spark, request, name, folder):
    folder = request.getfixturevalue(folder)
    expected = query_duckdb(folder, getattr(queries_sql, name.upper()))
    assert_same_rows(getattr(queries, name)(spark, folder), expected)


@pytest.mark.parametrize("report", SCHEMAS, ids=lambda report: report.__name__)
def test_reports_ignore_extra_columns_and_row_order(
    spark, damaged_dir, tmp_path, report
):
    output_cols = set(re.findall(r"(\w+):", ",".join(SCHEMAS.values())))
    extra_cols = output_cols - {"doc_id", "vec_id", "page_id"} | {
        *INTERNAL_COLUMN_NAMES,
        "findings",
        "hits",
        "f",
    }
    extra_sql = ", ".join(
        f"""'mine' AS "{name.upper()}" """ for name in sorted(extra_cols)
    )
    overrides = {
        table: f"SELECT {extra_sql}, * FROM {table} t ORDER BY hash(t)"
        for table in TABLES
    }
    input_dir = copy_tables(damaged_dir, tmp_path, **overrides)
    assert_same_rows(report(spark, input_dir), collect_rows(report(spark, damaged_dir)))

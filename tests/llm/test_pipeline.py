"""The documents and email address in this module are synthetic test data."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from tests.helpers import create_df, collect_rows, stopping_at
from tests.llm.corpus import (
    assert_passthrough_columns_preserved,
    generate_text,
    with_passthrough_columns,
)
from tests.llm.test_packing import reference_token_ids, sequence_lengths

BENCHMARK_TEXT = generate_text(99, 30)


def write_tables(spark, directory, records) -> str:
    docs = [
        (doc_id, text, "aa" if doc_id != 2 else None, None, len(text or ""))
        for doc_id, text in records
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    with_passthrough_columns(create_df(spark, schema, docs)).write.parquet(
        f"{directory}/documents.parquet"
    )
    create_df(
        spark, "item_id bigint, text string", [(0, BENCHMARK_TEXT)]
    ).write.parquet(f"{directory}/benchmark.parquet")
    return str(directory)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_text = generate_text(1, 2_000)
    pii_text = generate_text(7, 40) + " jo@mail.example.com " + generate_text(8, 40)
    records = [
        (1, clean_text),
        (1, clean_text),
        (2, generate_text(2, 30_000)),
        (3, None),
        (4, "12 34 ?!"),
        (5, "中文字 中文"),
        (6, clean_text.upper()),
        (7, pii_text),
        (8, f"{generate_text(3, 50)} {BENCHMARK_TEXT}"),
        (9, f"{generate_text(4, 900)} {BENCHMARK_TEXT}"),
        (10, ""),
        (None, generate_text(5, 80)),
    ]
    input_dir = write_tables(spark, tmp_path / "in", records)
    chunks = collect_rows(corpus_pipeline.run(spark, input_dir, f"{tmp_path}/out"))

    doc_ids_by_stage = []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}.parquet")
        assert (
            stage_df.schema
            == spark.read.parquet(f"{input_dir}/documents.parquet").schema
        )
        assert_passthrough_columns_preserved(rows := collect_rows(stage_df))
        doc_ids_by_stage.append(sorted(row["doc_id"] or 0 for row in rows))
    assert doc_ids_by_stage == [
        [0, 1, 1, 2, 6, 7, 8, 9],
        [0, 1, 2, 7, 8, 9],
        [0, 1, 2, 7, 9],
        [0, 1, 2, 7, 9],
    ]

    texts = dict(records) | {7: pii_text.replace("jo@mail.example.com", "<email>")}
    for row in rows:
        assert (row["text"], row["n_chars"]) == (
            texts[row["doc_id"]],
            len(texts[row["doc_id"]]),
        )
        doc_chunks = sorted(
            (c["start"], c["ids"]) for c in chunks if c["doc_id"] == row["doc_id"]
        )
        token_ids = np.frombuffer(
            b"".join(token_ids for _, token_ids in doc_chunks), "<u4"
        ).tolist()
        assert [token_ids] == reference_token_ids([row["text"]])
    assert max(sequence_lengths(chunks)) == 1024


def test_empty_input_produces_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []


def test_rerun_resumes_from_first_incomplete_or_stale_stage(spark, tmp_path, warehouse):
    input_dir = write_tables(
        spark, tmp_path / "in", [(i, generate_text(i, 80)) for i in (1, 3, 4)]
    )

    def run_pipeline() -> tuple[list[int], list[int]]:
        chunks = corpus_pipeline.run(spark, input_dir, warehouse.path).collect()
        versions = [
            warehouse.table(name).version.number for name, _ in corpus_pipeline.STAGES
        ]
        return sorted({chunk.doc_id for chunk in chunks}), versions

    with stopping_at("decontamination"):
        run_pipeline()
    assert run_pipeline() == run_pipeline() == ([1, 3, 4], [1, 1, 1, 1, 1])

    new_item_df = create_df(
        spark, "item_id bigint, text string", [(1, generate_text(3, 40))]
    )
    new_item_df.write.parquet(f"{input_dir}/benchmark.parquet", mode="append")
    assert run_pipeline() == ([1, 4], [1, 1, 2, 2, 2])
    counts = sorted(warehouse.read("stage_counts").collect())
    assert [row.row_count for row in counts] == [3, 3, 2, 2, 2]

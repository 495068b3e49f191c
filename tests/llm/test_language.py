"""Language identification tests using synthetic languages built from a few syllables each."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from holdfast.llm import language, queries, viterbi
from tests.helpers import copy_tables, create_df, get_query_plan, collect_rows
from tests.llm.corpus import (
    assert_passthrough_columns_preserved,
    documents,
    generate_text,
    table,
    with_passthrough_columns,
)

SYLLABLES = {
    "aa": "ba de ki lo mu na re",
    "bb": "sch tz ung pf ür eit ach",
    "cc": "да не ко ли му ра то",
}


def generate_language_text(lang: str, num_words: int, seed: int = 0) -> str:
    return generate_text(seed, num_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    records = [
        (generate_language_text(lang, 60, seed), lang)
        for lang in SYLLABLES
        for seed in range(1, 30)
    ]
    records += [(None, "aa"), (generate_language_text("aa", 500), None)]
    return language.fit_language_model(
        create_df(spark, "text string, lang string", records)
    )


def test_label_words_matches_full_viterbi_decoding():
    rng = np.random.default_rng(4)
    scores = rng.normal(size=(30, 4))
    lengths = np.array([1_500, 0, 2, 498])
    word_ids = rng.integers(30, size=2_000).repeat(rng.integers(1, 9, 2_000))[:2_000]
    expected = viterbi.decode_paths(
        scores[word_ids], lengths, viterbi.make_switch_penalty_step(2.0, 4)
    )
    assert (
        language.label_words(scores, word_ids, lengths, 2.0).tolist()
        == expected.tolist()
    )


def test_labels_mixed_language_spans_and_ignores_single_loanword(spark, model):
    parts = [
        generate_language_text("bb", 12),
        generate_language_text("aa", 40).upper(),
        "муда",
        generate_language_text("aa", 9),
    ]
    loanword_text = f"{generate_language_text('aa', 10)} schtzung {generate_language_text('aa', 10)}"
    result_df = language.identify_languages(
        documents(spark, [". 12 ".join(parts), loanword_text]), model
    )
    mixed_row, loanword_row = result_df.collect()
    spans = [
        (span.lang, mixed_row.text[span.start : span.end])
        for span in mixed_row.lang_spans
    ]
    assert spans == list(zip(["bb", "aa", "cc", "aa"], parts))
    assert mixed_row.lang_pred == "aa" and 0.5 < mixed_row.score < 0.9
    assert (loanword_row.lang_pred, len(loanword_row.lang_spans)) == (
        "aa",
        1,
    ) and loanword_row.score > 0.99
    assert "Exchange" not in get_query_plan(result_df)


def test_classifies_edge_case_and_duplicate_rows_independently(spark, model):
    long_text = (
        generate_language_text("aa", 9_000) + " " + generate_language_text("bb", 20_000)
    )
    texts = [None, "", "12 ?! 😀 ²", "中文字", "ДА", "ДА", long_text]
    docs = with_passthrough_columns(
        documents(spark, texts, [1, 2, 3, 4, 5, 5, None]), "score"
    )
    rows = collect_rows(language.identify_languages(docs, model))
    assert [row["lang_pred"] for row in rows] == [
        "und",
        "und",
        "und",
        "aa",
        "cc",
        "cc",
        "bb",
    ]
    assert [round(row["score"]) for row in rows] == [0, 0, 0, 0, 1, 1, 1]
    assert_passthrough_columns_preserved(rows)

    filtered_df = language.filter_identified_languages(docs, model)
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [5, 5, None]


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    docs = create_df(
        spark,
        "text string, lang string",
        [("some words", None), ("12", None), (None, None)],
    )
    model = language.fit_language_model(docs)
    assert {
        row.lang_pred for row in language.identify_languages(docs, model).collect()
    } == {"und"}
    assert [
        row.text for row in language.filter_identified_languages(docs, model).collect()
    ] == ["some words"]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    true_labels = {doc["doc_id"]: doc["lang"] for doc in table(data_dir, "documents")}
    rows = sorted(queries.language_predictions(spark, data_dir).collect())
    held_out = [row for row in rows if row.held_out]
    ids = [
        doc_id
        for doc_id in sorted(true_labels)
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert [row.doc_id for row in held_out] == ids and all(
        0 <= row.score <= 1 for row in rows
    )
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) > 0.97 * len(ids)

    mask_labels_sql = f"SELECT * REPLACE (if(doc_id IN {tuple(ids)}, 'xx', lang) AS lang) FROM documents"
    masked_dir = copy_tables(data_dir, tmp_path, documents=mask_labels_sql)
    assert sorted(queries.language_predictions(spark, masked_dir).collect()) == rows


def test_duplicates_of_mislabelled_text_do_not_change_model(spark):
    schema = "text string, lang string"
    records = [
        (generate_language_text(lang, 60, seed), lang)
        for lang in SYLLABLES
        for seed in range(1, 30)
    ]
    mislabelled = (generate_language_text("cc", 20), "aa")
    baseline_model, model_with_duplicates = (
        language.fit_language_model(
            create_df(spark, schema, records + [mislabelled] * copies).repartition(5)
        )
        for copies in (1, 9_000)
    )
    assert np.array_equal(baseline_model.weights, model_with_duplicates.weights)
    assert np.array_equal(baseline_model.scripts, model_with_duplicates.scripts)

"""Pipeline that turns raw documents into packed training sequences using ``holdfast.llm``.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All
stages except the last preserve their input columns, including extra ones. Empty input produces
empty output; for other edge cases, see the operator that the stage calls.

Run it with ``python corpus_pipeline.py --input DIR --output DIR``, or through ``spark-submit``.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from holdfast.functions.columns import unique_column_name
from holdfast.llm import decontamination, language, pii, queries, simhash
from holdfast.operators.keys import union_all
from holdfast.reporting import logger
from holdfast.session import build_session
from holdfast.sources.inputs import file_fingerprint, read_table
from holdfast.sources.tables import Warehouse


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the ``lang`` labels, then drop null or unidentified texts."""
    return language.filter_identified_languages(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster and drop duplicate rows."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for the texts that changed."""
    original_hash_col = unique_column_name(docs, "_text_hash")
    hashed_df = docs.withColumn(original_hash_col, xxhash64("text"))
    redacted_df = pii.redact_pii(hashed_df, pii.bootstrap_tagger(docs))
    n_chars = when(
        xxhash64("text") != col(original_hash_col), length("text")
    ).otherwise(col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).drop(original_hash_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a training sequence."""
    return queries.pack_documents(docs, with_ids=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii_redaction", redact_personal_data),
    ("packing", pack_sequences),
]

# Input tables that a stage reads in addition to the documents.
STAGE_SIDE_INPUTS = {"decontamination": ("benchmark",)}


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written to ``<output_dir>/<stage>.parquet`` and read back by the next
    stage. Row counts are recorded in ``stage_counts``. ``output_dir`` defaults to a new directory
    under the cluster's shared directory.

    A rerun with the same output directory resumes at the first stage that did not finish or whose
    input files have changed. For example, a new benchmark does not rerun language ID or
    deduplication.
    """
    warehouse = Warehouse(spark, output_dir)
    stage_counts = []
    docs = read_table(spark, sf_dir, "documents")
    fingerprint = file_fingerprint(spark, sf_dir, "documents")
    for stage_no, (name, stage) in enumerate(STAGES, 1):
        if name in STAGE_SIDE_INPUTS:
            fingerprint += " " + file_fingerprint(
                spark, sf_dir, *STAGE_SIDE_INPUTS[name]
            )
        table = warehouse.table(name)
        if table.properties.get("stamp") != fingerprint:
            logger.info("Running %s", name)
            table.replace(stage(spark, docs, sf_dir), stamp=fingerprint)
        docs = table.read()
        fingerprint = f"{fingerprint} {name}@{table.version.number}"
        stage_counts.append(
            docs.selectExpr(
                f"{stage_no} AS stage_no", f"'{name}' AS stage", "count(*) AS row_count"
            )
        )
    warehouse.report("stage_counts", union_all(stage_counts))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a text corpus."
    )
    parser.add_argument(
        "--input", required=True, help="folder of documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="folder of the stages' tables")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    run(build_session(args.master), args.input, args.output)


if __name__ == "__main__":
    main()

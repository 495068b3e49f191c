"""Report queries that run the corpus operators on a folder of tables and summarize the results."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    length,
    lower,
    lpad,
    sha2,
    size,
    xxhash64,
)

from holdfast.llm import (
    capture_index,
    decontamination,
    embeddings,
    language,
    packing,
    pii,
    secret_scan,
    sharding,
    simhash,
    spans,
    substrings,
    tokens,
    warc,
)
from holdfast.llm.texts import text_or_empty
from holdfast.session import unique_folder_path, shared_folder
from holdfast.sources.inputs import read_table

SEQUENCE_TOKENS = 1024
SHARDS = 8


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count rule matches for emails, IP addresses, cards and phone numbers in each document.

    ``base_sha256`` is a digest of those matches. ``spans`` lists both rule and tagger findings.
    """
    docs = read_table(spark, folder, "documents")
    return _findings_report(pii.find_pii(docs, pii.bootstrap_tagger(docs)), pii.KINDS)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group.

    Groups are connected components, linking fingerprints within a Hamming distance of two.
    """
    groups = simhash.find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each vector's near-duplicate links, its group and whether deduplication keeps it.

    Vectors with the same label are linked at a cosine similarity threshold of 0.98.
    """
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings")
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's words in benchmark 13-grams, matched items and contamination flag."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packing_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's token id checksum and position in a 1024-token sequence."""
    return pack_documents(read_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Compute the ``packing_layout`` of ``docs``, appending token ids if ``with_ids`` is set."""
    pieces = tokens.tokenize_documents(docs, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )
    meta_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    token_cols = ["ids"] * with_ids
    packed = packing.pack_pieces(
        pieces.select(*meta_cols, *token_cols),
        SEQUENCE_TOKENS,
        identity=("doc_id", "start", "ids_crc32"),
    )
    return packed.select(*meta_cols, "sequence_id", "offset", *token_cols)


def archive_round_trip(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives and return each page's record from the merged index.

    The archives go to ``output_dir``, by default a new subfolder of the cluster's shared folder.
    """
    archive_dir = output_dir or unique_folder_path(shared_folder(spark), "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archive_dir)
    index = capture_index.merge_runs(
        capture_index.read_capture_runs(spark, archive_dir)
    )
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count rule matches for secret assignments, access keys and long hex strings in each document.

    ``base_sha256`` is a digest of those matches. ``spans`` lists them along with any detected
    random-looking strings.
    """
    docs = read_table(spark, folder, "documents")
    log_ratios = secret_scan.fit_log_ratios(secret_scan.generate_labelled_samples(docs))
    return _findings_report(
        secret_scan.find_secrets(docs, log_ratios), secret_scan.RULES
    )


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of nearly equal byte size.

    Shards are clustered by language, source and length. Duplicate texts share a shard if they fit.
    """
    payload = text_or_empty("text").cast("binary")
    dimensions = ("lang", "source", "n_chars")
    manifest = read_table(spark, folder, "documents").select(
        "doc_id",
        *dimensions,
        (length(payload).cast("long") + 1).alias("size"),
        crc32(payload).alias("text_crc32"),
        xxhash64(payload).alias("text_hash"),
    )
    assignments = sharding.assign_shards(
        manifest,
        dimensions,
        ("doc_id", "text_hash"),
        shards=SHARDS,
        group_col="text_hash",
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def repeated_passages_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in repeated 35-word windows and hash the remaining text."""
    cleaned = substrings.remove_repeated_passages(
        read_table(spark, folder, "documents")
    )
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` fold.

    A document without an id has no fold: it is excluded from training, and ``held_out`` is null.
    """
    fold = crc32(col("doc_id").cast("string")) % 4
    docs = read_table(spark, folder, "documents").withColumn("held_out", fold == 2)
    model = language.fit_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _findings_report(docs: DataFrame, kinds: Iterable[str]) -> DataFrame:
    rule_findings = F.filter("findings", lambda finding: finding["by_rule"])
    counts = [
        expr(
            f"bigint(size(filter(findings, f -> f.by_rule AND f.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in kinds
    ]
    return docs.select(
        "doc_id",
        *counts,
        sha2(spans.format_findings(rule_findings), 256).alias("base_sha256"),
        spans.format_findings(col("findings")).alias("spans"),
    )

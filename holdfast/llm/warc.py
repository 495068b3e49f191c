"""Write pages to WARC web archives with payload deduplication, and read them back.

I/O uses Spark's built-in writer and reader, so archives can be kept in any storage that Spark
supports, and task retries do not produce duplicate output.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    regexp_replace,
    sha2,
    struct,
    translate,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.llm import warc_format
from holdfast.llm.texts import text_or_empty
from holdfast.operators.skew import broadcast_if_small, salted_join
from holdfast.session import run_concurrently, materialize
from holdfast.sources.files import Folder

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_RECORDS_PER_BATCH = 500


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    captured_at: str | datetime = datetime(1970, 1, 1),
    min_revisit_bytes: int = 1_000,
    records_per_archive: int = 2_000,
) -> None:
    """Write one record per page to ``.warc.gz`` files in ``folder``, which must not exist yet.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    integer id becomes a response record, and the others become revisit records that refer to it.
    ``captured_at`` is a UTC timestamp column or a single timestamp for all pages; null timestamps
    default to the Unix epoch.

    Null HTML becomes an empty payload, HTML is never truncated, and a null URL becomes
    ``about:blank``. Rows that tie for the largest id are all responses, and null ids rank lowest.
    Empty input produces no records. Other columns are not read.
    """
    timestamp = (
        col(captured_at)
        if isinstance(captured_at, str)
        else lit(captured_at.isoformat())
    )
    timestamp = coalesce(
        timestamp.cast("timestamp_ntz").cast("string"), lit("1970-01-01 00:00:00")
    )
    payload = text_or_empty(html_col).cast("binary")
    captures_df = pages.select(
        struct(
            col(id_col).cast("long").alias("page_id"),
            regexp_replace(coalesce(url_col, lit("about:blank")), " ", "%20").alias(
                "url"
            ),
            concat(translate(timestamp, " ", "T"), lit("Z")).alias("date"),
            unhex(sha2(payload, 256)).alias("content"),
        ).alias("capture"),
        payload.alias("payload"),
    )
    candidates_df = captures_df.where(length("payload") >= min_revisit_bytes)
    candidates_df = materialize(candidates_df.select("capture", "capture.content"))
    originals_df = candidates_df.groupBy("content").agg(
        F.max("capture").alias("original"), count("*").alias("n")
    )
    revisits_df = (
        salted_join(
            candidates_df, materialize(originals_df.where("n > 1")), "content", "inner"
        )
        .where("NOT capture.page_id <=> original.page_id")
        .select("capture", "original")
        .distinct()
    )
    records_df = captures_df.join(broadcast_if_small(revisits_df), "capture", "left")
    # The text writer appends lineSep to each value, restoring the zero byte that _encode strips.
    encoded_df = records_df.mapInArrow(_encode, "value binary").select(
        col("value").cast("string")
    )
    writer = encoded_df.write.option("maxRecordsPerFile", records_per_archive)
    writer.text(folder, compression="none", lineSep="\0")

    output_folder = Folder(pages.sparkSession, folder)
    part_files = [name for name in output_folder.names() if name.endswith(".txt")]
    rename_tasks = [
        partial(output_folder.rename, n, n.removesuffix(".txt") + ".warc.gz")
        for n in part_files
    ]
    run_concurrently(pages.sparkSession, rename_tasks)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records of the folder's WARC files as ``RECORD_SCHEMA`` rows.

    Response payloads are verified against their digests, and corrupt data fails the job. A revisit
    has a null ``payload``, but carries the size and digest of the payload it refers to.
    """
    return read_archive_files(spark, folder).mapInArrow(
        _decode_archives, from_arrow_schema(RECORD_SCHEMA)
    )


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each archive's ``path`` and ``content``. Spark limits binary files to 2 GB each."""
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return reader.load(folder).select("path", "content")


def records_by_archive(files: Iterator[pa.RecordBatch]) -> Iterator[Iterator[dict]]:
    """Yield an iterator of records for each archive in a partition of ``read_archive_files``."""
    for batch in files:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            yield _records(path, memoryview(content.as_buffer()))


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _RECORDS_PER_BATCH):
            rows = batch[start : start + _RECORDS_PER_BATCH].to_pylist()
            yield pa.record_batch(
                {"value": [_encode_capture(**row)[:-1] for row in rows]}
            )


def _encode_capture(capture: dict, payload: bytes, original: dict | None) -> bytes:
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": capture["url"],
        "WARC-Payload-Digest": warc_format.labelled_digest(
            hashlib.sha1(payload).digest()
        ),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": capture["page_id"],
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(payload) + warc_format.BLANK_LINE
    if not original:
        return warc_format.encode_record(headers, http_header + payload)
    revisit_headers = {
        "WARC-Profile": warc_format.REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Truncated": "length",
        "Refers-To-Page-ID": original["page_id"],
        "Payload-Length": len(payload),
    }
    return warc_format.encode_record(headers | revisit_headers, http_header)


def _record_id(capture: dict) -> str:
    name = "{page_id} {url} {date} ".format(**capture) + capture["content"].hex()
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _decode_archives(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for records in records_by_archive(files):
        for batch in batched(records, _RECORDS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(batch), RECORD_SCHEMA)


def _records(path: str, archive: memoryview) -> Iterator[dict]:
    try:
        for offset, size, headers, block in warc_format.decode_records(archive):
            if headers.get("warc-type") in ("response", "revisit"):
                location = {"archive": path, "offset": offset, "stored_bytes": size}
                yield location | _fields(headers, block)
    except ValueError as error:
        raise ValueError(f"{path}: {error}") from error


def _fields(headers: dict[str, str], block: bytes) -> dict:
    page_id, refers_to, size = (
        int(headers[name]) if name in headers else None
        for name in ("page-id", "refers-to-page-id", "payload-length")
    )
    digest_header = headers.get("warc-payload-digest", "")
    digest = (
        warc_format.hex_digest(digest_header)
        if digest_header.startswith("sha1:")
        else None
    )
    payload = None
    if headers["warc-type"] == "response":
        is_http = headers.get("content-type", "").startswith("application/http")
        payload = block.partition(warc_format.BLANK_LINE)[2] if is_http else block
        actual_digest = hashlib.sha1(payload).hexdigest()
        if digest not in (None, actual_digest):
            raise ValueError(
                f"The payload of {headers.get('warc-record-id')} fails its digest"
            )
        size, digest = len(payload), actual_digest
    return {
        "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri", ""),
        "captured_at": headers.get("warc-date", ""),
        "page_id": page_id,
        "refers_to": refers_to,
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }

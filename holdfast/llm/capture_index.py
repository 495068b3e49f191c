"""Build a capture index of web archives with an external merge sort.

Each archive is read once and its captures are sorted into a run. The runs are range-partitioned,
and each task merges the run slices in its partition with a loser tree (Knuth, volume 3, 5.4.1).
Partition boundaries can fall between captures of the same URL, so a hot URL is spread across
several tasks.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, spark_partition_id, struct, to_json
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.llm import ragged, warc
from holdfast.session import materialize

T = TypeVar("T")

INDEX_SORT_COLUMNS = ("url_key", "timestamp", "archive", "run_position")

_CAPTURE_SCHEMA = pa.schema(
    [
        ("url_key", pa.string()),
        ("timestamp", pa.string()),
        ("run_position", pa.int64()),
        *(field for field in warc.RECORD_SCHEMA if field.name != "payload"),
    ]
)
_URL_PATTERN = re.compile(
    r"([a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*?)(:[0-9]*)?(/[^?#]*)?(?:\?([^#]*))?(?:#|$)"
)
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}


def url_key(url: str) -> str:
    """Canonicalize a URL into a SURT-style sort key.

    For example, ``https://www.Example.com/a?y&x#z`` becomes ``com,example)/a?x&y``. The scheme,
    user info, default port, ``www``, fragment and trailing slash are dropped. Input that is not a
    URL with a host is only lowercased.
    """
    url_match = _URL_PATTERN.match(url := url.lower())
    if not url_match:
        return url
    scheme, host, port, path, query = url_match.groups("")
    labels = host.removeprefix("www.").rstrip(".").split(".")
    port = "" if port in (":", _DEFAULT_PORTS.get(scheme)) else port
    query = query and "?" + "&".join(sorted(query.split("&")))
    return f"{','.join(reversed(labels))}{port}){path.rstrip('/') or '/'}{query}"


def read_capture_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read captures, without payloads, from a directory of archives: one sorted run per archive."""
    return warc.read_archive_files(spark, input_dir).mapInArrow(
        _build_sorted_runs, from_arrow_schema(_CAPTURE_SCHEMA)
    )


def merge_runs(runs_df: DataFrame, captures_per_task: int = 200_000) -> DataFrame:
    """Merge ``read_capture_runs`` output from one or more directories into a single index.

    Rows are sorted by ``url_key`` and ``timestamp``, so each URL's history is contiguous. Ties are
    broken by archive, then by position within it. ``index_part`` and ``index_line`` record that
    order. Duplicate captures are preserved, and empty input produces empty output.
    """
    runs_df = materialize(runs_df.select(*_CAPTURE_SCHEMA.names))
    parallelism = runs_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(runs_df.count() / captures_per_task), parallelism)
    partitioned_df = runs_df.repartitionByRange(
        num_partitions, *INDEX_SORT_COLUMNS
    ).sortWithinPartitions("archive", "run_position")
    merged_df = partitioned_df.mapInArrow(
        _merge_partition_runs,
        from_arrow_schema(_CAPTURE_SCHEMA).add("index_line", "long"),
    )
    return merged_df.withColumn("index_part", spark_partition_id())


def write_index(index_df: DataFrame, output_dir: str) -> None:
    """Write ``merge_runs`` output as CDXJ lines, globally sorted when read in file name order."""
    fields = (
        "url",
        "record_type",
        "payload_digest",
        "archive",
        "offset",
        "stored_bytes",
    )
    line = concat_ws(" ", "url_key", "timestamp", to_json(struct(*fields)))
    index_df.select(line).write.text(output_dir)


def loser_tree_merge(runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Merge sorted runs with one comparison per tree level per item. Ties preserve run order."""
    iterators = [iter(run) for run in runs]

    def next_entry(run_idx: int) -> tuple:
        for item in iterators[run_idx]:
            return False, item, run_idx
        return True, None, run_idx

    if not iterators:
        return
    # Node n has children 2n and 2n + 1, and run r maps to leaf len(runs) + r.
    winners = [None] * len(runs) + [next_entry(run_idx) for run_idx in range(len(runs))]
    losers = [None] * len(runs)
    for node in reversed(range(1, len(runs))):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, item, run_idx = winners[1]
    while not exhausted:
        yield item
        candidate = next_entry(run_idx)
        node = (len(runs) + run_idx) // 2
        while node:
            if losers[node] < candidate:
                losers[node], candidate = candidate, losers[node]
            node //= 2
        exhausted, item, run_idx = candidate


def _build_sorted_runs(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for records in warc.records_by_archive(files):
        run = sorted(
            map(_record_to_capture, records),
            key=lambda c: (c["url_key"], c["timestamp"]),
        )
        for position, capture in enumerate(run):
            capture["run_position"] = position
        yield pa.RecordBatch.from_pylist(run, _CAPTURE_SCHEMA)


def _record_to_capture(record: dict) -> dict:
    timestamp = re.sub("[^0-9]", "", record["captured_at"])
    return record | {
        "url_key": url_key(record["url"]),
        "timestamp": timestamp,
        "payload": None,
    }


def _merge_partition_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (buffered_batches := list(batches)):
        return
    captures = pa.concat_batches(buffered_batches)
    archive_ids = captures["archive"].dictionary_encode().indices.to_numpy()
    bounds = [
        *np.flatnonzero(ragged.run_start_mask(archive_ids)).tolist(),
        len(captures),
    ]
    keys, timestamps = (
        captures[name].to_numpy(False) for name in ("url_key", "timestamp")
    )
    runs = [
        zip(keys[a:b], timestamps[a:b], range(a, b)) for a, b in zip(bounds, bounds[1:])
    ]
    merged = captures.take([row_idx for _, _, row_idx in loser_tree_merge(runs)])
    yield merged.append_column("index_line", pa.array(np.arange(len(merged))))

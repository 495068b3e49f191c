"""Streaming inference for serving requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdfast.models.classifiers import PROBABILITY_COL
from holdfast.models.registry import CHAMPION, ModelVersion, ModelRegistry
from holdfast.operators.requests import decode_requests
from holdfast.plans.serving import scored_records
from holdfast.plans.settings import KEY, MODEL_NAME
from holdfast.sources.inputs import stream_table
from holdfast.sources.tables import Warehouse
from holdfast.streaming.batches import append_once, computed_once, for_each_batch

INFERENCE_TABLE = "scored_records"
REJECT_TABLE = "refused_requests"


def start_request_scoring(
    requests: DataFrame,
    version: ModelVersion,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends scored records for valid requests and violations for invalid ones.

    Requests are deduplicated on ``request_id`` without a watermark, so a retry is dropped no matter
    how late it arrives.
    """
    scored_table = warehouse.table(INFERENCE_TABLE)
    reject_table = warehouse.table(REJECT_TABLE)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(batch_df):
            append_once(scored_table, scored_records(batch_df, version), batch_id)
            append_once(
                reject_table,
                batch_df.filter("status != 'ok'").drop("records"),
                batch_id,
            )

    decoded_df = decode_requests(
        requests.dropDuplicates(["request_id"]), version.model.signature
    )
    return for_each_batch(
        decoded_df, warehouse, "request_scoring", write_batch, interval
    )


def stream_request_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score the available requests with the Champion model and return all scored records.

    The inference table also stores each record's inputs. Rejected requests are written to a
    separate table.
    """
    champion = ModelRegistry.open(spark, registry_dir or data_dir).load(
        MODEL_NAME, CHAMPION
    )
    warehouse = Warehouse(spark, output_dir)
    requests = stream_table(spark, data_dir, "serving_requests", files_per_batch)
    start_request_scoring(requests, champion, warehouse).awaitTermination()
    return warehouse.read(INFERENCE_TABLE).select(
        "request_id",
        "record_no",
        KEY,
        "inference_timestamp",
        "model_id",
        PROBABILITY_COL,
        "prediction",
    )


JOBS = (stream_request_scoring,)

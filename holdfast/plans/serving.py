"""Batch scoring of JSON requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from holdfast.models.registry import CHAMPION, ModelVersion, ModelRegistry
from holdfast.operators.requests import decode_requests, encode_request
from holdfast.plans.features import current_features, model_inputs
from holdfast.plans.settings import KEY, MODEL_NAME
from holdfast.sources.inputs import read_table
from holdfast.sources.schemas import MODEL_INPUTS


def scored_records(decoded: DataFrame, version: ModelVersion) -> DataFrame:
    """Return one log row, with inputs and scores, per record in valid ``decode_requests`` rows."""
    records = decoded.select(
        "*", posexplode("records").alias("record_no", "record")
    ).select(
        "request_id",
        "record_no",
        get("customer_ids", "record_no").alias(KEY),
        col("received_at").alias("inference_timestamp"),
        lit(version.model_id).alias("model_id"),
        "record.*",
    )
    return version.model.score(records)


def request_scoring(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Return one response per request: Champion predictions in record order, or an error status.

    Retries are deduplicated. A request with any invalid record is rejected in full, without
    affecting other requests. See ``decode_requests`` for the statuses.
    """
    model = (
        ModelRegistry.open(spark, registry_dir or data_dir)
        .load(MODEL_NAME, CHAMPION)
        .model
    )
    requests = read_table(spark, data_dir, "serving_requests").select(
        "request_id", "payload"
    )
    response_cols = ["request_id", "status", "record_count"]
    records = (
        decode_requests(requests, model.signature)
        .select(
            *response_cols, posexplode_outer("records").alias("record_no", "record")
        )
        .select(*response_cols, "record_no", "record.*")
    )
    # Retries give identical results, so collect_set deduplicates them without shuffling payloads.
    results = collect_set(
        when(isnotnull("record_no"), struct("record_no", "prediction"))
    )
    ordered_predictions = sort_array(results).prediction
    return (
        model.score(records)
        .groupBy(*response_cols)
        .agg(when(col("status") == "ok", ordered_predictions).alias("predictions"))
    )


def request_signature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate requests against the input signature and list all violations to report to callers.

    Returns one row per violation: ``bad_payload`` for a request, ``not_object`` for a record, and
    ``missing`` or ``wrong_type`` for an input. Nulls are valid, extra fields are ignored, and the
    last value is used for duplicate keys.
    """
    requests = read_table(spark, data_dir, "serving_requests").select(
        "request_id", "payload"
    )
    decoded = decode_requests(requests, MODEL_INPUTS)
    return decoded.select("request_id", inline("violations")).distinct()


def request_payload_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each customer's model inputs as a scoring request payload.

    Missing values are written as null, so ``request_scoring`` accepts every payload.
    """
    inputs = model_inputs(current_features(spark, data_dir))
    return inputs.select(KEY, encode_request(MODEL_INPUTS).alias("payload"))


JOBS = (request_scoring, request_signature_check, request_payload_export)

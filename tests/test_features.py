from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from holdfast.models.encoder import MAX_SLOTS_CONF, FeatureEncoder
from holdfast.operators.feature_store import publish_features
from holdfast.operators.keys import KeyViolationError
from holdfast.plans import features, features_sql, preprocessing
from holdfast.sources.schemas import MODEL_INPUTS
from tests.helpers import (
    assert_same_rows,
    copy_tables,
    list_data_files,
    create_df,
    collect_rows,
    session_settings,
    query_duckdb,
    stopping_at,
)


def test_feature_table_has_one_row_per_customer_after_rerun(
    spark, awkward_dir, warehouse
):
    features.feature_table_build(spark, awkward_dir, warehouse.path)
    start_time = datetime.now(timezone.utc)
    feature_rows = collect_rows(
        features.feature_table_build(spark, awkward_dir, warehouse.path)
    )
    (update_timestamp,) = {row.pop("update_timestamp") for row in feature_rows}
    assert start_time <= update_timestamp <= datetime.now(timezone.utc)
    assert_same_rows(
        feature_rows, query_duckdb(awkward_dir, features_sql.CUSTOMER_FEATURES)
    )
    properties = warehouse.table(features.FEATURE_TABLE).properties
    assert properties["keys"] == ["customer_id"]
    assert list(properties["functions"]) == ["avg_price_increase"]


@pytest.mark.parametrize("keys", [("a", "a"), ("a", None)])
def test_publish_rejects_duplicate_or_null_keys(spark, warehouse, keys):
    table = warehouse.table("t")
    with pytest.raises(KeyViolationError):
        publish_features(
            table, create_df(spark, "k string", [(key,) for key in keys]), ["k"], ""
        )
    assert not table.exists()


def test_training_set_records_inputs_and_lineage(spark, tiny_dir, warehouse):
    features.training_set_lookup(spark, tiny_dir, warehouse.path)
    assert warehouse.table("training_set").properties == {
        "inputs": list(MODEL_INPUTS),
        "feature_tables": [f"{warehouse.path}/churn_feature_table.parquet@1"],
        "lookup_keys": ["customer_id"],
        "feature_functions": ["avg_price_increase"],
    }


def test_single_date_backfill_overwrites_only_that_partition(
    spark, tiny_dir, warehouse
):
    features.feature_history_backfill(spark, tiny_dir, warehouse.path)
    table = warehouse.table("customer_feature_history")
    files_before = list_data_files(table)
    backfilled_df = features.feature_history_backfill(
        spark, tiny_dir, warehouse.path, [date(2025, 7, 1)]
    )
    assert {
        name.partition("/")[0] for name in list_data_files(table) - files_before
    } == {"as_of=2025-07-01"}
    assert_same_rows(
        backfilled_df, query_duckdb(tiny_dir, features_sql.FEATURE_HISTORY_BACKFILL)
    )


@pytest.mark.parametrize("after", [False, True])
def test_ticket_batches_are_merged_exactly_once_after_interruption(
    spark, tiny_dir, warehouse, after
):
    with stopping_at(features.FEATURE_TABLE, version=2, after=after):
        features.feature_table_upsert(spark, tiny_dir, warehouse.path)
    features.feature_table_upsert(spark, tiny_dir, warehouse.path)
    merged_df = features.feature_table_upsert(spark, tiny_dir, warehouse.path)
    assert warehouse.table(features.FEATURE_TABLE).version.number == 3
    assert_same_rows(
        merged_df, query_duckdb(tiny_dir, features_sql.FEATURE_TABLE_UPSERT)
    )


def test_encoder_handles_constant_empty_missing_and_unseen_values(spark):
    schema = "text string, x double, constant double, empty double, blank string"
    train_rows = [
        ("b", 1.0, 0.1, None, None),
        ("a", 2.0, 0.1, None, None),
        (None, 3.0, 0.1, None, None),
    ]
    train_df = create_df(spark, schema, train_rows)
    encoder = FeatureEncoder.fit(train_df.repartition(3), train_df.columns)
    assert encoder.slot_names == ["x", "constant", "empty", "text_a", "text_b"]
    inference_df = create_df(
        spark, schema, [train_rows[0], ("new", float("inf"), 2.1, 5.0, "new")]
    )
    seen_vector, unseen_vector = (
        row.features for row in inference_df.select(encoder.features()).collect()
    )
    assert seen_vector == pytest.approx([-1.224745, 0, 0, 0, 1])
    assert unseen_vector == pytest.approx([0, 2, 0, 0, 0])
    assert inference_df.select(*encoder.indicators()).first() == ([0, 1], [])


def test_encoder_rejects_high_cardinality_columns_and_unsupported_types(spark):
    df = spark.range(20_000).selectExpr("string(id) AS name", "current_date() AS day")
    with pytest.raises(ValueError, match="too many levels"):
        FeatureEncoder.fit(df, ["name"])
    with pytest.raises(TypeError, match="day"):
        FeatureEncoder.fit(df, ["day"])
    with session_settings(spark, {MAX_SLOTS_CONF: "20000"}):
        assert len(FeatureEncoder.fit(df, ["name"]).slots) == 20_000


def test_scaling_ignores_high_cardinality_string_column(spark, tiny_dir, tmp_path):
    query_template = (
        "SELECT t.* REPLACE (range::VARCHAR AS customer_id, {})"
        " FROM (FROM {} LIMIT 1) t, range(20000)"
    )
    input_dir = copy_tables(
        tiny_dir,
        tmp_path,
        customers=query_template.format(
            "range::VARCHAR AS payment_method", "customers"
        ),
        churn_labels=query_template.format("'train' AS split", "churn_labels"),
    )
    assert preprocessing.standard_scale(spark, input_dir).count() == 20_000


def test_saved_encoder_reproduces_feature_matrix(spark, tiny_dir, warehouse):
    matrix_df = preprocessing.feature_matrix(spark, tiny_dir, warehouse.path)
    encoder = preprocessing.load_encoder(warehouse)
    training_df = features.current_training_set(spark, tiny_dir).rows
    encoded_df = training_df.select("customer_id", "split", "label", encoder.features())
    assert_same_rows(encoded_df, collect_rows(matrix_df))
    slots = warehouse.read(preprocessing.SLOT_TABLE).orderBy("slot_no").collect()
    assert [slot.slot_name for slot in slots] == matrix_df.schema["features"].metadata[
        "slot_names"
    ]

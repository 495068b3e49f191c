"""Test that large merges never sort the target table and return the same rows as small merges."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from holdfast.operators.activity import ActivitySpec
from holdfast.operators.skew import ROWS_PER_TASK
from tests.helpers import (
    assert_same_rows,
    create_df,
    largest_partition_fraction,
    get_query_plan,
    collect_rows,
    session_settings,
)

VISIT_ACTIVITY = ActivitySpec("id", "day", {"visits": "true"}, {"mean_hours": "hours"})


@pytest.fixture(autouse=True, params=["1", "20"])
def as_if_large(spark, request):
    settings = {
        "spark.sql.shuffle.partitions": request.param,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        ROWS_PER_TASK: "50",
    }
    with session_settings(spark, settings):
        yield


def test_incremental_feature_update_matches_rebuild_without_sort_or_skew(
    spark, warehouse
):
    accounts_df = create_df(spark, "id int", [(key,) for key in (None, *range(600))])
    initial_events_df, new_events_df = (
        create_df(
            spark, "id int, hours double", [(key, hours) for key in (None, 0, *keys)]
        )
        for keys, hours in ((range(0, 600, 3), 1.0), (range(0, 700, 2), 4.0))
    )
    updates_df = VISIT_ACTIVITY.updated(
        warehouse.save(
            "features", VISIT_ACTIVITY.attach(accounts_df, initial_events_df)
        ),
        new_events_df,
    )
    assert "Sort" not in get_query_plan(updates_df)
    assert largest_partition_fraction(updates_df) < 0.2
    warehouse.table("features").upsert(updates_df, ["id"])
    rebuilt_df = VISIT_ACTIVITY.attach(
        accounts_df, initial_events_df.union(new_events_df)
    )
    assert_same_rows(warehouse.read("features"), collect_rows(rebuilt_df))


def test_upsert_replaces_null_and_duplicate_keys_without_sort(
    spark, warehouse, monkeypatch
):
    schema = "id int, part string, _key string"
    table = warehouse.table("parts")
    existing_keys = [
        (key, part) for key in (None, 0, *range(100)) for part in (None, "", "a")
    ]
    upsert_keys = {key for key in existing_keys if key[1] is None} | {
        (None, "a"),
        (500, "a"),
    }
    upsert_rows = 2 * [(*key, "new") for key in upsert_keys]
    table.replace(create_df(spark, schema, [(*key, "old") for key in existing_keys]))

    plans = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, *args, **kwargs: plans.append(get_query_plan(writer._df))
        or original_parquet(writer, *args, **kwargs),
    )
    table.upsert(create_df(spark, schema, upsert_rows), ["id", "part"])
    (plan,) = plans
    assert "Sort" not in plan and len(re.findall(r"\(\d+\) Exchange", plan)) == 2
    unchanged_rows = [(*key, "old") for key in existing_keys if key not in upsert_keys]
    assert Counter(map(tuple, table.read().collect())) == Counter(
        unchanged_rows + upsert_rows
    )

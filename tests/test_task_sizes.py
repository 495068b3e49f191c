"""Task sizes follow data volume: large enough to amortize startup, small enough to fit in memory."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from holdfast.models.boosting import Booster
from holdfast.operators.activity import ActivitySpec
from holdfast.operators.skew import ROWS_PER_TASK
from holdfast.plans import logs, training
from tests.helpers import (
    assert_same_rows,
    create_df,
    largest_partition_fraction,
    session_settings,
    write_table,
)

CORES = 2


class FitInterrupted(Exception):
    """Raised to abort a fit on its first pass and report that pass's task count."""


@pytest.fixture
def tasks_per_pass(monkeypatch):
    def interrupt_fit(booster, blocks, *_):
        raise FitInterrupted(blocks.rdd.getNumPartitions())

    def count_tasks(job, *args) -> int:
        with pytest.raises(FitInterrupted) as exc_info:
            job(*args)
        return exc_info.value.args[0]

    monkeypatch.setattr(Booster, "_grow", interrupt_fit)
    return count_tasks


@pytest.fixture
def accounts_dir(tmp_path) -> str:
    """Write synthetic customer, label and ticket tables and return their directory."""
    day = datetime(2025, 6, 1)
    customer_ids = [f"c{i}" for i in range(80)]
    customers = [(key, i % 9) for i, key in enumerate(customer_ids)]
    labels = [
        (key, "No" if i % 3 else "Yes", day, "train" if i < 60 else "val")
        for i, key in enumerate(customer_ids)
    ]
    write_table(tmp_path, "customers", "customer_id tenure_months", *customers)
    write_table(tmp_path, "churn_labels", "customer_id churn label_date split", *labels)
    write_table(
        tmp_path,
        "service_tickets",
        "customer_id loaded_at",
        *((key, day) for key in customer_ids),
    )
    return str(tmp_path)


def test_model_family_search_boosts_with_one_task_per_core(
    spark, accounts_dir, tasks_per_pass
):
    assert tasks_per_pass(training.model_family_search, spark, accounts_dir) == CORES


def test_boosted_trees_train_uses_one_task_per_core(
    spark, accounts_dir, tasks_per_pass
):
    assert tasks_per_pass(training.boosted_trees_train, spark, accounts_dir) == CORES


def test_model_lineage_training_boosts_with_one_task_per_core(
    spark, accounts_dir, tasks_per_pass
):
    assert tasks_per_pass(training.model_lineage_training, spark, accounts_dir) == CORES


@pytest.fixture
def one_shuffle_partition(spark):
    settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        ROWS_PER_TASK: "100",
    }
    with session_settings(spark, settings):
        yield


VISIT_ACTIVITY = ActivitySpec("id", "day", {"visits": "true"}, {"mean_hours": "hours"})


def make_skewed_visits(spark, hot_key_rows: int):
    """Create two visits for each of 400 keys, plus ``hot_key_rows`` each for keys 0 and null."""
    rows = [
        (key, date(2025, month, 9), float(month))
        for key in range(400)
        for month in (1, 3)
    ]
    rows += hot_key_rows * [(0, date(2025, 1, 9), None), (None, date(2025, 1, 9), 5.0)]
    return create_df(spark, "id int, day date, hours double", rows)


@pytest.mark.parametrize("busy_rows", [0, 600])
def test_point_in_time_partitions_scale_with_row_count(
    spark, one_shuffle_partition, busy_rows
):
    cutoff = date(2025, 2, 1)
    labels_df = create_df(
        spark, "id int, cutoff date", [(key, cutoff) for key in range(400)]
    )
    result_df = VISIT_ACTIVITY.as_of(
        labels_df, make_skewed_visits(spark, busy_rows), "cutoff", "later"
    )
    expected = [
        dict(
            id=key,
            cutoff=cutoff,
            visits=1 + busy_rows * (key == 0),
            mean_hours=1.0,
            later=1,
        )
        for key in range(400)
    ]
    assert_same_rows(result_df, expected)
    assert largest_partition_fraction(result_df) < 0.2


@pytest.mark.parametrize("busy_rows", [0, 600])
def test_history_partitions_scale_with_row_count(
    spark, one_shuffle_partition, busy_rows
):
    days = [date(2025, 2, 1), date(2025, 4, 1)]
    accounts_df = create_df(spark, "id int", [(key,) for key in range(399)])
    result_df = VISIT_ACTIVITY.history(
        accounts_df, make_skewed_visits(spark, busy_rows), days
    )
    expected = [
        dict(
            id=key,
            as_of=day,
            visits=visits + busy_rows * (key == 0),
            mean_hours=float(visits),
        )
        for key in range(399)
        for visits, day in enumerate(days, 1)
    ]
    assert_same_rows(result_df, expected)
    assert largest_partition_fraction(result_df) < 0.2


def test_merge_labels_splits_skewed_day_and_limits_days_per_partition(
    spark, one_shuffle_partition
):
    start = datetime(2025, 6, 1)
    timestamps = 1_000 * [start] + 20 * [
        None,
        *(start + timedelta(days) for days in range(1, 10)),
    ]
    log_rows = [
        (f"c{i}", ts, 0.0 if i % 4 else None, "log") for i, ts in enumerate(timestamps)
    ]
    schema = "customer_id string, logged_at timestamp_ntz, churn_label double, label_source string"
    log_df = logs.with_logged_day(create_df(spark, schema, log_rows).coalesce(1))
    label_rows = [(f"c{i}", "Yes") for i in range(600)]
    merged_df = logs.merge_labels(
        log_df, create_df(spark, "customer_id string, churn string", label_rows)
    )
    label_counts = set(
        map(tuple, merged_df.groupBy("label_source", "churn_label").count().collect())
    )
    assert label_counts == {
        ("log", 0.0, 900),
        ("merged", 1.0, 150),
        ("none", None, 150),
    }
    assert largest_partition_fraction(merged_df) < 0.15
    partition_day_pairs = set(
        merged_df.selectExpr("spark_partition_id()", logs.LOGGED_DAY).collect()
    )
    assert len(partition_day_pairs) < 12 + 10

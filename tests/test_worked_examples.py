"""Test jobs on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from holdfast.plans import (
    drift,
    evaluation,
    exploration,
    features,
    ingest,
    logs,
    monitoring,
    releases,
    scoring,
    traffic,
    training,
)
from tests.helpers import assert_same_rows, collect_rows, stopping_at, write_table

SUNDAY = date(2025, 11, 30)
MONDAY = date(2025, 12, 1)
TUESDAY = date(2025, 12, 2)
CUTOFF = datetime(2025, 6, 1)
FIRST = "churn_risk version 1"
SECOND = "churn_risk version 2"

# Log-odds for a probability of 0.8; negating it gives a probability of 0.2.
HIGH_LOG_ODDS = math.log(4)


def noon(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, 12)


def split(input_name: str, left_index: int, **condition) -> dict:
    return {
        "input_name": input_name,
        "left_at": left_index,
        "right_at": left_index + 1,
        "cover": 2,
        **condition,
    }


def leaf(value: float) -> dict:
    return {"leaf_value": value, "cover": 1}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("worked")
    write_table(
        path,
        "customers",
        "customer_id churn tenure_months monthly_charges total_charges contract_type",
        ("a", "Yes", 2, 90.0, 180.0, "Month-to-month"),
        ("b", "Yes", 5, 70.0, None, "One year"),
        ("c", "No", 40, math.nan, 900.0, "One year"),
        ("d", None, None, 20.0, math.inf, None),
    )
    write_table(
        path,
        "service_tickets",
        "ticket_id customer_id created_date category priority resolution_time_hours",
        *[("t1", "a", datetime(2025, 3, 1), "billing", "high", 2.0)] * 2,
        (
            "t2",
            "a",
            datetime(2025, 5, 31, 23, 59, 59, 999_999),
            "technical",
            "low",
            8.0,
        ),
        ("t3", "a", CUTOFF, "billing", "critical", 100.0),
        ("t4", "b", None, "billing", "high", 1.0),
        ("t5", "c", datetime(2025, 1, 1), None, "critical", math.inf),
        ("t6", None, CUTOFF, "general", "low", None),
        ("t7", "x", datetime(2025, 1, 1), "general", "low", 3.0),
    )
    labels = [("a", "Yes"), ("b", "Yes"), ("c", "No"), ("x", None)]
    write_table(
        path,
        "churn_labels",
        "customer_id churn label_date split",
        *((*row, CUTOFF, "test") for row in labels),
    )
    write_table(
        path,
        "inference_log",
        "customer_id inference_timestamp churn_label prediction churn_probability"
        " contract_type monthly_charges model_id",
        *[("a", noon(MONDAY), 1.0, 1.0, 0.8, "Month-to-month", 90.0, FIRST)] * 2,
        ("b", noon(MONDAY), 1.0, 0.0, 0.4, "Month-to-month", 60.0, FIRST),
        ("c", noon(MONDAY), 0.0, 0.0, 0.2, None, 0.0, FIRST),
        (None, noon(MONDAY), None, None, None, None, math.nan, FIRST),
        ("a", noon(TUESDAY), 0.0, 1.0, 0.8, "Month-to-month", 94.0, FIRST),
        ("x", noon(SUNDAY), None, 1.0, 0.9, None, None, FIRST),
    )
    write_table(
        path,
        "baseline_log",
        "model_id contract_type churn_probability monthly_charges",
        (FIRST, "Month-to-month", 0.4, 10.0),
        (FIRST, "Month-to-month", 0.8, None),
    )
    # Version 1 predicts churn for monthly contracts with charges over 80; version 2 for any over 50.
    contract_split = split(
        "contract_type", 1, match_level="Month-to-month", missing_left=False
    )
    v1_charges_split = split("monthly_charges", 3, threshold=80.0, missing_left=True)
    v2_charges_split = split("monthly_charges", 1, threshold=50.0, missing_left=True)
    write_table(
        path,
        "model_trees",
        "tree_id model_id nodes",
        (
            1,
            FIRST,
            [
                contract_split,
                v1_charges_split,
                leaf(-HIGH_LOG_ODDS),
                leaf(-HIGH_LOG_ODDS),
                leaf(HIGH_LOG_ODDS),
            ],
        ),
        (2, SECOND, [v2_charges_split, leaf(-HIGH_LOG_ODDS), leaf(HIGH_LOG_ODDS)]),
    )
    write_table(
        path,
        "model_versions",
        "model_id model_name model_version base_margin",
        (FIRST, "churn_risk", 1, 0.0),
        (SECOND, "churn_risk", 2, 0.0),
        ("new/one version 1", "new/one", 1, 0.0),
    )
    write_table(
        path,
        "model_aliases",
        "change_id model_name alias_name model_id set_at",
        (1, "churn_risk", "Champion", SECOND, noon(MONDAY)),
        (2, "churn_risk", "Champion", FIRST, noon(MONDAY)),
        (3, "churn_risk", "Challenger", SECOND, noon(MONDAY)),
        (4, "new/one", "Challenger", "new/one version 1", datetime(2999, 1, 1)),
    )
    return str(path)


@pytest.fixture
def check(spark, folder):
    """Compare a job's output, optionally filtered, with expected tuples in column order."""

    def assert_job_output(job, *expected: tuple, where: str = "true") -> None:
        result_df = job(spark, folder).filter(where)
        assert_same_rows(
            result_df,
            [dict(zip(result_df.columns, row, strict=True)) for row in expected],
        )

    return assert_job_output


def test_churn_overview(check):
    check(
        exploration.churn_overview,
        ("Yes", 2, 50.0, 3.5, 80.0, 180.0, 2.5),
        ("No", 1, 25.0, 40.0, None, 900.0, 1.0),
        (None, 1, 25.0, None, 20.0, None, 0.0),
    )


def test_churn_by_segment(check):
    check(
        exploration.churn_by_segment,
        ("contract_type", "Month-to-month", "Yes", 1, 100.0),
        ("contract_type", "One year", "Yes", 1, 50.0),
        ("contract_type", "One year", "No", 1, 50.0),
        ("contract_type", None, None, 1, 100.0),
        where="attribute = 'contract_type'",
    )


def test_ticket_mix_by_cohort(check):
    check(
        exploration.ticket_mix_by_cohort,
        ("churned", "billing", 4, 2, 80.0),
        ("churned", "technical", 1, 1, 20.0),
        ("retained", None, 1, 1, 100.0),
        ("unmatched", "general", 2, 1, 100.0),
    )


def test_order_activity_by_churn(spark, folder, check):
    customer_rows = [(1, "CARS"), (2, "CARS"), (3, "CARS"), (4, None)]
    order_rows = [
        (1, "2000-12-01", "1-URGENT"),
        (1, "2000-11-30", "2-HIGH"),
        (2, "1998-12-01", "1-URGENT"),
        (2, "1999-06-01", "3-MEDIUM"),
        (2, "1999-06-02", None),
        (3, "1998-11-30", "2-HIGH"),
        (4, None, "2-HIGH"),
        (9, "2000-01-01", "2-HIGH"),
    ]
    customers_df = spark.createDataFrame(
        customer_rows, "c_custkey bigint, c_mktsegment string"
    )
    customers_df.write.parquet(f"{folder}/customer.parquet")
    orders_df = spark.createDataFrame(
        order_rows, "o_custkey bigint, day string, o_orderpriority string"
    )
    orders_df.selectExpr("*", "to_timestamp_ntz(day) AS o_orderdate").write.parquet(
        f"{folder}/orders.parquet"
    )
    check(
        exploration.order_activity_by_churn,
        ("CARS", False, 1, 100 / 3, 0, 1, 1, 1.0),
        ("CARS", True, 2, 200 / 3, 1, 3, 1, 1.5),
        (None, True, 1, 100.0, 1, 0, 0, 0.0),
    )


def test_key_integrity_audit(check):
    check(
        ingest.key_integrity_audit,
        ("customers", 4, 0, 0, 0, 0, True),
        ("churn_labels", 4, 0, 0, 0, 1, True),
        ("service_tickets", 8, 0, 1, 1, 2, False),
        ("inference_log", 7, 1, 1, 1, 2, False),
    )


def test_csv_schema_inference(folder, check):
    lines = [
        'id,"a,b",day,,note',
        "1,1,2025-02-28,, 7",
        '2,"2.5e1",2025-03-01 10:00:00,"",8',
    ]
    lines += ["x,too few", 'x,"open,x,x,x', "-3,,,,9"]
    rows = (
        (line_no, 1, "f.csv", line_no, text) for line_no, text in enumerate(lines, 1)
    )
    write_table(
        folder, "upload_lines", "line_id upload_id file_name line_no line_text", *rows
    )
    check(
        ingest.csv_schema_inference,
        (1, "f.csv", 1, "id", "bigint", 3, 0),
        (1, "f.csv", 2, "a,b", "double", 2, 1),
        (1, "f.csv", 3, "day", "timestamp", 2, 1),
        (1, "f.csv", 4, None, "string", 0, 3),
        (1, "f.csv", 5, "note", "string", 3, 0),
    )


def test_point_in_time_features(check):
    check(
        features.point_in_time_features,
        ("a", CUTOFF, 3, 2, 1, 0, 2, 4.0, 1),
        ("b", CUTOFF, 0, 0, 0, 0, 0, 0.0, 1),
        ("c", CUTOFF, 1, 0, 0, 0, 1, 0.0, 0),
        ("x", CUTOFF, 1, 0, 0, 0, 0, 3.0, 0),
    )


def test_model_quality(check):
    # On Monday class 1 has precision 1, recall 2/3 and F1 0.8; class 0 has 1/2, 1 and 2/3.
    monday_metrics = (0.75, 0.75, 0.875), (5 / 6, 0.75, 0.75), (11 / 15, 0.75, 23 / 30)
    check(
        monitoring.model_quality,
        (FIRST, MONDAY, 4, 0.75, *sum(monday_metrics, ()), -math.log(0.8**3 * 0.4) / 4),
        (FIRST, TUESDAY, 1, *[0.0] * 10, -math.log(0.2)),
    )


def test_column_profile(check):
    check(
        monitoring.column_profile,
        (
            "INPUT",
            FIRST,
            MONDAY,
            "monthly_charges",
            4,
            20.0,
            20.0,
            60.0,
            math.sqrt(1_800),
            0.0,
            90.0,
        ),
        ("INPUT", FIRST, MONDAY, "contract_type", 3, 40.0, *[None] * 5),
        (
            "INPUT",
            FIRST,
            TUESDAY,
            "monthly_charges",
            1,
            0.0,
            0.0,
            94.0,
            None,
            94.0,
            94.0,
        ),
        ("INPUT", FIRST, TUESDAY, "contract_type", 1, 0.0, *[None] * 5),
        (
            "BASELINE",
            FIRST,
            None,
            "monthly_charges",
            1,
            50.0,
            0.0,
            10.0,
            None,
            10.0,
            10.0,
        ),
        ("BASELINE", FIRST, None, "contract_type", 2, 0.0, *[None] * 5),
        where="column_name IN ('monthly_charges', 'contract_type')",
    )


def test_sliced_metrics(check):
    check(
        monitoring.sliced_metrics,
        (FIRST, MONDAY, None, None, 5, 0.55, 40.0, 4, 0.75),
        (FIRST, MONDAY, "internet_service", None, 5, 0.55, 40.0, 4, 0.75),
        (FIRST, MONDAY, "contract_type", "Month-to-month", 3, 2 / 3, 200 / 3, 3, 2 / 3),
        (FIRST, MONDAY, "contract_type", None, 2, 0.2, 0.0, 1, 1.0),
        where=f"window_day = '{MONDAY}'",
    )


def test_sliced_drift(check):
    # The baseline's two equal-frequency bins end at 0.4 and 0.8; the monthly slice splits 1/3, 2/3.
    check(
        drift.sliced_drift,
        (FIRST, MONDAY, None, None, 2, 4, 0.25, 0.0),
        (FIRST, MONDAY, "internet_service", None, 2, 4, 0.25, 0.0),
        (
            FIRST,
            MONDAY,
            "contract_type",
            "Month-to-month",
            2,
            3,
            1 / 6,
            math.log(2) / 6,
        ),
        (FIRST, MONDAY, "contract_type", None, 0, 1, None, None),
        where=f"window_day = '{MONDAY}'",
    )


def test_monitor_history_rollup(check):
    check(
        monitoring.monitor_history_rollup,
        ("1 day", SUNDAY, FIRST, 1, 1, 100.0, None),
        ("1 day", MONDAY, FIRST, 5, 3, 40.0, 0.75),
        ("1 day", TUESDAY, FIRST, 1, 1, 100.0, 0.0),
        ("1 week", date(2025, 11, 24), FIRST, 1, 1, 100.0, None),
        ("1 week", MONDAY, FIRST, 6, 3, 50.0, 0.6),
        ("1 month", date(2025, 11, 1), FIRST, 1, 1, 100.0, None),
        ("1 month", MONDAY, FIRST, 6, 3, 50.0, 0.6),
    )


def test_training_serving_skew(check):
    check(
        logs.training_serving_skew,
        (FIRST, "monthly_charges", 5, 1, 2, 3.5),
        (FIRST, "contract_type", 5, 1, 1, None),
        (FIRST, "total_charges", 5, 4, 0, None),
        where="input_name IN ('monthly_charges', 'contract_type', 'total_charges')",
    )


def test_what_if_shift_impact(check):
    # Customer b's prediction flips only with both a monthly contract and charges up from 70 to 80.5.
    unchanged_rows = (
        (name, 4, 0.35, 1, 0, 0) for name in ("current", "price", "ageing", "contract")
    )
    check(scoring.what_if_shift_impact, *unchanged_rows, ("all", 4, 0.5, 2, 1, 0))


def test_challenger_shadow_scoring(check):
    check(
        scoring.challenger_shadow_scoring,
        (FIRST, SUNDAY, 1, 0.2, 1, 1, 0, 0, 0),
        (FIRST, MONDAY, 5, 0.56, 4, 1, 4, 3, 4),
        (FIRST, TUESDAY, 1, 0.8, 1, 0, 1, 0, 0),
    )


def test_pr_curve(check):
    check(
        evaluation.pr_curve,
        (FIRST, 0.8, 3, 2 / 3, 2 / 3, 2 / 3, False),
        (FIRST, 0.4, 4, 0.75, 1.0, 6 / 7, True),
        (FIRST, 0.2, 5, 0.6, 1.0, 0.75, False),
    )


def test_trial_leaderboard_and_parameter_effects(folder, check):
    def make_trial(
        run_id: str, trial_no: int, status: str, depth: int, **metrics: float
    ) -> tuple:
        return (
            run_id,
            "s",
            trial_no,
            status,
            [("depth", str(depth)), ("kind", "x")],
            [*metrics.items()],
        )

    write_table(
        folder,
        "tuning_trials",
        "run_id parent_run_id trial_no status params metrics",
        *[
            make_trial(
                "p",
                0,
                "FINISHED",
                2,
                f1_score=0.4,
                test_f1_score=0.99,
                roc_auc=math.nan,
            )
        ]
        * 2,
        make_trial("q", 1, "FINISHED", 4, test_f1_score=0.7, test_roc_auc=0.9),
        make_trial("r", 2, "FINISHED", 3, f1_score=0.4, roc_auc=0.6),
        make_trial("failed", 3, "FAILED", 9, f1_score=0.95),
        make_trial("broken", 4, "FINISHED", 9, f1_score=math.nan, test_f1_score=0.8),
    )
    check(
        training.trial_leaderboard,
        ("p", "s", 0, 0.4, None, 2, 0.4),
        ("q", "s", 1, 0.7, 0.9, 1, 0.7),
        ("r", "s", 2, 0.4, 0.6, 3, 0.7),
    )
    check(
        training.trial_parameter_effects, ("depth", 3, 2.0, 4.0, 4.0, math.sqrt(3) / 2)
    )


def test_served_model_audit(check):
    check(
        traffic.served_model_audit,
        (FIRST, SUNDAY, 1, 1, 1, 1, 1, 0.7),
        (FIRST, MONDAY, 5, 0, 4, 1, 0, 0.2),
        (FIRST, TUESDAY, 1, 0, 1, 0, 0, 0.0),
    )


def test_promotion_and_rollback_resume_after_interruptions(
    spark, folder, warehouse, check
):
    def promote_and_roll_back(spark, folder):
        return releases.champion_promote_rollback(spark, folder, warehouse.path)

    for table, version in (("model_aliases", 2), ("predictions_churn_risk", 3)):
        with stopping_at(table, version, after=True):
            promote_and_roll_back(spark, folder)
    promote_and_roll_back(spark, folder)
    check(
        promote_and_roll_back,
        ("churn_risk", "start", False, FIRST, 3, 1, 0.4, None),
        ("churn_risk", "promote", True, SECOND, 3, 2, 0.6, 1),
        ("churn_risk", "rollback", True, FIRST, 3, 1, 0.4, 1),
        ("new/one", "start", False, *[None] * 5),
        ("new/one", "promote", True, "new/one version 1", 3, 0, 0.5, None),
        ("new/one", "rollback", False, "new/one version 1", 3, 0, 0.5, 0),
    )
    assert warehouse.read("model_aliases").count() == 7
    assert (
        spark.read.parquet(f"{warehouse.path}/predictions_churn_risk.parquet").count()
        == 3
    )


def test_promotion_and_rollback_run_as_standalone_jobs(spark, folder, warehouse):
    with pytest.raises(LookupError):
        releases.promote_challenger(spark, folder)
    steps = [releases.promote_challenger] * 2 + [releases.roll_back_champion]
    results = [collect_rows(step(spark, folder, warehouse.path))[0] for step in steps]
    assert [(row["model_id"], row["moved"]) for row in results] == [
        (SECOND, True),
        (SECOND, False),
        (FIRST, True),
    ]

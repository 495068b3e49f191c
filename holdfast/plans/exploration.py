"""Exploratory analysis comparing churned and retained customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    isnull,
    lit,
    when,
    zeroifnull,
)

from holdfast.clock import timestamp_literal
from holdfast.functions.numeric import finite_or_null, percent, round_half_up
from holdfast.operators.activity import ActivitySpec
from holdfast.operators.keys import union_all
from holdfast.operators.ordering import rank_rows
from holdfast.plans.settings import KEY
from holdfast.session import materialize
from holdfast.sources.inputs import read_table
from holdfast.sources.schemas import TEXT_INPUTS

RAW_TABLES = ("customers", "service_tickets", "churn_labels")


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw table."""
    return union_all(
        read_table(spark, data_dir, name).agg(
            lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in RAW_TABLES
    )


def preview_rows(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the ``count`` customers with the lowest IDs as a deterministic preview of the table."""
    return read_table(spark, data_dir, "customers").orderBy(KEY).limit(count)


def churn_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer count, percentage and mean tenure, charges and tickets per churn class.

    Null is a separate class, and customers without tickets are included. Tickets are aggregated
    before the join so that fan-out cannot bias the tenure and charge averages.
    """
    ticket_counts = read_table(spark, data_dir, "service_tickets").groupBy(KEY).count()
    avg_exprs = {
        "avg_tenure": round_half_up(avg("tenure_months"), 1),
        "avg_monthly_charges": round_half_up(avg(finite_or_null("monthly_charges")), 2),
        "avg_total_charges": round_half_up(avg(finite_or_null("total_charges")), 2),
        "avg_tickets_per_customer": round_half_up(avg(zeroifnull("count")), 1),
    }
    pct_of_total = round_half_up(_percent_of_group("customer_count"), 1)
    return (
        read_table(spark, data_dir, "customers")
        .join(ticket_counts, KEY, "left")
        .groupBy("churn")
        .agg(
            F.count("*").alias("customer_count"),
            *[expr.alias(name) for name, expr in avg_exprs.items()],
        )
        .select("churn", "customer_count", pct_of_total.alias("pct"), *avg_exprs)
    )


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per churn class for each value of every categorical input.

    Returns one row per observed combination of attribute, value and class. Nulls and inconsistent
    spellings remain separate segments so that data quality issues are visible.
    """
    return (
        read_table(spark, data_dir, "customers")
        .unpivot("churn", list(TEXT_INPUTS), "attribute", "segment")
        .groupBy("attribute", "segment", "churn")
        .agg(F.count("*").alias("customer_count"))
        .withColumn(
            "pct_of_segment",
            _percent_of_group("customer_count", "attribute", "segment"),
        )
    )


def ticket_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ticket categories by volume, breaking ties by name with nulls last."""
    tickets = read_table(spark, data_dir, "service_tickets")
    counts = tickets.groupBy("category").agg(F.count("*").alias("ticket_count"))
    sort_keys = -col("ticket_count"), isnull("category"), col("category")
    return rank_rows(counts, "volume_rank", *sort_keys)


def ticket_mix_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down tickets by category for the churned, retained, unlabelled and unmatched cohorts.

    Returns one row per cohort and category, with the ticket count, distinct customer count and
    percentage of the cohort's tickets. Every ticket belongs to exactly one cohort.
    """
    customer_ticket_counts = (
        read_table(spark, data_dir, "service_tickets").groupBy(KEY, "category").count()
    )
    cohort_expr = (
        when(col("churn") == "Yes", "churned")
        .when(isnull("churn"), "unlabelled")
        .otherwise("retained")
    )
    cohorts = read_table(spark, data_dir, "customers").select(
        KEY, cohort_expr.alias("cohort")
    )
    counts = materialize(
        customer_ticket_counts.join(cohorts, KEY, "left")
        .fillna("unmatched", "cohort")
        .groupBy("cohort", "category")
        .agg(F.sum("count").alias("ticket_count"), F.count(KEY).alias("customer_count"))
    )
    # Broadcast the totals: there are only four cohorts, but category cardinality is unbounded.
    totals = broadcast(
        counts.groupBy("cohort").agg(F.sum("ticket_count").alias("total"))
    )
    pct_of_cohort = percent("ticket_count", "total").alias("pct_of_cohort")
    return counts.join(totals, "cohort").select(*counts.columns, pct_of_cohort)


def order_activity_by_churn(
    spark: SparkSession,
    data_dir: str,
    since: date = date(1998, 12, 1),
    cutoff: date = date(2000, 12, 1),
) -> DataFrame:
    """Aggregate activity features for retail orders before ``cutoff`` by segment and churn status.

    A customer has churned if they have no orders on or after ``cutoff``.
    """
    before_cutoff = f"o_orderdate < DATE '{cutoff}'"
    activity_spec = ActivitySpec(
        key="o_custkey",
        time_col="o_orderdate",
        counts={
            "activity_orders": before_cutoff,
            "high_priority_orders": f"{before_cutoff} AND o_orderpriority IN ('1-URGENT', '2-HIGH')",
            "later_orders": f"NOT {before_cutoff}",
        },
    )
    customers = read_table(spark, data_dir, "customer").withColumnRenamed(
        "c_custkey", "o_custkey"
    )
    orders = read_table(spark, data_dir, "orders")
    return (
        activity_spec.attach(
            customers, orders.filter(col("o_orderdate") >= timestamp_literal(since))
        )
        .groupBy(
            col("c_mktsegment").alias("segment"), F.expr("later_orders = 0 AS churned")
        )
        .agg(
            F.count("*").alias("customer_count"),
            count_if(col("activity_orders") == 0).alias("inactive_customers"),
            F.sum("activity_orders").alias("activity_orders"),
            F.sum("high_priority_orders").alias("high_priority_orders"),
        )
        .select(
            "segment",
            "churned",
            "customer_count",
            _percent_of_group("customer_count", "segment").alias("pct_of_segment"),
            "inactive_customers",
            "activity_orders",
            "high_priority_orders",
            F.expr("activity_orders / customer_count AS orders_per_customer"),
        )
    )


def _percent_of_group(count: str, *partition_cols: str) -> Column:
    """Return a pre-aggregated count as a percentage of its group's total."""
    return percent(count, F.sum(count).over(Window.partitionBy(*partition_cols)))


JOBS = (
    row_counts,
    preview_rows,
    churn_overview,
    churn_by_segment,
    ticket_category_counts,
    ticket_mix_by_cohort,
    order_activity_by_churn,
)

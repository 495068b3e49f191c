"""Datasets derived from the customers table using rules or seeded random sampling."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, least, lit, when

from holdfast.clock import timestamp_literal
from holdfast.functions.draws import DEFAULT_SEED, Draws
from holdfast.functions.numeric import finite_or_null
from holdfast.operators.sampling import sample_weighted_keys
from holdfast.plans.settings import KEY
from holdfast.sources.inputs import read_table
from holdfast.sources.tables import Warehouse

LABEL_DATE = date(2025, 6, 1)
SPLIT_SHARES = {"train": 0.70, "val": 0.15, "test": 0.15}

CHURNER_WEIGHT = 3
DRAWS_PER_CUSTOMER = 3

# Churn risk rule groups, mapping SQL conditions to points. Only the first match per group applies.
RISK_RULES = (
    {"contract_type = 'Month-to-month'": 0.25, "contract_type = 'One year'": 0.05},
    {"tenure_months < 6": 0.15, "tenure_months < 12": 0.08},
    {"monthly_charges > 80": 0.10, "monthly_charges > 60": 0.05},
    {"online_security = 'No' AND tech_support = 'No'": 0.08},
    {"payment_method = 'Electronic check'": 0.06},
    {"internet_service = 'Fiber optic'": 0.05},
)
RISK_CAP = 0.85


def with_risk_score(customers_df: DataFrame, cap: float = RISK_CAP) -> DataFrame:
    """Add ``risk_score``, the capped sum of points from matching rules. Missing values score 0."""
    total_points = sum(
        coalesce(
            *[
                when(expr(condition), points)
                for condition, points in rule_group.items()
            ],
            lit(0.0),
        )
        for rule_group in RISK_RULES
    )
    cleaned_df = customers_df.withColumn(
        "monthly_charges", finite_or_null("monthly_charges")
    )
    return cleaned_df.withColumn("risk_score", least(total_points, lit(cap)))


def label_table(customers_df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return each customer's label and a split determined only by the seed and customer ID."""
    split = Draws(KEY, seed).choice("split", SPLIT_SHARES)
    return customers_df.select(
        KEY,
        "churn",
        timestamp_literal(LABEL_DATE).alias("label_date"),
        split.alias("split"),
    )


def churn_weight() -> Column:
    return when(col("churn") == "Yes", CHURNER_WEIGHT).otherwise(1)


def rule_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rule-based churn risk score for every customer, without a trained model.

    The score sums the points from ``RISK_RULES``. It ignores the churn column and is never null.
    """
    return with_risk_score(read_table(spark, data_dir, "customers")).select(
        KEY, "risk_score"
    )


def split_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the label table with a random 70/15/15 train/validation/test split.

    The split is not stratified. Assignments are stable when other customers are added or removed.
    """
    labels_df = label_table(read_table(spark, data_dir, "customers"))
    return Warehouse(spark, output_dir).save("churn_labels", labels_df)


def weighted_customer_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's draws in a sample with replacement that weights churners 3:1.

    The sample size is exactly three times the customer count. Customers that are never drawn are
    included with a count of 0.
    """
    weighted_df = read_table(spark, data_dir, "customers").select(
        KEY, churn_weight().alias("weight")
    )
    sample_df = sample_weighted_keys(weighted_df, KEY, "weight", DRAWS_PER_CUSTOMER)
    draw_counts_df = sample_df.groupBy(KEY).agg(count("*").alias("times_drawn"))
    return weighted_df.join(draw_counts_df, KEY, "left").fillna(0, "times_drawn")


JOBS = (rule_risk_score, split_assignment, weighted_customer_sample)

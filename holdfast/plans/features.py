"""Jobs that build, backfill and upsert customer features and create the training set."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from holdfast.clock import timestamp_literal
from holdfast.functions.labels import count_columns_equal_to, encode_label
from holdfast.functions.on_demand import OnDemandFeature
from holdfast.operators.activity import ActivitySpec
from holdfast.operators.feature_store import (
    FeatureLookup,
    TrainingSet,
    assemble_training_set,
    publish_features,
)
from holdfast.plans.settings import KEY
from holdfast.reporting import logger
from holdfast.sources.inputs import read_table
from holdfast.sources.schemas import ADD_ONS, MODEL_INPUTS
from holdfast.sources.tables import Table, Warehouse

FEATURE_TABLE = "churn_feature_table"
FEATURE_DESCRIPTION = "Profile, services and support history of each customer."

TICKET_ACTIVITY = ActivitySpec(
    key=KEY,
    time_col="created_date",
    counts={
        "total_tickets": "true",
        "billing_tickets": "category = 'billing'",
        "technical_tickets": "category = 'technical'",
        "cancellation_tickets": "category = 'cancellation'",
        "high_priority_tickets": "priority IN ('high', 'critical')",
    },
    means={"avg_resolution_hours": "resolution_time_hours"},
)

PRICE_RATIO = OnDemandFeature(
    name="avg_price_increase",
    parameters={"monthly_charges": "DOUBLE", "tenure_months": "BIGINT"},
    returns="DOUBLE",
    body="if(tenure_months > 0, monthly_charges / tenure_months, 0)",
    description="Monthly charge per month of tenure; 0 without a positive tenure.",
)

STORED_FEATURES = tuple(name for name in MODEL_INPUTS if name != PRICE_RATIO.name)

MONTH_STARTS = (*(date(2025, month, 1) for month in range(2, 13)), date(2026, 1, 1))
LOAD_BOUNDARIES = (date(2025, 11, 1), date(2025, 12, 1))


def customer_features(
    customers: DataFrame, tickets: DataFrame, mergeable: bool = False
) -> DataFrame:
    """Compute the feature table's columns, with one row per customer.

    If ``mergeable`` is true, also include the sum and count for each mean, so that later tickets
    can be merged incrementally.
    """
    profiles = customers.withColumn(
        "num_optional_services", count_columns_equal_to(ADD_ONS)
    )
    mean_parts = TICKET_ACTIVITY.mean_parts if mergeable else []
    return TICKET_ACTIVITY.attach(profiles, tickets).select(
        KEY, *STORED_FEATURES, *mean_parts
    )


def computed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``customer_features`` directly from the input tables."""
    tickets = read_table(spark, data_dir, "service_tickets")
    return customer_features(read_table(spark, data_dir, "customers"), tickets)


def feature_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> FeatureLookup:
    """Return a lookup on the published feature table, trying ``output_dir``, then ``data_dir``.

    If neither has a feature table, fall back to computing features from customers and tickets.
    """
    for directory in filter(None, (output_dir, data_dir)):
        table = Warehouse(spark, directory).table(FEATURE_TABLE)
        if table.exists():
            return FeatureLookup.of(table)
    features = computed_features(spark, data_dir)
    return FeatureLookup(features, [KEY], f"computed from {data_dir}", [PRICE_RATIO])


def current_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the rows of ``feature_lookup`` with on-demand features added."""
    return feature_lookup(spark, data_dir, output_dir).with_on_demand()


def model_inputs(features: DataFrame) -> DataFrame:
    """Select the customer key and the 19 model inputs."""
    return features.select(KEY, *MODEL_INPUTS)


def split_inputs(labels: DataFrame, features: DataFrame, split: str) -> DataFrame:
    """Return the model inputs and ``churn_label`` for a split, excluding unknown customers."""
    split_labels = labels.filter(col("split") == split)
    return model_inputs(features).join(
        split_labels.select(KEY, encode_label("churn").alias("churn_label")), KEY
    )


def training_set(labels: DataFrame, features: FeatureLookup) -> TrainingSet:
    """Left join train and val labels to their model inputs; unknown customers get null inputs."""
    targets = labels.filter(col("split").isin("train", "val")).select(
        KEY, "split", encode_label("churn").alias("label")
    )
    extra_cols = [
        name for name in features.features.columns if name not in (KEY, *MODEL_INPUTS)
    ]
    return assemble_training_set(
        targets, [features], features.functions, exclude=extra_cols
    )


def current_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> TrainingSet:
    labels = read_table(spark, data_dir, "churn_labels")
    return training_set(labels, feature_lookup(spark, data_dir, output_dir))


def publish_customer_features(table: Table, features: DataFrame, **properties) -> None:
    """Add ``update_timestamp`` and publish the features along with the on-demand price ratio."""
    timestamped_df = features.withColumn(
        "update_timestamp", lit(datetime.now(timezone.utc))
    )
    publish_features(
        table, timestamped_df, [KEY], FEATURE_DESCRIPTION, [PRICE_RATIO], **properties
    )


def store_training_set(
    warehouse: Warehouse, labels: DataFrame, **properties
) -> DataFrame:
    """Join labels to the published features and save the training set with its lineage."""
    dataset = training_set(labels, FeatureLookup.of(warehouse.table(FEATURE_TABLE)))
    table_properties = {"inputs": dataset.inputs, **dataset.lineage, **properties}
    return warehouse.save("training_set", dataset.rows, **table_properties)


def feature_table_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and publish the feature table, and return it as stored.

    The table has one row per customer. Ticket features cover tickets of any date or status and
    default to 0 for customers with no tickets. Nothing is written if ``customer_id`` contains nulls
    or duplicates.
    """
    table = Warehouse(spark, output_dir).table(FEATURE_TABLE)
    publish_customer_features(table, computed_features(spark, data_dir))
    return table.read()


def ticket_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticket counts, mean resolution time and latest ticket date per customer.

    Only customers with tickets appear, including unknown customers. Tickets with a null
    ``customer_id`` are grouped into one row.
    """
    tickets = read_table(spark, data_dir, "service_tickets")
    return TICKET_ACTIVITY.summarise(tickets, "last_ticket_date")


def on_demand_price_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``avg_price_increase`` per customer with the function training and scoring use."""
    customers = read_table(spark, data_dir, "customers")
    return PRICE_RATIO.add_to(customers.select(KEY, *PRICE_RATIO.parameters))


def training_set_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the features, then build the training set from them, save it and return it.

    The result has one row per train or val label. Labels of unknown customers are kept, with null
    features. The table properties record the model inputs and their lineage.
    """
    warehouse = Warehouse(spark, output_dir)
    publish_customer_features(
        warehouse.table(FEATURE_TABLE), computed_features(spark, data_dir)
    )
    return store_training_set(warehouse, read_table(spark, data_dir, "churn_labels"))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ticket features as of each label's date to prevent target leakage.

    The result has one row per label. Only tickets created strictly before ``label_date`` are used;
    the customer's other tickets, including undated ones, are counted in ``excluded_tickets``.
    """
    labels = read_table(spark, data_dir, "churn_labels")
    tickets = read_table(spark, data_dir, "service_tickets")
    return TICKET_ACTIVITY.as_of(labels, tickets, "label_date", "excluded_tickets")


def feature_history_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Sequence[date] = MONTH_STARTS,
) -> DataFrame:
    """Backfill ticket features for ``dates``, overwriting only those partitions.

    The result has one row per customer and ``as_of`` date, based on tickets created before the
    start of that day.
    """
    customers = read_table(spark, data_dir, "customers")
    tickets = read_table(spark, data_dir, "service_tickets")
    table = Warehouse(spark, output_dir).table("customer_feature_history")
    history = TICKET_ACTIVITY.history(customers, tickets, dates)
    table.replace_partitions(history, "as_of", keys=[KEY, "as_of"])
    return table.read()


def merge_ticket_batch(table: Table, tickets: DataFrame, batch_id: int) -> None:
    """Upsert a ticket batch into a mergeable feature table, skipping batches already merged."""
    if table.properties["last_batch"] < batch_id:
        updates = TICKET_ACTIVITY.updated(table.read(), tickets)
        table.upsert(
            updates.withColumn("last_batch", lit(batch_id)), [KEY], last_batch=batch_id
        )


def merge_ticket_loads(
    table: Table, data_dir: str, boundaries: Sequence[date]
) -> Iterator[int]:
    """Publish a mergeable table if needed, then merge the remaining ticket batches.

    Yield the last merged batch ID before each merge and after the final one, so that the caller
    can observe every state of the table, even when resuming an interrupted run.
    """
    tickets = read_table(table.spark, data_dir, "service_tickets")
    loaded_since = [col("loaded_at") >= timestamp_literal(day) for day in boundaries]
    initial_load, *batches = (
        tickets.filter(since_start & ~since_end)
        for since_start, since_end in zip(
            [lit(True), *loaded_since], [*loaded_since, lit(False)]
        )
    )
    if "last_batch" not in table.properties:
        customers = read_table(table.spark, data_dir, "customers")
        features = customer_features(customers, initial_load, mergeable=True)
        features = features.withColumn("last_batch", lit(0))
        publish_features(
            table, features, [KEY], FEATURE_DESCRIPTION, [PRICE_RATIO], last_batch=0
        )
    last_batch_id = table.properties["last_batch"]
    yield last_batch_id
    for batch_id, batch in enumerate(batches[last_batch_id:], last_batch_id + 1):
        merge_ticket_batch(table, batch, batch_id)
        yield batch_id


def feature_table_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boundaries: Sequence[date] = LOAD_BOUNDARIES,
) -> DataFrame:
    """Publish features from tickets loaded before the first boundary, then upsert later batches.

    Each boundary starts a new batch, which updates only the customers with tickets in it.
    """
    table = Warehouse(spark, output_dir).table(FEATURE_TABLE)
    for batch_id in merge_ticket_loads(table, data_dir, boundaries):
        logger.info("%s holds ticket batch %d", table.path, batch_id)
    return table.read().drop(*TICKET_ACTIVITY.mean_parts)


JOBS = (
    feature_table_build,
    ticket_activity_features,
    on_demand_price_ratio,
    training_set_lookup,
    point_in_time_features,
    feature_history_backfill,
    feature_table_upsert,
)

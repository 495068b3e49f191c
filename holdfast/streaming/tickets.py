"""Streaming upserts of service tickets and ticket features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from holdfast.plans.features import FEATURE_TABLE as PUBLISHED_TABLE
from holdfast.plans.features import (
    STORED_FEATURES,
    TICKET_ACTIVITY,
    publish_customer_features,
)
from holdfast.plans.ingest import parse_uploaded_lines
from holdfast.plans.settings import KEY
from holdfast.sources.inputs import read_table, stream_table
from holdfast.sources.schemas import TICKETS
from holdfast.sources.tables import Warehouse
from holdfast.streaming.batches import append_once, computed_once, for_each_batch

FEATURE_TABLE = "live_ticket_features"
TICKET_TABLE = "latest_tickets"
QUARANTINE_TABLE = "ticket_quarantine"


def start_ticket_features(
    tickets: DataFrame,
    customers: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts features for customers whose ticket totals change in each batch.

    The first batch writes every customer. Values are running totals, so replays are idempotent.
    """
    table = warehouse.table(FEATURE_TABLE)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        join_type = "left_semi" if table.exists() else "right"
        totals = batch_df.join(customers.select(KEY), KEY, join_type)
        features = TICKET_ACTIVITY.with_features(totals).select(
            KEY, *TICKET_ACTIVITY.feature_names
        )
        table.upsert(features, [KEY], batch_id=batch_id)

    totals = TICKET_ACTIVITY.totals(tickets)
    return for_each_batch(totals, warehouse, "ticket_features", write_batch, interval)


def start_ticket_upserts(
    lines: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert the line with the highest ``line_id`` per ticket and quarantine invalid lines."""
    ticket_table = warehouse.table(TICKET_TABLE)
    quarantine = warehouse.table(QUARANTINE_TABLE)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = (
            batch_df.filter("problem IS NULL")
            .groupBy("ticket_id")
            .agg(max_by(struct(*TICKETS, "line_id"), "line_id").alias("ticket"))
            .select("ticket.*")
        )
        if ticket_table.exists():
            stored_df = ticket_table.read().alias("stored")
            is_stale = expr(
                "new.ticket_id = stored.ticket_id AND new.line_id <= stored.line_id"
            )
            latest_df = latest_df.alias("new").join(stored_df, is_stale, "left_anti")
        with computed_once(batch_df):
            append_once(
                quarantine,
                batch_df.filter("problem IS NOT NULL").drop(*TICKETS),
                batch_id,
            )
            ticket_table.upsert(latest_df, ["ticket_id"], batch_id=batch_id)

    parsed_df = parse_uploaded_lines(lines, "service_tickets")
    return for_each_batch(parsed_df, warehouse, "ticket_upserts", write_batch, interval)


def stream_ticket_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process the available tickets and return the ticket features for every customer.

    The features match ``feature_table_build`` regardless of arrival order or batch boundaries.
    If the output directory has a published feature table, it is updated once the stream has caught
    up, so that models read the new values.
    """
    warehouse = Warehouse(spark, output_dir)
    tickets = stream_table(spark, data_dir, "service_tickets", files_per_batch)
    customers = read_table(spark, data_dir, "customers")
    start_ticket_features(tickets, customers, warehouse).awaitTermination()
    live_df = warehouse.read(FEATURE_TABLE)
    published_table = warehouse.table(PUBLISHED_TABLE)
    if published_table.exists():
        profiles = published_table.read().drop(*TICKET_ACTIVITY.feature_names)
        updated_df = profiles.join(live_df, KEY, "left").fillna(
            0, TICKET_ACTIVITY.feature_names
        )
        publish_customer_features(
            published_table, updated_df.select(KEY, *STORED_FEATURES)
        )
    return live_df


def stream_ticket_upload_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process the available uploads and return the latest version of each ticket.

    All columns come from the valid line with the highest ``line_id``, regardless of arrival order.
    """
    warehouse = Warehouse(spark, output_dir)
    lines = stream_table(spark, data_dir, "upload_lines", files_per_batch)
    start_ticket_upserts(lines, warehouse).awaitTermination()
    return warehouse.read(TICKET_TABLE)


JOBS = (stream_ticket_features, stream_ticket_upload_upsert)

"""Idempotent micro-batch writes, so that batches can be safely replayed after a restart."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from holdfast.sources.tables import Table, Warehouse


def for_each_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch's new or updated rows, checkpointing to the warehouse.

    With a trigger ``interval`` such as ``"1 minute"`` the query keeps running. Without one it stops
    after processing all available data.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.path}/stream_progress/{name}")
        .foreachBatch(handler)
        .trigger(**trigger)
        .start()
    )


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[None]:
    """Cache a micro-batch for reuse across multiple writes.

    The batch is evaluated even if a replay skips every write, because the query's state is only
    committed on evaluation.
    """
    try:
        batch.persist().count()
        yield
    finally:
        batch.unpersist()


def append_once(
    table: Table, df: DataFrame, batch_id: int, partition_by: str | None = None
) -> None:
    """Append a micro-batch idempotently, using the last batch ID in the table properties."""
    if table.properties.get("batch_id", -1) < batch_id:
        table.append(df, partition_by, batch_id=batch_id)

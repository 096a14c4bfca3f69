"""Exactly-once table sink shared by all streaming jobs.

Reports can be corrected months later and none may be dropped, so no watermarks are used. Per-sale
state would grow unbounded in Spark's state store, so it is kept in tables partitioned by month
instead. Each micro-batch reads only the affected months and appends only the changed rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.sources.outputs import Outputs
from shelfcast.sources.store import Update

BatchHandler = Callable[[DataFrame, Update], None]


def commit_batch(
    outputs: Outputs,
    handler: BatchHandler,
    query_id: str,
    batch_df: DataFrame,
    batch_id: int,
) -> None:
    """Apply a micro-batch and record its ID in the same commit, making replays after a restart idempotent."""
    last_batch_key = f"last_batch/{query_id}"
    if batch_id <= outputs.tables.latest().notes.get(last_batch_key, -1):
        # A stateful query only saves its state if the batch is evaluated, so force a no-op write.
        batch_df.write.format("noop").mode("append").save()
        return
    with outputs.tables.update() as update:
        handler(batch_df, update)
        update.notes[last_batch_key] = batch_id


def create_batch_writer(
    stream_df: DataFrame, outputs: Outputs, handler: BatchHandler
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch to ``handler``. The caller sets a trigger and starts it.

    Each job needs its own output directory; restarting with that directory resumes from the checkpoint.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        commit_batch(outputs, handler, query_id, batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{outputs.folder}/checkpoint"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()

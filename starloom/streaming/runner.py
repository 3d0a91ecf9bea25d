"""Write a stream to a table, applying each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from starloom.sources.table import Table

BATCH_ID = "batch_id"


def is_batch_applied(table: Table, batch_id: int) -> bool:
    """Return whether a micro-batch has already been committed to the table."""
    return table.notes.get(BATCH_ID, -1) >= batch_id


def process_available_batches(
    stream_df: DataFrame,
    target: Table,
    apply_batch: Callable[[DataFrame, dict[str, int]], None],
    *state_tables: Table,
) -> None:
    """Process all data that has arrived since the last call, then stop.

    ``apply_batch`` receives a micro-batch and its progress metadata, which it must commit as ``notes``
    with its writes to ``target`` and any ``state_tables``. After a crash Spark replays the last batch,
    and this metadata shows whether it was already committed. The checkpoint is stored in the target's
    folder, so the two are always retained or deleted together.
    """

    def apply_once(batch_df: DataFrame, batch_id: int) -> None:
        if not all(
            is_batch_applied(table, batch_id) for table in (target, *state_tables)
        ):
            apply_batch(batch_df, {BATCH_ID: batch_id})

    writer = stream_df.writeStream.foreachBatch(apply_once).trigger(availableNow=True)
    writer.option(
        "checkpointLocation", (target.location / "checkpoint").path
    ).start().awaitTermination()

"""Maintain a current-state orders table from the stream of header changes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.silver.tables import ORDER_HEADER, ORDER_RANGE
from starloom.sources.catalog import LINEAGE
from starloom.sources.merge import upsert_newest
from starloom.sources.table import Table
from starloom.streaming.runner import process_available_batches


def upsert_orders(raw_headers_df: DataFrame, target: Table) -> None:
    """Upsert the headers that have arrived since the last call, keeping the latest record per order.

    Records are ranked by event time rather than arrival time, so no watermark is needed: late data
    is always accepted and duplicates have no effect. The table is range-partitioned by order ID,
    so a batch of recent orders does not rewrite older partitions.
    """

    def upsert_batch(batch_df: DataFrame, progress: dict[str, int]) -> None:
        batch_df.persist()
        try:
            upsert_newest(target, batch_df, ORDER_HEADER.key, progress)
        finally:
            batch_df.unpersist()

    headers_df = ORDER_HEADER.clean(raw_headers_df).drop(*LINEAGE)
    target.create(headers_df.schema, ORDER_RANGE)
    process_available_batches(headers_df, target, upsert_batch)

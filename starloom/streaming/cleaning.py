"""Clean a stream of raw rows and write it to a silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.silver.cleaning import SilverTable
from starloom.sources.table import Table
from starloom.streaming.runner import process_available_batches


def clean_stream(raw_df: DataFrame, table_spec: SilverTable, target: Table) -> None:
    """Append the valid rows that have arrived since the last call, and increment the table's rule counts."""
    process_available_batches(
        raw_df,
        target,
        lambda batch_df, progress: table_spec.append(batch_df, target, progress),
    )
    if not target.exists():
        target.create(table_spec.convert(raw_df).schema, table_spec.partition_by)

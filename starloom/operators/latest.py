"""Deduplicate an append-only table to the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.sql import quoted, struct_of

# Columns that determine the latest record, in order of precedence. Rows that tie are duplicates.
RECENCY_ORDER = ("modified_at", "extracted_at", "record_no")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = RECENCY_ORDER
) -> DataFrame:
    """Return the latest record per key by ``order``, keeping all its values, including nulls.

    Spark plans the row number filter as a window group limit on both sides of the shuffle. Each
    task therefore emits one row per key, and a key with many versions costs no more than others.
    """
    order_by_sql = ", ".join(f"{quoted(name)} DESC" for name in order)
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {order_by_sql})"
    return (
        df.selectExpr("*", f"{row_number_sql} AS recency_rank")
        .filter("recency_rank = 1")
        .drop("recency_rank")
    )


def latest_row_sql(columns: Sequence[str], order: Sequence[str] = RECENCY_ORDER) -> str:
    """Build a SQL aggregate for a group's latest row: a struct of ``order``, with ``columns`` nested under ``row``.

    The max of several such structs is still the latest row, so results can be re-aggregated.
    """
    return f"max({sortable_row_sql(columns, order)})"


def sortable_row_sql(
    columns: Sequence[str], order: Sequence[str] = RECENCY_ORDER
) -> str:
    """Build the SQL for the sortable struct that ``latest_row_sql`` compares."""
    return f"struct({', '.join(map(quoted, order))}, {struct_of(columns)} AS row)"


def get_latest_with_version_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``get_latest_records``, but add ``version_count``, the number of distinct records ingested for the key."""
    value_columns = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys).agg(
        F.expr(f"{latest_row_sql(value_columns)} AS newest"),
        F.expr("count(DISTINCT record_no) AS version_count"),
    )
    return grouped.selectExpr(*keys, "newest.row.*", "version_count")

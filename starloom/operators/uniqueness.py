"""Profile duplicate keys and enforce key uniqueness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.expectations import enforce_rules


def profile_keys(df: DataFrame, keys: Sequence[str], where: str = "true") -> DataFrame:
    """Return a one-row summary: the total row count, plus key and duplicate statistics for rows matching ``where``."""
    key_counts = df.groupBy(*keys).agg(
        F.expr("count(*) AS all_rows"), F.expr(f"count_if({where}) AS record_count")
    )
    return key_counts.selectExpr(
        "coalesce(sum(all_rows), 0) AS row_count",
        "coalesce(sum(record_count), 0) AS checked_rows",
        "count_if(record_count > 0) AS key_count",
        "count_if(record_count > 1) AS duplicate_keys",
        "coalesce(max(record_count), 0) AS max_record_count",
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], where: str = "true"
) -> DataFrame:
    """Return the duplicate keys among rows matching ``where``, with their ``record_count``."""
    return (
        df.filter(where)
        .groupBy(*keys)
        .agg(F.expr("count(*) AS record_count"))
        .filter("record_count > 1")
    )


def require_unique(
    df: DataFrame, keys: Sequence[str], dataset_name: str, where: str = "true"
) -> None:
    """Fail the run if the rows matching ``where`` contain duplicate keys."""
    enforce_rules(
        find_duplicate_keys(df, keys, where),
        {"one_row_per_key": "record_count = 1"},
        dataset_name,
    )

"""Ranking helpers for reports. ``order_by`` is a list of SQL sort keys, such as ``"net_sales_amount DESC"``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_n(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the top ``n`` rows in order, numbered from 1 in ``place``. ``order_by`` should break all ties.

    Each task keeps only its local top ``n`` rows, so the input may be of any size.
    """
    top_df = df.orderBy(*map(_sort_key, order_by)).limit(n)
    return top_df.selectExpr(
        f"row_number() OVER (ORDER BY {', '.join(order_by)}) AS place", "*"
    ).orderBy("place")


def rank_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort all rows and add their rank as ``place``. Ties share a rank and leave a gap after it.

    Intended for aggregated reports with one row per label, not for tables that grow with sales volume.
    """
    return df.selectExpr(
        "*", f"rank() OVER (ORDER BY {', '.join(order_by)}) AS place"
    ).orderBy("place")


def _sort_key(text: str) -> Column:
    expr = text.removesuffix(" DESC")
    return F.expr(expr).asc() if expr == text else F.expr(expr).desc()

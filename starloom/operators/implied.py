"""Reduce shuffle size by omitting values that can be derived from other columns in the row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pack_derived_columns(df: DataFrame, formulas: Mapping[str, str]) -> DataFrame:
    """Null out values that match their formula; wrap all others, including nulls, in a single-element array.

    Formulas are SQL expressions and may only reference columns that have no formula themselves.
    """
    dtypes, packed_columns = dict(df.dtypes), {}
    for name, sql in formulas.items():
        packed_columns[name] = F.expr(
            f"if({name} <=> try_cast({sql} AS {dtypes[name]}), NULL, array({name}))"
        )
    return df.withColumns(packed_columns)


def unpack_derived_columns(df: DataFrame, formulas: Mapping[str, str]) -> DataFrame:
    """Restore the columns packed by ``pack_derived_columns``."""
    unpacked_columns = {}
    for name, sql in formulas.items():
        dtype = df.schema[name].dataType.elementType.simpleString()
        unpacked_columns[name] = F.expr(
            f"if({name} IS NULL, try_cast({sql} AS {dtype}), {name}[0])"
        )
    return df.withColumns(unpacked_columns)

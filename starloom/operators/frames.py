"""Small helpers for shaping and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.functions.sql import literal, quoted, struct_of


class Tables(Protocol):
    """A lookup of tables by name, such as a stored warehouse, computed views or a plain dict."""

    def __getitem__(self, name: str) -> DataFrame: ...


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prepend_literal_columns(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend string literal columns that identify each result after a union."""
    return df.selectExpr(
        *(f"{literal(value)} AS {name}" for name, value in labels.items()), "*"
    )


def add_placeholder_rows(
    df: DataFrame, column: str, labels: Iterable[str]
) -> DataFrame:
    """Add one row per label, null in all other columns, so that every label appears in grouped results."""
    return union_by_name(
        [
            df,
            create_literal_df(
                df.sparkSession, ([label] for label in labels), f"{column} string"
            ),
        ]
    )


def combine_totals(*totals: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row without a join."""
    unioned = union_by_name(totals)
    return unioned.selectExpr(
        *(f"max({name}) AS {name}" for name in map(quoted, unioned.columns))
    )


def align_to_schema(df: DataFrame, schema: StructType, *extra_exprs: str) -> DataFrame:
    """Select and cast the columns of ``schema``, filling missing ones with nulls, then append ``extra_exprs``."""
    df_columns = set(df.columns)
    cast_exprs = (
        f"CAST({quoted(field.name) if field.name in df_columns else 'NULL'} AS {field.dataType.simpleString()})"
        f" AS {quoted(field.name)}"
        for field in schema
    )
    return df.selectExpr(*cast_exprs, *extra_exprs)


def add_optimizer_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pass ``columns`` through a single-row generator, leaving the data unchanged.

    The optimizer treats generator output as new attributes. It neither inlines their expressions
    into downstream filters nor assumes that the data is still partitioned by them.
    """
    if not columns:
        return df
    barrier_df = df.selectExpr(
        f"* EXCEPT ({', '.join(map(quoted, columns))})",
        f"inline(array({struct_of(columns)}))",
    )
    return barrier_df.selectExpr(*map(quoted, df.columns))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows as a local relation, which needs no tasks to read."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

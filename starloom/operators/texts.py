"""Pack several short string columns into one to reduce shuffle size.

Each string in a row has its own offset, length and padding, which take about as much space as a short label
itself. Packed values are equal if and only if all their parts are, so they can be compared and grouped.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from starloom.functions.sql import quoted

SEPARATOR = "char(31)"
NULL_SENTINEL = "char(30)"


def packed_column_names(prefix: str) -> tuple[str, str]:
    """Return the names of the delimited string column and the fallback array for values that cannot be split safely."""
    return f"{prefix}_joined", f"{prefix}_listed"


def pack_texts_sql(string_exprs: Iterable[str], prefix: str) -> list[str]:
    """Build SQL that packs ``string_exprs`` into the two packed columns for ``prefix``."""
    array_sql, (joined_column, array_column) = (
        f"array({', '.join(string_exprs)})",
        packed_column_names(prefix),
    )
    concat_sql = f"concat_ws(' ', {array_sql})"
    is_splittable = f"is_valid_utf8({concat_sql}) AND NOT contains({concat_sql}, {SEPARATOR}) AND NOT contains({concat_sql}, {NULL_SENTINEL})"
    return [
        f"if({is_splittable}, array_join({array_sql}, {SEPARATOR}, {NULL_SENTINEL}), NULL) AS {joined_column}",
        f"if({is_splittable}, NULL, {array_sql}) AS {array_column}",
    ]


def pack_texts(df: DataFrame, columns: Sequence[str], prefix: str) -> DataFrame:
    """Replace the string ``columns`` with the packed columns for ``prefix``."""
    return df.selectExpr("*", *pack_texts_sql(map(quoted, columns), prefix)).drop(
        *columns
    )


def unpack_texts(df: DataFrame, columns: Iterable[str], prefix: str) -> DataFrame:
    """Replace the packed columns for ``prefix`` with the original strings, named by ``columns``."""
    joined_column, array_column = packed_column_names(prefix)
    split_df = df.selectExpr(
        f"* EXCEPT ({joined_column})",
        f"split({joined_column}, {SEPARATOR}) AS {joined_column}",
    )
    string_exprs = (
        f"coalesce(nullif({joined_column}[{index}], {NULL_SENTINEL}), {array_column}[{index}]) AS {quoted(column)}"
        for index, column in enumerate(columns)
    )
    return split_df.selectExpr(
        f"* EXCEPT ({joined_column}, {array_column})", *string_exprs
    )

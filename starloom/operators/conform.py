"""Rename and cast raw columns to match a declared schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starloom.functions.casts import lenient_cast
from starloom.functions.sql import quoted


def conform(
    raw_df: DataFrame,
    columns: Mapping[str, str],
    renamed: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select and cast exactly ``columns`` (name to type), keeping every row. Supports streaming DataFrames.

    Columns are matched by name, ignoring case and underscores, unless overridden by ``renamed``
    (raw name to target name). Unparseable values become null. Missing columns are filled with
    nulls, because JSON has no field for a column that is always null.
    """
    targets = {_normalize_name(name): name for name in columns} | {
        _normalize_name(old): new for old, new in (renamed or {}).items()
    }
    sources = {
        targets[_normalize_name(name)]: (quoted(name), dtype)
        for name, dtype in raw_df.dtypes
        if _normalize_name(name) in targets
    }

    def build_cast_expr(name: str, target_type: str) -> str:
        raw_expr, raw_type = sources.get(name, ("NULL", "void"))
        return f"{lenient_cast(raw_expr, raw_type, target_type)} AS {quoted(name)}"

    return raw_df.selectExpr(
        *(build_cast_expr(name, target_type) for name, target_type in columns.items())
    )


def _normalize_name(name: str) -> str:
    return name.replace("_", "").lower()

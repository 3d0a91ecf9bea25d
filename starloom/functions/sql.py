"""Quoting and escaping for SQL identifiers and literals.

Wide projections are written as SQL fragments: they read like the table definitions they come
from, and one ``selectExpr`` needs far fewer Py4J calls than the equivalent ``Column`` tree.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | datetime) -> str:
    """Return a SQL literal for a string or a time-zone-aware datetime."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_LTZ '{value.isoformat()}'"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def struct_of(columns: Iterable[str]) -> str:
    """Return SQL for a struct of ``columns``. Structs compare field by field with null-safe equality."""
    return f"struct({', '.join(map(quoted, columns))})"

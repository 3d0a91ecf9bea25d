"""Deterministic hash-based surrogate keys that are stable across runs and executors."""

from __future__ import annotations

from starloom.functions.sql import literal

KEY_SEPARATOR = "|"


def surrogate_key(*parts: str, namespace: str | None = None) -> str:
    """Return SQL for the lowercase hex SHA-256 of ``namespace|part|part``.

    Parts are column names or SQL expressions. Nulls are treated as empty strings, and timestamps are
    formatted in UTC without trailing zeros. The namespace prevents key collisions between tables.
    """
    prefix = literal(namespace + KEY_SEPARATOR if namespace else "")
    string_parts = ", ".join(f"CAST({part} AS string)" for part in parts)
    return f"sha2({prefix} || array_join(array({string_parts}), {literal(KEY_SEPARATOR)}, ''), 256)"

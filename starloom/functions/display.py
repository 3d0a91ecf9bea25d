"""Display helpers for dashboards: null-safe labels and safe division."""

from __future__ import annotations

from starloom.functions.sql import literal

UNKNOWN = "Unknown"


def text_or_default(expr: str, default: str = UNKNOWN) -> str:
    """Return SQL for ``expr`` as a string, or ``default`` if null. Empty and padded strings are unchanged."""
    return f"coalesce(CAST({expr} AS string), {literal(default)})"


def full_name(*parts: str) -> str:
    """Return SQL that joins the non-null parts with spaces and trims the result; null if it is empty."""
    return f"nullif(trim(concat_ws(' ', {', '.join(parts)})), '')"


def safe_divide(dividend: str, divisor: str) -> str:
    """Return SQL for the quotient as a double; null when the divisor is 0 or null."""
    return f"try_divide(CAST({dividend} AS double), CAST({divisor} AS double))"

"""Date keys, and timestamp conversion between Spark and Python independent of the local time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def date_key(expr: str) -> str:
    """Return SQL for the UTC day of a date or timestamp as a yyyyMMdd integer."""
    return f"(year({expr}) * 10000 + month({expr}) * 100 + day({expr}))"


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds, as returned by ``unix_micros``, to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)

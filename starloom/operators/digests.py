"""Convert hex digests to binary to halve their size in shuffles and sorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pack_digests(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move each column's lowercase hex values to a binary ``<column>_bytes`` column, leaving other values unchanged."""
    packed = {}
    for name in columns:
        is_hex = F.lower(F.hex(F.unhex(name))).eqNullSafe(F.col(name))
        packed |= {
            name: F.when(~is_hex, F.col(name)),
            f"{name}_bytes": F.when(is_hex, F.unhex(name)),
        }
    return rows.withColumns(packed) if packed else rows


def unpack_digests(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reverse ``pack_digests``, restoring the original string columns."""
    unpacked = {
        name: F.coalesce(name, F.lower(F.hex(f"{name}_bytes"))) for name in columns
    }
    return (
        rows.withColumns(unpacked).drop(*(f"{name}_bytes" for name in columns))
        if unpacked
        else rows
    )

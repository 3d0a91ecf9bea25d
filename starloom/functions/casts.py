"""Lenient casts for dirty input. Unparseable values become null and are left to row-level validation."""

from __future__ import annotations

from pyspark.sql.types import DecimalType

# A double below 10^12 has a rounding error of less than 0.001 after one multiplication.
SAFE_DIGITS = 12
# An ISO 8601 date with a four-digit year and an optional time and UTC offset.
ISO_TIME = r"^\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?\z"


def lenient_cast(expr: str, source_type: str, target_type: str) -> str:
    """Return SQL that casts ``expr``. Decimals round half up; timestamps without a time zone are UTC."""
    if source_type == target_type:
        return expr
    if target_type == "timestamp":
        return _parse_iso_timestamp(f"trim(CAST({expr} AS string))")
    if source_type == "double" and target_type.startswith("decimal"):
        precision, scale = (
            target_type.removeprefix("decimal(").removesuffix(")").split(",")
        )
        return _round_to_decimal(expr, DecimalType(int(precision), int(scale)))
    return f"try_cast({expr} AS {target_type})"


def _parse_iso_timestamp(expr: str) -> str:
    """Return SQL that parses ``expr`` as a timestamp only if it matches ``ISO_TIME``.

    A plain cast would also accept a bare year, a six-digit year, a time zone name, or a time
    without a date, which defaults to today.
    """
    return f"CASE WHEN {expr} RLIKE r'{ISO_TIME}' THEN try_cast({expr} AS timestamp_ltz) END"


def _round_to_decimal(expr: str, target_type: DecimalType) -> str:
    """Return SQL equivalent to Spark's double-to-decimal cast at about half the cost.

    The built-in cast formats each double as a string to get its decimal digits. Only very large
    values and those near a rounding tie need that; all others are scaled and rounded arithmetically.
    """
    digits = min(SAFE_DIGITS, target_type.precision - 1)
    scaled = f"({expr} * 1E{target_type.scale})"
    is_safe_to_round = (
        f"abs({scaled}) < 1E{digits} AND abs({scaled} - rint({scaled})) < 0.49D"
    )
    rounded = f"CAST(bigint(rint({scaled})) AS decimal({digits + 1})) * 1E-{target_type.scale}BD"
    sql_type = target_type.simpleString()
    return f"CASE WHEN {is_safe_to_round} THEN CAST({rounded} AS {sql_type}) ELSE try_cast({expr} AS {sql_type}) END"

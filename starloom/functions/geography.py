"""Latitude and longitude from base64 geography points, decoded by built-in functions alone."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Byte layout of a point. Numbers are little-endian, and only WGS 84 coordinates are understood.
SRID_OFFSET = 0
LATITUDE_OFFSET = 6
LONGITUDE_OFFSET = 14
POINT_BYTES = 22
WGS_84 = 4326


def with_coordinates(rows: DataFrame, point: str) -> DataFrame:
    """Add ``latitude`` and ``longitude`` from the text column ``point``; both are null if it is undecodable.

    The text must be ASCII and correctly padded; characters outside the base64 alphabet are skipped.
    """
    letters = rows.selectExpr(
        "*",
        f"regexp_replace({point}, '[^A-Za-z0-9+/]+', '') AS point_digits",
        f"regexp_count(regexp_extract(reverse({point}), '^[^A-Za-z0-9+/]*', 0), '=') AS point_padding",
    )
    well_formed = (
        f"octet_length({point}) = length({point})"
        f" AND length(point_digits) * 6 >= {POINT_BYTES * 8}"
        " AND pmod(-length(point_digits), 4) <= least(point_padding, 2)"
    )
    decoded = letters.selectExpr(
        "*", f"CASE WHEN {well_formed} THEN unbase64(point_digits) END AS point_bytes"
    )
    is_wgs_84 = f"{_decode_little_endian('point_bytes', SRID_OFFSET, 4)} = {WGS_84}"
    bits = decoded.selectExpr(
        "*",
        f"CASE WHEN {is_wgs_84} THEN {_decode_little_endian('point_bytes', LATITUDE_OFFSET, 8)} END AS latitude_bits",
        f"CASE WHEN {is_wgs_84} THEN {_decode_little_endian('point_bytes', LONGITUDE_OFFSET, 8)} END AS longitude_bits",
    )
    return bits.selectExpr(
        "* EXCEPT (point_digits, point_padding, point_bytes, latitude_bits, longitude_bits)",
        f"{_decode_ieee_754('latitude_bits')} AS latitude",
        f"{_decode_ieee_754('longitude_bits')} AS longitude",
    )


def _decode_little_endian(binary: str, offset: int, width: int) -> str:
    most_significant_first = ", ".join(
        f"substring({binary}, {at}, 1)" for at in range(offset + width, offset, -1)
    )
    return f"CAST(conv(hex(concat({most_significant_first})), 16, -10) AS bigint)"


def _decode_ieee_754(bits: str) -> str:
    """The double with the given bit pattern. Every step is exact, as it only scales by a power of two."""
    exponent = f"(shiftright({bits}, 52) & 2047)"
    fraction = f"({bits} & {2**52 - 1})"
    return f"""if({bits} < 0, -1D, 1D) * CASE {exponent}
        WHEN 2047 THEN if({fraction} = 0, double('Infinity'), double('NaN'))
        WHEN 0 THEN {fraction} * pow(2, -1074)
        ELSE ({fraction} + {2**52}) * pow(2, {exponent} - 1075) END"""

"""Tests for casts, keys, display labels and the geography and XML decoders, using synthetic data."""

import base64
import hashlib
import math
import random
import struct
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest

from starloom.functions.casts import lenient_cast
from starloom.functions.dates import date_key
from starloom.functions.display import full_name, text_or_default, safe_divide
from starloom.functions.geography import with_coordinates
from starloom.functions.keys import surrogate_key
from starloom.functions.sql import literal, quoted
from starloom.functions.xml_fields import with_child_texts
from starloom.operators.frames import create_literal_df
from starloom.silver.demographics import FIELDS, with_demographics
from tests.archives import make_demographics_xml, encode_geography_point
from tests.comparison import to_sorted_rows


def evaluate(spark, expression, data_type, values):
    """Evaluate the SQL ``expression`` with ``values`` as column ``v`` and return the results in input order."""
    df = create_literal_df(
        spark, enumerate(values), f"n int, v {data_type}"
    ).selectExpr("n", f"{expression} AS result")
    return [result for _, result in to_sorted_rows(df)]


def test_timestamp_cast_normalizes_to_utc_and_returns_null_for_invalid_input(spark):
    instant = datetime(2023, 6, 7, 10, 16, 4, 416000, timezone.utc)
    valid = [
        "2023-06-07T10:16:04.416Z",
        "2023-06-07T05:16:04.416-05:00",
        "2023-06-07 10:16:04.416",
    ]
    invalid = [
        None,
        "",
        "n/a",
        "2023-02-30T00:00:00.000Z",
        "07/06/2023",
        "2023",
        "10:16:04",
        "Z",
    ]
    invalid += ["12345-6-7", "2023-06-07 1:2:3 EST", "+250000-01-01T00:00:00.000Z"]
    parsed = evaluate(
        spark, lenient_cast("v", "string", "timestamp"), "string", valid + invalid
    )
    assert parsed == [instant] * len(valid) + [None] * len(invalid)


@pytest.mark.parametrize(("precision", "scale"), [(18, 4), (10, 4), (18, 6)])
def test_double_to_decimal_cast_rounds_decimal_representation_half_up(
    spark, precision, scale
):
    rng = random.Random(precision + scale)
    numbers = [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(-5, 16), rng.randint(3, 8))
        for _ in range(4000)
    ]
    numbers += [
        float(f"{integer_part}.{'0' * scale}5") for integer_part in range(-50, 50)
    ] + [math.nan, math.inf, -0.0]

    def to_expected_decimal(number):
        if not math.isfinite(number):
            return None
        rounded = Decimal(repr(number)).quantize(
            Decimal(1).scaleb(-scale), ROUND_HALF_UP
        )
        return rounded if abs(rounded) < 10 ** (precision - scale) else None

    cast_expr = lenient_cast("v", "double", f"decimal({precision},{scale})")
    assert evaluate(spark, cast_expr, "double", numbers) == [
        to_expected_decimal(number) for number in numbers
    ]


def test_integer_cast_returns_null_on_overflow(spark):
    assert evaluate(
        spark, lenient_cast("v", "bigint", "int"), "bigint", [2**31 - 1, 2**31]
    ) == [2**31 - 1, None]


def test_surrogate_key_hashes_namespace_and_parts(spark):
    timestamps = [
        datetime(2023, 1, 2, 3, 4, 5, micros, timezone.utc) for micros in (0, 120000)
    ] + [None]
    hash_inputs = [
        "dim_x|7|2023-01-02 03:04:05",
        "dim_x|7|2023-01-02 03:04:05.12",
        "dim_x|7|",
    ]
    keys = evaluate(
        spark, surrogate_key("7", "v", namespace="dim_x"), "timestamp", timestamps
    )
    assert keys == [hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs]


def test_date_key_uses_utc_date(spark):
    late_evening = datetime.fromisoformat("2023-12-31T22:00:00-05:00").astimezone(
        timezone.utc
    )
    assert evaluate(spark, date_key("v"), "timestamp", [late_evening, None]) == [
        20240101,
        None,
    ]


def test_text_or_default_replaces_only_nulls(spark):
    assert evaluate(spark, text_or_default("v"), "string", [None, "", " a "]) == [
        "Unknown",
        "",
        " a ",
    ]
    assert evaluate(spark, text_or_default("v"), "boolean", [True, False, None]) == [
        "true",
        "false",
        "Unknown",
    ]


def test_full_name_skips_missing_parts(spark):
    assert evaluate(
        spark, full_name("v", "NULL", "v"), "string", ["Ylva", " ", None]
    ) == ["Ylva Ylva", None, None]


def test_safe_divide_returns_null_for_zero_or_null_divisor(spark):
    assert evaluate(spark, safe_divide("1", "v"), "int", [4, 0, None]) == [
        0.25,
        None,
        None,
    ]


def test_sql_literals_and_identifiers_are_escaped(spark):
    text = "it's a \\ `mess`"
    assert spark.sql(f"SELECT {literal(text)} AS {quoted(text)}").first().asDict() == {
        text: text
    }


def test_geography_point_decoding_matches_standard_library(spark):
    rng = random.Random(1)
    valid_point = encode_geography_point(47.61, -122.33)
    encoded_points = [
        encode_geography_point(
            rng.uniform(-200, 200), rng.uniform(-1, 1) * 10.0**exponent
        )
        for exponent in range(-320, 300)
    ]
    encoded_points += [
        encode_geography_point(math.nan, -math.inf),
        encode_geography_point(-0.0, 5e-324),
        encode_geography_point(1, 2, srid=3857),
        None,
        "",
        "***",
    ]
    # Deliberately malformed points.
    encoded_points += [
        valid_point[:20],
        valid_point.rstrip("="),
        valid_point[:-1],
        f"{valid_point[:9]}\n !{valid_point[9:]}",
        valid_point + "é",
        valid_point[:-2] + "AAAAAA",
    ]

    def decode_with_stdlib(encoded):
        try:
            srid, _, *coordinates = struct.unpack_from(
                "<IHdd", base64.b64decode(encoded)
            )
        except (TypeError, ValueError, struct.error):
            return [None, None]
        return coordinates if srid == 4326 else [None, None]

    decoded_df = with_coordinates(
        create_literal_df(spark, enumerate(encoded_points), "n int, text string"),
        "text",
    )
    assert repr([pair for _, _, *pair in to_sorted_rows(decoded_df)]) == repr(
        [decode_with_stdlib(encoded) for encoded in encoded_points]
    )


def test_demographics_are_cast_and_unparseable_values_become_null(spark):
    # Synthetic people; several documents are deliberately malformed.
    cases = [
        (
            make_demographics_xml(
                TotalPurchaseYTD="1.00005",
                BirthDate="1981-02-05Z",
                TotalChildren="2",
                HomeOwnerFlag="1",
            ),
            {
                "total_purchase_ytd": Decimal("1.0001"),
                "birth_date": date(1981, 2, 5),
                "total_children": 2,
                "home_owner_flag": True,
            },
        ),
        (make_demographics_xml(HomeOwnerFlag="yes"), {"home_owner_flag": False}),
        (
            make_demographics_xml(
                BirthDate="1981-02-05",
                DateFirstPurchase="2021-02-30Z",
                TotalChildren="3000000000",
            ),
            {},
        ),
        (
            make_demographics_xml(Occupation=" R&amp;D ", Education="<![CDATA[<A>]]>"),
            {"occupation": "R&D", "education": "<A>"},
        ),
        (
            make_demographics_xml(
                Gender="",
                gender="F",
                Family="<MaritalStatus>M</MaritalStatus>",
                Education=" ",
            ),
            {},
        ),
        (
            make_demographics_xml(Gender="</Gender><Gender>F</Gender><Gender>M"),
            {"gender": "F"},
        ),
        (
            '<p:IndividualSurvey xmlns:p="urn:x"><p:Gender>F</p:Gender></p:IndividualSurvey>',
            {"gender": "F"},
        ),
        (
            '<?xml version="1.0" encoding="UTF-16"?>'
            + make_demographics_xml(Gender="é"),
            {"gender": "é"},
        ),
        ("<Other><Gender>F</Gender></Other>", {}),
        (make_demographics_xml(Gender="F")[:-3], {}),
        ("", {}),
        (None, {}),
    ]
    people_df = create_literal_df(
        spark, enumerate(document for document, _ in cases), "n int, xml string"
    )
    rows = to_sorted_rows(with_demographics(people_df, "xml"), ["n", *FIELDS])
    actual = [
        {
            name: value
            for name, value in zip(FIELDS, row[1:], strict=True)
            if value is not None
        }
        for row in rows
    ]
    assert actual == [fields for _, fields in cases]


def test_large_xml_document_is_parsed_without_truncation(spark):
    df = create_literal_df(
        spark,
        [(f"<R>{'<C>x</C>' * 50_000}<A>{'&amp;' * 50_000}</A></R>",)],
        "xml string",
    )
    assert to_sorted_rows(
        with_child_texts(df, "xml", "R", {"a": "A", "b": "B"}), ["a", "b"]
    ) == [("&" * 50_000, None)]

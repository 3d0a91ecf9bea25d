"""Test that packed strings round-trip unchanged and that distinct inputs never collide."""

from itertools import product

from starloom.operators.texts import pack_texts, packed_column_names, unpack_texts

# Synthetic edge cases, including control characters and a two-byte character split into invalid UTF-8 bytes.
TEXTS = [
    None,
    b"",
    b" ",
    "Décor".encode(),
    b"\x1f",
    b"a\x1fb",
    b"\x1e",
    b"\x00",
    b"\xc3",
    b"\xa9",
]


def test_pack_texts_round_trips_without_collisions(spark):
    pairs = list(product(TEXTS, repeat=2))
    df = spark.createDataFrame(pairs, "a binary, b binary").selectExpr(
        "string(a) AS a", "string(b) AS b"
    )
    packed_df = pack_texts(df, ["a", "b"], "both")
    assert packed_df.columns == [
        *packed_column_names("both")
    ] and packed_df.distinct().count() == len(pairs)
    unpacked_df = unpack_texts(packed_df, ["a", "b"], "both").selectExpr(
        "binary(a)", "binary(b)"
    )
    assert [tuple(row) for row in unpacked_df.collect()] == pairs

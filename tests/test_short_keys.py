"""Surrogate keys are shuffled in compact form, as the timestamps they were derived from."""

import hashlib

from starloom.gold.dimensions import PRODUCT


def test_short_key_omits_hash_and_restores_original_key(spark):
    key_parts = ("0|2024-01-02 03:04:05.5", "1|inferred")
    hashed_keys = [
        hashlib.sha256(f"dim_product|{part}".encode()).hexdigest() for part in key_parts
    ]
    keys = [*hashed_keys, "set by hand", None, "without a time"]
    timestamps = [
        "2024-01-02 03:04:05.5",
        "1900-01-01",
        "2024-01-01",
        "2024-01-01",
        None,
    ]
    versions_df = spark.createDataFrame(
        list(zip(range(5), keys, timestamps, strict=True)),
        "product_id bigint, product_key string, changed string",
    ).selectExpr("*", "timestamp(changed) AS modified_at")

    short_keys_df = versions_df.selectExpr("product_id", *PRODUCT.short_key)
    assert [row.product_key for row in short_keys_df.collect()] == [
        None,
        None,
        *keys[2:],
    ]
    assert [
        tuple(row) for row in PRODUCT.with_full_key(short_keys_df).collect()
    ] == list(enumerate(keys))

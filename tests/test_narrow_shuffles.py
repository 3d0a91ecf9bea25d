"""Check which columns are shuffled by jobs on a persisted star schema when broadcast joins are disabled."""

import pytest

from starloom.gold.dimensions import CUSTOMER
from starloom.gold.fact import (
    DIMENSION_KEYS,
    FACT,
    GRAIN,
    _resolve_dimension_keys,
    fact_rows,
)
from starloom.gold.promotion import PROMOTION
from starloom.marts.order_lines import order_line_mart
from starloom.plans.on_demand import STAR_SCHEMA, OnDemandTables
from starloom.silver.tables import ORDER_DETAIL, ORDER_HEADER
from starloom.validation.star_schema import fact_measures, key_resolution
from tests.shuffles import get_plan_text, get_shuffled_columns


@pytest.fixture(scope="module")
def tables(spark, sample_archive):
    stored_tables = OnDemandTables(spark.newSession(), sample_archive).store(
        *STAR_SCHEMA
    )
    stored_tables.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return stored_tables


def test_order_lines_join_product_before_adding_customer_labels(tables):
    shuffles = get_shuffled_columns(order_line_mart(tables))
    customer_label_shuffles = [
        columns
        for columns in shuffles
        if {"sales_order_id", "customer_name"} <= columns
    ]
    assert customer_label_shuffles and all(
        {"product_name", "product_key_time"} <= columns
        for columns in customer_label_shuffles
    )


def test_validation_shuffles_keys_as_bytes_and_amounts_as_differences(tables):
    assert any(
        "key_bytes" in columns
        for columns in get_shuffled_columns(key_resolution(tables))
    )
    assert not any(
        {"gross", "sales_amount"} <= columns
        for columns in get_shuffled_columns(fact_measures(tables))
    )


def get_shuffles_before_customer_labels(tables):
    shuffles = get_shuffled_columns(order_line_mart(tables))
    return [
        columns
        for columns in shuffles
        if "sales_order_id" in columns and "customer_name" not in columns
    ]


def test_product_labels_stay_packed_through_customer_join(tables):
    shuffled_columns = set().union(*get_shuffles_before_customer_labels(tables))
    assert (
        "dim_product_joined" in shuffled_columns
        and not {"product_name", "product_color"} & shuffled_columns
    )


def test_fact_load_shuffles_only_overridden_promotion_keys(tables):
    key_expr = "if(special_offer_id = 1, 'set by hand', promotion_key) AS promotion_key"
    modified_tables = tables.several(
        [*DIMENSION_KEYS, ORDER_HEADER.name, ORDER_DETAIL.name]
    )
    modified_tables[PROMOTION] = tables[PROMOTION].selectExpr(
        "special_offer_id", key_expr
    )
    overridden_keys_df = (
        _resolve_dimension_keys(modified_tables)
        .selectExpr("explode(promotion_key)")
        .dropna()
        .distinct()
    )
    assert [tuple(row) for row in overridden_keys_df.collect()] == [("set by hand",)]
    keys = set(
        fact_rows(modified_tables).select("special_offer_id", "promotion_key").collect()
    )
    assert {(1, "set by hand")} < keys <= set(modified_tables[PROMOTION].collect())


def test_discounts_and_dates_use_compact_encoding_and_preserve_out_of_range_values(
    tables,
):
    assert all(
        {"short_discount", "due_distance"} <= columns
        for columns in get_shuffles_before_customer_labels(tables)
    )
    edge_values = {
        "discount_amount": "1e30BD",
        "due_date_key": "-2147483647",
        "ship_date_key": "NULL",
    }
    override_exprs = (
        f"if(sales_order_id % 2 = 0, {value}, {name}) AS {name}"
        for name, value in edge_values.items()
    )
    fact_df = tables[FACT].selectExpr(
        f"* EXCEPT ({', '.join(edge_values)})", *override_exprs
    )
    mart_df = order_line_mart(tables.several(STAR_SCHEMA) | {FACT: fact_df})
    assert sorted(mart_df.select(*GRAIN, *edge_values).collect()) == sorted(
        fact_df.select(*GRAIN, *edge_values).collect()
    )


def test_history_packs_string_columns_of_joined_states_before_shuffle(tables):
    shuffles = get_shuffled_columns(CUSTOMER.history(tables))
    assert not any({"first_name", "city"} <= columns for columns in shuffles)
    assert "dim_customer_joined" in get_plan_text(CUSTOMER.history(tables))


def test_customer_labels_are_packed_for_order_line_join(tables):
    shuffles = get_shuffled_columns(order_line_mart(tables))
    (customer_columns,) = (
        columns
        for columns in shuffles
        if "customer_id" in columns and "sales_order_id" not in columns
    )
    assert (
        "dim_customer_joined" in customer_columns
        and not {"education", "city", "customer_city"} & customer_columns
    )

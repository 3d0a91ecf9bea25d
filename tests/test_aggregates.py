"""Test that aggregate marts produce exact counts while keeping hash tables and shuffles small."""

import re

import pytest

from starloom.marts.aggregates import PRODUCTS, AggregateMart
from starloom.marts.measures import SUMS
from starloom.reports.datasets import categories
from tests.shuffles import get_plan_text

METRIC_COLUMNS = (
    "order_line_count",
    "order_count",
    "customer_count",
    "net_sales_amount",
)
EXPECTED = {1: (5, 4, 2, 10), 2: (1, 1, 1, 2), None: (2, 1, 1, 4)}


@pytest.fixture
def lines(spark):
    ids = [
        (1, 7, 1),
        (1, 7, 1),
        (1, 7, 2),
        (1, 8, 3),
        (1, None, 4),
        (2, 7, 1),
        (None, 7, 1),
        (None, 7, None),
    ]
    df = spark.createDataFrame(
        ids, "product_id bigint, customer_id bigint, sales_order_id bigint"
    )
    return df.selectExpr("*", "product_id AS label", *(f"2 AS {name}" for name in SUMS))


def collect_metrics(mart_df):
    return {
        row[0]: tuple(row[name] for name in METRIC_COLUMNS) for row in mart_df.collect()
    }


def test_product_mart_avoids_line_level_hash_aggregation(lines):
    mart_df = AggregateMart("by_product", ("product_id",)).build(lines)
    assert not re.search(r"Keys \[\d+\]: .*customer_id", get_plan_text(mart_df))
    assert collect_metrics(mart_df) == EXPECTED


def test_sums_amounts_separately_from_distinct_counts(lines):
    mart_df = AggregateMart("by_label", ("label",)).build(lines)
    assert re.search(r"null else sales_order_id", get_plan_text(mart_df))
    assert collect_metrics(mart_df) == EXPECTED


def test_category_report_sums_amounts_separately_from_product_count(lines):
    products_df = lines.selectExpr(
        "'Garden' AS product_category_name", "product_id", "3 AS order_count", *SUMS
    )
    ranking_df = categories({PRODUCTS.name: products_df})
    assert re.search(r"null else product_id", get_plan_text(ranking_df))
    assert [
        (row.product_count, row.order_count, row.net_sales_amount)
        for row in ranking_df.collect()
    ] == [(2, 24, 16)]

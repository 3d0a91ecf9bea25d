"""Check that query plans scale to large, skewed tables."""

import re

import pytest

from starloom.gold.fact import get_order_lines
from starloom.gold.promotion import PROMOTION
from starloom.operators.joins import join_as_of, join_lookup, filter_by_keys
from starloom.operators.latest import get_latest_records
from starloom.queries import analysis, gold, reports
from starloom.session import configure_session
from starloom.silver.tables import ORDER_DETAIL

ROW_COUNT = 60_000
HOT_KEY_EXPR = "if(id % 3 = 0, 0, id) AS key"


@pytest.fixture
def large(spark):
    """Return a session that simulates large tables with low AQE size thresholds and auto-broadcast disabled."""
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def make_range_df(session, *columns):
    return session.range(0, ROW_COUNT, numPartitions=8).selectExpr(*columns)


def test_lookup_join_splits_hot_key_even_when_lookup_table_is_aggregated(
    large, plan_of
):
    lookup_df = make_range_df(large, "id AS key").groupBy("key").count()
    joined_df = join_lookup(
        make_range_df(large, HOT_KEY_EXPR, "md5(string(id)) AS payload"),
        lookup_df,
        ["key"],
    )
    assert joined_df.toArrow().num_rows == ROW_COUNT
    assert "skew=true" in plan_of(joined_df)


def test_as_of_join_splits_hot_key(large, plan_of):
    events_df = make_range_df(
        large,
        HOT_KEY_EXPR,
        "md5(string(id)) AS payload",
        "timestamp_seconds(id) AS happened_at",
    )
    history_df = make_range_df(
        large,
        "id AS key",
        "id AS v",
        "timestamp_seconds(id) AS start_at",
        "timestamp(NULL) AS end_at",
    )
    joined_df = join_as_of(events_df, history_df, "key", "happened_at", ["v"])
    assert joined_df.toArrow()["v"].null_count == 0
    assert "skew=true" in plan_of(joined_df)


def test_filtered_hot_key_is_deduplicated_across_multiple_tasks(large, plan_of):
    versions_df = make_range_df(large, HOT_KEY_EXPR, "md5(string(id)) AS version")
    latest_df = get_latest_records(
        filter_by_keys(versions_df, make_range_df(large, "id * 2 AS key")),
        ["key"],
        order=["version"],
    )
    assert latest_df.toArrow().num_rows == ROW_COUNT // 3 + 1
    plan = plan_of(latest_df)
    assert plan.index("Exchange") < plan.index(", Partial") < plan.index("skew=true")


def test_order_lines_are_partially_deduplicated_before_shuffle_and_use_skew_join(
    large, plan_of
):
    id_exprs = (
        f"id * 7 AS {name}"
        for name in (
            "sales_order_detail_id",
            "product_id",
            "special_offer_id",
            "record_no",
        )
    )
    amount_exprs = (
        f"CAST(id AS decimal(18,4)) AS {name}"
        for name in ("unit_price", "unit_price_discount", "line_total")
    )
    timestamp_exprs = (
        f"timestamp_seconds(id) AS {name}"
        for name in ("modified_at", "extracted_at", "ingestion_time")
    )
    other_exprs = (
        "if(id % 3 = 0, 0, id) AS sales_order_id",
        "1 AS order_quantity",
        "md5(string(id)) AS source_file_name",
    )
    tables = {
        ORDER_DETAIL.name: make_range_df(
            large, *id_exprs, *amount_exprs, *timestamp_exprs, *other_exprs
        ),
        PROMOTION: make_range_df(
            large, "id AS special_offer_id", "string(id) AS promotion_key"
        ),
    }
    lines_df = get_order_lines(
        make_range_df(
            large, "id AS sales_order_id", "timestamp_seconds(id) AS order_modified_at"
        ),
        tables,
    )
    assert lines_df.toArrow().num_rows == ROW_COUNT
    plan = plan_of(lines_df)
    assert re.search(
        r"Exchange .*sales_order_detail_id.*\n.*WindowGroupLimit .*Partial", plan
    )
    assert re.search(r"Join\(skew=true\) \[sales_order_id", plan)


@pytest.mark.parametrize(
    "query",
    [
        gold.stg_dim_customer,
        gold.product_asof_lookup,
        reports.report_top_segments,
        analysis.highest_discount_products,
    ],
)
def test_queries_use_only_equi_joins(spark, sample_archive, plan_of, query):
    plan = plan_of(query(spark, sample_archive))
    assert "Join" in plan and "Cartesian" not in plan and "NestedLoop" not in plan


def test_report_scans_only_required_tables_and_columns(spark, sample_archive, plan_of):
    plan = plan_of(reports.report_categories(spark, sample_archive), "formatted")
    scan_details = " ".join(
        line
        for line in plan.splitlines()
        if line.startswith(("Location", "ReadSchema", "PushedFilters"))
    )
    assert "raw_product" in scan_details and "IsNotNull(productid)" in scan_details
    assert not [
        name
        for name in ("raw_person", "raw_territory", "carriertrackingnumber", "rowguid")
        if name in scan_details
    ]

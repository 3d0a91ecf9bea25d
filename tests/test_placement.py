"""Operations on the same key share one shuffle, while hot keys are salted across multiple tasks."""

import pytest

from starloom.gold.fact import get_order_lines
from starloom.gold.promotion import PROMOTION
from starloom.marts.aggregates import AGGREGATE_MARTS, build_mart
from starloom.marts.measures import SUMS, aggregate_measures
from starloom.marts.order_lines import ORDER_LINES
from starloom.operators.changes import compute_changes
from starloom.operators.implied import unpack_derived_columns, pack_derived_columns
from starloom.operators.joins import join_as_of
from starloom.operators.placement import SALT_COLUMN, find_hot_keys
from starloom.operators.snapshots import EntityPart, states_over_time
from starloom.reports.metrics import BUSINESS_MEASURES, measures_by_dimension
from starloom.session import materialize, configure_session
from starloom.silver.tables import ORDER_DETAIL
from starloom.sources.merge import build_updated_partitions, merge_snapshot
from starloom.sources.table import Table
from tests.shuffles import get_shuffled_columns

ROW_COUNT = 36_000
# The null key and the zero key each account for a third of the rows.
SKEWED_KEY_EXPR = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id DIV 12 END"
RECENCY_EXPRS = (
    "timestamp_seconds(id) AS modified_at",
    "timestamp_seconds(id % 2) AS extracted_at",
    "id AS record_no",
)


@pytest.fixture(scope="module")
def session(spark):
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def order_lines(session):
    label_columns = {
        name for mart in AGGREGATE_MARTS.values() for name in mart.keys
    } - {"product_id"}
    orders_df = make_range_df(
        session,
        "id",
        f"{SKEWED_KEY_EXPR} AS customer_id",
        "explode(array(0, 0, 1)) AS line",
    )
    return materialize(
        orders_df.selectExpr(
            "id AS sales_order_id",
            "customer_id",
            "DATE '2024-01-02' AS order_date",
            "line * (id % 50) AS product_id",
            *(f"string(id % 2) AS {name}" for name in label_columns),
            *(f"id % 7 + line AS {name}" for name in SUMS),
        )
    )


def make_range_df(session, *columns, count=ROW_COUNT):
    return session.range(0, count, numPartitions=4).selectExpr(*columns)


def count_column_shuffles(df, column):
    return sum(column in columns for columns in get_shuffled_columns(df))


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_only_hot_keys_are_salted(session):
    df = make_range_df(session, "id", f"{SKEWED_KEY_EXPR} AS key")
    bucket_counts_df = (
        find_hot_keys(df, "key").placed(df, "id").groupBy("key", SALT_COLUMN).count()
    )
    assert {
        key
        for key, count in bucket_counts_df.groupBy("key").count().collect()
        if count > 1
    } == {0, None}
    assert bucket_counts_df.filter(f"count > {ROW_COUNT / 8}").isEmpty()
    assert (
        not find_hot_keys(df, "id").pieces
        and not find_hot_keys(df.limit(0), "key").pieces
    )


def test_salted_as_of_join_shuffles_history_once(session):
    events_df = make_range_df(
        session,
        "id",
        f"{SKEWED_KEY_EXPR} AS key",
        "timestamp_seconds(id % 4 - 1) AS at",
    )
    interval_exprs = (
        "timestamp_seconds(id % 2) AS start_at",
        "timestamp_seconds(if(id % 2 = 0, 1, NULL)) AS end_at",
    )
    history_df = make_range_df(
        session, "id DIV 2 AS key", "id AS label", *interval_exprs
    )
    hot_keys = find_hot_keys(events_df, "key")
    joined_df = join_as_of(
        hot_keys.salted(events_df, "id"), history_df, "key", "at", ["label"], hot_keys
    )
    assert count_column_shuffles(joined_df, "label") == 1
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        join_as_of(events_df, history_df, "key", "at", ["label"])
    )


@pytest.mark.parametrize(
    ("pointer", "shuffles"), [("id DIV 2", 3), (SKEWED_KEY_EXPR, 4)]
)
def test_states_over_time_shuffles_each_table_once_except_for_hot_keys(
    session, pointer, shuffles
):
    tables = {
        "accounts": make_range_df(
            session, "id AS account", f"{pointer} AS owner", *RECENCY_EXPRS
        ),
        "owners": make_range_df(
            session, f"{pointer} AS owner", "id AS name", *RECENCY_EXPRS
        ),
    }
    parts = [
        EntityPart("accounts", "account", ["owner"], "opened_at"),
        EntityPart("owners", "owner", ["name"], "renamed_at"),
    ]
    states_df = states_over_time(tables, parts)
    assert len(get_shuffled_columns(states_df)) == shuffles
    expected_df = tables["accounts"].join(
        tables["owners"].groupBy("owner").max("name"), "owner", "left"
    )
    current_df = states_df.filter("end_at IS NULL").select("account", "name")
    assert collect_sorted_rows(current_df) == collect_sorted_rows(
        expected_df.select("account", "max(name)")
    )


def test_order_line_deduplication_and_header_join_share_one_shuffle(session):
    other_columns = (
        "product_id",
        "special_offer_id",
        "order_quantity",
        "unit_price",
        "unit_price_discount",
        "line_total",
    )
    detail_exprs = (
        "id DIV 4 AS sales_order_id",
        "id DIV 2 AS sales_order_detail_id",
        *(f"id AS {name}" for name in other_columns),
    )
    tables = {
        ORDER_DETAIL.name: make_range_df(
            session,
            *detail_exprs,
            *RECENCY_EXPRS,
            "'' AS source_file_name",
            "0 AS ingestion_time",
            count=8,
        ),
        PROMOTION: make_range_df(
            session, "id AS special_offer_id", "id AS promotion_key", count=8
        ).hint("broadcast"),
    }
    lines_df = get_order_lines(
        make_range_df(
            session,
            "id AS sales_order_id",
            "timestamp_seconds(id) AS order_modified_at",
        ),
        tables,
    )
    assert count_column_shuffles(lines_df, "line_total") == 1
    assert collect_sorted_rows(lines_df.select("line_total")) == [
        (1,),
        (3,),
        (5,),
        (7,),
    ]


def test_merge_shuffles_target_rows_once(session, tmp_path):
    table = Table(session, str(tmp_path))
    merge_snapshot(
        table,
        make_range_df(session, "id * 1000000 AS key", "id AS value", count=9),
        ["key"],
    )
    snapshot_df = make_range_df(
        session, "id * 1000000 AS key", "nullif(id, 5) AS value", count=12
    ).filter("key > 0")
    changes_df = materialize(compute_changes(table.read(), snapshot_df, ["key"]))
    merged_df = build_updated_partitions(
        table, table.partitions_of(changes_df), changes_df, ["key"]
    )
    assert len(get_shuffled_columns(merged_df)) == 1
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(snapshot_df)


def test_packing_omits_derivable_values_and_round_trips(session):
    rows = [(2, 4), (2, 5), (2, None), (None, 4), (None, None), (2**40, 1)]
    df = session.createDataFrame(rows, "price bigint, total int")
    formulas = {"total": "2 * price"}
    packed_df = pack_derived_columns(df, formulas)
    assert [row.total for row in packed_df.collect()] == [
        None,
        [5],
        [None],
        [4],
        None,
        [1],
    ]
    assert unpack_derived_columns(packed_df, formulas).dtypes == df.dtypes
    assert collect_sorted_rows(
        unpack_derived_columns(packed_df, formulas)
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize("name", AGGREGATE_MARTS)
def test_build_mart_shuffles_order_lines_once(order_lines, name):
    mart_df = build_mart(name, {ORDER_LINES: order_lines})
    assert [
        SALT_COLUMN in columns
        for columns in get_shuffled_columns(mart_df)
        if "sales_order_id" in columns
    ] == [True]
    assert count_column_shuffles(mart_df, "customer_id") == 1
    expected_df = AGGREGATE_MARTS[name].build(order_lines)
    assert (mart_df.dtypes, collect_sorted_rows(mart_df)) == (
        expected_df.dtypes,
        collect_sorted_rows(expected_df),
    )


@pytest.mark.parametrize(
    "dimensions",
    [["product_name", "product_category_name"], ["education", "occupation"]],
)
def test_metrics_explode_lines_by_dimension_only_after_shuffle(order_lines, dimensions):
    metrics_df = measures_by_dimension(
        {ORDER_LINES: order_lines}, dimensions=dimensions
    )
    assert not any(
        {"member", "customer_id"} <= columns
        for columns in get_shuffled_columns(metrics_df)
    )
    expected = {
        name: aggregate_measures(order_lines, [name], BUSINESS_MEASURES).collect()
        for name in dimensions
    }
    assert collect_sorted_rows(metrics_df) == sorted(
        ((name, *row) for name, rows in expected.items() for row in rows), key=repr
    )


def test_order_level_metrics_do_not_shuffle_line_amounts(order_lines):
    metrics_df = measures_by_dimension(
        {ORDER_LINES: order_lines}, dimensions=["month", "education"]
    )
    line_shuffles = [
        columns
        for columns in get_shuffled_columns(metrics_df)
        if "sales_order_id" in columns
    ]
    assert len(line_shuffles) == 1 and not line_shuffles[0] & set(SUMS)


def test_product_mart_shuffles_labels_as_packed_string(order_lines):
    mart_df = build_mart("bi_product_performance", {ORDER_LINES: order_lines})
    assert (
        count_column_shuffles(mart_df, "labels_joined")
        > count_column_shuffles(mart_df, "product_name")
        == 0
    )

"""Test the post-load jobs: validation, dashboard, metrics, sketches and clustering."""

import pytest
from pyspark.sql import functions as F

from starloom.cli import main
from starloom.errors import DataQualityError
from starloom.gold.fact import FACT
from starloom.marts.curated import VISIBLE_COLUMNS, publish_curated_views, view_name
from starloom.marts.order_lines import LABELS, ORDER_LINES
from starloom.marts.sketches import distinct_rollup, monthly_sketches
from starloom.plans.maintenance import CLUSTERED_BY, CLUSTERING, cluster_tables
from starloom.plans.on_demand import STAR_SCHEMA, OnDemandTables
from starloom.plans.run_log import MARTS
from starloom.reports.datasets import DATASETS
from starloom.reports.filters import apply_filters
from starloom.reports.metrics import measures_by_dimension
from starloom.silver.tables import ORDER_DETAIL, ORDER_HEADER
from starloom.sources.warehouse import Warehouse
from starloom.validation import marts, star_schema
from starloom.validation.checklist import require_passed, validate
from tests.archives import generate_dirty_rows, write_archive
from tests.comparison import SqlResults, assert_same_rows, to_sorted_rows

STORED_TABLES = (ORDER_HEADER.name, ORDER_DETAIL.name, *STAR_SCHEMA, *MARTS)


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    return write_archive(
        tmp_path_factory.mktemp("archive"), generate_dirty_rows(seed=11)
    )


@pytest.fixture(scope="module")
def expected(archive):
    return SqlResults(archive)


@pytest.fixture(scope="module")
def warehouse(spark, archive):
    return OnDemandTables(spark, archive).store(*STORED_TABLES).warehouse


@pytest.fixture(scope="module")
def tables(warehouse):
    return {name: warehouse[name] for name in STORED_TABLES}


def doubled(rows):
    return rows.union(rows)


def emptied(rows):
    return rows.limit(0)


def override_column(column, sql_expr):
    return lambda rows: rows.withColumn(column, F.expr(sql_expr))


@pytest.mark.parametrize(
    ("check", "table", "damage", "failures"),
    [
        (star_schema.unique_keys, "dim_customer", doubled, 1),
        (
            star_schema.version_overlaps,
            "dim_product",
            override_column("end_at", "end_at + INTERVAL 1 SECOND"),
            1,
        ),
        (star_schema.key_resolution, "dim_date", emptied, 3),
        (
            star_schema.key_resolution,
            FACT,
            override_column("currency_key", "CAST(NULL AS string)"),
            1,
        ),
        (
            star_schema.fact_measures,
            FACT,
            override_column("discount_amount", "discount_amount + 0.000001"),
            1,
        ),
        (marts.order_line_totals, ORDER_LINES, doubled, 1),
        (marts.aggregate_totals, "bi_sales_monthly", emptied, 1),
        (
            marts.rate_formulas,
            "bi_sales_monthly",
            override_column("discount_rate", "discount_rate * 1.00001"),
            1,
        ),
        (
            marts.rate_formulas,
            "bi_sales_monthly",
            override_column("average_order_value", "CAST(NULL AS double)"),
            1,
        ),
        (
            marts.display_fields,
            ORDER_LINES,
            override_column("gender", "nullif(gender, 'Unknown')"),
            1,
        ),
    ],
)
def test_each_check_detects_corrupted_data(tables, check, table, damage, failures):
    assert (
        check({**tables, table: damage(tables[table])}).filter("NOT passed").count()
        == failures
    )


def test_enforced_uniqueness_check_raises_on_duplicates(tables):
    with pytest.raises(DataQualityError, match=FACT):
        star_schema.unique_keys({**tables, FACT: doubled(tables[FACT])}, enforce=True)


def test_column_pruned_order_lines_match_full_mart(spark, archive, tables):
    label_columns = [column for columns in LABELS.values() for column in columns]
    pruned_df = OnDemandTables(
        spark, archive, [*label_columns, "order_quarter", "order_month_name"]
    )[ORDER_LINES]
    assert_same_rows(pruned_df, tables[ORDER_LINES].select(pruned_df.columns))


@pytest.mark.parametrize("argument", ["measures", "dimensions", "only"])
def test_metrics_reject_unknown_names(tables, argument):
    with pytest.raises(ValueError, match="nonsense"):
        measures_by_dimension(tables, **{argument: ["nonsense"]})


def test_filter_applies_only_when_set_and_column_exists(tables):
    monthly_df = tables["bi_sales_monthly"]
    filtered_df = apply_filters(
        monthly_df,
        {"order_year": [2022], "order_month": [], "education": ["Secondary"]},
    )
    assert to_sorted_rows(filtered_df, ["order_year", "order_month"]) == [(2022, 3)]
    with pytest.raises(ValueError, match="gender"):
        apply_filters(monthly_df, {"gender": ["F"]})


def test_curated_views_keep_all_rows_and_hide_technical_columns(spark, tables):
    publish_curated_views(tables)
    for mart in VISIBLE_COLUMNS:
        view_df = spark.table(view_name(mart))
        assert view_df.count() == tables[mart].count()
        assert not [
            name
            for name in view_df.columns
            if name.endswith(("_key", "_time", "file_name", "customer_name"))
        ]


def test_merged_sketches_approximate_distinct_counts_regardless_of_row_order(spark):
    lines_df = spark.range(240_000).selectExpr(
        "int(2023 + id div 120000) AS order_year",
        "int(id div 10000 % 12 + 1) AS order_month",
        "id div 2 AS sales_order_id",
        "id % 30000 AS customer_id",
        "1.5 AS net_sales_amount",
    )
    estimates = to_sorted_rows(distinct_rollup(monthly_sketches(lines_df)))
    exact_counts = {
        len("2023-01"): (10_000, 10_000),
        len("2023"): (120_000, 30_000),
        len("all"): (240_000, 30_000),
    }
    assert len(estimates) == 24 + 2 + 1
    for period, line_count, sales, customers, orders in estimates:
        expected_lines, expected_customers = exact_counts[len(period)]
        assert (line_count, sales) == (expected_lines, expected_lines * 1.5)
        assert (customers, orders) == pytest.approx(
            (expected_customers, expected_lines / 2), rel=0.03
        )
    assert (
        to_sorted_rows(distinct_rollup(monthly_sketches(lines_df.repartition(3))))
        == estimates
    )


def test_clustering_preserves_rows_and_reduces_files_per_value(spark, tables):
    scratch_warehouse = Warehouse.scratch(spark)
    for name in CLUSTERING:
        scratch_warehouse.table(name).replace(tables[name].repartition(8))
    stats = cluster_tables(
        scratch_warehouse, rows_per_file=tables[FACT].count() // 8 + 1
    ).collect()

    for name in CLUSTERING:
        assert_same_rows(scratch_warehouse[name], tables[name])
    for name in (FACT, ORDER_LINES):
        (leading_key_stats,) = (
            row
            for row in stats
            if row.table_name == name and row.clustered_by.startswith(row.column_name)
        )
        assert (
            leading_key_stats.files_per_value_after
            < 0.7 * leading_key_stats.files_per_value_before
        )

    expected_clustering = {
        (name, ",".join(columns)) for name, columns in CLUSTERING.items()
    }
    assert {(row.table_name, row.clustered_by) for row in stats} == expected_clustering
    assert (
        main(["cluster", scratch_warehouse.folder, "--rows-per-file", "1000000"], spark)
        == 0
    )
    assert {
        (name, ",".join(scratch_warehouse.table(name).notes[CLUSTERED_BY]))
        for name in CLUSTERING
    } == expected_clustering
    assert scratch_warehouse.versions(CLUSTERING) == dict.fromkeys(CLUSTERING, 1)


def test_all_marts_are_built_from_stored_fact(spark, archive, tables):
    modified_tables = OnDemandTables(spark, archive).store(*STAR_SCHEMA)
    modified_tables.warehouse.table(FACT).replace(
        override_column("sales_amount", "CAST(2 AS decimal(18,4))")(tables[FACT])
    )
    modified_tables.store(*MARTS)
    totals = [
        modified_tables[name].agg(F.sum("net_sales_amount")).first()[0]
        for name in MARTS
    ]
    assert totals == [2 * tables[FACT].count()] * len(MARTS)


def test_cli_queries_stored_warehouse(spark, warehouse, capsys):
    def run_cli(command, *options):
        assert main([command, warehouse.folder, *options], spark) == 0
        return capsys.readouterr().out

    yearly_report = run_cli("report", "report_yearly_summary", "--order-year", "2022")
    assert "|2022 " in yearly_report and "|2023 " not in yearly_report
    assert "2023-09" in run_cli("metrics", "--by", "month", "--measures", "order_count")
    statement = "SELECT DISTINCT month_name FROM curated_sales_monthly JOIN dim_date ON month = order_month"
    assert "March" in run_cli("sql", statement)
    assert "check_display_fields" in run_cli("validate")

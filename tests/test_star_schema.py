"""Test the star schema on a small set of synthetic orders with hand-calculated expected values."""

import json
from decimal import Decimal

import pytest

from starloom.gold import audits, product_dumps
from starloom.gold.dimensions import PRODUCT
from starloom.gold.fact import FACT, GRAIN, load_fact, get_rejected_lines
from starloom.marts.order_lines import ORDER_LINES
from starloom.operators.history import VALIDITY_COLUMNS
from starloom.plans.on_demand import STAR_SCHEMA, OnDemandTables
from starloom.queries import reports, silver
from starloom.silver.cleaning import RULE_COUNTS
from starloom.silver.quality import rejected_rows
from starloom.sources.catalog import LINEAGE, SOURCES
from tests.archives import (
    EXTRACT_TIMES,
    utc_midnight,
    make_order_header,
    build_extract_rows,
    make_order_line,
    make_offer,
    make_product,
    write_archive,
)
from tests.comparison import assert_same_rows, to_sorted_rows

FEBRUARY, APRIL, JUNE, AUGUST = EXTRACT_TIMES

# Product 7 is sold in January, first extracted in April, missing from the June dump and back in August with
# a new name but the same modified date. Offer 2 arrives in August, when order 2 is reclassified as offline.
SCENARIO = {
    "raw_order_header": [
        (FEBRUARY, make_order_header(1, month=1)),
        (APRIL, make_order_header(2, month=3)),
        (APRIL, make_order_header(3, month=4)),
        (AUGUST, make_order_header(2, month=3, onlineorderflag=False)),
        (AUGUST, make_order_header(4, month=8)),
        (AUGUST, make_order_header(5, month=7, duedate=None, territoryid=None)),
    ],
    "raw_order_detail": [
        (FEBRUARY, make_order_line(1, 1)),
        (APRIL, make_order_line(2, 1)),
        (APRIL, make_order_line(3, 1)),
        (APRIL, make_order_line(3, 2, specialofferid=2)),
        (JUNE, make_order_line(4, 1)),
        (JUNE, make_order_line(5, 1)),
        (AUGUST, make_order_line(1, 1, linetotal=5.0)),
        (AUGUST, make_order_line(3, 1, orderqty=0)),
    ],
    "raw_product": [
        (APRIL, make_product(7, "Spade")),
        (JUNE, make_product(8, "Rake")),
        (AUGUST, make_product(7, "Shovel")),
    ],
    "raw_special_offer": [(FEBRUARY, make_offer(1)), (AUGUST, make_offer(2))],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rows = build_extract_rows(SCENARIO)
    return OnDemandTables(
        spark, write_archive(tmp_path_factory.mktemp("archive"), rows)
    ).store(*STAR_SCHEMA)


def test_product_history_supersedes_placeholder_and_retains_missing_product(tables):
    versions = to_sorted_rows(
        tables[PRODUCT.name].filter("product_id = 7"),
        [*VALIDITY_COLUMNS, "product_name", "is_late_arriving"],
    )
    assert versions == [
        (FEBRUARY, APRIL, None, True),
        (APRIL, AUGUST, "Spade", False),
        (AUGUST, None, "Shovel", False),
    ]


def test_order_lines_use_version_as_of_order_date_despite_duplicate_surrogate_keys(
    tables,
):
    assert to_sorted_rows(
        audits.find_duplicate_surrogate_keys(tables), ["business_key", "version_count"]
    ) == [(7, 2)]
    assert to_sorted_rows(
        tables[ORDER_LINES],
        [*GRAIN, "product_name", "customer_name", "to_currency_code"],
    ) == [
        (1, 1, "Unknown", "Unknown", "Base"),
        (3, 1, "Spade", "Unknown", "Base"),
        (3, 2, "Spade", "Unknown", "Base"),
        (4, 1, "Shovel", "Unknown", "Base"),
    ]


def test_amounts_are_exact_and_round_half_up(tables):
    amount_columns = ["sales_amount", "sales_amount_before_discount", "discount_amount"]
    actual = to_sorted_rows(tables[FACT].filter("sales_order_id = 4"), amount_columns)
    assert actual == [(Decimal("0.8765"), Decimal("0.9999"), Decimal("0.123488"))]


def test_rejected_lines_are_listed_and_counted(tables):
    failed_rules = "valid_fact_due_date_key,valid_fact_sales_territory_key"
    assert to_sorted_rows(get_rejected_lines(tables), [*GRAIN, "failed_rules"]) == [
        (5, 1, failed_rules)
    ]
    counts = tables.warehouse.table(FACT).notes[RULE_COUNTS]
    assert (
        counts == {rule: [4, 1] if rule in failed_rules else [5, 0] for rule in counts}
        and len(counts) == 15
    )


def test_quarantine_preserves_raw_values_of_rejected_row(tables):
    ((table, record_no, _, failed_rules, raw_values),) = to_sorted_rows(
        rejected_rows(tables.extracts.sources(SOURCES))
    )
    assert (table, record_no, failed_rules) == (
        "silver_sales_order_detail",
        7,
        "valid_order_quantity",
    )
    assert make_order_line(3, 1, orderqty=0).items() <= json.loads(raw_values).items()


def test_fact_load_applies_inserts_updates_and_deletes_idempotently(tables):
    fact = tables.before(AUGUST).store(FACT).warehouse.table(FACT)
    changes = to_sorted_rows(
        load_fact(tables, fact, changed_since=AUGUST), [*GRAIN, "action"]
    )
    assert changes == [
        (1, 1, "update"),
        (2, 1, "delete"),
        (3, 2, "insert"),
        (4, 1, "insert"),
    ]
    assert load_fact(tables, fact).isEmpty()
    assert load_fact(tables, fact, changed_since=utc_midnight(12)).isEmpty()
    assert_same_rows(fact.read().drop(*LINEAGE), tables[FACT].drop(*LINEAGE))


def test_merging_latest_snapshot_is_idempotent(tables):
    history = tables.warehouse.table(PRODUCT.name)
    PRODUCT.merge_snapshot(tables, history, AUGUST)
    assert_same_rows(history.read().drop(*LINEAGE), tables[PRODUCT.name].drop(*LINEAGE))


def test_dump_history_loads_incrementally_and_preserves_gaps(tables):
    history = tables.warehouse.table(product_dumps.DUMP_HISTORY)
    for dump_times in ([APRIL], [APRIL, JUNE, AUGUST], [APRIL, JUNE, AUGUST]):
        product_dumps.load_dump_history(tables["silver_product"], dump_times, history)
    versions = to_sorted_rows(history.read(), ["product_id", *VALIDITY_COLUMNS])
    assert versions == [(7, APRIL, JUNE), (7, AUGUST, None), (8, JUNE, AUGUST)]

    prices_df = product_dumps.get_prices_at_order_time(tables, history.read()).filter(
        "sales_order_detail_id = 1"
    )
    outcomes = [
        outcome
        for _, outcome in to_sorted_rows(prices_df, ["sales_order_id", "outcome"])
    ]
    assert outcomes == ["before_first", "before_first", "in_force", "in_force", "gap"]


def test_dump_mirror_matches_latest_dump(tables):
    mirror = tables.warehouse.table(product_dumps.DUMP_MIRROR)
    dump_times = [APRIL, JUNE]
    changes = to_sorted_rows(
        product_dumps.mirror_dumps(tables["silver_product"], dump_times, mirror),
        ["snapshot_at", "action"],
    )
    assert changes == [(APRIL, "insert"), (JUNE, "delete"), (JUNE, "insert")]
    assert product_dumps.mirror_dumps(
        tables["silver_product"], dump_times, mirror
    ).isEmpty()
    assert to_sorted_rows(mirror.read(), ["product_name"]) == [("Rake",)]


def test_reports_return_fixed_rows_for_empty_archive(spark, tmp_path):
    archive = write_archive(tmp_path, {})
    assert to_sorted_rows(reports.report_kpi_summary(spark, archive)) == [
        (None,) * 5 + (0, None, None)
    ]
    assert (
        to_sorted_rows(
            silver.expectation_metrics(spark, archive), ["passed_rows", "failed_rows"]
        )
        == [(0, 0)] * 73
    )
    assert (
        to_sorted_rows(
            silver.duplicate_business_keys(spark, archive).drop("table_name")
        )
        == [(0, 0, 0, 0, True)] * 15
    )

"""Test a small synthetic customer scenario against hand-calculated expected values."""

from decimal import Decimal

import pytest

from starloom.queries import analysis, gold, reports, silver
from tests.archives import (
    EXTRACT_TIMES,
    utc_midnight,
    make_demographics_xml,
    make_order_header,
    build_extract_rows,
    make_order_line,
    make_offer,
    make_product,
    write_archive,
)
from tests.comparison import to_sorted_rows

FEBRUARY, APRIL, JUNE, AUGUST = EXTRACT_TIMES
MARCH_9 = utc_midnight(3, 9)
JULY_2 = utc_midnight(7, 2)


def make_person(income, **overrides):
    return {
        "businessentityid": 10,
        "demographics": make_demographics_xml(YearlyIncome=income),
        **overrides,
    }


def make_email_address(email_id, address, **overrides):
    return {
        "businessentityid": 10,
        "emailaddressid": email_id,
        "emailaddress": address,
        **overrides,
    }


# Customer 1 adds a second email address in April, is re-extracted unchanged in June, and by August has a higher
# income and an order shipped to a new address. Customer 2 orders in February, but their record only arrives in
# August. Customer 3 has no orders or changes, and customer 4 is new in August. There are no sales in March.
SCENARIO = {
    "raw_customer": [
        (FEBRUARY, {"customerid": 1, "personid": 10}),
        (FEBRUARY, {"customerid": 3}),
        (JUNE, {"customerid": 1, "personid": 10}),
        (AUGUST, {"customerid": 2, "personid": 20}),
        (AUGUST, {"customerid": 4, "personid": 40}),
    ],
    "raw_person": [
        (FEBRUARY, make_person("low")),
        (AUGUST, make_person("high", modifieddate=JULY_2.isoformat())),
        (AUGUST, {"businessentityid": 20, "modifieddate": "n/a"}),
    ],
    "raw_email_address": [
        (FEBRUARY, make_email_address(1, "first@x.test")),
        (
            APRIL,
            make_email_address(2, "second@x.test", modifieddate=MARCH_9.isoformat()),
        ),
    ],
    "raw_address": [
        (FEBRUARY, {"addressid": 5, "city": "Old"}),
        (FEBRUARY, {"addressid": 6, "city": "New"}),
    ],
    "raw_order_header": [
        (FEBRUARY, make_order_header(1, month=1, shiptoaddressid=5)),
        (APRIL, make_order_header(2, month=2, customerid=2)),
        (AUGUST, make_order_header(3, month=4, shiptoaddressid=6)),
        (AUGUST, make_order_header(4, month=9, shiptoaddressid=6)),
    ],
    "raw_order_detail": [
        (FEBRUARY, make_order_line(1, 1, linetotal=10.0)),
        (APRIL, make_order_line(2, 1, linetotal=15.0, productid=8)),
        (AUGUST, make_order_line(3, 1, linetotal=30.0)),
        (AUGUST, make_order_line(4, 1, linetotal=15.0, productid=9)),
    ],
    "raw_product": [
        (FEBRUARY, make_product(product_id, "Tool")) for product_id in (7, 8, 9)
    ],
    "raw_special_offer": [(FEBRUARY, make_offer(1))],
}


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    return write_archive(
        tmp_path_factory.mktemp("archive"), build_extract_rows(SCENARIO)
    )


def test_dim_customer_adds_scd2_version_only_on_change(spark, archive):
    columns = [
        "customer_id",
        "start_at",
        "end_at",
        "email_address",
        "yearly_income",
        "city",
        "is_late_arriving",
    ]
    assert to_sorted_rows(gold.dim_customer(spark, archive), columns) == [
        (1, FEBRUARY, APRIL, "first@x.test", "low", "Old", False),
        (1, APRIL, AUGUST, "second@x.test", "low", "Old", False),
        (1, AUGUST, None, "second@x.test", "high", "New", False),
        (2, APRIL, AUGUST, None, None, None, True),
        (2, AUGUST, None, None, None, None, False),
        (3, FEBRUARY, None, None, None, None, False),
        (4, AUGUST, None, None, None, None, False),
    ]


def test_latest_contact_uses_latest_email_and_shipping_address(spark, archive):
    columns = ["customer_id", "email_address", "email_modified_at", "address_id"]
    assert to_sorted_rows(gold.customer_latest_contact(spark, archive), columns) == [
        (1, "second@x.test", MARCH_9, 6),
        *((customer_id, None, None, None) for customer_id in (2, 3, 4)),
    ]


def test_latest_snapshot_merge_reports_changed_columns(spark, archive):
    columns = ["customer_id", "action", "changed_columns", "start_at"]
    assert to_sorted_rows(gold.customer_history_merge(spark, archive), columns) == [
        (1, "versioned", "address_id,city,modified_at,yearly_income", AUGUST),
        (2, "versioned", "modified_at,person_id", AUGUST),
        (3, "unchanged", None, FEBRUARY),
        (4, "inserted", None, AUGUST),
    ]


def test_late_arriving_customer_sale_stays_linked_to_inferred_member(spark, archive):
    resolutions_df = gold.late_member_resolution(spark, archive).filter(
        "table_name = 'dim_customer'"
    )
    assert to_sorted_rows(
        resolutions_df, ["business_key", "inferred_at", "resolved_at", "fact_rows"]
    ) == [(2, APRIL, AUGUST, 1)]


def test_growth_is_null_after_month_without_sales(spark, archive):
    columns = [
        "order_month",
        "previous_month_net_sales",
        "month_over_month",
        "year_over_year",
    ]
    assert to_sorted_rows(analysis.monthly_sales_growth(spark, archive), columns) == [
        (1, None, None, None),
        (2, Decimal(10), 0.5, None),
        (4, None, None, None),
        (9, None, None, None),
    ]


def test_tied_segments_share_rank_and_top_products_break_ties_by_id(spark, archive):
    income_segments = to_sorted_rows(
        reports.report_income_segments(spark, archive),
        ["place", "yearly_income", "net_sales_amount"],
    )
    assert income_segments == [(1, "low", 40), (2, "Unknown", 15), (2, "high", 15)]
    assert to_sorted_rows(
        reports.report_top_products(spark, archive), ["place", "product_id"]
    ) == [(1, 7), (2, 8), (3, 9)]


def test_orphan_references_distinguish_rejected_and_absent_parents(spark, archive):
    assert to_sorted_rows(silver.orphan_references(spark, archive)) == [
        ("silver_sales_customer", "person_id", "20", 1, AUGUST, "rejected"),
        ("silver_sales_customer", "person_id", "40", 1, AUGUST, "absent"),
        ("silver_sales_order_header", "territory_id", "1", 4, FEBRUARY, "absent"),
    ]

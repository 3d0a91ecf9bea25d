"""Schemas and validation rules for the fifteen silver tables."""

from __future__ import annotations

from functools import partial

from starloom.functions.geography import with_coordinates
from starloom.operators.expectations import (
    non_negative_rules,
    not_null_rules,
    build_column_rules,
)
from starloom.silver.cleaning import SilverTable
from starloom.silver.demographics import with_demographics
from starloom.sources.merge import id_range

MONEY = "decimal(18,4)"
RATE = "decimal(18,6)"
# Order headers, order lines and their downstream tables share the same partitioning.
ORDER_RANGE = id_range("sales_order_id")

ORDER_HEADER = SilverTable(
    name="silver_sales_order_header",
    source="sales.salesorderheader",
    key=("sales_order_id",),
    columns={
        "sales_order_id": "bigint",
        "revision_number": "int",
        "order_date": "timestamp",
        "due_date": "timestamp",
        "ship_date": "timestamp",
        "status": "int",
        "online_order_flag": "boolean",
        "sales_order_number": "string",
        "purchase_order_number": "string",
        "account_number": "string",
        "customer_id": "bigint",
        "sales_person_id": "bigint",
        "territory_id": "bigint",
        "bill_to_address_id": "bigint",
        "ship_to_address_id": "bigint",
        "ship_method_id": "bigint",
        "credit_card_id": "bigint",
        "credit_card_approval_code": "string",
        "currency_rate_id": "bigint",
        "sub_total": MONEY,
        "tax_amount": MONEY,
        "freight": MONEY,
        "total_due": MONEY,
    },
    renamed={"taxamt": "tax_amount"},
    rules=not_null_rules(
        "sales_order_id",
        "sales_order_number",
        "customer_id",
        "order_date",
        "modified_at",
    )
    | build_column_rules("{0} IS NULL OR {0} >= order_date", "due_date", "ship_date")
    | non_negative_rules("sub_total", "tax_amount", "freight", "total_due"),
    partition_by=ORDER_RANGE,
)

ORDER_DETAIL = SilverTable(
    name="silver_sales_order_detail",
    source="sales.salesorderdetail",
    key=("sales_order_id", "sales_order_detail_id"),
    columns={
        "sales_order_id": "bigint",
        "sales_order_detail_id": "bigint",
        "carrier_tracking_number": "string",
        "order_quantity": "int",
        "product_id": "bigint",
        "special_offer_id": "bigint",
        "unit_price": MONEY,
        "unit_price_discount": "decimal(18,4)",
        "line_total": MONEY,
    },
    renamed={"orderqty": "order_quantity"},
    rules=not_null_rules(
        "sales_order_id",
        "sales_order_detail_id",
        "product_id",
        "special_offer_id",
        "modified_at",
    )
    | build_column_rules("{0} > 0", "order_quantity")
    | non_negative_rules("unit_price", "line_total")
    | build_column_rules("{0} BETWEEN 0 AND 1", "unit_price_discount"),
    partition_by=ORDER_RANGE,
)

CUSTOMER = SilverTable(
    name="silver_sales_customer",
    source="sales.customer",
    key=("customer_id",),
    columns={
        "customer_id": "bigint",
        "person_id": "bigint",
        "store_id": "bigint",
        "territory_id": "bigint",
        "account_number": "string",
    },
    rules=not_null_rules("customer_id", "modified_at"),
)

TERRITORY = SilverTable(
    name="silver_sales_territory",
    source="sales.salesterritory",
    key=("territory_id",),
    columns={
        "territory_id": "bigint",
        "territory_name": "string",
        "country_region_code": "string",
        "territory_group": "string",
        "sales_ytd": MONEY,
        "sales_last_year": MONEY,
        "cost_ytd": MONEY,
        "cost_last_year": MONEY,
    },
    # The source calls it "group"; extracts that avoid the SQL keyword call it "groupname".
    renamed={
        "name": "territory_name",
        "group": "territory_group",
        "groupname": "territory_group",
    },
    rules=not_null_rules("territory_id", "modified_at")
    | non_negative_rules("sales_ytd", "sales_last_year", "cost_ytd", "cost_last_year"),
)

SPECIAL_OFFER = SilverTable(
    name="silver_sales_special_offer",
    source="sales.specialoffer",
    key=("special_offer_id",),
    columns={
        "special_offer_id": "bigint",
        "description": "string",
        "discount_pct": "decimal(10,4)",
        "promotion_type": "string",
        "promotion_category": "string",
        "start_date": "timestamp",
        "end_date": "timestamp",
        "min_qty": "int",
        "max_qty": "int",
    },
    renamed={"type": "promotion_type", "category": "promotion_category"},
    rules=not_null_rules("special_offer_id", "modified_at")
    | build_column_rules("{0} BETWEEN 0 AND 1", "discount_pct")
    | non_negative_rules("min_qty")
    | build_column_rules("{0} IS NULL OR {0} >= min_qty", "max_qty")
    | {"valid_offer_date_range": "end_date >= start_date"},
)

OFFER_PRODUCT = SilverTable(
    name="silver_sales_special_offer_product",
    source="sales.specialofferproduct",
    key=("special_offer_id", "product_id"),
    columns={"special_offer_id": "bigint", "product_id": "bigint"},
    rules=not_null_rules("special_offer_id", "product_id", "modified_at"),
)

CURRENCY_RATE = SilverTable(
    name="silver_sales_currency_rate",
    source="sales.currencyrate",
    key=("currency_rate_id",),
    columns={
        "currency_rate_id": "bigint",
        "currency_rate_date": "timestamp",
        "from_currency_code": "string",
        "to_currency_code": "string",
        "average_rate": RATE,
        "end_of_day_rate": RATE,
    },
    has_row_guid=False,
    rules=not_null_rules("currency_rate_id", "modified_at")
    | build_column_rules("length({0}) = 3", "from_currency_code", "to_currency_code")
    | build_column_rules("{0} > 0", "average_rate", "end_of_day_rate"),
)

PERSON = SilverTable(
    name="silver_person",
    source="person.person",
    key=("business_entity_id",),
    columns={
        "business_entity_id": "bigint",
        "person_type": "string",
        "name_style": "boolean",
        "title": "string",
        "first_name": "string",
        "middle_name": "string",
        "last_name": "string",
        "suffix": "string",
        "email_promotion": "int",
        "demographics_raw": "string",
    },
    renamed={"demographics": "demographics_raw"},
    decode=partial(with_demographics, document="demographics_raw"),
    rules=not_null_rules("business_entity_id", "modified_at"),
)

EMAIL_ADDRESS = SilverTable(
    name="silver_person_email_address",
    source="person.emailaddress",
    key=("business_entity_id", "email_address_id"),
    columns={
        "business_entity_id": "bigint",
        "email_address_id": "bigint",
        "email_address": "string",
    },
    rules=not_null_rules("business_entity_id", "email_address_id", "modified_at"),
)

ADDRESS = SilverTable(
    name="silver_person_address",
    source="person.address",
    key=("address_id",),
    columns={
        "address_id": "bigint",
        "address_line_1": "string",
        "address_line_2": "string",
        "city": "string",
        "state_province_id": "bigint",
        "postal_code": "string",
        "spatial_location_raw": "string",
    },
    renamed={"spatiallocation": "spatial_location_raw"},
    decode=partial(with_coordinates, point="spatial_location_raw"),
    # Parsed coordinates are either both set or both null. Spark sorts NaN above all numbers.
    rules=not_null_rules("address_id", "modified_at")
    | {
        "valid_spatial_parse": "spatial_location_raw IS NULL OR latitude IS NOT NULL",
        "valid_latitude_range": "latitude IS NULL OR latitude BETWEEN -90 AND 90",
        "valid_longitude_range": "longitude IS NULL OR longitude BETWEEN -180 AND 180",
    },
)

STATE_PROVINCE = SilverTable(
    name="silver_person_state_province",
    source="person.stateprovince",
    key=("state_province_id",),
    columns={
        "state_province_id": "bigint",
        "state_province_code": "string",
        "country_region_code": "string",
        "is_only_state_province_flag": "boolean",
        "state_province_name": "string",
        "territory_id": "bigint",
    },
    renamed={"name": "state_province_name"},
    rules=not_null_rules("state_province_id", "country_region_code", "modified_at"),
)

COUNTRY_REGION = SilverTable(
    name="silver_person_country_region",
    source="person.countryregion",
    key=("country_region_code",),
    columns={"country_region_code": "string", "country_region_name": "string"},
    renamed={"name": "country_region_name"},
    has_row_guid=False,
    rules=not_null_rules("country_region_code", "modified_at"),
)

PRODUCT = SilverTable(
    name="silver_product",
    source="production.product",
    key=("product_id",),
    columns={
        "product_id": "bigint",
        "product_number": "string",
        "product_name": "string",
        "make_flag": "boolean",
        "finished_goods_flag": "boolean",
        "color": "string",
        "safety_stock_level": "int",
        "reorder_point": "int",
        "standard_cost": MONEY,
        "list_price": MONEY,
        "size": "string",
        "size_unit_measure_code": "string",
        "weight_unit_measure_code": "string",
        "weight": "decimal(18,4)",
        "days_to_manufacture": "int",
        "product_line": "string",
        "class": "string",
        "style": "string",
        "product_subcategory_id": "bigint",
        "product_model_id": "bigint",
        "sell_start_date": "timestamp",
        "sell_end_date": "timestamp",
    },
    renamed={"name": "product_name"},
    rules=not_null_rules("product_id", "product_number", "modified_at")
    | non_negative_rules(
        "safety_stock_level",
        "reorder_point",
        "standard_cost",
        "list_price",
        "days_to_manufacture",
    )
    | build_column_rules("{0} IS NULL OR {0} >= 0", "weight")
    | {"valid_sell_date_range": "(sell_end_date >= sell_start_date) IS NOT FALSE"},
)

PRODUCT_SUBCATEGORY = SilverTable(
    name="silver_product_subcategory",
    source="production.productsubcategory",
    key=("product_subcategory_id",),
    columns={
        "product_subcategory_id": "bigint",
        "product_category_id": "bigint",
        "product_subcategory_name": "string",
    },
    renamed={"name": "product_subcategory_name"},
    rules=not_null_rules(
        "product_subcategory_id", "product_category_id", "modified_at"
    ),
)

PRODUCT_CATEGORY = SilverTable(
    name="silver_product_category",
    source="production.productcategory",
    key=("product_category_id",),
    columns={"product_category_id": "bigint", "product_category_name": "string"},
    renamed={"name": "product_category_name"},
    rules=not_null_rules("product_category_id", "modified_at"),
)

SILVER_TABLES = {
    table.name: table
    for table in (
        ORDER_HEADER,
        ORDER_DETAIL,
        CUSTOMER,
        TERRITORY,
        SPECIAL_OFFER,
        OFFER_PRODUCT,
        CURRENCY_RATE,
        PERSON,
        EMAIL_ADDRESS,
        ADDRESS,
        STATE_PROVINCE,
        COUNTRY_REGION,
        PRODUCT,
        PRODUCT_SUBCATEGORY,
        PRODUCT_CATEGORY,
    )
}

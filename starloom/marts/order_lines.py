"""The denormalized order-line mart: the fact table joined to its dimension labels."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from starloom.functions.dates import date_key
from starloom.functions.display import UNKNOWN, full_name, text_or_default
from starloom.gold.calendar import CALENDAR, day_attributes
from starloom.gold.dimensions import (
    CURRENCY,
    CUSTOMER,
    PRODUCT,
    TERRITORY,
    VERSIONED_DIMENSIONS,
)
from starloom.gold.fact import (
    BUSINESS_KEYS,
    DIMENSION_KEYS,
    FACT,
    GRAIN,
    ORDER_DIMENSIONS,
    SURROGATE_KEYS,
    get_online_orders,
    build_unkeyed_fact_rows,
)
from starloom.gold.promotion import PROMOTION
from starloom.marts.measures import RATIOS
from starloom.operators.frames import Tables
from starloom.operators.implied import unpack_derived_columns, pack_derived_columns
from starloom.operators.joins import join_as_of, join_lookup
from starloom.operators.placement import HotKeys, find_hot_keys
from starloom.operators.snapshots import EntityPart, prune_parts, states_over_time
from starloom.operators.texts import pack_texts_sql, unpack_texts
from starloom.silver.tables import ORDER_DETAIL, ORDER_HEADER
from starloom.sources.catalog import PROCESSING_TIME_EXPR

ORDER_LINES = "bi_sales_order_line"
ALL_DIMENSIONS = (*VERSIONED_DIMENSIONS, PROMOTION, CALENDAR)
BASE_CURRENCY = "Base"
NAME_PARTS = ("first_name", "middle_name", "last_name")


class Label(NamedTuple):
    """A descriptive mart column: a SQL expression and the dimension attributes it references."""

    sql: str
    attributes: tuple[str, ...]


def _attribute_label(attribute: str, default: str = UNKNOWN) -> Label:
    return Label(text_or_default(attribute, default), (attribute,))


# Non-key columns that each dimension adds to the mart.
LABELS = {
    PRODUCT.name: {
        "product_name": _attribute_label("product_name"),
        "product_category_name": _attribute_label("product_category_name"),
        "product_subcategory_name": _attribute_label("product_subcategory_name"),
        "product_line": _attribute_label("product_line"),
        "product_class": _attribute_label("class"),
        "product_style": _attribute_label("style"),
        "product_color": _attribute_label("color"),
    },
    CUSTOMER.name: {
        "customer_name": Label(text_or_default(full_name(*NAME_PARTS)), NAME_PARTS),
        "yearly_income": _attribute_label("yearly_income"),
        "education": _attribute_label("education"),
        "occupation": _attribute_label("occupation"),
        "gender": _attribute_label("gender"),
        "marital_status": _attribute_label("marital_status"),
        "home_owner_flag": _attribute_label("home_owner_flag"),
        "commute_distance": _attribute_label("commute_distance"),
        "customer_city": _attribute_label("city"),
        "customer_state_province": _attribute_label("state_province_name"),
        "customer_country_region": _attribute_label("country_region_name"),
    },
    PROMOTION: {
        "promotion_description": _attribute_label("description"),
        "promotion_type": _attribute_label("promotion_type"),
        "promotion_category": _attribute_label("promotion_category"),
    },
    CURRENCY.name: {
        "from_currency_code": _attribute_label("from_currency_code", BASE_CURRENCY),
        "to_currency_code": _attribute_label("to_currency_code", BASE_CURRENCY),
    },
    TERRITORY.name: {
        "territory_name": _attribute_label("territory_name"),
        "territory_group": _attribute_label("territory_group"),
        "territory_country_region_code": _attribute_label("country_region_code"),
    },
}
# The calendar is a role-playing dimension. For each date key, map mart columns to calendar columns.
DATE_LABELS = {
    "order_date_key": {
        f"order_{part}": part
        for part in ("date", "year", "quarter", "month", "month_name")
    },
    "due_date_key": {"due_date": "date"},
    "ship_date_key": {"ship_date": "date"},
}
# Fact table amount columns mapped to their names in the marts.
AMOUNT_NAMES = {
    "sales_amount_before_discount": "gross_sales_amount",
    "sales_amount": "net_sales_amount",
    "discount_amount": "discount_amount",
}
LINE_MEASURES = (
    "order_quantity",
    "unit_price",
    *AMOUNT_NAMES.values(),
    f"{RATIOS['discount_rate']} AS discount_rate",
)
# Compact encodings that reduce shuffle size: an 8-byte decimal, and offsets from the order date key.
COMPACT_COLUMN_EXPRS = (
    "try_cast(discount_amount AS decimal(18,6)) AS short_discount",
    "try_subtract(due_date_key, order_date_key) AS due_distance",
    "try_subtract(ship_date_key, order_date_key) AS ship_distance",
)
# Derivable columns. A stored value is carried through the joins only if it differs from the derived value.
DERIVED_COLUMN_EXPRS = {
    "order_date_key": date_key("ordered_at"),
    "due_date_key": f"try_add({date_key('ordered_at')}, due_distance)",
    "ship_date_key": f"try_add({date_key('ordered_at')}, ship_distance)",
    "sales_amount_before_discount": "unit_price * order_quantity",
    "discount_amount": "short_discount",
}
# Dimensions whose labels are packed into a single string during the joins.
PACKED_LABELS = (PRODUCT.name, CUSTOMER.name)


def order_line_mart(star_schema: Tables) -> DataFrame:
    """Return one row per fact row, with dimension labels as of the order time.

    Versions are looked up by business key and order time, as in the fact build. Joining on surrogate
    keys would duplicate lines when versions share a key, and would add five long hashes to every
    shuffle. The three growing dimensions are joined first, while the rows are still narrow.
    Customers are joined after products so that their longer labels are not shuffled with the lines. This
    also co-locates each order's lines, letting the aggregate marts pre-aggregate before their own shuffles.
    """
    fact = star_schema[FACT]
    hot_keys = {
        dimension.name: find_hot_keys(fact, dimension.business_key)
        for dimension in (PRODUCT, CUSTOMER)
    }
    lines = pack_derived_columns(
        fact.drop(*SURROGATE_KEYS).selectExpr("*", *COMPACT_COLUMN_EXPRS),
        DERIVED_COLUMN_EXPRS,
    )
    for dimension in (CURRENCY, PRODUCT, CUSTOMER):
        name, key, pack = (
            dimension.name,
            dimension.short_key,
            dimension.name in PACKED_LABELS,
        )
        lines = _join_labels(
            lines,
            name,
            star_schema[name],
            LABELS[name],
            *key,
            crowds=hot_keys.get(name),
            pack=pack,
        )
    for name in PACKED_LABELS:
        lines = unpack_texts(lines, LABELS[name], name)
    for name, key in {
        TERRITORY.name: TERRITORY.short_key,
        PROMOTION: [DIMENSION_KEYS[PROMOTION].surrogate],
    }.items():
        lines = _join_labels(lines, name, star_schema[name], LABELS[name], *key)
    lines = unpack_derived_columns(lines, DERIVED_COLUMN_EXPRS)
    calendar_df = star_schema[CALENDAR]
    for key, parts in DATE_LABELS.items():
        date_df = calendar_df.selectExpr(
            f"date_key AS {key}",
            *(f"{part} AS {column}" for column, part in parts.items()),
        )
        lines = join_lookup(lines, date_df, [key])
    for dimension in VERSIONED_DIMENSIONS.values():
        lines = dimension.with_full_key(lines)
    return lines.withColumnsRenamed(AMOUNT_NAMES).selectExpr(
        *GRAIN,
        "sales_order_number",
        *(
            column
            for name, labels in LABELS.items()
            for column in (*DIMENSION_KEYS[name], *labels)
        ),
        *(column for key, parts in DATE_LABELS.items() for column in (key, *parts)),
        *LINE_MEASURES,
        "modified_at",
        PROCESSING_TIME_EXPR,
    )


def project_order_lines(
    tables: Mapping[str, DataFrame], columns: Collection[str]
) -> DataFrame:
    """Return the mart's rows with ids, measures, and only the labels and order-date parts in ``columns``.

    Reads directly from the tables listed by ``required_input_tables``. No surrogate keys are computed,
    and a dimension missing from ``tables`` is built from only the parts that the requested labels need.
    """

    def add_labels(df: DataFrame, dimension: str) -> DataFrame:
        labels = _select_labels(dimension, columns)
        if not labels:
            return df
        dim_df = (
            tables[dimension]
            if dimension in tables
            else states_over_time(tables, _required_parts(dimension, columns))
        )
        return _join_labels(df, dimension, dim_df, labels)

    orders = reduce(
        add_labels,
        (dimension.name for dimension in ORDER_DIMENSIONS),
        get_online_orders(tables),
    )
    lines = reduce(
        add_labels, (PRODUCT.name, PROMOTION), build_unkeyed_fact_rows(tables, orders)
    )
    date_parts = day_attributes("to_date(ordered_at)")
    date_exprs = {
        column: f"{date_parts[part]} AS {column}"
        for column, part in DATE_LABELS["order_date_key"].items()
    }
    selected = dict.fromkeys([*GRAIN, *BUSINESS_KEYS, *columns])
    return lines.withColumnsRenamed(AMOUNT_NAMES).selectExpr(
        *(date_exprs.get(name, name) for name in selected), *LINE_MEASURES
    )


def required_input_tables(columns: Collection[str]) -> list[str]:
    """Return the tables that ``project_order_lines`` reads to produce ``columns``."""
    parts = (
        part
        for dimension in VERSIONED_DIMENSIONS
        for part in _required_parts(dimension, columns)
    )
    return [
        ORDER_HEADER.name,
        ORDER_DETAIL.name,
        PROMOTION,
        *(part.table for part in parts),
    ]


def _select_labels(dimension: str, columns: Collection[str]) -> dict[str, Label]:
    return {
        column: label
        for column, label in LABELS[dimension].items()
        if column in columns
    }


def _required_parts(dimension: str, columns: Collection[str]) -> list[EntityPart]:
    attributes = [
        name
        for label in _select_labels(dimension, columns).values()
        for name in label.attributes
    ]
    return (
        prune_parts(VERSIONED_DIMENSIONS[dimension].parts, attributes)
        if attributes
        else []
    )


def _join_labels(
    df: DataFrame,
    dimension: str,
    dim_df: DataFrame,
    labels: Mapping[str, Label],
    *keys: str,
    crowds: HotKeys | None = None,
    pack: bool = False,
) -> DataFrame:
    business_key = DIMENSION_KEYS[dimension].business
    if pack:
        select_exprs = [
            *keys,
            *pack_texts_sql((label.sql for label in labels.values()), dimension),
        ]
    else:
        select_exprs = [
            *keys,
            *(f"{label.sql} AS {column}" for column, label in labels.items()),
        ]
    if dimension in VERSIONED_DIMENSIONS:
        df = crowds.salted(df, "sales_order_detail_id") if crowds else df
        return join_as_of(df, dim_df, business_key, "ordered_at", select_exprs, crowds)
    return join_lookup(
        df, dim_df.selectExpr(business_key, *select_exprs), [business_key]
    )

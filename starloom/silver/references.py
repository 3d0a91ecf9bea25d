"""Referential integrity checks for orphaned keys, which cause dropped order lines, placeholders and unknown labels."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.expectations import all_rules_pass_sql
from starloom.operators.frames import Tables, prepend_literal_columns, union_by_name
from starloom.silver import tables as silver
from starloom.silver.cleaning import SilverTable


class ForeignKey(NamedTuple):
    """A column in one silver table that references the key of another."""

    child: SilverTable
    column: str
    parent: SilverTable


FOREIGN_KEYS = (
    ForeignKey(silver.ORDER_DETAIL, "sales_order_id", silver.ORDER_HEADER),
    ForeignKey(silver.ORDER_DETAIL, "product_id", silver.PRODUCT),
    ForeignKey(silver.ORDER_DETAIL, "special_offer_id", silver.SPECIAL_OFFER),
    ForeignKey(silver.ORDER_HEADER, "customer_id", silver.CUSTOMER),
    ForeignKey(silver.ORDER_HEADER, "territory_id", silver.TERRITORY),
    ForeignKey(silver.ORDER_HEADER, "currency_rate_id", silver.CURRENCY_RATE),
    ForeignKey(silver.ORDER_HEADER, "ship_to_address_id", silver.ADDRESS),
    ForeignKey(silver.CUSTOMER, "person_id", silver.PERSON),
    ForeignKey(silver.ADDRESS, "state_province_id", silver.STATE_PROVINCE),
    ForeignKey(silver.STATE_PROVINCE, "country_region_code", silver.COUNTRY_REGION),
    ForeignKey(silver.PRODUCT, "product_subcategory_id", silver.PRODUCT_SUBCATEGORY),
    ForeignKey(
        silver.PRODUCT_SUBCATEGORY, "product_category_id", silver.PRODUCT_CATEGORY
    ),
)


def find_orphaned_keys(sources: Tables) -> DataFrame:
    """Return each foreign key value that has no valid parent row, with its row count and first extract time.

    All valid child rows are counted, including old versions and duplicates. ``cause`` is 'rejected' if the
    parent source has rows with that key but all of them failed validation, and 'absent' otherwise.
    """
    return union_by_name(
        _find_orphans(sources, *foreign_key) for foreign_key in FOREIGN_KEYS
    )


def _find_orphans(
    sources: Tables, child: SilverTable, column: str, parent: SilverTable
) -> DataFrame:
    """Find orphaned values of one foreign key, aggregating both sides by key before the join to avoid skew."""
    child_keys_df = (
        child.clean(sources[child.source])
        .filter(f"{column} IS NOT NULL")
        .groupBy(F.col(column).alias("value"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(extracted_at) AS first_extracted_at"),
        )
    )
    parent_keys_df = (
        parent.convert(sources[parent.source])
        .groupBy(F.col(parent.key[0]).alias("value"))
        .agg(F.expr(f"any(({all_rules_pass_sql(parent.rules)}) IS TRUE) AS passed"))
    )
    orphans_df = (
        child_keys_df.join(parent_keys_df, "value", "left")
        .filter("passed IS NOT TRUE")
        .selectExpr(
            "string(value) AS missing_value",
            "row_count",
            "first_extracted_at",
            "if(passed IS NULL, 'absent', 'rejected') AS cause",
        )
    )
    return prepend_literal_columns(
        orphans_df, table_name=child.name, column_name=column
    )

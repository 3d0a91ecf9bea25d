"""Definitions of the product, customer, currency and territory dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.gold.versioned import VersionedDimension
from starloom.operators.frames import Tables
from starloom.operators.snapshots import EntityPart, current_state
from starloom.silver import tables as silver
from starloom.silver.cleaning import SilverTable
from starloom.sources.catalog import INGESTION_METADATA_COLUMNS

# Orders in the base currency have no exchange rate, so they reference this default member.
BASE_CURRENCY_ID = -1
ORDER_CURRENCY_RATE = f"coalesce(currency_rate_id, {BASE_CURRENCY_ID})"

NAME_COLUMNS = (
    "person_type",
    "title",
    "first_name",
    "middle_name",
    "last_name",
    "suffix",
    "email_promotion",
)
DEMOGRAPHIC_COLUMNS = (
    "birth_date",
    "marital_status",
    "yearly_income",
    "gender",
    "total_children",
    "number_children_at_home",
    "education",
    "occupation",
    "home_owner_flag",
    "number_cars_owned",
    "commute_distance",
)
ADDRESS_COLUMNS = ("address_line_1", "address_line_2", "city", "postal_code")
STATE_COLUMNS = ("state_province_id", "state_province_code", "state_province_name")
COUNTRY_COLUMNS = ("country_region_code", "country_region_name")
SUBCATEGORY_COLUMNS = ("product_subcategory_name", "product_category_id")


def _non_key_columns(table: SilverTable) -> list[str]:
    return [name for name in table.columns if name not in table.key]


def _base_part(table: SilverTable) -> EntityPart:
    """Build the part for a dimension's base table, which supplies its members, base attributes and lineage."""
    return EntityPart(
        table.name,
        table.key[0],
        [*_non_key_columns(table), *INGESTION_METADATA_COLUMNS],
        "own_modified_at",
    )


def _product_attributes() -> list[str]:
    columns = _non_key_columns(silver.PRODUCT)
    insert_at = columns.index("product_subcategory_id") + 1
    return [
        *columns[:insert_at],
        *SUBCATEGORY_COLUMNS,
        "product_category_name",
        *columns[insert_at:],
    ]


# A customer's address is the ship-to address of their order with the highest id.
LATEST_ORDER = EntityPart(
    silver.ORDER_HEADER.name,
    key="customer_id",
    columns=["address_id"],
    changed_at="order_modified_at",
    prefer=["sales_order_id"],
    derived={"address_id": "ship_to_address_id"},
)
# A person's latest email address is the one with the highest id.
LATEST_EMAIL = EntityPart(
    silver.EMAIL_ADDRESS.name,
    key="person_id",
    columns=["email_address"],
    changed_at="email_modified_at",
    prefer=["email_address_id"],
    derived={"person_id": "business_entity_id"},
)

CUSTOMER = VersionedDimension(
    name="dim_customer",
    surrogate_key="customer_key",
    attributes=(
        *_non_key_columns(silver.CUSTOMER),
        *NAME_COLUMNS,
        "email_address",
        *DEMOGRAPHIC_COLUMNS,
        "address_id",
        *ADDRESS_COLUMNS,
        *STATE_COLUMNS,
        *COUNTRY_COLUMNS,
    ),
    parts=(
        _base_part(silver.CUSTOMER),
        LATEST_ORDER,
        # The dimension exposes the ids of the matched state and country, so the join keys are aliased.
        EntityPart(
            silver.ADDRESS.name,
            key="address_id",
            columns=[*ADDRESS_COLUMNS, "in_state"],
            changed_at="address_modified_at",
            derived={"in_state": "state_province_id"},
        ),
        EntityPart(
            silver.STATE_PROVINCE.name,
            key="in_state",
            columns=[*STATE_COLUMNS, "in_country"],
            changed_at="state_modified_at",
            derived={
                "in_state": "state_province_id",
                "in_country": "country_region_code",
            },
        ),
        EntityPart(
            silver.COUNTRY_REGION.name,
            key="in_country",
            columns=COUNTRY_COLUMNS,
            changed_at="country_modified_at",
            derived={"in_country": "country_region_code"},
        ),
        EntityPart(
            silver.PERSON.name,
            key="person_id",
            columns=[*NAME_COLUMNS, *DEMOGRAPHIC_COLUMNS],
            changed_at="person_modified_at",
            derived={"person_id": "business_entity_id"},
        ),
        LATEST_EMAIL,
    ),
)

PRODUCT = VersionedDimension(
    name="dim_product",
    surrogate_key="product_key",
    attributes=_product_attributes(),
    parts=(
        _base_part(silver.PRODUCT),
        EntityPart(silver.ORDER_DETAIL.name, "product_id"),
        EntityPart(
            silver.PRODUCT_SUBCATEGORY.name,
            "product_subcategory_id",
            SUBCATEGORY_COLUMNS,
            "subcategory_modified_at",
        ),
        EntityPart(
            silver.PRODUCT_CATEGORY.name,
            "product_category_id",
            ["product_category_name"],
            "category_modified_at",
        ),
    ),
)

CURRENCY = VersionedDimension(
    name="dim_currency",
    surrogate_key="currency_key",
    attributes=_non_key_columns(silver.CURRENCY_RATE),
    parts=(
        _base_part(silver.CURRENCY_RATE),
        EntityPart(
            silver.ORDER_HEADER.name,
            "currency_rate_id",
            derived={"currency_rate_id": ORDER_CURRENCY_RATE},
        ),
    ),
)

TERRITORY = VersionedDimension(
    name="dim_sales_territory",
    surrogate_key="sales_territory_key",
    attributes=_non_key_columns(silver.TERRITORY),
    parts=(
        _base_part(silver.TERRITORY),
        EntityPart(silver.ORDER_HEADER.name, "territory_id"),
    ),
)

VERSIONED_DIMENSIONS = {
    dimension.name: dimension for dimension in (CUSTOMER, PRODUCT, CURRENCY, TERRITORY)
}


def get_latest_contact(tables: Tables) -> DataFrame:
    """Return each customer's latest email address and ship-to address, with their modification timestamps."""
    customer_part = EntityPart(
        silver.CUSTOMER.name, "customer_id", ["person_id"], "account_modified_at"
    )
    customers_df = current_state(
        tables, [customer_part, LATEST_ORDER, LATEST_EMAIL]
    ).filter("account_modified_at IS NOT NULL")
    return customers_df.selectExpr(
        "customer_id",
        "person_id",
        "email_address",
        "email_modified_at",
        "address_id",
        "order_modified_at",
    )

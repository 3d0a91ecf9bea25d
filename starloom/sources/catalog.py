"""Catalog of the fifteen source tables and their lineage columns."""

from __future__ import annotations

SHARED_LOOKUP_TABLE = "raw_lookup"

# Maps each source to the raw table that archives its extracts. Four small sources share one table.
RAW_TABLE_BY_SOURCE = {
    "sales.salesorderheader": "raw_order_header",
    "sales.salesorderdetail": "raw_order_detail",
    "sales.specialoffer": "raw_special_offer",
    "sales.specialofferproduct": "raw_offer_product",
    "sales.currencyrate": "raw_currency_rate",
    "sales.salesterritory": "raw_territory",
    "sales.customer": "raw_customer",
    "production.product": "raw_product",
    "production.productsubcategory": SHARED_LOOKUP_TABLE,
    "production.productcategory": SHARED_LOOKUP_TABLE,
    "person.person": "raw_person",
    "person.emailaddress": "raw_email_address",
    "person.address": "raw_address",
    "person.stateprovince": SHARED_LOOKUP_TABLE,
    "person.countryregion": SHARED_LOOKUP_TABLE,
}
SOURCES = tuple(RAW_TABLE_BY_SOURCE)

EXTRACT_METADATA_COLUMNS = ("extracted_at", "record_no")
INGESTION_METADATA_COLUMNS = ("source_file_name", "ingestion_time")
LINEAGE = (*INGESTION_METADATA_COLUMNS, "processing_time")
# Columns that take a new, usually increasing, value with each order.
MONOTONIC_COLUMNS = ("sales_order_id", "sales_order_number", "ordered_at")

INGESTION_METADATA_EXPRS = (
    "_metadata.file_path AS source_file_name",
    "current_timestamp() AS ingestion_time",
)
PROCESSING_TIME_EXPR = "current_timestamp() AS processing_time"


def bronze_name(source: str) -> str:
    """Return the name of the bronze table that stores a source's raw rows."""
    return "bronze_" + source.replace(".", "_")

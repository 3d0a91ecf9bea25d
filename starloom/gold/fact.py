"""The sales fact table, with one row per online order line.

Each row stores its business keys and order timestamp alongside the surrogate keys. Two versions of a
dimension member can share a surrogate key, so only the business key and timestamp identify the exact version.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_key
from starloom.functions.sql import literal
from starloom.gold.dimensions import (
    CURRENCY,
    CUSTOMER,
    ORDER_CURRENCY_RATE,
    PRODUCT,
    TERRITORY,
    VERSIONED_DIMENSIONS,
)
from starloom.gold.promotion import PROMOTION, PROMOTION_KEY
from starloom.gold.versioned import VersionedDimension
from starloom.operators.expectations import (
    RuleMonitor,
    filter_invalid_rows,
    filter_valid_rows,
)
from starloom.operators.frames import Tables, union_by_name
from starloom.operators.implied import unpack_derived_columns, pack_derived_columns
from starloom.operators.joins import join_as_of, join_lookup, filter_by_keys
from starloom.operators.latest import get_latest_records
from starloom.operators.placement import HotKeys, find_hot_keys
from starloom.operators.uniqueness import require_unique
from starloom.session import materialize
from starloom.silver.cleaning import RULE_COUNTS
from starloom.silver.tables import (
    ORDER_DETAIL,
    ORDER_HEADER,
    ORDER_RANGE,
    SPECIAL_OFFER,
)
from starloom.sources.catalog import (
    LINEAGE,
    INGESTION_METADATA_COLUMNS,
    PROCESSING_TIME_EXPR,
)
from starloom.sources.merge import (
    repartition_for_write,
    read_rows_by_keys,
    merge_snapshot,
)
from starloom.sources.table import Progress, Table
from starloom.sources.warehouse import Warehouse

FACT = "fact_internet_sales"
GRAIN = ORDER_DETAIL.key
DATE_KEYS = {f"{role}_key": role for role in ("order_date", "due_date", "ship_date")}
# Silver tables that the fact table depends on, directly or through a dimension.
FACT_SOURCES = sorted(
    {SPECIAL_OFFER.name}.union(
        *(dimension.inputs for dimension in VERSIONED_DIMENSIONS.values())
    )
)
# Order-level dimensions. They are joined before the join to order lines fans out the rows.
ORDER_DIMENSIONS = (CUSTOMER, CURRENCY, TERRITORY)


class Keys(NamedTuple):
    """The fact table's surrogate key and business key columns for one dimension."""

    surrogate: str
    business: str


DIMENSION_KEYS = {
    PRODUCT.name: Keys(PRODUCT.surrogate_key, PRODUCT.business_key),
    CUSTOMER.name: Keys(CUSTOMER.surrogate_key, CUSTOMER.business_key),
    PROMOTION: Keys("promotion_key", "special_offer_id"),
    CURRENCY.name: Keys(CURRENCY.surrogate_key, CURRENCY.business_key),
    TERRITORY.name: Keys(TERRITORY.surrogate_key, TERRITORY.business_key),
}
SURROGATE_KEYS = tuple(keys.surrogate for keys in DIMENSION_KEYS.values())
BUSINESS_KEYS = tuple(keys.business for keys in DIMENSION_KEYS.values())

LINE_PRICES = ("order_quantity", "unit_price", "unit_price_discount", "line_total")
# Net sales come from the source's line total, which may differ from gross minus discount.
LINE_AMOUNTS = {
    "sales_amount": "line_total",
    "sales_amount_before_discount": "CAST(unit_price * order_quantity AS decimal(29,4))",
    "discount_amount": "CAST(unit_price * order_quantity * unit_price_discount AS decimal(38,6))",
}
# Keys that can be recomputed from other columns. A value is shuffled only if it differs from the derived one.
DERIVED_ORDER_KEYS = {"order_date_key": date_key("ordered_at")}
DERIVED_LINE_KEYS = {"promotion_key": PROMOTION_KEY}

BUSINESS_COLUMNS = (
    *GRAIN,
    "sales_order_number",
    *SURROGATE_KEYS,
    *DATE_KEYS,
    "order_quantity",
    "unit_price",
    *LINE_AMOUNTS,
    "modified_at",
)
TECHNICAL_COLUMNS = (*BUSINESS_KEYS, "ordered_at", *LINEAGE)

# Conditions an order line must meet to be loaded; {0} is a placeholder for the column name.
CONDITIONS = {
    **dict.fromkeys(
        [*GRAIN, *SURROGATE_KEYS, "order_date_key", "due_date_key", "modified_at"],
        "{0} IS NOT NULL",
    ),
    **dict.fromkeys(["unit_price", *LINE_AMOUNTS], "{0} >= 0"),
    "order_quantity": "{0} > 0",
}
RULES = {
    f"valid_fact_{column}": condition.format(column)
    for column, condition in CONDITIONS.items()
}
# Silver cleaning guarantees all other rules, and every id has at least a placeholder in its SCD Type 2
# dimension. These three rules therefore reject the same rows as RULES without building dimension history.
DECISIVE_RULES = {
    "valid_fact_due_date_key": "due_date_key IS NOT NULL",
    "valid_fact_promotion_key": "promotion_key IS NOT NULL",
    "valid_fact_sales_territory_key": "territory_id IS NOT NULL",
}


def get_online_orders(tables: Tables) -> DataFrame:
    """Return the orders whose latest header record is flagged as online."""
    headers = get_latest_records(tables[ORDER_HEADER.name], ORDER_HEADER.key)
    return headers.filter("online_order_flag").selectExpr(
        "sales_order_id",
        "sales_order_number",
        "customer_id",
        "territory_id",
        f"{ORDER_CURRENCY_RATE} AS currency_rate_id",
        "order_date AS ordered_at",
        *(
            f"{date_key(date_column)} AS {key}"
            for key, date_column in DATE_KEYS.items()
        ),
        "modified_at AS order_modified_at",
    )


def get_order_lines(
    orders: DataFrame, tables: Tables, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the latest version of each line in ``orders``, with its amounts, promotion key and order columns.

    Deduplication and the join to orders share one shuffle unless an order id is a hot key:
    duplicates of a line compress so well that Spark would not detect their partition as skewed.
    Pass precomputed ``hot_keys`` if the lines are expensive to scan twice.
    """
    line_versions = tables[ORDER_DETAIL.name]
    if not (hot_keys or find_hot_keys(line_versions, *ORDER_HEADER.key)).pieces:
        line_versions = line_versions.repartition(*ORDER_HEADER.key)
    lines = get_latest_records(line_versions, GRAIN).selectExpr(
        *GRAIN,
        "product_id",
        "special_offer_id",
        *LINE_PRICES,
        "modified_at AS line_modified_at",
        *INGESTION_METADATA_COLUMNS,
    )
    promotions = tables[PROMOTION].selectExpr(*DIMENSION_KEYS[PROMOTION])
    return join_lookup(
        join_lookup(lines, orders, ORDER_HEADER.key, "inner"),
        promotions,
        SPECIAL_OFFER.key,
    ).selectExpr(
        "*",
        *(f"{amount_expr} AS {name}" for name, amount_expr in LINE_AMOUNTS.items()),
        "greatest(line_modified_at, order_modified_at) AS modified_at",
        PROCESSING_TIME_EXPR,
    )


def build_candidate_lines(tables: Tables) -> DataFrame:
    """Return unvalidated online order lines in the fact schema, with dimension keys as of the order time."""
    return _to_fact_schema(_resolve_dimension_keys(tables))


def fact_rows(tables: Tables) -> DataFrame:
    """Return the order lines that pass the fact table's validation rules."""
    return filter_valid_rows(build_candidate_lines(tables), RULES)


def build_unkeyed_fact_rows(
    tables: Tables, orders: DataFrame | None = None
) -> DataFrame:
    """Build the fact rows without reading the SCD Type 2 dimensions or resolving their surrogate keys.

    ``orders`` may be the output of ``get_online_orders`` with extra columns, which are passed through to each line.
    """
    return filter_valid_rows(
        get_order_lines(
            get_online_orders(tables) if orders is None else orders, tables
        ),
        DECISIVE_RULES,
    )


def get_rejected_lines(tables: Tables) -> DataFrame:
    """Return the online order lines that fail validation, with their failed rules and sales amounts."""
    rejected_df = filter_invalid_rows(
        get_order_lines(get_online_orders(tables), tables), DECISIVE_RULES
    )
    return rejected_df.selectExpr(
        *GRAIN, "special_offer_id", "territory_id", "sales_amount", "failed_rules"
    )


def load_fact(
    tables: Tables,
    target: Table,
    progress: Progress | None = None,
    changed_since: datetime | None = None,
    is_late: bool = False,
) -> DataFrame:
    """Merge valid order lines into the fact table and return the inserts, updates and deletes.

    The dimensions must be loaded first. If the target is complete up to ``changed_since``, the load
    is incremental: only orders that later extracts can affect are staged, and only their order id
    ranges are read and written. ``is_late`` indicates late-arriving data, where the target already
    reflects some of those extracts. Rule counts for the staged lines are saved in the table metadata.
    """
    existing_df = None
    hot_keys = find_hot_keys(tables[ORDER_DETAIL.name], *ORDER_HEADER.key)
    if changed_since and target.exists():
        order_ids = materialize(find_affected_orders(tables, changed_since, is_late))
        existing_df = read_rows_by_keys(target, order_ids)
        filtered_tables = {
            name: _filter_by_orders(order_ids, tables, name)
            for name in (ORDER_HEADER.name, ORDER_DETAIL.name)
        }
        tables = {name: tables[name] for name in DIMENSION_KEYS} | filtered_tables
    monitor = RuleMonitor(
        _to_fact_schema(
            repartition_for_write(
                _resolve_dimension_keys(tables, hot_keys), ORDER_RANGE, GRAIN
            )
        ),
        RULES,
    )
    return merge_snapshot(
        target,
        materialize(monitor.passing) if target.exists() else monitor.passing,
        GRAIN,
        ignore=LINEAGE,
        notes=lambda: {**(progress or {}), RULE_COUNTS: monitor.counts()},
        check=lambda df: require_unique(df, GRAIN, FACT),
        stored=existing_df,
        digests=SURROGATE_KEYS,
    )


def find_affected_orders(
    tables: Tables, since: datetime, is_late: bool = False
) -> DataFrame:
    """Return the ids of orders whose fact rows may be changed by extracts at or after ``since``.

    An order is affected if it has a new header or line, is recent enough to match a new dimension
    version, or has a line whose special offer has only now arrived. Parquet statistics prune the first
    two scans; historical lines are scanned only if there is a new offer. Late-arriving rows can also
    change a member's first version, which covers all earlier times, so ``is_late`` also includes
    orders that reference members first seen in those extracts.
    """
    cutoff = literal(since)
    headers, lines, offers = (
        tables[table.name] for table in (ORDER_HEADER, ORDER_DETAIL, SPECIAL_OFFER)
    )
    affected_dfs = [
        headers.filter(f"extracted_at >= {cutoff} OR order_date >= {cutoff}"),
        lines.filter(f"extracted_at >= {cutoff}"),
    ]

    def add_new_member_references(
        referencing_df: DataFrame, members: DataFrame, key: str, timestamp_column: str
    ) -> None:
        new_members = (
            members.groupBy(key)
            .agg(F.min(timestamp_column).alias("first_seen"))
            .filter(f"first_seen >= {cutoff}")
        )
        if not new_members.isEmpty():
            affected_dfs.append(
                join_lookup(referencing_df, new_members, [key], "left_semi")
            )

    add_new_member_references(lines, offers, "special_offer_id", "extracted_at")
    orders = headers.withColumn(CURRENCY.business_key, F.expr(ORDER_CURRENCY_RATE))
    for dimension in VERSIONED_DIMENSIONS.values() if is_late else ():
        referencing_df = orders if dimension in ORDER_DIMENSIONS else lines
        add_new_member_references(
            referencing_df, tables[dimension.name], dimension.business_key, "start_at"
        )
    return union_by_name(
        df.selectExpr(*ORDER_HEADER.key) for df in affected_dfs
    ).distinct()


def _resolve_dimension_keys(
    tables: Tables, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return online order lines with short dimension keys as of the order time and derived keys packed."""

    def join_dimension(df: DataFrame, dimension: VersionedDimension) -> DataFrame:
        return join_as_of(
            df,
            tables[dimension.name],
            dimension.business_key,
            "ordered_at",
            dimension.short_key,
        )

    orders = reduce(
        join_dimension,
        ORDER_DIMENSIONS,
        pack_derived_columns(get_online_orders(tables), DERIVED_ORDER_KEYS),
    )
    return join_dimension(
        pack_derived_columns(
            get_order_lines(orders, tables, hot_keys), DERIVED_LINE_KEYS
        ),
        PRODUCT,
    )


def _to_fact_schema(lines: DataFrame) -> DataFrame:
    """Project order lines to the fact schema.

    Keys and amounts are the widest columns, so they are computed after the last shuffle.
    """
    lines = unpack_derived_columns(lines, DERIVED_ORDER_KEYS | DERIVED_LINE_KEYS)
    for dimension in VERSIONED_DIMENSIONS.values():
        lines = dimension.with_full_key(lines)
    columns = (f"{LINE_AMOUNTS.get(name, name)} AS {name}" for name in BUSINESS_COLUMNS)
    return lines.selectExpr(*columns, *TECHNICAL_COLUMNS)


def _filter_by_orders(
    order_ids: DataFrame, tables: Tables, table_name: str
) -> DataFrame:
    if isinstance(tables, Warehouse):
        return read_rows_by_keys(tables.table(table_name), order_ids)
    return filter_by_keys(tables[table_name], order_ids)

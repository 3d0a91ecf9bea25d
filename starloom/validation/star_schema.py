"""Data quality checks for the dimension and fact tables. Every result row has a ``passed`` flag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.sql import literal
from starloom.gold.calendar import CALENDAR
from starloom.gold.dimensions import VERSIONED_DIMENSIONS
from starloom.gold.fact import DATE_KEYS, FACT, GRAIN
from starloom.gold.promotion import PROMOTION
from starloom.operators.digests import pack_digests, unpack_digests
from starloom.operators.expectations import enforce_rules
from starloom.operators.frames import (
    Tables,
    combine_totals,
    prepend_literal_columns,
    union_by_name,
    add_placeholder_rows,
)
from starloom.operators.history import IS_CURRENT
from starloom.operators.joins import join_lookup
from starloom.operators.latest import get_latest_records
from starloom.operators.uniqueness import profile_keys
from starloom.silver.tables import ORDER_DETAIL, ORDER_HEADER

# Table name -> (key columns, filter selecting the rows in which the key must be unique).
UNIQUE_KEYS = {
    CALENDAR: (["date_key"], "true"),
    PROMOTION: (["special_offer_id"], "true"),
    FACT: (GRAIN, "true"),
    **{
        name: ([dimension.business_key], IS_CURRENT)
        for name, dimension in VERSIONED_DIMENSIONS.items()
    },
}

# Fact table foreign key -> (referenced dimension, referenced column).
FOREIGN_KEYS = {
    **{
        dimension.surrogate_key: (name, dimension.surrogate_key)
        for name, dimension in VERSIONED_DIMENSIONS.items()
    },
    "promotion_key": (PROMOTION, "promotion_key"),
    **dict.fromkeys(DATE_KEYS, (CALENDAR, "date_key")),
}
NULLABLE_KEYS = ("ship_date_key",)


def unique_keys(tables: Tables, enforce: bool = False) -> DataFrame:
    """Check that each dimension has one current row per business key, and the fact table one row per order line."""
    profiles_df = union_by_name(
        prepend_literal_columns(
            profile_keys(tables[name], keys, row_filter), table_name=name
        )
        for name, (keys, row_filter) in UNIQUE_KEYS.items()
    )
    results_df = profiles_df.selectExpr(
        "* EXCEPT (max_record_count)", "duplicate_keys = 0 AS passed"
    )
    if enforce:
        enforce_rules(results_df, {"one_row_per_key": "passed"}, "The star schema")
    return results_df


def version_overlaps(tables: Tables) -> DataFrame:
    """Check that no SCD Type 2 version ends after the next version of the same business key starts."""

    def count_overlaps(name: str, key: str) -> DataFrame:
        window_clause = (
            f"OVER (PARTITION BY {key} ORDER BY start_at, end_at NULLS LAST)"
        )
        versions_df = tables[name].selectExpr(
            f"row_number() {window_clause} AS version_no",
            f"end_at > lead(start_at) {window_clause} AS overlaps_next",
        )
        return versions_df.selectExpr(
            f"{literal(name)} AS table_name",
            "count(*) AS version_count",
            "count_if(version_no = 1) AS key_count",
            "count_if(version_no = 2) AS changed_keys",
            "count_if(overlaps_next) AS overlap_count",
        )

    overlaps_df = union_by_name(
        count_overlaps(name, dimension.business_key)
        for name, dimension in VERSIONED_DIMENSIONS.items()
    )
    return overlaps_df.selectExpr("*", "overlap_count = 0 AS passed")


def key_resolution(tables: Tables) -> DataFrame:
    """Check the fact table's referential integrity and count the rows that reference inferred members.

    Fact and dimension keys are unioned and aggregated instead of joined, so a hot key is partially
    aggregated before the shuffle and versions that share a key are counted once.
    """
    stack_args = ", ".join(
        f"{literal(column)}, string({column})" for column in FOREIGN_KEYS
    )
    fact_keys_df = tables[FACT].selectExpr(
        f"stack({len(FOREIGN_KEYS)}, {stack_args}) AS (key_column, key)", "1 AS lines"
    )
    checked_keys_df = fact_keys_df.filter(
        F.col("key").isNotNull() | ~F.col("key_column").isin(*NULLABLE_KEYS)
    )

    def select_dimension_keys(
        column: str, dimension: str, referenced_column: str
    ) -> DataFrame:
        inferred_expr = (
            "is_late_arriving IS TRUE" if dimension in VERSIONED_DIMENSIONS else "false"
        )
        return (
            tables[dimension]
            .filter(f"{referenced_column} IS NOT NULL")
            .selectExpr(
                f"{literal(column)} AS key_column",
                f"string({referenced_column}) AS key",
                f"{inferred_expr} AS inferred",
            )
        )

    all_keys_df = union_by_name(
        [
            checked_keys_df,
            *(
                select_dimension_keys(column, *reference)
                for column, reference in FOREIGN_KEYS.items()
            ),
        ]
    )
    packed_df = pack_digests(
        add_placeholder_rows(all_keys_df, "key_column", FOREIGN_KEYS), ["key"]
    )
    per_key_df = packed_df.groupBy("key_column", "key", "key_bytes").agg(
        F.expr("sum(lines) AS lines"), F.expr("max(inferred) AS inferred")
    )
    by_key_column = unpack_digests(per_key_df, ["key"]).groupBy("key_column")
    return by_key_column.agg(
        F.expr("coalesce(sum(lines), 0) AS checked_rows"),
        F.expr("count_if(key IS NOT NULL AND lines > 0) AS distinct_keys"),
        F.expr(
            "coalesce(sum(lines) FILTER (WHERE inferred IS NULL), 0) AS missing_rows"
        ),
        F.expr("coalesce(sum(lines) FILTER (WHERE inferred), 0) AS inferred_rows"),
    ).selectExpr("*", "missing_rows = 0 AS passed")


def fact_measures(tables: Tables) -> DataFrame:
    """Reconcile the fact table's amounts with those recomputed from each order line's latest source record."""
    expected_df = get_latest_records(tables[ORDER_DETAIL.name], GRAIN).selectExpr(
        *GRAIN,
        "line_total AS net",
        "unit_price * order_quantity AS gross",
        "round(unit_price * order_quantity * unit_price_discount, 6) AS discount",
    )
    deltas_df = expected_df.join(tables[FACT], list(GRAIN)).selectExpr(
        *ORDER_HEADER.key,
        "net",
        "abs(sales_amount - net) AS net_delta",
        "abs(sales_amount_before_discount - gross) AS gross_delta",
        "abs(discount_amount - discount) AS discount_delta",
    )
    summary_df = _filter_ever_online_lines(deltas_df, tables).selectExpr(
        "count(*) AS compared_rows",
        "sum(CAST(net AS decimal(38,4))) AS expected_sales_amount",
        "CAST(max(net_delta) AS decimal(38,4)) AS max_sales_amount_delta",
        "CAST(max(gross_delta) AS decimal(38,4)) AS max_before_discount_delta",
        "CAST(max(discount_delta) AS decimal(38,6)) AS max_discount_delta",
    )
    any_delta = "max_sales_amount_delta > 0 OR max_before_discount_delta > 0 OR max_discount_delta > 0"
    return summary_df.selectExpr("*", f"({any_delta}) IS NOT TRUE AS passed")


def fact_row_count(tables: Tables) -> DataFrame:
    """Reconcile the fact table's row count with the number of lines in orders that were ever online.

    The fact table has fewer rows if its data quality rules dropped lines, or if an order is no longer flagged online.
    """
    lines_df = _filter_ever_online_lines(
        tables[ORDER_DETAIL.name].selectExpr(*GRAIN).distinct(), tables
    )
    counts_df = combine_totals(
        lines_df.selectExpr("count(*) AS source_grains"),
        tables[FACT].selectExpr("count(*) AS fact_rows"),
    )
    delta_df = counts_df.selectExpr(
        "*", "fact_rows - source_grains AS grain_count_delta"
    )
    return delta_df.selectExpr("*", "grain_count_delta = 0 AS passed")


def _filter_ever_online_lines(lines_df: DataFrame, tables: Tables) -> DataFrame:
    online_orders_df = (
        tables[ORDER_HEADER.name]
        .filter("online_order_flag")
        .selectExpr(*ORDER_HEADER.key)
        .distinct()
    )
    return join_lookup(lines_df, online_orders_df, ORDER_HEADER.key, "left_semi")

"""Audit reports on the changes that loads made to the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.sql import literal
from starloom.gold.dimensions import VERSIONED_DIMENSIONS
from starloom.gold.fact import BUSINESS_COLUMNS, FACT, GRAIN
from starloom.gold.versioned import VersionedDimension
from starloom.operators.changes import (
    changed_columns_sql,
    any_changed_sql,
    join_old_and_new,
)
from starloom.operators.frames import Tables, union_by_name
from starloom.operators.history import VALIDITY_COLUMNS, IS_CURRENT, tracked_columns


def union_dimension_versions(tables: Tables) -> DataFrame:
    """Union the keys and validity intervals of the four SCD Type 2 dimensions under common column names."""
    return union_by_name(
        tables[name].selectExpr(
            f"{literal(name)} AS table_name",
            f"{dimension.surrogate_key} AS surrogate_key",
            f"{dimension.business_key} AS business_key",
            "is_late_arriving",
            *VALIDITY_COLUMNS,
        )
        for name, dimension in VERSIONED_DIMENSIONS.items()
    )


def find_duplicate_surrogate_keys(tables: Tables) -> DataFrame:
    """Find surrogate keys shared by multiple versions because a value changed but ``modified_at`` did not."""
    versions_by_key = union_dimension_versions(tables).groupBy(
        "table_name", "surrogate_key", "business_key"
    )
    return versions_by_key.agg(
        F.expr("count(*) AS version_count"),
        F.expr("min(start_at) AS first_start_at"),
        F.expr("max(start_at) AS last_start_at"),
    ).filter("version_count > 1")


def audit_placeholders(tables: Tables) -> DataFrame:
    """List each placeholder (inferred member), its replacement version if any, and its fact row count."""
    next_key = "lead(surrogate_key) OVER (PARTITION BY table_name, business_key ORDER BY start_at)"
    versions_df = union_dimension_versions(tables).selectExpr(
        "*", f"{next_key} AS resolved_key"
    )
    keys = ", ".join(
        dimension.surrogate_key for dimension in VERSIONED_DIMENSIONS.values()
    )
    fact_counts_df = (
        tables[FACT]
        .selectExpr(f"explode(array({keys})) AS surrogate_key")
        .groupBy("surrogate_key")
        .count()
    )
    return (
        versions_df.filter("is_late_arriving")
        .join(fact_counts_df, "surrogate_key", "left")
        .selectExpr(
            "table_name",
            "business_key",
            "surrogate_key AS inferred_key",
            "start_at AS inferred_at",
            "end_at AS resolved_at",
            "resolved_key",
            "coalesce(count, 0) AS fact_rows",
        )
    )


def classify_member_changes(
    dimension: VersionedDimension, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Classify each member after a merge as 'inserted', 'versioned' (with the changed columns) or 'unchanged'."""
    keys = [dimension.business_key]
    surrogate_key = dimension.surrogate_key
    tracked = tracked_columns(after_df, keys, dimension.untracked)
    diff_df = join_old_and_new(
        before_df.filter(IS_CURRENT), after_df.filter(IS_CURRENT), keys
    ).selectExpr("*", f"if(old IS NULL, '', {changed_columns_sql(tracked)}) AS changed")
    return diff_df.selectExpr(
        *keys,
        "CASE WHEN old IS NULL THEN 'inserted' WHEN changed <> '' THEN 'versioned' ELSE 'unchanged' END AS action",
        "nullif(changed, '') AS changed_columns",
        f"old.{surrogate_key} AS old_{surrogate_key}",
        f"new.{surrogate_key} AS new_{surrogate_key}",
        "new.start_at",
    )


def get_fact_line_changes(changes_df: DataFrame) -> DataFrame:
    """Return the fact changes that affect business columns, with the old and new order date and sales amount."""
    compare_columns = [name for name in BUSINESS_COLUMNS if name not in GRAIN]
    return changes_df.filter(any_changed_sql(compare_columns)).selectExpr(
        *GRAIN,
        "action",
        "old.order_date_key AS old_order_date_key",
        "new.order_date_key AS new_order_date_key",
        "old.sales_amount AS old_sales_amount",
        "new.sales_amount AS new_sales_amount",
    )

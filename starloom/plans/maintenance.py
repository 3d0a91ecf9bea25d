"""Optimize the file layout of the fact table and marts for their query patterns."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from starloom.concurrency import run_concurrently
from starloom.functions.sql import literal
from starloom.gold.fact import FACT, GRAIN, SURROGATE_KEYS
from starloom.marts.aggregates import MONTHLY, PRODUCTS, SEGMENTS, TERRITORIES
from starloom.marts.order_lines import ORDER_LINES
from starloom.operators.clustering import cluster_by_range, avg_files_per_value
from starloom.operators.frames import prepend_literal_columns, union_by_name
from starloom.reports.filters import FILTER_COLUMNS
from starloom.sources.warehouse import Warehouse

ROWS_PER_FILE = 2_000_000
# Table metadata key that tells later runs to preserve a mart's clustering.
CLUSTERED_BY = "clustered_by"

# Clustering columns per table: filter or merge columns, coarsest first, followed by the
# unique key, which allows skewed values to be split into evenly sized files.
CLUSTERING = {
    FACT: GRAIN,
    ORDER_LINES: (
        "order_year",
        "order_month",
        "territory_group",
        "product_category_name",
        *GRAIN,
    ),
    MONTHLY.name: MONTHLY.keys,
    PRODUCTS.name: PRODUCTS.keys,
    TERRITORIES.name: (
        "territory_group",
        "territory_name",
        "territory_id",
        "territory_country_region_code",
    ),
    SEGMENTS.name: SEGMENTS.keys,
}


def cluster_tables(
    warehouse: Warehouse, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Cluster the fact table by its merge key and the marts by their dashboard filters, and return layout statistics.

    The data is unchanged. The result has one row per table and merge or filter column, with the
    average files per value before and after clustering.
    """

    def cluster_table(name: str) -> DataFrame:
        table = warehouse.table(name)
        cluster_columns = CLUSTERING[name]
        before_df = table.read()
        row_count = before_df.count()
        file_count = max(1, math.ceil(row_count / rows_per_file))
        table.rearrange(
            lambda df: cluster_by_range(
                df, cluster_columns, file_count, SURROGATE_KEYS
            ),
            {CLUSTERED_BY: cluster_columns},
        )
        after_df = table.read()
        filter_columns = [
            column for column in FILTER_COLUMNS if column in before_df.columns
        ] or cluster_columns[:1]
        layout_stats = union_by_name(
            prepend_literal_columns(
                avg_files_per_value(df, filter_columns), layout=layout
            )
            for layout, df in (("before", before_df), ("after", after_df))
        )
        return layout_stats.selectExpr(
            f"{literal(name)} AS table_name",
            f"{literal(','.join(cluster_columns))} AS clustered_by",
            f"{row_count}L AS row_count",
            f"{len(before_df.inputFiles())} AS files_before",
            f"{len(after_df.inputFiles())} AS files_after",
            "*",
        )

    layout_stats = union_by_name(
        run_concurrently(warehouse.spark, cluster_table, CLUSTERING)
    )
    group_columns = (
        "table_name",
        "column_name",
        "clustered_by",
        "row_count",
        "files_before",
        "files_after",
    )
    pivoted_df = (
        layout_stats.groupBy(*group_columns)
        .pivot("layout", ["before", "after"])
        .max("files_per_value")
    )
    return pivoted_df.withColumnsRenamed(
        {"before": "files_per_value_before", "after": "files_per_value_after"}
    )

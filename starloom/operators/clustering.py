"""Cluster a table by selected columns and measure how well its layout supports data skipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.sql import literal
from starloom.operators.digests import pack_digests, unpack_digests


def cluster_by_range(
    df: DataFrame,
    columns: Sequence[str],
    file_count: int | None = None,
    digests: Sequence[str] = (),
) -> DataFrame:
    """Range-partition and sort so that each partition, and thus each file, holds one range of ``columns``.

    Hex hash columns in ``digests`` are packed as binary for the shuffle and sort, unless they are clustering keys.
    """
    digest_columns = [
        name for name in digests if name in df.columns and name not in columns
    ]
    df = pack_digests(df, digest_columns)
    partitioned = (
        df.repartitionByRange(file_count, *columns)
        if file_count
        else df.repartitionByRange(*columns)
    )
    return unpack_digests(partitioned.sortWithinPartitions(*columns), digest_columns)


def avg_files_per_value(stored_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the average number of files containing a given value, for each of a stored table's ``columns``.

    This is a lower bound on the files an equality filter reads; min/max pruning gets close on a clustered column.
    """
    pairs = ", ".join(f"{literal(name)}, string({name})" for name in columns)
    unpivoted = stored_df.selectExpr(
        "_metadata.file_path AS file",
        f"stack({len(columns)}, {pairs}) AS (column_name, value)",
    )
    file_counts = unpivoted.groupBy("column_name", "value").agg(
        F.expr("count(DISTINCT file) AS files")
    )
    return file_counts.groupBy("column_name").agg(
        F.expr("avg(files) AS files_per_value")
    )

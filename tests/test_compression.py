"""Test that stored tables and landed files compress well without data loss."""

from pathlib import Path

import pytest
from starloom.sources.table import Table

ROW_COUNT = 20_000


def get_total_file_size(directory, pattern):
    return sum(path.stat().st_size for path in Path(directory).rglob(pattern))


@pytest.mark.parametrize("partition_by", [None, "length(key)"])
def test_hex_hashes_compress_to_near_binary_size(spark, tmp_path, partition_by):
    table = Table(spark, str(tmp_path))
    table.replace(
        spark.range(ROW_COUNT).selectExpr("sha2(string(id), 256) AS key"),
        partition_by=partition_by,
    )
    assert table.read().distinct().count() == ROW_COUNT
    assert get_total_file_size(tmp_path, "*.parquet") < 40 * ROW_COUNT


@pytest.mark.parametrize("partition_by", [None, "sign(sales_order_id)"])
def test_order_ids_are_delta_encoded(spark, tmp_path, partition_by):
    table = Table(spark, str(tmp_path))
    lines_df = spark.range(0, ROW_COUNT, numPartitions=1).selectExpr(
        "id DIV 3 AS sales_order_id"
    )
    table.replace(lines_df, partition_by=partition_by)
    assert sorted(table.read().toArrow()["sales_order_id"].to_pylist()) == [
        i // 3 for i in range(ROW_COUNT)
    ]
    assert get_total_file_size(tmp_path, "*.parquet") < ROW_COUNT / 10

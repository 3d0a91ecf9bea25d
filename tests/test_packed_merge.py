"""Tests for snapshot merges that pack hash digests as bytes for the shuffle."""

from starloom.sources.merge import merge_snapshot
from starloom.sources.table import Table

SCHEMA = "id bigint, key string"


def test_merge_with_packed_digests_persists_snapshot(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    unchanged_rows = [(1, "0a" * 32), (2, "0A" * 32), (3, None)]
    merge_snapshot(
        table,
        spark.createDataFrame(
            [*unchanged_rows, (4, "0b" * 32), (5, "0c" * 32)], SCHEMA
        ),
        ["id"],
    )
    snapshot_rows = [*unchanged_rows, (4, "no hash"), (6, "0d" * 32)]
    changes_df = merge_snapshot(
        table, spark.createDataFrame(snapshot_rows, SCHEMA), ["id"], digests=["key"]
    )
    assert {row.id: row.action for row in changes_df.collect()} == {
        4: "update",
        5: "delete",
        6: "insert",
    }
    assert sorted(map(tuple, table.read().collect())) == snapshot_rows

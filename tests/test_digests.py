"""Test that hex digests are shuffled as bytes and all other strings are preserved."""

from starloom.operators.clustering import cluster_by_range
from tests.shuffles import get_shuffled_columns

KEYS = ["00ff" * 16, "00FF" * 16, "abc", "", " ab", "é", "no hash", None]


def test_clustering_shuffles_digests_as_bytes_and_preserves_strings(spark):
    df = spark.createDataFrame(list(enumerate(KEYS)), "id int, key string")
    clustered_df = cluster_by_range(df, ["id"], 2, digests=["key", "absent_key"])
    assert get_shuffled_columns(clustered_df) == [{"id", "key", "key_bytes"}]
    assert clustered_df.schema == df.schema
    assert [tuple(row) for row in clustered_df.collect()] == list(enumerate(KEYS))

"""Hot key detection and salting, so that several steps on the same key can share one shuffle.

Aggregating by a key plus other columns, and then processing by the key alone, takes two shuffles.
Only keys too large for a single task need the first. Sampling detects those keys, so that all
other rows can be partitioned directly by key. The sample affects only partitioning; every row is
processed, and results do not depend on which keys are detected.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKEW_SAMPLE_FRACTION = 0.01
MIN_HOT_KEY_ROWS = 5_000
SALT_COLUMN = "crowd_salt"


@dataclass(frozen=True)
class HotKeys:
    """Values of ``key`` with more rows than the per-task average. ``pieces`` maps their hashes to salt bucket counts."""

    key: str
    pieces: Mapping[int, int]

    @property
    def condition(self) -> str:
        """SQL predicate that matches rows with a hot key; never null."""
        return (
            f"({_key_hash_sql(self.key)} IN ({', '.join(map(str, self.pieces))}))"
            if self.pieces
            else "false"
        )

    @property
    def keys(self) -> list[str]:
        """The columns that identify a salt bucket in the output of ``salted`` or ``repeated``."""
        return [self.key, SALT_COLUMN] if self.pieces else [self.key]

    def salted(self, df: DataFrame, salt_by: str) -> DataFrame:
        """Distribute each hot key's rows across its salt buckets. Rows with equal key and ``salt_by`` share a bucket."""
        return self._with_salt(
            df, f"int(pmod(xxhash64({salt_by}), {self._piece_count}))"
        )

    def repeated(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each key's rows once per salt bucket, so that ``salted`` rows can join them on ``keys``."""
        return self._with_salt(
            lookup_df, f"explode(sequence(0, {self._piece_count} - 1))"
        )

    def placed(self, df: DataFrame, salt_by: str) -> DataFrame:
        """Salt and repartition ``df`` so that aggregations and windows that include ``keys`` need no further shuffle."""
        return self.salted(df, salt_by).repartition(*self.keys)

    @property
    def _piece_count(self) -> str:
        entries = ", ".join(
            f"{key_hash}, {bucket_count}"
            for key_hash, bucket_count in self.pieces.items()
        )
        return f"if({self.condition}, map({entries})[{_key_hash_sql(self.key)}], 1)"

    def _with_salt(self, df: DataFrame, salt_sql: str) -> DataFrame:
        return df.withColumn(SALT_COLUMN, F.expr(salt_sql)) if self.pieces else df


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Detect skewed values of ``key``, including null. There are always fewer of them than shuffle partitions.

    This eagerly scans the key column, so ``df`` should be cheap to read.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_df = (
        df.select(key)
        .sample(SKEW_SAMPLE_FRACTION, seed=0)
        .selectExpr(f"{_key_hash_sql(key)} AS value")
    )
    key_counts = dict(
        sample_df.rollup("value")
        .count()
        .orderBy(F.desc("count"))
        .limit(num_partitions + 1)
        .collect()
    )
    threshold = max(
        MIN_HOT_KEY_ROWS * SKEW_SAMPLE_FRACTION,
        key_counts.pop(None, 0) / num_partitions,
    )
    return HotKeys(
        key,
        {
            key_hash: math.ceil(2 * count / threshold)
            for key_hash, count in key_counts.items()
            if count > threshold
        },
    )


def _key_hash_sql(key: str) -> str:
    return f"xxhash64(string({key}))"

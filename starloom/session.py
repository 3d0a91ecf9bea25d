"""Spark session configuration and shared scratch storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.files import Location

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Days, months and surrogate keys are defined in UTC. Joins rely on adaptive query execution to
# handle skewed keys. Timestamps are written in a format that supports Parquet min/max statistics.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Applied unless already set on the session. These keep small shuffles parallel, detect skew
# even with few partitions, and let identical stages reuse generated code.
PREFERRED_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.codegen.useIdInClassName": "false",
}

# These only take effect at application startup. A single run compiles far more than the
# 100 classes that Spark's codegen cache holds by default.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings that the jobs rely on to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in PREFERRED_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a configured session; master and memory come from spark-submit or ``settings``."""
    builder = SparkSession.builder.appName("starloom").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure_session(builder.getOrCreate())


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that is accessible to all executors and deleted on application exit.

    The folder is created under ``spark.checkpoint.dir``, which is optional only in local mode.
    """
    folder = _new_scratch_location(spark, label)
    folder.create_temporary()
    return folder.path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so it is computed once and survives executor loss."""
    return _write_and_read(df, create_scratch_folder(df.sparkSession, "rows"))


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on context exit so they do not accumulate across micro-batches."""
    with _new_scratch_location(df.sparkSession, "rows").created_for_block() as folder:
        yield _write_and_read(df, folder)


def _new_scratch_location(spark: SparkSession, label: str) -> Location:
    scratch_root = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not scratch_root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share."
            )
        scratch_root = tempfile.gettempdir()
    return Location(spark, scratch_root) / f"starloom-{label}-{uuid.uuid4().hex}"


def _write_and_read(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/data")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/data")

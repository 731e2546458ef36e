"""Versioned tables: every write is a new folder, readers take the newest complete one.

A version folder is only complete once Spark's commit protocol has written
its ``_SUCCESS`` marker, so a job that dies half-way leaves the previous
version in place, and a write is never made over the folder being read.
Versions named after a batch id make a repeated batch rewrite the same
version instead of adding one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snaphist.sources.sinks import latest_version, new_version


def write_version(df: DataFrame, base: str, version: int | None = None) -> str:
    """Write ``df`` as Parquet into a new version folder under ``base``; returns the folder."""
    path = f"{base.rstrip('/')}/v-{version:015d}" if version is not None else new_version(base)
    df.write.mode("overwrite").parquet(path)
    return path


def read_latest(spark: SparkSession, base: str, schema=None) -> DataFrame | None:
    """The newest complete version under ``base``; None when there is none yet."""
    path = latest_version(spark, base)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)

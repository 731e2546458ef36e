"""Spark session settings suited to these jobs, and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    shuffle_partitions: int | None = None,
    app: str = "snaphist",
    driver_memory: str | None = None,
) -> SparkSession:
    """A session with adaptive execution on and the UI off.

    Adaptive query execution re-plans joins from runtime sizes (a side that
    turns out small is broadcast), coalesces small shuffle partitions and
    splits skewed ones.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if driver_memory:
        # Only takes effect when this call starts the JVM (local mode: the whole heap).
        b = b.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder for intermediate data that every machine of the cluster can read.

    That is ``spark.checkpoint.dir`` where the deployment sets it, else a folder
    inside the warehouse.
    """
    return (
        spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.checkpoint.dir", None)
        or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs inside the cluster's shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/snaphist-{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared folder when the context has no folder yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))

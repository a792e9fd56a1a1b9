"""Session settings and storage locations shared by all jobs."""

from __future__ import annotations

import functools
import hashlib
import os
import uuid
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Conf key a deployment may set to choose where jobs store their tables.
WAREHOUSE_CONF = "sensorhouse.warehouse"

# Readings take about fifty times the space of their Parquet files once they are rows.
SCAN_BYTES = 16 * 1024 * 1024


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Readings carry zone-less text meant as UTC, and calendar columns (date, hour) are
    taken from the UTC instant, so every job runs with a UTC session zone.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    use_timestamp_statistics(spark)
    use_small_scans(spark)


def use_small_scans(spark: SparkSession) -> None:
    """Let a task scan at most ``SCAN_BYTES`` of files, unless the session sets its own size.

    Jobs sort, group or cache what a task has scanned before it is shuffled. With Spark's
    default of 128 MB these rows outgrow a task's memory and spill.
    """
    key = "spark.sql.files.maxPartitionBytes"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(SCAN_BYTES))


def use_timestamp_statistics(spark: SparkSession) -> None:
    """Write Parquet timestamps as 64-bit microseconds.

    The legacy INT96 encoding carries no min/max statistics, so filters on a time
    column could not skip files or row groups.
    """
    key = "spark.sql.parquet.outputTimestampType"
    if spark.conf.get(key) != "TIMESTAMP_MICROS":
        spark.conf.set(key, "TIMESTAMP_MICROS")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Raises if the session has none: a machine-local fallback would lose data when an
    executor is lost.
    """
    # The configured folder is stable across applications; the SparkContext's own
    # checkpoint directory is a per-application subfolder of it.
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs"
        )
    return path.rstrip("/")


@functools.lru_cache(maxsize=1)
def code_digest() -> str:
    """Digest of this library's source files."""
    package = os.path.dirname(os.path.abspath(__file__))
    h = hashlib.sha256()
    for folder, _dirs, files in sorted(os.walk(package)):
        for name in sorted(f for f in files if f.endswith(".py")):
            path = os.path.join(folder, name)
            h.update(os.path.relpath(path, package).encode())
            with open(path, "rb") as fh:
                h.update(fh.read())
    return h.hexdigest()


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for stored tables: ``sensorhouse.warehouse`` if set, else a folder
    inside the checkpoint directory named after this library's version and source
    digest, so tables, load logs and stream checkpoints written by one build are never
    resumed by another."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    from sensorhouse import __version__

    return f"{checkpoint_root(spark)}/sensorhouse/v{__version__}-{code_digest()[:12]}"


def table_path(spark: SparkSession, *parts: str) -> str:
    """Path of a stored table below the warehouse root."""
    return "/".join([warehouse_root(spark), *parts])


def new_run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the warehouse root for one run's outputs."""
    return table_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def utc_now() -> datetime:
    """Current time as a timezone-aware UTC datetime."""
    return datetime.now(timezone.utc)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint directory and return it with its lineage cut.

    A reliable checkpoint runs one job to evaluate the rows and another to write them;
    keeping the rows cached in between means the plan is computed once. The cache is
    dropped as soon as the files are written.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()

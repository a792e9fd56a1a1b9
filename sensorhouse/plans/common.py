"""Shared plumbing of the jobs: locating input tables and stored outputs."""

from __future__ import annotations

import hashlib
import os
import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorhouse.session import table_path, use_utc, utc_now


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Scan the input table ``<data_dir>/<table>.parquet``."""
    use_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def dataset_name(data_dir: str) -> str:
    """A stable folder name for the outputs computed from one input folder."""
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(data_dir.rstrip("/")) or "data")
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:8]
    return f"{base}-{digest}"


def store(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Path of a stored table derived from the input folder ``data_dir``."""
    return table_path(spark, dataset_name(data_dir), *parts)


def run_time(now: datetime | None) -> datetime:
    """The job's ``now``: the given value, else the current UTC time."""
    return now if now is not None else utc_now()

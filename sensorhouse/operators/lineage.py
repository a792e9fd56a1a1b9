"""Load lineage: when a row was ingested, from which file, under which load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ts(now: datetime | None) -> Column:
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def add_lineage(
    df: DataFrame,
    now: datetime | None = None,
    source_file: str | None = "full",
) -> DataFrame:
    """Add ``ingestion_timestamp`` (the load time), ``ingestion_date`` (its UTC date) and,
    for file scans, ``source_file``: the file's full URI (``"full"``) or base name
    (``"name"``). With ``source_file=None`` an existing column is kept."""
    cols = {"ingestion_timestamp": _ts(now)}
    if source_file == "full":
        cols["source_file"] = F.col("_metadata.file_path")
    elif source_file == "name":
        cols["source_file"] = F.col("_metadata.file_name")
    out = df.withColumns(cols)
    return out.withColumn("ingestion_date", F.to_date("ingestion_timestamp"))


def add_record_id(df: DataFrame, name: str = "bronze_record_id") -> DataFrame:
    """Add an id unique within one write (partition index in the high bits)."""
    return df.withColumn(name, F.monotonically_increasing_id())


def stamp_processing_time(df: DataFrame, name: str, now: datetime | None = None) -> DataFrame:
    """Add the run time under ``name``."""
    return df.withColumn(name, _ts(now))

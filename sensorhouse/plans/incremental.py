"""Incremental jobs on the sensor tables: keeping silver current load by load, keyed
corrections, insert-if-new appends, point-in-time reads and load history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.operators import cleaning, incremental
from sensorhouse.plans.common import load, run_time, store
from sensorhouse.plans.sensor import sensor_bronze
from sensorhouse.session import materialize, new_run_path
from sensorhouse.sources.tables import overwrite_partitions, read_table, replace_table

SILVER_KEYS = ("sensor_id", "timestamp")

MERGED_SILVER_COLUMNS = [
    "sensor_id",
    "timestamp",
    "reading_value",
    "status",
    "location",
    "battery_level",
    "signal_strength",
    "is_anomaly",
    "quality_score",
    "bronze_record_id",
    "ingestion_timestamp",
]


def latest_cleaned(bronze: DataFrame, now: datetime) -> DataFrame:
    """Bronze rows cleaned by the silver rules, one per normalised (sensor, instant):
    the highest bronze record id."""
    return incremental.latest_per_key(cleaning.sensor_silver(bronze, now), SILVER_KEYS, ("bronze_record_id",))


def upsert_load(spark: SparkSession, path: str, load_bronze: DataFrame, now: datetime) -> None:
    """Upsert one load into stored silver (partitioned by date)."""
    merge_cleaned_load(spark, path, latest_cleaned(load_bronze, now))


def merge_cleaned_load(spark: SparkSession, path: str, source: DataFrame) -> None:
    """Upsert one cleaned load (one row per key) into stored silver.

    A key fixes its reading time and so its date, so only the date partitions the load
    touches are read, merged and rewritten; other partitions are left as they are.
    Upserting the same load twice leaves the same rows.
    """
    # Silver's schema is known, so the stored table is read without a footer scan.
    current = read_table(spark, path, source.schema)
    touched = source.select("date").distinct()
    target = current.join(touched, "date", "left_semi")
    merged = incremental.upsert(target, source.select(*current.columns), SILVER_KEYS)
    # Materialise the merged partitions before overwriting them: the write must not
    # read the partitions it replaces.
    overwrite_partitions(materialize(merged), path, ("date",))


def merge_pending_loads(spark: SparkSession, path: str, bronze: DataFrame, now: datetime) -> None:
    """Upsert several loads into stored silver, with the result of one after the other.

    Each load is cleaned on its own. As an upsert replaces whole rows, only the last load
    that brings a key decides it: the loads meet in one upsert, which rewrites a day once
    and not once for every load with late readings of it.
    """
    cleaned = cleaning.sensor_silver(bronze, now, per=("batch_id",))
    last = incremental.latest_per_key(cleaned, SILVER_KEYS, ("batch_id", "bronze_record_id")).drop("batch_id")
    staged = new_run_path(spark, "cleaned-loads")
    last.write.parquet(staged)
    merge_cleaned_load(spark, path, read_table(spark, staged, last.schema))


def silver_incremental_merge(
    spark: SparkSession, data_dir: str, initial_loads: int = 10, now: datetime | None = None
) -> DataFrame:
    """Build silver from the first ``initial_loads`` loads, then upsert the later loads
    in order, each cleaned on its own. Returns the stored silver."""
    now = run_time(now)
    bronze = sensor_bronze(spark, data_dir)
    path = store(spark, data_dir, "silver", "sensor_silver_merged")
    initial = cleaning.sensor_silver(bronze.filter(F.col("batch_id") <= initial_loads), now)
    replace_table(initial, path, ("date",))
    merge_pending_loads(spark, path, bronze.filter(F.col("batch_id") > initial_loads), now)
    return read_table(spark, path, initial.schema).select(*MERGED_SILVER_COLUMNS)


def upsert_columns(spark: SparkSession, data_dir: str, split_load: int = 20) -> DataFrame:
    """Correct silver of the first loads with the later loads, changing only the reading,
    anomaly flag and quality score of matched rows and inserting new keys whole."""
    now = run_time(None)
    bronze = sensor_bronze(spark, data_dir)
    target = cleaning.sensor_silver(bronze.filter(F.col("batch_id") <= split_load), now)
    source = latest_cleaned(bronze.filter(F.col("batch_id") > split_load), now)
    merged = incremental.upsert_columns(target, source, SILVER_KEYS, ["reading_value", "is_anomaly", "quality_score"])
    return merged.select(
        "sensor_id", "timestamp", "reading_value", "is_anomaly", "quality_score", "bronze_record_id", "ingestion_timestamp"
    )


def insert_new_only(spark: SparkSession, data_dir: str, split_load: int = 20) -> DataFrame:
    """Silver of the first loads plus the later readings whose key it does not hold."""
    now = run_time(None)
    bronze = sensor_bronze(spark, data_dir)
    target = cleaning.sensor_silver(bronze.filter(F.col("batch_id") <= split_load), now)
    source = cleaning.sensor_silver(bronze.filter(F.col("batch_id") > split_load), now)
    return incremental.insert_new_only(target, source, SILVER_KEYS).select(
        "sensor_id", "timestamp", "reading_value", "quality_score", "bronze_record_id", "ingestion_timestamp"
    )


def table_as_of_load(spark: SparkSession, data_dir: str, batch_id: int = 15, latest_per_key: bool = False) -> DataFrame:
    """Bronze as it stood right after load ``batch_id``."""
    readings = load(spark, data_dir, "sensor_readings")
    keys = ("sensor_id", "timestamp") if latest_per_key else None
    return incremental.read_as_of(readings, batch_id, keys).select(
        "record_id", "sensor_id", "timestamp", "reading_value", "batch_id"
    )


def load_history(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return incremental.load_history(load(spark, data_dir, "sensor_readings"), n)


def merged_silver_path(spark: SparkSession, data_dir: str) -> str:
    return store(spark, data_dir, "silver", "sensor_silver_merged")

"""Data-quality jobs over the raw and refined sensor tables.

Each job runs one check (or a configured suite) with the parameters a bronze or silver
validation run uses, and returns the result rows.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.operators import quality
from sensorhouse.plans.common import load, store
from sensorhouse.plans.sensor import sensor_silver_frame
from sensorhouse.rules import SENSOR_RAW_SCHEMA
from sensorhouse.sources.tables import append_table

# The moment the freshness checks are judged at.
CHECK_TIME = datetime(2025, 4, 1, tzinfo=timezone.utc)


def null_rate_check(spark: SparkSession, data_dir: str, column: str = "reading_value", threshold: float = 0.05) -> DataFrame:
    return quality.null_rate_check(load(spark, data_dir, "sensor_readings"), column, threshold)


def duplicate_rate_check(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    return quality.duplicate_rate_check(load(spark, data_dir, "sensor_readings"), ("sensor_id", "timestamp"), threshold)


def value_range_check(spark: SparkSession, data_dir: str, column: str = "battery_level", lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    return quality.value_range_check(load(spark, data_dir, "sensor_readings"), column, lo, hi)


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.schema_check(spark, load(spark, data_dir, "sensor_readings"), SENSOR_RAW_SCHEMA)


def freshness_check(spark: SparkSession, data_dir: str, now: datetime = CHECK_TIME, max_age_hours: float = 24.0) -> DataFrame:
    return quality.freshness_check(load(spark, data_dir, "sensor_readings"), "timestamp", now, max_age_hours)


def referential_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.referential_integrity_check(
        load(spark, data_dir, "sensor_readings"), load(spark, data_dir, "sensor_registry"), "sensor_id"
    )


def bronze_suite(now: datetime = CHECK_TIME) -> quality.CheckSuite:
    """The bronze validation suite."""
    return quality.CheckSuite(
        null_checks={"sensor_id": 0.0, "timestamp": 0.0, "reading_value": 0.05, "sensor_type": 0.0, "location": 0.1},
        duplicate_keys=("sensor_id", "timestamp"),
        duplicate_threshold=0.01,
        range_checks={"reading_value": (-50.0, 1000.0), "battery_level": (0.0, 100.0)},
        freshness=("timestamp", 24.0),
        now=now,
    )


def check_suite(spark: SparkSession, data_dir: str, now: datetime = CHECK_TIME) -> DataFrame:
    """Run the bronze suite, append its rows to the validation log, return them.

    The suite is one aggregation pass; its result (one row per configured check) is
    materialised once so the log append and the returned rows share it.
    """
    computed = quality.run_checks(load(spark, data_dir, "sensor_readings"), bronze_suite(now))
    results = spark.createDataFrame(computed.collect(), computed.schema)
    append_table(quality.to_log_rows(results, "bronze", "sensor_bronze"), store(spark, data_dir, "validation_log"))
    return results


def silver_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.silver_quality_gate(sensor_silver_frame(spark, data_dir))


def custom_metric_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of readings without a unit must stay at or below 2%."""
    metric = F.try_divide(F.count_if(F.col("unit").isNull()).cast("double"), F.count(F.lit(1)).cast("double"))
    return quality.custom_metric_check(load(spark, data_dir, "sensor_readings"), "unit_null_share", metric, 0.02)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_keys(load(spark, data_dir, "sensor_readings"), ("sensor_id", "timestamp"))


def format_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor ids that are not three capitals, a dash and seven digits."""
    return quality.format_violations(
        load(spark, data_dir, "sensor_readings"), "sensor_id", r"^[A-Z]{3}-[0-9]{7}$", "record_id"
    )


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings a device marked CRITICAL must carry a value."""
    rule = (F.col("status") != F.lit("CRITICAL")) | F.col("reading_value").isNotNull()
    return quality.rule_violations(
        load(spark, data_dir, "sensor_readings"), rule, ("record_id", "sensor_id", "status", "reading_value")
    )


def validation_log_report(spark: SparkSession, data_dir: str, today: date = date(2025, 3, 15)) -> DataFrame:
    return quality.validation_log_report(load(spark, data_dir, "validation_log"), today)

"""Jobs of the sensor profile over a folder of input tables.

Each job takes ``(spark, data_dir)``, reads ``sensor_readings`` (bronze as landed, with
load lineage) and optionally ``sensor_registry`` from that folder, and returns a
DataFrame. Jobs that maintain a layer table replace it below the warehouse root and
return the table as stored.
"""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse import rules
from sensorhouse.functions import expressions
from sensorhouse.operators import cleaning, gold, profiling, reports
from sensorhouse.operators.quality import silver_quality_gate
from sensorhouse.plans.common import load, run_time, store
from sensorhouse.sources.materialized import fingerprint, stored_or_built, write_marker
from sensorhouse.sources.tables import (
    WriteVerificationError,
    read_table,
    replace_counted,
    replace_table,
    write_and_verify,
)

log = logging.getLogger(__name__)

SILVER_PARTITIONS = ("date", "sensor_type")
# Code whose change invalidates stored silver.
SILVER_CODE = (cleaning, rules, expressions)
GOLD_PARTITIONS = ("date",)


def sensor_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed readings viewed as bronze (``record_id`` is the bronze record id)."""
    return cleaning.bronze_from_readings(load(spark, data_dir, "sensor_readings"))


def computed_sensor_silver(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Silver computed from bronze, lazily (nothing is stored)."""
    return cleaning.sensor_silver(sensor_bronze(spark, data_dir), run_time(now))


def _silver_digest(spark: SparkSession, data_dir: str) -> str:
    return fingerprint(spark, [input_path(data_dir, "sensor_readings")], SILVER_CODE)


def sensor_silver_frame(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Sensor silver for the input folder, as stored by :func:`sensor_silver_build`.

    The stored table is reused while the raw input and the refinement code are
    unchanged; otherwise it is rebuilt and stored first. Jobs reading silver therefore
    share one cleaning pass instead of each repeating the deduplication shuffle.
    """
    path = store(spark, data_dir, "silver", "sensor_silver")
    computed = computed_sensor_silver(spark, data_dir, now)
    stored = stored_or_built(
        spark,
        path,
        _silver_digest(spark, data_dir),
        lambda: store_silver(computed, path),
        computed.schema,
        computed.columns,
    )
    return restore_partition_values(stored)


def restore_partition_values(silver: DataFrame) -> DataFrame:
    """Undo the one lossy step of storing silver: a Hive-style partition value cannot be
    an empty string, so an empty ``sensor_type`` reads back as NULL. Silver never holds
    a NULL type (such rows are dropped), so NULL can only mean the empty string."""
    return silver.withColumn("sensor_type", F.coalesce(F.col("sensor_type"), F.lit("")))


def input_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def daily_metrics_frame(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    return gold.daily_sensor_metrics(sensor_silver_frame(spark, data_dir, now), run_time(now))


def alerts_frame(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    return gold.anomaly_alerts(sensor_silver_frame(spark, data_dir, now), run_time(now))


def store_silver(silver: DataFrame, path: str) -> DataFrame:
    """Replace stored silver, partitioned by date and type and clustered on sensor and
    time within each file, then run the silver quality gate on the stored rows. A failed
    gate is logged as a warning; the table stays written."""
    written = replace_counted(silver, path, SILVER_PARTITIONS, sort_by=("sensor_id", "timestamp"))
    stored = restore_partition_values(read_table(silver.sparkSession, path, silver.schema).select(*silver.columns))
    # The gate counts the stored rows anyway; its total doubles as the read-back check.
    gate = silver_quality_gate(stored).collect()
    read_back = gate[0]["total_count"] if gate else 0
    if read_back != written:
        raise WriteVerificationError(f"{path}: wrote {written} rows, read back {read_back}")
    failed = [r["check_name"] for r in gate if r["passed"] is False]
    if failed:
        log.warning("silver quality gate failed checks: %s", ", ".join(failed))
    return stored


def sensor_silver_build(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Refine bronze sensor readings into stored silver (always rebuilt) and return it."""
    path = store(spark, data_dir, "silver", "sensor_silver")
    stored = store_silver(computed_sensor_silver(spark, data_dir, now), path)
    write_marker(spark, path, _silver_digest(spark, data_dir))
    return stored


def sensor_daily_metrics(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Daily per-sensor gold metrics with a health class; replaces ``sensor_metrics_daily``."""
    daily = daily_metrics_frame(spark, data_dir, now)
    return write_and_verify(daily, store(spark, data_dir, "gold", "sensor_metrics_daily"), GOLD_PARTITIONS)


def sensor_hourly_metrics(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Hourly gold metrics per type and location; replaces ``sensor_metrics_hourly``."""
    hourly = gold.hourly_sensor_metrics(sensor_silver_frame(spark, data_dir, now), run_time(now))
    return write_and_verify(hourly, store(spark, data_dir, "gold", "sensor_metrics_hourly"), GOLD_PARTITIONS)


def sensor_anomaly_alerts(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """One alert per anomalous reading; replaces ``sensor_anomalies``, also when empty."""
    alerts = alerts_frame(spark, data_dir, now)
    return write_and_verify(alerts, store(spark, data_dir, "gold", "sensor_anomalies"), GOLD_PARTITIONS)


# ------------------------------------------------------------------ bronze profiling


def ingestion_date_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.partition_distribution(load(spark, data_dir, "sensor_readings"))


def sensor_bronze_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.sensor_bronze_summary(load(spark, data_dir, "sensor_readings"))


def key_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.key_duplicate_count(load(spark, data_dir, "sensor_readings"), ("sensor_id", "timestamp"))


def value_distribution(spark: SparkSession, data_dir: str, column: str = "sensor_type") -> DataFrame:
    return profiling.value_distribution(load(spark, data_dir, "sensor_readings"), column)


def table_preview_path(spark: SparkSession, data_dir: str) -> str:
    return store(spark, data_dir, "reports", "sensor_readings_preview")


def table_summary(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Columns and row count of the landed readings. A preview of ``n`` rows is stored at
    :func:`table_preview_path`."""
    summary, preview = profiling.table_summary(load(spark, data_dir, "sensor_readings"), n)
    replace_table(preview, table_preview_path(spark, data_dir))
    return summary


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.late_arrival_report(load(spark, data_dir, "sensor_readings"))


# ------------------------------------------------------------------ silver and gold reports


def cleansing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cleansing_funnel(sensor_bronze(spark, data_dir), sensor_silver_frame(spark, data_dir))


def sensor_silver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sensor_silver_summary(sensor_silver_frame(spark, data_dir))


def silver_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.silver_type_summary(sensor_silver_frame(spark, data_dir))


def anomaly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.anomaly_distribution(alerts_frame(spark, data_dir))


def system_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.system_health(daily_metrics_frame(spark, data_dir))


def health_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.health_distribution(daily_metrics_frame(spark, data_dir))


def top_active_sensors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return reports.top_active_sensors(daily_metrics_frame(spark, data_dir), k)


def location_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.location_report(daily_metrics_frame(spark, data_dir))


def sensor_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sensor_type_report(daily_metrics_frame(spark, data_dir))


def top_sensors_recent(
    spark: SparkSession, data_dir: str, today: date = date(2025, 4, 1), days: int = 7, k: int = 10
) -> DataFrame:
    return reports.top_sensors_recent(sensor_silver_frame(spark, data_dir), today, days, k)


def daily_metrics_with_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_metrics_with_registry(
        daily_metrics_frame(spark, data_dir), load(spark, data_dir, "sensor_registry")
    )


def orphan_sensor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.orphan_sensor_report(sensor_silver_frame(spark, data_dir), load(spark, data_dir, "sensor_registry"))


def battery_drain_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors whose battery trends down, with the days left at the current rate."""
    return reports.battery_drain_forecast(sensor_silver_frame(spark, data_dir))


def sensor_daily_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's hours in which a sensor sent at least one reading."""
    return reports.sensor_daily_uptime(sensor_silver_frame(spark, data_dir))


def silver_rows_with_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows that carry a reading, the input of the statistical jobs."""
    return sensor_silver_frame(spark, data_dir).filter(F.col("reading_value").isNotNull())

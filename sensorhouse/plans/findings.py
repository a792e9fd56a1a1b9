"""Jobs that find what needs a person's attention: incidents, rejected rows, readings that
disagree, failing checks; and readings on a common hourly grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorhouse.operators import cleaning
from sensorhouse.operators.agreement import daily_agreement
from sensorhouse.operators.intervals import during, hourly_grid, runs
from sensorhouse.operators.rejects import rejected_rows
from sensorhouse.plans.common import load, store
from sensorhouse.plans.sensor import alerts_frame, sensor_silver_frame, silver_rows_with_reading
from sensorhouse.sources.tables import write_and_verify


def anomaly_incidents(spark: SparkSession, data_dir: str, gap_hours: int = 6) -> DataFrame:
    """A sensor's anomaly alerts grouped into incidents, which end after ``gap_hours`` without one."""
    kind = F.col("deviation_type")
    totals = {
        "alerts": (F.lit(1), "sum"),
        "below_alerts": ((kind == "BELOW_THRESHOLD").cast("int"), "sum"),
        "above_alerts": ((kind == "ABOVE_THRESHOLD").cast("int"), "sum"),
        "max_deviation": (F.col("deviation_amount"), "max"),
    }
    found = runs(alerts_frame(spark, data_dir), "sensor_id", "timestamp", gap_hours, totals)
    return found.withColumnsRenamed({"run_start": "incident_start", "run_end": "incident_end"})


def bronze_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every raw reading that silver leaves out, all its columns unchanged, with the
    reason and the record kept in its place. The table is replaced, so a repeated run adds nothing."""
    rejected = rejected_rows(load(spark, data_dir, "sensor_readings"))
    stored = write_and_verify(rejected, store(spark, data_dir, "quarantine", "sensor_readings"), ("batch_id",))
    return stored.select(
        "record_id", "batch_id", "source_file", "sensor_id", "sensor_type", "timestamp", "reading_value", "reason", "kept_record_id"
    )


def silver_device_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per day and sensor, counted once across the sensors' own deliveries and those
    of the gateways that carry them, and how often the two disagree."""
    carried = cleaning.nan_to_null(load(spark, data_dir, "device_sensor_readings"), "reading_value")
    carried = cleaning.parse_timestamps(carried, on_error="fail").select("device_id", "sensor_type", "timestamp", "reading_value")
    mounts = load(spark, data_dir, "device_sensors").select("device_id", "sensor_type", "sensor_id", "mounted_at", "removed_at")
    by_sensor = during(carried, mounts, ["device_id", "sensor_type"], "timestamp", "mounted_at", "removed_at")
    return daily_agreement(sensor_silver_frame(spark, data_dir), by_sensor)


def sensor_aligned_series(spark: SparkSession, data_dir: str, max_gap_hours: int = 6) -> DataFrame:
    """Every sensor's readings on one grid of full hours, gaps up to ``max_gap_hours`` interpolated."""
    return hourly_grid(silver_rows_with_reading(spark, data_dir), "sensor_id", "timestamp", "reading_value", max_gap_hours)


def quality_check_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per uninterrupted series of failures of a logged quality check.

    An alert opens with the first failure and closes with the next passed result; skipped
    results count for neither. Its id is that of the result that opened it, so running the
    job again raises the same alerts. Results logged twice count once.
    """
    check = ["layer", "table_name", "check_name", "column_name"]
    results = load(spark, data_dir, "validation_log").distinct().filter("passed is not null")
    in_order = Window.partitionBy(*check).orderBy("check_timestamp", "check_id")
    # The number of passed results so far: failures between two passes share it.
    earlier = in_order.rowsBetween(Window.unboundedPreceding, 0)
    passes = results.withColumn("passes", F.count_if("passed").over(earlier))
    passed = F.col("passed")
    first_failure = F.min(F.when(~passed, F.struct("check_timestamp", "check_id")))
    # A pass belongs to the failures before it.
    series = passes.withColumn("series", F.col("passes") - passed.cast("int"))
    return (
        series.groupBy(*check, "series")
        .agg(
            first_failure.alias("first"),
            F.max(F.when(passed, F.col("check_timestamp"))).alias("resolved_at"),
            F.count_if(~passed).alias("failures"),
            F.max(F.when(~passed, F.col("check_timestamp"))).alias("last_failed_at"),
            F.max(F.when(~passed, F.col("observed"))).alias("worst_observed"),
        )
        .filter("failures > 0")
        .select(
            F.col("first.check_id").alias("alert_id"),
            *check,
            F.col("first.check_timestamp").alias("opened_at"),
            "resolved_at",
            "failures",
            "last_failed_at",
            "worst_observed",
        )
    )

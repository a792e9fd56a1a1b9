"""Reports over silver and gold tables, returned as DataFrames.

Reports on daily metrics average the daily rows (unweighted means of daily means), as
the gold layer defines them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorhouse.functions.expressions import parse_iso_utc, pct
from sensorhouse.operators.combine import one_row_join, union_sums


def sensor_silver_summary(silver: DataFrame) -> DataFrame:
    """One row: rows, sensors, types, time range, mean quality and anomalies of silver."""
    return silver.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("sensor_id").alias("unique_sensors"),
        F.count_distinct("sensor_type").alias("sensor_types"),
        F.min("timestamp").alias("earliest"),
        F.max("timestamp").alias("latest"),
        F.avg("quality_score").alias("avg_quality_score"),
        F.count_if(F.col("is_anomaly")).alias("anomaly_count"),
    )


def silver_type_summary(silver: DataFrame) -> DataFrame:
    """Per sensor type: rows, mean reading and mean quality, sorted by type."""
    return (
        silver.groupBy("sensor_type")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.avg("reading_value").alias("avg_value"),
            F.avg("quality_score").alias("avg_quality"),
        )
        .orderBy("sensor_type")
    )


def cleansing_funnel(bronze: DataFrame, silver: DataFrame, ts_column: str = "timestamp") -> DataFrame:
    """Rows each silver cleaning stage removes, in order, and anomalies in the result.

    Bronze rows are classified by the first stage that drops them; rows surviving the key
    filter but missing from silver were removed as duplicates. Law: rows_in minus the
    three losses equals rows_out.
    """
    ts = parse_iso_utc(ts_column)
    keys_ok = F.col("sensor_id").isNotNull() & F.col("sensor_type").isNotNull()
    one = F.lit(1)
    zero = F.lit(0)
    return union_sums(
        [
            (
                bronze,
                {
                    "rows_in": one,
                    "lost_bad_timestamp": F.when(ts.isNull(), one).otherwise(zero),
                    "lost_missing_keys": F.when(ts.isNotNull() & ~keys_ok, one).otherwise(zero),
                    "_candidates": F.when(ts.isNotNull() & keys_ok, one).otherwise(zero),
                },
            ),
            (silver, {"rows_out": one, "anomaly_count": F.when(F.col("is_anomaly"), one).otherwise(zero)}),
        ],
        output={
            "rows_in": F.col("rows_in"),
            "lost_bad_timestamp": F.col("lost_bad_timestamp"),
            "lost_missing_keys": F.col("lost_missing_keys"),
            "lost_duplicates": F.col("_candidates") - F.col("rows_out"),
            "rows_out": F.col("rows_out"),
            "anomaly_count": F.col("anomaly_count"),
            "anomaly_pct": pct("anomaly_count", "rows_out"),
        },
    )


def device_silver_summary(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """One row: rows in and out of device cleaning, flags, low batteries, mean battery."""
    one, zero = F.lit(1), F.lit(0)
    b = F.col("battery_level")
    return union_sums(
        [
            (bronze, {"rows_in": one}),
            (
                silver,
                {
                    "rows_out": one,
                    "valid_rows": F.when(F.col("quality_flag") == "VALID", one).otherwise(zero),
                    "low_battery_rows": F.when(F.col("alert_low_battery"), one).otherwise(zero),
                    "_battery_sum": b.cast("double"),
                    "_battery_n": F.when(b.isNotNull(), one).otherwise(zero),
                },
            ),
        ],
        output={
            "rows_in": F.col("rows_in"),
            "rows_out": F.col("rows_out"),
            "rows_removed": F.col("rows_in") - F.col("rows_out"),
            "valid_rows": F.col("valid_rows"),
            "flagged_rows": F.col("rows_out") - F.col("valid_rows"),
            "low_battery_rows": F.col("low_battery_rows"),
            "avg_battery_level": F.try_divide(F.col("_battery_sum"), F.col("_battery_n").cast("double")),
        },
    )


def outliers_by_type(silver: DataFrame) -> DataFrame:
    """OUT_OF_RANGE device rows per sensor type, plus a total row with a NULL type."""
    return (
        silver.filter(F.col("quality_flag") == "OUT_OF_RANGE")
        .rollup("sensor_type")
        .agg(F.count(F.lit(1)).alias("outlier_count"))
    )


def anomaly_distribution(alerts: DataFrame) -> DataFrame:
    """Alert counts by sensor type and severity, sorted by both."""
    return alerts.groupBy("sensor_type", "severity").count().orderBy("sensor_type", "severity")


def system_health(daily: DataFrame) -> DataFrame:
    """One row over daily metrics: sensors and unweighted means of the daily figures."""
    return daily.agg(
        F.count_distinct("sensor_id").alias("total_sensors"),
        F.avg("avg_reading").alias("system_avg_reading"),
        F.avg("avg_quality_score").alias("system_quality_score"),
        F.sum("anomaly_count").cast("bigint").alias("total_anomalies"),
        F.avg("avg_battery_level").alias("avg_battery_level"),
    )


def health_distribution(daily: DataFrame) -> DataFrame:
    """Distinct sensors per daily health class; a sensor counts in every class it had."""
    return daily.groupBy("sensor_health_score").agg(F.count_distinct("sensor_id").alias("sensor_count"))


def _ranked_top(df: DataFrame, order, k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank. The limit runs as a
    per-partition top-k followed by a merge of k rows per partition."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_active_sensors(daily: DataFrame, k: int = 10) -> DataFrame:
    """The k (sensor, type) groups with the most readings; ties by id then type."""
    grouped = daily.groupBy("sensor_id", "sensor_type").agg(
        F.sum("total_readings").cast("bigint").alias("total_readings"),
        F.avg("avg_quality_score").alias("avg_quality"),
    )
    order = [F.col("total_readings").desc(), F.col("sensor_id").asc(), F.col("sensor_type").asc()]
    return _ranked_top(grouped, order, k).select("rank", "sensor_id", "sensor_type", "total_readings", "avg_quality")


def location_report(daily: DataFrame) -> DataFrame:
    """Per location: sensors, readings, mean quality and anomalies, busiest first."""
    return (
        daily.groupBy("location")
        .agg(
            F.count_distinct("sensor_id").alias("sensors"),
            F.sum("total_readings").cast("bigint").alias("readings"),
            F.avg("avg_quality_score").alias("avg_quality"),
            F.sum("anomaly_count").cast("bigint").alias("anomalies"),
        )
        .orderBy(F.col("readings").desc(), F.col("location").asc())
    )


def sensor_type_report(daily: DataFrame) -> DataFrame:
    """Per sensor type: sensors, mean of daily means, mean quality and anomalies."""
    return (
        daily.groupBy("sensor_type")
        .agg(
            F.count_distinct("sensor_id").alias("sensors"),
            F.avg("avg_reading").alias("avg_value"),
            F.avg("avg_quality_score").alias("avg_quality"),
            F.sum("anomaly_count").cast("bigint").alias("total_anomalies"),
        )
        .orderBy("sensor_type")
    )


def top_sensors_recent(silver: DataFrame, today: date, days: int = 7, k: int = 10) -> DataFrame:
    """The k (sensor, type) groups with the highest mean reading since ``today - days``.

    The date filter is on silver's partition column, so only recent partitions are read.
    """
    recent = silver.filter(F.col("date") >= F.date_sub(F.lit(today), days))
    grouped = recent.groupBy("sensor_id", "sensor_type").agg(
        F.avg("reading_value").alias("avg_reading"),
        F.count(F.lit(1)).alias("total_readings"),
        F.max("reading_value").alias("max_reading"),
    )
    order = [F.col("avg_reading").desc_nulls_last(), F.col("sensor_id").asc(), F.col("sensor_type").asc()]
    return _ranked_top(grouped, order, k).select(
        "rank", "sensor_id", "sensor_type", "avg_reading", "total_readings", "max_reading"
    )


def executive_summary(silver: DataFrame, health: DataFrame) -> DataFrame:
    """One row: volumes, validity, devices, locations, the list of types and device
    status counts. The type list is built from the distinct types only."""
    valid = F.col("quality_flag") == "VALID"
    volumes = silver.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(valid).alias("valid_records"),
        F.count_distinct("device_id").alias("unique_devices"),
        F.count_distinct("location").alias("unique_locations"),
    )
    types = (
        silver.select("sensor_type")
        .filter(F.col("sensor_type").isNotNull())
        .distinct()
        .agg(F.array_join(F.array_sort(F.collect_list("sensor_type")), ", ").alias("sensor_types"))
    )
    statuses = health.agg(
        F.count_if(F.col("status") == "HEALTHY").alias("healthy_devices"),
        F.count_if(F.col("status") == "WARNING").alias("warning_devices"),
        F.count_if(F.col("status") == "CRITICAL").alias("critical_devices"),
    )
    row = one_row_join(one_row_join(volumes, types), statuses)
    return row.select(
        "total_records",
        "valid_records",
        (F.col("total_records") - F.col("valid_records")).alias("invalid_records"),
        pct("valid_records", "total_records").alias("valid_pct"),
        pct(F.col("total_records") - F.col("valid_records"), "total_records").alias("invalid_pct"),
        "unique_devices",
        "unique_locations",
        "sensor_types",
        "healthy_devices",
        "warning_devices",
        "critical_devices",
        pct("valid_records", "total_records").alias("overall_quality_pct"),
    )


def daily_metrics_with_registry(daily: DataFrame, registry: DataFrame) -> DataFrame:
    """Daily metrics with registry attributes; unregistered sensors keep their rows with
    NULL attributes and ``registered`` false. The planner picks the join strategy from
    the registry's measured size."""
    reg = registry.select(
        "sensor_id",
        "model",
        "firmware_version",
        "installed_on",
        "active",
        F.col("location").alias("registry_location"),
        F.lit(True).alias("_registered"),
    )
    joined = daily.select(
        "date", "sensor_id", "sensor_type", "location", "total_readings", "avg_reading", "sensor_health_score"
    ).join(reg, "sensor_id", "left")
    return joined.select(
        "date",
        "sensor_id",
        "sensor_type",
        "location",
        "total_readings",
        "avg_reading",
        "sensor_health_score",
        "model",
        "firmware_version",
        "installed_on",
        "active",
        "registry_location",
        F.coalesce(F.col("_registered"), F.lit(False)).alias("registered"),
    )


def orphan_sensor_report(silver: DataFrame, registry: DataFrame) -> DataFrame:
    """Silver sensor ids unknown to the registry, with readings, time span and locations.

    Readings are aggregated per sensor first, so the anti join sees one row per sensor
    however skewed the readings are.
    """
    per_sensor = silver.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count_distinct("location").alias("locations"),
    )
    return per_sensor.join(registry.select("sensor_id"), "sensor_id", "left_anti")


def firmware_health_report(health: DataFrame, device_readings: DataFrame) -> DataFrame:
    """Device health by firmware version: devices, mean score, critical and unclassified.

    Each device takes one firmware version (the highest it reported, should it report
    several).
    """
    firmware = device_readings.groupBy("device_id").agg(F.max("firmware_version").alias("firmware_version"))
    return (
        health.join(firmware, "device_id", "inner")
        .groupBy("firmware_version")
        .agg(
            F.count(F.lit(1)).alias("devices"),
            F.avg("health_score").alias("avg_health_score"),
            F.count_if(F.col("status") == "CRITICAL").alias("critical_devices"),
            F.count_if(F.col("status").isNull()).alias("no_status_devices"),
        )
    )


def battery_drain_forecast(silver: DataFrame, min_readings: int = 3) -> DataFrame:
    """Per sensor: the least-squares battery trend in percent per day over its readings
    with a real battery value, and the days until empty at that rate.

    Battery values of 0 (filled for missing) and negative sentinels are left out. The
    slope is the built-in ``regr_slope`` aggregate, so the job is one map-side combined
    aggregate per sensor. ``days_to_empty`` is NULL unless the battery is draining.
    """
    battery = F.col("battery_level")
    days = F.unix_micros("timestamp").cast("double") / F.lit(86_400_000_000.0)
    usable = silver.filter(battery > 0).select("sensor_id", battery.alias("b"), days.alias("d"), "timestamp")
    per_sensor = usable.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.max_by("b", "d").alias("last_battery"),
        F.regr_slope("b", "d").alias("drain_per_day"),
    )
    slope = F.col("drain_per_day")
    return per_sensor.filter(F.col("readings") >= min_readings).withColumn(
        "days_to_empty", F.when(slope < 0, F.col("last_battery") / (-slope))
    )


def sensor_daily_uptime(silver: DataFrame) -> DataFrame:
    """Per (date, sensor): readings, distinct hours with at least one reading, and the
    share of the day's 24 hours covered. The distinct-hour count is a two-level
    aggregate (by sensor-day-hour, then by sensor-day)."""
    return (
        silver.groupBy("date", "sensor_id")
        .agg(F.count(F.lit(1)).alias("readings"), F.count_distinct("hour").alias("active_hours"))
        .withColumn("uptime_pct", F.col("active_hours") / F.lit(24.0) * F.lit(100.0))
    )

"""Gold-layer aggregates and alerts.

Sensor profile: daily and hourly metrics per sensor, type and location, and one alert per
anomalous reading. Device profile: daily location averages, device health, location
performance, hour-of-day trends and daily quality. Each is one grouped aggregate, which
Spark runs as a map-side partial aggregate followed by a shuffle of partial rows only, so
a sensor or device holding a large share of the data does not create a straggler task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorhouse.functions.expressions import (
    expected_bound,
    pct,
    round_half_even,
    round_half_up,
    share,
)
from sensorhouse.operators.cleaning import filter_min_quality, filter_valid
from sensorhouse.rules import SENSOR_RULES, SensorRules


def _stamp(now: datetime | None) -> Column:
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


# ---------------------------------------------------------------- sensor profile


def classify_sensor_health(df: DataFrame) -> DataFrame:
    """``sensor_health_score`` from mean battery and mean signal of a daily row."""
    b, s = F.col("avg_battery_level"), F.col("avg_signal_strength")
    return df.withColumn(
        "sensor_health_score",
        F.when((b > 50) & (s >= 3), F.lit("HEALTHY"))
        .when((b > 20) & (s >= 2), F.lit("WARNING"))
        .otherwise(F.lit("CRITICAL")),
    )


DAILY_METRIC_COLUMNS = [
    "date",
    "sensor_id",
    "sensor_type",
    "location",
    "total_readings",
    "avg_reading",
    "min_reading",
    "max_reading",
    "std_reading",
    "avg_quality_score",
    "anomaly_count",
    "null_readings",
    "avg_battery_level",
    "min_battery_level",
    "avg_signal_strength",
    "first_reading_timestamp",
    "last_reading_timestamp",
    "raw_record_count",
    "data_quality_pct",
    "anomaly_rate_pct",
    "reading_range",
    "sensor_health_score",
    "year",
    "month",
    "gold_processing_timestamp",
]


def daily_sensor_metrics(silver: DataFrame, now: datetime | None = None, rules: SensorRules = SENSOR_RULES) -> DataFrame:
    """Per (date, sensor, type, location): reading statistics, quality, battery, signal,
    anomaly rate and a health class, over silver rows that pass the gold quality floor."""
    r = F.col("reading_value")
    agg = (
        filter_min_quality(silver, rules.min_gold_quality)
        .groupBy("date", "sensor_id", "sensor_type", "location")
        .agg(
            F.count(r).alias("total_readings"),
            F.avg(r).alias("avg_reading"),
            F.min(r).alias("min_reading"),
            F.max(r).alias("max_reading"),
            F.stddev_samp(r).alias("std_reading"),
            F.avg("quality_score").alias("avg_quality_score"),
            F.count_if(F.col("is_anomaly")).alias("anomaly_count"),
            F.count_if(r.isNull()).alias("null_readings"),
            F.avg("battery_level").alias("avg_battery_level"),
            F.min("battery_level").alias("min_battery_level"),
            F.avg("signal_strength").alias("avg_signal_strength"),
            F.min("timestamp").alias("first_reading_timestamp"),
            F.max("timestamp").alias("last_reading_timestamp"),
            F.count(F.lit(1)).alias("raw_record_count"),
        )
    )
    agg = agg.withColumns(
        {
            "data_quality_pct": pct(F.col("total_readings") - F.col("null_readings"), "total_readings"),
            "anomaly_rate_pct": pct("anomaly_count", "total_readings"),
            "reading_range": F.col("max_reading") - F.col("min_reading"),
            "year": F.year("date"),
            "month": F.month("date"),
            "gold_processing_timestamp": _stamp(now),
        }
    )
    return classify_sensor_health(agg).select(*DAILY_METRIC_COLUMNS)


HOURLY_METRIC_COLUMNS = [
    "date",
    "hour",
    "sensor_type",
    "location",
    "total_readings",
    "avg_reading",
    "min_reading",
    "max_reading",
    "active_sensors",
    "avg_quality_score",
    "anomaly_count",
    "avg_battery_level",
    "avg_signal_strength",
    "anomaly_rate_pct",
    "hour_of_day",
    "datetime",
    "gold_processing_timestamp",
]


def hourly_sensor_metrics(silver: DataFrame, now: datetime | None = None, rules: SensorRules = SENSOR_RULES) -> DataFrame:
    """Per (date, hour, type, location): reading statistics and the exact number of
    active sensors. The distinct count is planned as a two-level aggregate (first by
    group and sensor, then by group), so it never holds a set of ids in memory."""
    r = F.col("reading_value")
    agg = (
        filter_min_quality(silver, rules.min_gold_quality)
        .groupBy("date", "hour", "sensor_type", "location")
        .agg(
            F.count(r).alias("total_readings"),
            F.avg(r).alias("avg_reading"),
            F.min(r).alias("min_reading"),
            F.max(r).alias("max_reading"),
            F.count_distinct("sensor_id").alias("active_sensors"),
            F.avg("quality_score").alias("avg_quality_score"),
            F.count_if(F.col("is_anomaly")).alias("anomaly_count"),
            F.avg("battery_level").alias("avg_battery_level"),
            F.avg("signal_strength").alias("avg_signal_strength"),
        )
    )
    return agg.withColumns(
        {
            "anomaly_rate_pct": pct("anomaly_count", "total_readings").cast("decimal(5,2)"),
            "hour_of_day": F.col("hour"),
            "datetime": F.concat(
                F.date_format("date", "yyyy-MM-dd"), F.lit(" "), F.col("hour").cast("string"), F.lit(":00:00")
            ),
            "gold_processing_timestamp": _stamp(now),
        }
    ).select(*HOURLY_METRIC_COLUMNS)


def classify_severity(df: DataFrame) -> DataFrame:
    """``severity`` from the quality score: <25 CRITICAL, <50 HIGH, <75 MEDIUM, else LOW."""
    q = F.col("quality_score")
    return df.withColumn(
        "severity",
        F.when(q < 25, F.lit("CRITICAL")).when(q < 50, F.lit("HIGH")).when(q < 75, F.lit("MEDIUM")).otherwise(F.lit("LOW")),
    )


def measure_deviation(df: DataFrame, rules: SensorRules = SENSOR_RULES) -> DataFrame:
    """Expected bounds of the type, which bound was crossed, and by how much."""
    lo_default, hi_default = rules.default_expected_range
    df = df.withColumns(
        {
            "expected_min": expected_bound("sensor_type", rules.valid_ranges, 0, lo_default),
            "expected_max": expected_bound("sensor_type", rules.valid_ranges, 1, hi_default),
        }
    )
    r, lo, hi = F.col("reading_value"), F.col("expected_min"), F.col("expected_max")
    return df.withColumns(
        {
            "deviation_type": F.when(r < lo, F.lit("BELOW_THRESHOLD"))
            .when(r > hi, F.lit("ABOVE_THRESHOLD"))
            .otherwise(F.lit("UNKNOWN")),
            "deviation_amount": F.when(r < lo, lo - r).when(r > hi, r - hi).otherwise(F.lit(0.0)),
        }
    )


ALERT_COLUMNS = [
    "bronze_record_id",
    "sensor_id",
    "sensor_type",
    "timestamp",
    "date",
    "location",
    "reading_value",
    "expected_min",
    "expected_max",
    "deviation_type",
    "deviation_amount",
    "severity",
    "status",
    "battery_level",
    "signal_strength",
    "quality_score",
    "gold_processing_timestamp",
    "alert_message",
]


def alert_message(sensor_id: Column, sensor_type: Column, deviation_type: Column, amount: Column) -> Column:
    """'Anomaly detected on sensor <id> (<type>): <deviation> by <amount, 2 places> units'."""
    return F.concat(
        F.lit("Anomaly detected on sensor "),
        sensor_id,
        F.lit(" ("),
        sensor_type,
        F.lit("): "),
        deviation_type,
        F.lit(" by "),
        round_half_up(amount, 2).cast("string"),
        F.lit(" units"),
    )


def anomaly_alerts(silver: DataFrame, now: datetime | None = None, rules: SensorRules = SENSOR_RULES) -> DataFrame:
    """One alert per anomalous silver reading, with bounds, deviation, severity and message."""
    df = measure_deviation(silver.filter(F.col("is_anomaly")), rules)
    df = classify_severity(df).withColumn("gold_processing_timestamp", _stamp(now))
    df = df.withColumn(
        "alert_message",
        alert_message(F.col("sensor_id"), F.col("sensor_type"), F.col("deviation_type"), F.col("deviation_amount")),
    )
    return df.select(*ALERT_COLUMNS)


# ---------------------------------------------------------------- device profile


def daily_location_averages(silver: DataFrame, now: datetime | None = None) -> DataFrame:
    """Per (reading date, location, type) over VALID rows: reading statistics and devices."""
    r = F.col("reading_value")
    return (
        filter_valid(silver)
        .filter(F.col("reading_date").isNotNull() & F.col("location").isNotNull() & F.col("sensor_type").isNotNull())
        .groupBy(F.col("reading_date").alias("date"), "location", "sensor_type")
        .agg(
            F.avg(r).alias("avg_reading"),
            F.min(r).alias("min_reading"),
            F.max(r).alias("max_reading"),
            F.stddev_samp(r).alias("std_reading"),
            F.count(r).alias("reading_count"),
            F.count_distinct("device_id").alias("device_count"),
        )
        .withColumn("created_at", _stamp(now))
    )


def classify_device_status(df: DataFrame) -> DataFrame:
    """``status`` from the rounded health score: (0,50] CRITICAL, (50,75] WARNING,
    (75,100] HEALTHY, anything else NULL."""
    h = F.col("health_score")
    return df.withColumn(
        "status",
        F.when((h > 0) & (h <= 50), F.lit("CRITICAL"))
        .when((h > 50) & (h <= 75), F.lit("WARNING"))
        .when((h > 75) & (h <= 100), F.lit("HEALTHY")),
    )


def device_health(silver: DataFrame, now: datetime | None = None) -> DataFrame:
    """Per device over all its rows: battery, signal, time span, invalid share and a
    weighted health score (40% battery, 30% signal, 30% valid share), then a status."""
    agg = (
        silver.filter(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(
            F.avg("battery_level").alias("avg_battery_level"),
            F.avg("signal_strength").alias("avg_signal_strength"),
            F.min("timestamp").alias("first_reading_time"),
            F.max("timestamp").alias("last_reading_time"),
            F.count("timestamp").alias("total_readings"),
            F.count_if(F.col("quality_flag") != F.lit("VALID")).alias("invalid_reading_count"),
            F.count_if(F.col("quality_flag") == F.lit("NULL_READING")).alias("null_reading_count"),
        )
    )
    valid_share = F.lit(1.0) - share("invalid_reading_count", "total_readings")
    x = (
        F.col("avg_battery_level") * F.lit(0.4)
        + (F.col("avg_signal_strength") + F.lit(90.0)) / F.lit(60.0) * F.lit(100.0) * F.lit(0.3)
        + valid_share * F.lit(100.0) * F.lit(0.3)
    )
    agg = agg.withColumn("health_score", round_half_even(x, 1))
    return classify_device_status(agg).withColumn("created_at", _stamp(now))


def location_quality(silver: DataFrame) -> DataFrame:
    """Per location over all its rows: the percentage flagged VALID (unrounded)."""
    return (
        silver.filter(F.col("location").isNotNull())
        .groupBy("location")
        .agg(pct(F.count_if(F.col("quality_flag") == F.lit("VALID")), F.count(F.lit(1))).alias("data_quality_pct"))
    )


def location_performance(silver: DataFrame, now: datetime | None = None) -> DataFrame:
    """Per location with at least one VALID row: device and reading performance over its
    VALID rows and the valid-row percentage over all its rows.

    Both parts come from one conditional aggregate instead of joining two aggregates.
    """
    valid = F.col("quality_flag") == F.lit("VALID")

    def v(c: str) -> Column:
        return F.when(valid, F.col(c))

    agg = (
        silver.filter(F.col("location").isNotNull())
        .groupBy("location")
        .agg(
            F.count_distinct(v("device_id")).alias("total_devices"),
            F.count(v("reading_value")).alias("total_readings"),
            F.avg(v("reading_value")).alias("avg_reading_value"),
            F.stddev_samp(v("reading_value")).alias("std_reading_value"),
            F.avg(v("battery_level")).alias("avg_battery_level"),
            F.min(v("timestamp")).alias("first_reading"),
            F.max(v("timestamp")).alias("last_reading"),
            F.count_if(valid).alias("_valid_rows"),
            F.count(F.lit(1)).alias("_rows"),
        )
        .filter(F.col("_valid_rows") > 0)
    )
    return agg.select(
        "location",
        "total_devices",
        "total_readings",
        "avg_reading_value",
        "std_reading_value",
        "avg_battery_level",
        "first_reading",
        "last_reading",
        F.rint(share("total_readings", "total_devices")).cast("bigint").alias("readings_per_device"),
        pct("_valid_rows", "_rows").alias("data_quality_pct"),
        _stamp(now).alias("created_at"),
    )


def hourly_trends(silver: DataFrame, now: datetime | None = None) -> DataFrame:
    """Per (hour of day, type) across all dates over VALID rows: mean, std and count."""
    r = F.col("reading_value")
    return (
        filter_valid(silver)
        .filter(F.col("reading_hour").isNotNull())
        .groupBy(F.col("reading_hour").alias("hour_of_day"), "sensor_type")
        .agg(F.avg(r).alias("avg_reading"), F.stddev_samp(r).alias("std_reading"), F.count(r).alias("reading_count"))
        .withColumn("created_at", _stamp(now))
    )


def daily_quality_metrics(silver: DataFrame, now: datetime | None = None) -> DataFrame:
    """Per reading date over all rows: counts per quality flag and a quality score."""
    f = F.col("quality_flag")
    agg = (
        silver.filter(F.col("reading_date").isNotNull())
        .groupBy(F.col("reading_date").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("total_records"),
            F.count_if(f == F.lit("VALID")).alias("valid_records"),
            F.count_if(f == F.lit("NULL_READING")).alias("null_records"),
            F.count_if(f == F.lit("OUT_OF_RANGE")).alias("out_of_range_records"),
        )
    )
    return agg.withColumns(
        {
            "quality_score": round_half_even(pct("valid_records", "total_records"), 2),
            "created_at": _stamp(now),
        }
    )

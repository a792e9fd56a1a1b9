"""Statistical jobs over sensor silver: approximate counts and quantiles, heavy hitters,
stratified sampling, robust and z-score outlier views, rolling means and silence gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorhouse.operators import statistics
from sensorhouse.plans.sensor import sensor_silver_frame, silver_rows_with_reading
from sensorhouse.session import use_utc


def approx_active_sensors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.approx_active_sensors_hourly(sensor_silver_frame(spark, data_dir))


def reading_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.reading_quantiles_by_type(sensor_silver_frame(spark, data_dir))


def frequent_sensors(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    return statistics.frequent_sensors(sensor_silver_frame(spark, data_dir), min_share)


def stratified_reading_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of silver rows, drawn per sensor type with ``fraction``."""
    silver = sensor_silver_frame(spark, data_dir)
    sample = statistics.stratified_sample(silver, "sensor_type", fraction, seed, ("bronze_record_id", "ingestion_timestamp"))
    return sample.select("bronze_record_id", "sensor_id", "sensor_type", "timestamp", "reading_value")


def sigma_clipped_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return statistics.sigma_clipped_stats(silver_rows_with_reading(spark, data_dir), ("sensor_id", "date"))


def zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.zscore_anomalies(sensor_silver_frame(spark, data_dir))


def sensor_rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.rolling_average(sensor_silver_frame(spark, data_dir))


def sensor_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.silence_gaps(sensor_silver_frame(spark, data_dir))

"""Sensor-profile jobs against their expected-result SQL."""

from __future__ import annotations

import pytest

from sensorhouse.plans import sensor, sensor_sql
from tests.oracle import assert_matches

CASES = [
    (sensor.sensor_daily_metrics, sensor_sql.SENSOR_DAILY_METRICS_SQL, False),
    (sensor.sensor_hourly_metrics, sensor_sql.SENSOR_HOURLY_METRICS_SQL, False),
    (sensor.sensor_anomaly_alerts, sensor_sql.SENSOR_ANOMALY_ALERTS_SQL, False),
    (sensor.sensor_silver_build, sensor_sql.SENSOR_SILVER_BUILD_SQL, False),
    (sensor.anomaly_distribution, sensor_sql.ANOMALY_DISTRIBUTION_SQL, True),
    (sensor.sensor_silver_summary, sensor_sql.SENSOR_SILVER_SUMMARY_SQL, False),
    (sensor.silver_type_summary, sensor_sql.SILVER_TYPE_SUMMARY_SQL, True),
    (sensor.cleansing_funnel, sensor_sql.CLEANSING_FUNNEL_SQL, False),
    (sensor.system_health, sensor_sql.SYSTEM_HEALTH_SQL, False),
    (sensor.health_distribution, sensor_sql.HEALTH_DISTRIBUTION_SQL, False),
    (sensor.top_active_sensors, sensor_sql.TOP_ACTIVE_SENSORS_SQL, True),
    (sensor.location_report, sensor_sql.LOCATION_REPORT_SQL, True),
    (sensor.sensor_type_report, sensor_sql.SENSOR_TYPE_REPORT_SQL, True),
    (sensor.top_sensors_recent, sensor_sql.TOP_SENSORS_RECENT_SQL, True),
    (sensor.daily_metrics_with_registry, sensor_sql.DAILY_METRICS_WITH_REGISTRY_SQL, False),
    (sensor.orphan_sensor_report, sensor_sql.ORPHAN_SENSOR_REPORT_SQL, False),
    (sensor.ingestion_date_distribution, sensor_sql.INGESTION_DATE_DISTRIBUTION_SQL, True),
    (sensor.sensor_bronze_summary, sensor_sql.SENSOR_BRONZE_SUMMARY_SQL, False),
    (sensor.key_duplicate_count, sensor_sql.KEY_DUPLICATE_COUNT_SQL, False),
    (sensor.value_distribution, sensor_sql.VALUE_DISTRIBUTION_SQL, True),
    (sensor.late_arrival_report, sensor_sql.LATE_ARRIVAL_REPORT_SQL, False),
    (sensor.battery_drain_forecast, sensor_sql.BATTERY_DRAIN_FORECAST_SQL, False),
    (sensor.sensor_daily_uptime, sensor_sql.SENSOR_DAILY_UPTIME_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, small, job, sql, ordered):
    assert_matches(job(spark, small), small, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_odd_rows(spark, odd, job, sql, ordered):
    assert_matches(job(spark, odd), odd, sql, ordered=ordered)

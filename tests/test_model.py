"""The anomaly classifier and the health forecast: quality on rows kept apart, complete results."""

from __future__ import annotations

import os
import tempfile
from datetime import date

from pyspark.sql import functions as F

from sensorhouse.operators import forecast
from sensorhouse.plans import sensor
from sensorhouse.plans.sensor import sensor_silver_frame


START = date(2025, 3, 25)


def test_later_days_do_not_change_the_forecast(spark, small):
    daily = sensor.daily_metrics_frame(spark, small).filter("crc32(sensor_id) % 4 = 0").checkpoint()
    early = daily.filter(F.col("date") < F.lit(START))
    of = lambda rows: sorted(forecast.forecast(rows, forecast.train(rows, START), START).collect())
    assert of(daily) == of(early)


def test_last_health_of_ties_and_without_a_model(spark):
    # Made-up metrics of one sensor: two rows on the last day, equal in readings.
    columns = "date string, location string, sensor_type string, total_readings long, sensor_health_score string"
    rows = [("2025-03-20", "a", "x", 9, "HEALTHY"), ("2025-03-21", "b", "x", 5, "CRITICAL"), ("2025-03-21", "a", "y", 5, "WARNING")]
    daily = spark.createDataFrame(rows, columns).selectExpr(
        "*", "'s' as sensor_id", "50D as avg_battery_level", "3D as avg_signal_strength"
    ).withColumn("date", F.to_date("date"))
    assert {r.predicted_health for r in forecast.forecast(daily, None, START).collect()} == {"WARNING"}
    assert forecast.train(daily.limit(0), START) is None


def test_the_forest_learns_from_stored_rows(spark, small, monkeypatch):
    # Rows that are computed again for every level of the trees would aggregate each time.
    plans = []
    fit = forecast.Pipeline.fit
    monkeypatch.setattr(forecast.Pipeline, "fit", lambda self, rows: plans.append(rows._jdf.queryExecution().toString()) or fit(self, rows))
    daily = sensor.daily_metrics_frame(spark, small).filter("crc32(sensor_id) % 16 = 0")
    assert forecast.train(daily, START) is not None
    assert len(plans) == 1 and "Aggregate" not in plans[0] and "Join" not in plans[0]

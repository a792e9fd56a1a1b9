"""Hand-computed cases for thresholds, NULL rules and rounding, on made-up rows."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from sensorhouse.operators import cleaning, gold
from sensorhouse.sources.tables import write_and_verify

SILVER_INPUT = (
    "sensor_id string, sensor_type string, timestamp string, reading_value double, unit string, status string, "
    "location string, battery_level double, signal_strength bigint, ingestion_timestamp timestamp, "
    "bronze_record_id bigint"
)


def silver_of(spark, rows):
    loaded = datetime(2025, 3, 2)
    data = [(*r[:9], loaded, i) for i, r in enumerate(rows)]
    return cleaning.sensor_silver(spark.createDataFrame(data, SILVER_INPUT), datetime(2025, 4, 1))


def test_anomaly_bounds_are_inclusive_and_types_exact(spark):
    # Made-up readings on and just past the valid bounds.
    rows = [
        ("A", "temperature", "2025-03-01T00:00:00", -50.0, "c", None, None, 80.0, 4),
        ("B", "temperature", "2025-03-01T00:00:00", 150.01, "c", None, None, 80.0, 4),
        ("C", "Temperature", "2025-03-01T00:00:00", 999.0, "c", None, None, 80.0, 4),
        ("D", "light", "2025-03-01T00:00:00", 1e7, "lux", None, None, 80.0, 4),
        ("E", "vibration", "2025-03-01T00:00:00", None, "mm/s", None, None, None, None),
        ("F", "pressure", "2025-03-01T00:00:00", -0.01, "psi", None, None, 20.0, 3),
        ("G", "humidity", "2025-03-01T00:00:00", 50.0, "%", None, None, 20.1, 3),
        ("H", "humidity", "2025-03-01T00:00:00", 50.0, "%", None, None, 90.0, 2),
    ]
    got = {r.sensor_id: (r.is_anomaly, r.quality_score, r.status, r.location, r.battery_level, r.signal_strength)
           for r in silver_of(spark, rows).collect()}
    assert got["A"][:2] == (False, 100)
    assert got["B"][:2] == (True, 50)
    assert got["C"][:2] == (False, 100)
    assert got["D"][:2] == (False, 100)
    assert got["E"] == (False, 0, "UNKNOWN", "UNKNOWN", 0.0, 0)
    assert got["F"][:2] == (True, 50)
    assert got["G"][:2] == (False, 100)
    assert got["H"][:2] == (False, 75)


def test_timestamp_forms_and_latest_delivery(spark):
    # Made-up deliveries: offsets, a glued date, an impossible day, and a resend.
    rows = [
        ("A", "temperature", "2025-03-01T02:00:00+02:00", 1.0, "c", None, None, 80.0, 4),
        ("A", "temperature", "2025-03-01 00:00:00", 2.0, "c", None, None, 80.0, 4),
        ("B", "temperature", "2025-03-0412:00:00", 3.0, "c", None, None, 80.0, 4),
        ("C", "temperature", "2025-02-30T10:00:00", 4.0, "c", None, None, 80.0, 4),
        ("D", "temperature", "2025-03-01T23:59:59.999Z", 5.0, "c", None, None, 80.0, 4),
        (" a ", "temperature", "2025-03-01T00:00:00", 6.0, "c", None, None, 80.0, 4),
    ]
    silver = silver_of(spark, rows).collect()
    ids = sorted((r.sensor_id, r.reading_value, r.hour, r.date.isoformat()) for r in silver)
    # Both A rows name the same instant: the later record id wins. " a " keeps its own key
    # before normalisation, so it survives as a second "A".
    assert ids == [("A", 2.0, 0, "2025-03-01"), ("A", 6.0, 0, "2025-03-01"), ("D", 5.0, 23, "2025-03-01")]


def test_sensor_health_class_edges(spark):
    df = spark.createDataFrame(
        [(50.0, 3.0), (50.1, 3.0), (50.1, 2.9), (20.0, 2.0), (20.1, 2.0), (99.0, 1.9)],
        "avg_battery_level double, avg_signal_strength double",
    )
    got = [r.sensor_health_score for r in gold.classify_sensor_health(df).collect()]
    assert got == ["WARNING", "HEALTHY", "WARNING", "CRITICAL", "WARNING", "CRITICAL"]


def test_device_status_edges(spark):
    df = spark.createDataFrame([(0.0,), (0.1,), (50.0,), (50.1,), (75.0,), (100.0,), (100.1,), (None,)], "health_score double")
    got = [r.status for r in gold.classify_device_status(df).collect()]
    assert got == [None, "CRITICAL", "CRITICAL", "WARNING", "WARNING", "HEALTHY", None, None]


def test_severity_edges(spark):
    df = spark.createDataFrame([(0,), (24,), (25,), (49,), (50,), (74,), (75,), (100,)], "quality_score int")
    got = [r.severity for r in gold.classify_severity(df).collect()]
    assert got == ["CRITICAL", "CRITICAL", "HIGH", "HIGH", "MEDIUM", "MEDIUM", "LOW", "LOW"]


def test_device_health_rounds_half_to_even(spark):
    # Made-up device rows chosen so the weighted score lands exactly on a tie.
    silver = spark.createDataFrame(
        [("D1", 25.0, -90, datetime(2025, 3, 1), "VALID")],
        "device_id string, battery_level double, signal_strength bigint, timestamp timestamp, quality_flag string",
    )
    r = gold.device_health(silver).first()
    # 25 * 0.4 + 0 + 100 * 0.3 = 40.0 exactly; status CRITICAL.
    assert (r.health_score, r.status) == (40.0, "CRITICAL")
    tie = spark.createDataFrame([(0.25,), (0.35,), (2.5,)], "x double").select(
        (F.rint(F.col("x") * 10) / 10).alias("one"), F.rint("x").alias("zero")
    )
    assert [(r.one, r.zero) for r in tie.collect()] == [(0.2, 0.0), (0.4, 0.0), (2.5, 2.0)]


def test_hourly_label_has_unpadded_hour(spark):
    rows = [("A", "temperature", "2025-03-04T05:10:00", 1.0, "c", "NORMAL", "x", 80.0, 4)]
    hourly = gold.hourly_sensor_metrics(silver_of(spark, rows)).first()
    assert hourly.datetime == "2025-03-04 5:00:00"
    assert str(hourly.anomaly_rate_pct) == "0.00"


def test_empty_alerts_still_replace_the_table(spark):
    rows = [("A", "temperature", "2025-03-04T05:10:00", 1.0, "c", "NORMAL", "x", 80.0, 4)]
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "alerts")
    first = write_and_verify(gold.anomaly_alerts(silver_of(spark, [(*rows[0][:3], 999.0, *rows[0][4:])])), path, ("date",))
    assert first.count() == 1
    again = write_and_verify(gold.anomaly_alerts(silver_of(spark, rows)), path, ("date",))
    assert again.count() == 0 and again.columns == first.columns

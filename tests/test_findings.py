"""Incidents, rejected rows, disagreeing readings, check alerts and hourly grids: against
expected-result SQL, and on made-up rows for the cases that the tables may lack."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sensorhouse.operators.agreement import daily_agreement
from sensorhouse.operators.intervals import during, hourly_grid, runs
from sensorhouse.operators.rejects import rejected_rows
from sensorhouse.plans import findings, findings_sql, sensor
from tests.oracle import assert_matches

CASES = [
    (findings.anomaly_incidents, findings_sql.ANOMALY_INCIDENTS_SQL),
    (findings.bronze_reject_quarantine, findings_sql.BRONZE_REJECT_QUARANTINE_SQL),
    (findings.silver_device_consistency, findings_sql.SILVER_DEVICE_CONSISTENCY_SQL),
    (findings.sensor_aligned_series, findings_sql.SENSOR_ALIGNED_SERIES_SQL),
    (findings.quality_check_alerts, findings_sql.QUALITY_CHECK_ALERTS_SQL),
]
START = datetime(2025, 3, 1)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["small", "odd"])
def test_matches_expected_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_matches(job(spark, folder), folder, sql)


def test_rejected_and_silver_rows_are_all_rows(spark, odd):
    rejected = findings.bronze_reject_quarantine(spark, odd).count()
    again = findings.bronze_reject_quarantine(spark, odd).count()
    total = spark.read.parquet(f"{odd}/sensor_readings.parquet").count()
    assert rejected == again == total - sensor.sensor_silver_frame(spark, odd).count()
    assert sum(r.alerts for r in findings.anomaly_incidents(spark, odd).collect()) == sensor.alerts_frame(spark, odd).count()


def test_copies_of_the_kept_record(spark):
    # Made-up deliveries: one record three times over an older one, and a record without rivals.
    rows = [("S", "2025-03-01T00:00:00", 2, 7)] * 3 + [("S", "2025-03-01 00:00:00Z", 1, 9), ("T", "2025-03-01T00:00:00", 1, 1)]
    readings = spark.createDataFrame(rows, "sensor_id string, timestamp string, ingestion_timestamp int, record_id long").withColumn(
        "sensor_type", F.lit("light")
    )
    got = sorted((r.record_id, r.kept_record_id, r.reason) for r in rejected_rows(readings).collect())
    assert got == [(7, 7, "duplicate"), (7, 7, "duplicate"), (9, 7, "duplicate")]


def test_runs_of_any_length_and_exact_gap(spark):
    hours = [0, 6, 12, 17.5, 24, 24, 31, 400] + [500 + 5.5 * i for i in range(200)]
    events = spark.createDataFrame([("a", START + timedelta(hours=h)) for h in hours] + [("b", START)], "k string, at timestamp")
    got = runs(events, "k", "at", 6, {"n": (F.lit(1), "sum")}).collect()
    after = lambda t: round((t - START).total_seconds() / 3600, 6)
    assert sorted((r.k, after(r.run_start), after(r.run_end), r.n) for r in got) == [
        ("a", 0, 17.5, 4), ("a", 24, 24, 2), ("a", 31, 31, 1), ("a", 400, 400, 1), ("a", 500, 500 + 5.5 * 199, 200), ("b", 0, 0, 1)
    ]


def test_periods_are_half_open_and_joined_by_key(spark):
    at = lambda h: START + timedelta(hours=h)
    periods = [("g", "x", at(1), at(3)), ("g", "y", at(2), None), ("h", "z", at(0), at(0)), (None, "n", at(0), None)]
    periods = spark.createDataFrame(periods, "k string, name string, start timestamp, end timestamp")
    events = spark.createDataFrame(
        [("g", at(h)) for h in (0.9, 1, 2, 2.99, 3, 5000)] + [("h", at(0)), (None, at(1)), ("g", None)], "k string, at timestamp"
    )
    joined = during(events, periods, ["k"], "at", "start", "end")
    got = sorted((round((r.at - START).total_seconds() / 3600, 2), r.name) for r in joined.collect())
    assert got == [(1, "x"), (2, "x"), (2, "y"), (2.99, "x"), (2.99, "y"), (3, "y"), (5000, "y")]
    assert "NestedLoop" not in joined._jdf.queryExecution().toString()


def test_conflicts_need_a_value_on_neither_side(spark):
    rows = lambda values: spark.createDataFrame(
        [("s", START + timedelta(seconds=s), v) for s, v in values], "sensor_id string, timestamp timestamp, reading_value double"
    )
    own = rows([(0.1, 1.0), (0.2, 2.0), (1, None), (2, 5.0), (3, 1.0)])
    carried = rows([(0.9, 2.0), (1.5, None), (2, 6.0), (2, 7.0), (4, 1.0)])
    (row,) = daily_agreement(own, carried).collect()
    assert tuple(row)[2:] == (5, 3, 1, 1, 1)


def test_grid_keeps_long_gaps_empty(spark):
    values = [(0, 1.0), (0, 3.0), (1.5, 5.0), (7.5, 11.0), (14, 0.0), (14.5, 1.0)]
    readings = spark.createDataFrame([("s", START + timedelta(hours=h), v) for h, v in values], "k string, at timestamp, v double")
    got = hourly_grid(readings, "k", "at", "v").collect()
    points = {int((r.grid_time - START).total_seconds() / 3600): (round(r.value, 9), r.measured) for r in got}
    assert points == {0: (2, True), 1: (4, False), **{h: (5 + h - 1.5, False) for h in range(2, 8)}, 14: (0, True)}

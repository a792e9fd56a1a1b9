"""Compaction, retention, reconciliation and activity summaries of the stored sensor tables."""

from __future__ import annotations

import tempfile
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from sensorhouse.operators import cleaning
from sensorhouse.plans import activity, sensor
from sensorhouse.sources.tables import partition_files, read_table, write_table
from tests.oracle import assert_matches

NOW = datetime(2025, 5, 1, tzinfo=timezone.utc)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_active_sensors_stay_within_their_error(spark, small):
    silver = sensor.sensor_silver_frame(spark, small)
    ids = [(r.date, r.sensor_type, r.sensor_id) for r in silver.select("date", "sensor_type", "sensor_id").distinct().collect()]
    got = activity.active_sensors_any_period(spark, small).collect()
    dates = {d for d, *_ in ids}
    expected = {}
    for end in dates:
        for days in (1, 7, 30):
            for d, kind, sensor_id in ids:
                if 0 <= (end - d).days < days:
                    for key in ((end, days, kind), (end, days, None)):
                        expected.setdefault(key, set()).add(sensor_id)
    assert {(r.end_date, r.days, r.sensor_type) for r in got} == set(expected) and len(got) == len(expected)
    for r in got:
        exact = len(expected[r.end_date, r.days, r.sensor_type])
        assert abs(r.active_sensors - exact) <= (0.05 * exact if exact >= 100 else 2)
        assert (r.end_date - r.start_date).days == r.days - 1


def test_large_counts_and_renewed_days(spark):
    path = f"{scratch()}/summaries"
    day = lambda n: date(2025, 3, n)
    silver = lambda n, ids: ids.selectExpr("cast(id as string) as sensor_id", "'light' as sensor_type").withColumn("date", F.lit(day(n)))
    activity.store_activity(silver(1, spark.range(60_000)).union(silver(2, spark.range(30_000, 90_000))), path)
    files = partition_files(spark, path, ["date=*"])
    count = lambda n, days: {
        (r.end_date, r.days): r.active_sensors
        for r in activity.active_sensors(read_table(spark, path), (1, 2)).filter("sensor_type is null").collect()
    }[day(n), days]
    assert count(2, 1) == pytest.approx(60_000, rel=0.05) and count(2, 2) == pytest.approx(90_000, rel=0.05)
    activity.store_activity(silver(1, spark.range(10)).union(silver(2, spark.range(500))), path, [day(2)])
    assert count(2, 1) == pytest.approx(500, abs=25) and count(1, 1) == pytest.approx(60_000, rel=0.05)
    renewed = {f.rsplit("=", 1)[1] for f, names in partition_files(spark, path, ["date=*"]).items() if files[f] != names}
    assert renewed == {"2025-03-02"}

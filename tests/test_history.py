"""Validity periods of the sensor registry: against expected-result SQL, and keys across changes."""

from __future__ import annotations

import tempfile
from datetime import date, datetime

import pytest

from sensorhouse.plans import history, history_sql
from sensorhouse.sources.tables import partition_files
from tests.oracle import assert_matches

REGISTRY = "sensor_id string, location string, firmware_version string, installed_on date, decommissioned_on date"
MOUNTS = "mount_id long, device_id string, sensor_id string, mounted_at timestamp, removed_at timestamp"


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_matches_expected_sql_and_keeps_keys(spark, request, tables):
    folder = request.getfixturevalue(tables)
    first = history.sensor_registry_history(spark, folder)
    assert_matches(first, folder, history_sql.SENSOR_REGISTRY_HISTORY_SQL)
    keys = sorted((r.sensor_id, r.effective_from, r.sensor_key) for r in first.collect())
    assert len({k for *_, k in keys}) == len(keys)
    assert sorted((r.sensor_id, r.effective_from, r.sensor_key) for r in history.sensor_registry_history(spark, folder).collect()) == keys


def test_changes_close_periods_and_keep_other_keys(spark):
    # A made-up registry of two sensors, one of which changes its gateway later.
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/history"
    at = lambda day: datetime(2025, 3, day)
    registry = spark.createDataFrame(
        [("a", "x", "1", date(2025, 3, 1), None), ("b", "x", "1", date(2025, 3, 1), date(2025, 3, 20)),
         ("never", "x", "1", date(2025, 3, 5), date(2025, 3, 5))],
        REGISTRY,
    )
    mounts = [(1, "g", "a", at(2), None), (2, "g", "a", at(3), at(4)), (3, "h", "b", at(1), at(10)), (4, "i", "b", at(5), at(8))]

    def merged(rows):
        periods = history.carrier_periods(registry, spark.createDataFrame(rows, MOUNTS))
        out = history.merge_history(spark, periods, path).orderBy("sensor_id", "effective_from").collect()
        day = lambda t: t and t.day
        return [(r.sensor_id, day(r.effective_from), day(r.effective_to), r.device_id) for r in out], [r.sensor_key for r in out]

    before, keys = merged(mounts)
    assert before == [
        ("a", 1, 2, None), ("a", 2, None, "g"), ("b", 1, 5, "h"), ("b", 5, 8, "i"), ("b", 8, 10, "h"), ("b", 10, 20, None)
    ]
    files = partition_files(spark, path, [""])
    assert merged(mounts) == (before, keys) and partition_files(spark, path, [""]) == files
    after, later = merged([(1, "g", "a", at(2), at(15)), *mounts[1:], (5, "k", "a", at(15), None)])
    assert after == [before[0], ("a", 2, 15, "g"), ("a", 15, None, "k"), *before[2:]]
    assert later[:2] + later[3:] == keys and later[2] > max(keys)

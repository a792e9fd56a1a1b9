"""Device-profile jobs and raw-table profiles against their expected-result SQL."""

from __future__ import annotations

import pytest
from tests.oracle import assert_matches


def test_unparseable_device_time_fails_the_job(spark):
    import pytest as _pytest

    from sensorhouse.operators import cleaning

    # Made-up rows: one good time text, one broken.
    df = spark.createDataFrame([("2025-03-01T00:00:00",), (None,), ("2025-03-01 12:00:00.5",)], "timestamp string")
    assert cleaning.parse_timestamps(df, on_error="fail").filter("timestamp is null").count() == 1
    bad = spark.createDataFrame([("not-a-time",)], "timestamp string")
    with _pytest.raises(Exception):
        cleaning.parse_timestamps(bad, on_error="fail").collect()

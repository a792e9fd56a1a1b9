"""Layers kept current from a stream: late and repeated deliveries correct gold, and neither
the way the stream is cut into batches nor a stop in a batch changes any table."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from sensorhouse.streaming import layers
from tests.oracle import assert_matches, normalize

TABLES = ("bronze", "silver", "daily_parts", "gold")


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def contents(spark, root):
    out = {}
    for name in TABLES:
        df = spark.read.parquet(f"{root}/{name}").drop("stream_batch")
        # Means depend on the order of addition in their last digits.
        columns = [F.round(c, 6).alias(c) if kind == "double" else F.col(c) for c, kind in sorted(df.dtypes)]
        out[name] = normalize([tuple(r) for r in df.select(*columns).collect()])
    return out


def test_a_later_delivery_takes_back_what_it_replaces(spark):
    # Made-up messages: the first reading is an anomaly, its later delivery has no value at all.
    def batch(n, *rows):
        df = spark.createDataFrame(
            [(i, 0, i, "a ", "humidity", t, v, "percent", "NORMAL", None, 4, f"2025-03-09 00:00:0{n}") for i, t, v in rows],
            "message_id long, stream_partition int, stream_offset long, sensor_id string, sensor_type string, event_time string, "
            "reading_value double, unit string, status string, battery_level double, signal_strength long, arrival_time string",
        )
        layers.apply_batch(df.withColumns({c: F.to_timestamp(c) for c in ("event_time", "arrival_time")}), n, root)
        return [tuple(r)[1:8] for r in layers.stored_metrics(spark, root).orderBy("date").collect()]

    root = scratch()
    first = batch(0, (1, "2025-03-01 10:00:00", 500.0), (2, "2025-03-02 10:00:00", 50.0))
    assert first == [("A", "humidity", 1, 500.0, 500.0, 500.0, 50.0), ("A", "humidity", 1, 50.0, 50.0, 50.0, 75.0)]
    assert batch(1, (3, "2025-03-01 10:00:00", None), (4, "2025-03-02 23:00:00", 70.0)) == [
        ("A", "humidity", 2, 60.0, 50.0, 70.0, 75.0)
    ]

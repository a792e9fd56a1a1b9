"""Landing readers, ingestion restarts, exports, compaction, Z-order clustering,
retention and schema evolution, on small made-up tables and files."""

from __future__ import annotations

import csv
import glob
import json
import math
import os
import tempfile
from datetime import date, datetime, timezone

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sensorhouse.operators import layout
from sensorhouse.plans.common import load
from sensorhouse.plans.pipeline import ingest_sensor_loads, read_sensor_bronze
from sensorhouse.sources.tables import read_table


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def sensor_record(i: int, **extra) -> dict:
    # A made-up sensor reading.
    rec = {
        "sensor_id": f"TMP-{i:07d}",
        "sensor_type": "temperature",
        "timestamp": f"2025-03-01T00:{i % 60:02d}:00",
        "reading_value": 20.0 + i,
        "unit": "celsius",
        "status": "NORMAL",
        "location": "site_a",
        "battery_level": 80.0,
        "signal_strength": 4,
    }
    rec.update(extra)
    return rec


def write_load(root: str, batch: int, files: dict[str, list[dict]]) -> None:
    folder = os.path.join(root, f"batch_id={batch}")
    os.makedirs(folder, exist_ok=True)
    for name, records in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            json.dump(records, fh, indent=2)


def test_sensor_ingest_skips_stored_loads_and_is_idempotent(spark):
    landing, bronze = scratch(), os.path.join(scratch(), "bronze")
    write_load(landing, 1, {"a.json": [sensor_record(i) for i in range(5)]})
    write_load(landing, 2, {"b.json": [sensor_record(i) for i in range(3)], "c.json": [sensor_record(9)]})
    times = {
        1: datetime(2025, 3, 2, 2, 0, tzinfo=timezone.utc),
        2: datetime(2025, 3, 3, 2, 30, tzinfo=timezone.utc),
    }
    ingest_sensor_loads(spark, landing, bronze, {1: times[1]})
    profile = ingest_sensor_loads(spark, landing, bronze, times)
    again = ingest_sensor_loads(spark, landing, bronze, times)
    assert sorted((r.batch_id, r.rows) for r in again.collect()) == [(1, 5), (2, 4)]
    assert profile.count() == 2
    table = read_sensor_bronze(spark, bronze)
    per_batch = {r.batch_id: r["count"] for r in table.groupBy("batch_id").count().collect()}
    assert per_batch == {1: 5, 2: 4}
    dates = {r.batch_id: r.ingestion_date for r in table.select("batch_id", "ingestion_date").distinct().collect()}
    assert dates == {1: date(2025, 3, 2), 2: date(2025, 3, 3)}
    assert table.filter(F.col("source_file").endswith("c.json")).count() == 1


def test_compaction_keeps_rows_and_bounds_files(spark):
    src, out = os.path.join(scratch(), "src"), os.path.join(scratch(), "out")
    df = spark.range(0, 5000).select(
        (F.col("id") % 3).alias("part"), F.col("id"), (F.col("id") * 0.5).alias("v")
    )
    df.repartition(40).write.partitionBy("part").parquet(src)
    compacted = layout.compact_table(spark, src, out, ["part"], rows_per_file=1000)
    assert sorted(map(tuple, compacted.select("part", "id", "v").collect())) == sorted(
        map(tuple, read_table(spark, src).select("part", "id", "v").collect())
    )
    for p in range(3):
        rows = read_table(spark, src).filter(F.col("part") == p).count()
        before = len(glob.glob(os.path.join(src, f"part={p}", "*.parquet")))
        after = len(glob.glob(os.path.join(out, f"part={p}", "*.parquet")))
        assert after <= min(before, math.ceil(rows / 1000))


def test_compaction_joins_whole_files(spark, monkeypatch):
    monkeypatch.setattr(layout, "PARTITIONS_PER_WRITE", 3)
    src, out = os.path.join(scratch(), "src"), os.path.join(scratch(), "out")
    # Made-up partition values: NULL, a quote and a slash.
    names = F.array(F.lit(None), F.lit("it's"), F.lit("a/b"), F.lit("c"))
    df = spark.range(4000).select("id", F.element_at(names, (F.col("id") % 4 + 1).cast("int")).alias("part"))
    df.repartition(6).write.partitionBy("part").parquet(src)
    compacted = layout.compact_table(spark, src, out, ["part"], rows_per_file=500)
    assert compacted.exceptAll(df).isEmpty() and df.exceptAll(compacted).isEmpty()
    # No row was dealt anew: rows that shared a file still do.
    ids_of = lambda root: [set(pq.ParquetFile(f).read()["id"].to_pylist()) for f in glob.glob(f"{root}/part=*/*.parquet")]
    new = ids_of(out)
    assert len(new) == 8 and all(any(old <= ids for ids in new) for old in ids_of(src))
    assert os.path.exists(f"{out}/_SUCCESS")
    assert layout.compact_table(spark, src, out, ["part"]).count() == 4000  # replaced, not added to
    # One file a partition, each written by a task of its own (numbers start anew after three partitions).
    tasks = [os.path.basename(f).split("-")[1] for f in glob.glob(f"{out}/part=*/*.parquet")]
    assert sorted(tasks) == ["00000", "00000", "00001", "00002"]


def test_zorder_lets_filters_on_either_column_skip_files(spark):
    ids = [f"S{i:03d}" for i in range(60)]
    df = spark.range(0, 60 * 200).select(
        F.element_at(F.array(*[F.lit(s) for s in ids]), (F.col("id") % 60 + 1).cast("int")).alias("sensor_id"),
        (F.lit(1740787200) + (F.col("id") * 37) % (30 * 86400)).cast("timestamp").alias("timestamp"),
        F.col("id").alias("bronze_record_id"),
    )
    out = os.path.join(scratch(), "z")
    clustered = layout.cluster_table(spark, df, out, ["sensor_id", "timestamp"], num_files=16)
    assert clustered.count() == df.count()
    files = sorted(glob.glob(os.path.join(out, "part-*.parquet")))
    assert len(files) >= 16
    stats = []
    for f in files:
        md = pq.ParquetFile(f).metadata
        s_min = min(md.row_group(g).column(0).statistics.min for g in range(md.num_row_groups))
        s_max = max(md.row_group(g).column(0).statistics.max for g in range(md.num_row_groups))
        t_min = min(md.row_group(g).column(1).statistics.min for g in range(md.num_row_groups))
        t_max = max(md.row_group(g).column(1).statistics.max for g in range(md.num_row_groups))
        stats.append((s_min, s_max, t_min, t_max))
    for sid in ("S005", "S031", "S058"):
        assert sum(lo <= sid <= hi for lo, hi, _, _ in stats) < len(files) / 2
    probe = stats[len(stats) // 2][2]
    hour_hits = sum(lo <= probe <= hi for _, _, lo, hi in stats)
    assert hour_hits < len(files) / 2


def test_a_busy_sensor_is_clustered_into_several_files(spark):
    name = F.when(F.col("id") % 3 == 0, "BUSY").otherwise(F.format_string("S%03d", F.col("id") % 100))
    df = spark.range(12_000).select(
        name.alias("sensor_id"), (F.lit(1740787200) + F.col("id") % 7).cast("timestamp").alias("timestamp"), "id"
    )
    out = os.path.join(scratch(), "busy")
    clustered = layout.cluster_table(spark, df, out, ["sensor_id", "timestamp"], num_files=60)
    assert sorted(map(tuple, clustered.collect())) == sorted(map(tuple, df.collect()))
    sizes = [pq.ParquetFile(f).metadata.num_rows for f in glob.glob(os.path.join(out, "part-*.parquet"))]
    assert max(sizes) < 2 * 12_000 / 60
    none = layout.cluster_table(spark, df.filter("id < 0"), os.path.join(scratch(), "none"), ["sensor_id", "timestamp"])
    assert none.count() == 0


@pytest.mark.parametrize("buckets", [2, 6, 64])
def test_range_buckets_count_the_bounds_below(spark, buckets):
    df = spark.range(500).select((F.col("id") * 7 % 500).alias("v")).union(spark.sql("select null"))
    got = df.select("v", layout._range_buckets(df, "v", buckets, 501).alias("b")).collect()
    bounds = df.approxQuantile("v", [i / buckets for i in range(1, buckets)], 0.001)
    assert all(r.b == (0 if r.v is None else sum(x < r.v for x in bounds)) for r in got)
    unknown = df.filter("v is null")
    assert [r.b for r in unknown.select(layout._range_buckets(unknown, "v", buckets, 1).alias("b")).collect()] == [0]


def test_retention_keeps_the_cut_off_day(spark):
    rows = [(date(2025, 3, 17),), (date(2025, 3, 16),), (date(2025, 6, 15),)]
    df = spark.createDataFrame(rows, "ingestion_date date")
    kept = layout.apply_retention(df, "ingestion_date", 90, date(2025, 6, 15)).collect()
    assert sorted(r.ingestion_date for r in kept) == [date(2025, 3, 17), date(2025, 6, 15)]


def test_append_bronze_replaces_a_repeated_load(spark):
    from sensorhouse.operators.lineage import add_lineage
    from sensorhouse.sources.tables import append_bronze

    path = os.path.join(scratch(), "bronze")
    rows = spark.createDataFrame([(f"S{i}", 1.0 * i) for i in range(4)], "sensor_id string, reading_value double")
    load1 = add_lineage(rows, datetime(2025, 3, 2, 2, tzinfo=timezone.utc), source_file=None)
    load2 = add_lineage(rows.limit(2), datetime(2025, 3, 3, 2, tzinfo=timezone.utc), source_file=None)
    append_bronze(load1, path, 1)
    append_bronze(load2, path, 2)
    append_bronze(load1, path, 1)
    counts = {r.batch_id: r["count"] for r in read_table(spark, path).groupBy("batch_id").count().collect()}
    assert counts == {1: 4, 2: 2}


def test_stored_silver_is_reused_until_the_input_changes(spark, tiny):
    import shutil

    from sensorhouse.plans import sensor
    from sensorhouse.plans.common import store
    from sensorhouse.sources.materialized import read_marker

    folder = scratch()
    shutil.copyfile(os.path.join(tiny, "sensor_readings.parquet"), os.path.join(folder, "sensor_readings.parquet"))
    first = sensor.sensor_silver_frame(spark, folder).count()
    path = store(spark, folder, "silver", "sensor_silver")
    marker = read_marker(spark, path)
    files = sorted(glob.glob(os.path.join(path, "date=*", "*", "*.parquet")))
    mtimes = [os.path.getmtime(f) for f in files]
    assert sensor.sensor_silver_frame(spark, folder).count() == first
    assert [os.path.getmtime(f) for f in files] == mtimes and read_marker(spark, path) == marker
    table = pq.read_table(os.path.join(folder, "sensor_readings.parquet"))
    pq.write_table(table.slice(0, table.num_rows // 2), os.path.join(folder, "sensor_readings.parquet"))
    rebuilt = sensor.sensor_silver_frame(spark, folder).count()
    assert rebuilt < first and read_marker(spark, path) != marker
    assert rebuilt == sensor.computed_sensor_silver(spark, folder).count()


def test_stored_silver_keeps_empty_sensor_type(spark):
    import pyarrow as pa

    from sensorhouse.plans import sensor

    folder = scratch()
    # Made-up raw readings; one has an empty sensor type.
    table = pa.table(
        {
            "sensor_id": ["A", "B"],
            "sensor_type": ["", "temperature"],
            "timestamp": ["2025-03-01T00:00:00", "2025-03-01T01:00:00"],
            "reading_value": [1.0, 2.0],
            "unit": ["u", "u"],
            "status": ["NORMAL", "NORMAL"],
            "location": ["x", "x"],
            "battery_level": [50.0, 50.0],
            "signal_strength": pa.array([3, 3], pa.int64()),
            "corrupted_field": pa.array([None, None], pa.string()),
            "source_file": ["f", "f"],
            "ingestion_timestamp": pa.array([datetime(2025, 3, 2, tzinfo=timezone.utc)] * 2),
            "batch_id": pa.array([1, 1], pa.int64()),
            "record_id": pa.array([1, 2], pa.int64()),
        }
    )
    pq.write_table(table, os.path.join(folder, "sensor_readings.parquet"))
    built = sorted((r.sensor_id, r.sensor_type) for r in sensor.sensor_silver_build(spark, folder).collect())
    reused = sorted((r.sensor_id, r.sensor_type) for r in sensor.sensor_silver_frame(spark, folder).collect())
    assert built == reused == [("A", ""), ("B", "temperature")]


def test_empty_load_is_logged_and_not_retried(spark):
    from sensorhouse.plans.pipeline import ingest_sensor_loads

    folder = scratch()
    times = {n: datetime(2025, 3, n, tzinfo=timezone.utc) for n in (1, 2)}
    # Made-up landing files; the second load delivers an empty array.
    for n, text in ((1, '[{"sensor_id": "S1", "sensor_type": "light", "timestamp": "2025-03-01T00:00:00"}]'), (2, "[]")):
        os.makedirs(f"{folder}/landing/batch_id={n}")
        with open(f"{folder}/landing/batch_id={n}/f.json", "w") as f:
            f.write(text)
    for _ in range(2):
        log = ingest_sensor_loads(spark, folder + "/landing", folder + "/bronze", times)
        assert sorted((r.batch_id, r.rows) for r in log.collect()) == [(1, 1), (2, 0)]


def test_loads_are_written_by_the_tasks_that_read_them(spark, monkeypatch):
    from sensorhouse.plans.pipeline import ingest_sensor_loads
    from sensorhouse.sources import tables

    folder, balanced, prepare = scratch(), [], tables._prepare
    monkeypatch.setattr(tables, "_prepare", lambda df, keys, order: (balanced.append(keys), prepare(df, keys, order))[1])
    os.makedirs(f"{folder}/landing/batch_id=1")
    with open(f"{folder}/landing/batch_id=1/f.json", "w") as f:  # made up for the test
        f.write('[{"sensor_id": "S1", "sensor_type": "light", "timestamp": "2025-03-01T00:00:00"}]')
    ingest_sensor_loads(spark, folder + "/landing", folder + "/bronze", {1: datetime(2025, 3, 1, tzinfo=timezone.utc)})
    assert spark.read.parquet(folder + "/bronze").count() == 1
    assert balanced == [None]  # only the small log of loads


def test_a_task_scans_a_bounded_part_of_a_table(spark):
    folder = scratch()
    os.makedirs(f"{folder}/readings.parquet")
    values = pa.table({"reading_value": np.random.default_rng(5).random(1_400_000)})
    for part in range(2):  # 11 MB each
        pq.write_table(values, f"{folder}/readings.parquet/part-{part}.parquet", use_dictionary=False)

    def tasks(**conf) -> int:
        session = spark.newSession()
        for key, value in {"minPartitionNum": "1", **conf}.items():
            session.conf.set(f"spark.sql.files.{key}", value)
        return load(session, folder, "readings").rdd.getNumPartitions()

    assert tasks() == 2
    assert tasks(maxPartitionBytes="64MB") == 1  # the session's own size stays

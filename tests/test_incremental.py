"""Incremental jobs against expected-result SQL, and merge rules on made-up rows."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest

from sensorhouse.operators import incremental
from sensorhouse.plans import incremental as jobs
from sensorhouse.plans import incremental_sql
from sensorhouse.plans.sensor import sensor_bronze
from tests.oracle import assert_matches

CASES = [
    (jobs.upsert_columns, incremental_sql.UPSERT_COLUMNS_SQL, False),
    (jobs.insert_new_only, incremental_sql.INSERT_NEW_ONLY_SQL, False),
    (jobs.table_as_of_load, incremental_sql.TABLE_AS_OF_LOAD_SQL, False),
    (jobs.load_history, incremental_sql.LOAD_HISTORY_SQL, True),
    (jobs.silver_incremental_merge, incremental_sql.SILVER_INCREMENTAL_MERGE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, small, job, sql, ordered):
    assert_matches(job(spark, small), small, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_odd_rows(spark, odd, job, sql, ordered):
    assert_matches(job(spark, odd), odd, sql, ordered=ordered)


def test_pending_loads_give_what_one_load_after_another_gives(spark, tiny, monkeypatch):
    writes, write = [], jobs.overwrite_partitions
    monkeypatch.setattr(jobs, "overwrite_partitions", lambda *args: (writes.append(args), write(*args)))
    together = jobs.silver_incremental_merge(spark, tiny, initial_loads=36)
    columns = together.columns
    together = sorted(map(repr, together.collect()))
    assert len(writes) == 1  # A day is rewritten once, however many loads bring late readings of it.

    now, path = datetime(2025, 4, 15), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bronze = sensor_bronze(spark, tiny)
    jobs.replace_table(jobs.cleaning.sensor_silver(bronze.filter("batch_id <= 36"), now), path, ("date",))
    later = bronze.filter("batch_id > 36").select("batch_id").distinct().orderBy("batch_id").collect()
    assert len(later) > 1
    for load in later:
        jobs.upsert_load(spark, path, bronze.filter(bronze.batch_id == load.batch_id), now)
    assert sorted(map(repr, spark.read.parquet(path).select(*columns).collect())) == together


SCHEMA = "k string, t int, v double, w string"


def test_upsert_rules(spark):
    target = spark.createDataFrame([("a", 1, 1.0, "x"), ("b", 1, 2.0, "y"), (None, 1, 3.0, "z")], SCHEMA)
    source = spark.createDataFrame([("a", 1, None, "X"), ("c", 1, 5.0, "w"), (None, 1, 6.0, "n")], SCHEMA)
    rows = sorted(incremental.upsert(target, source, ["k", "t"]).collect(), key=lambda r: (r.k or "", r.v or 0))
    # The NULL in the matched source row overwrites; NULL keys never match.
    assert [tuple(r) for r in rows] == [
        (None, 1, 3.0, "z"),
        (None, 1, 6.0, "n"),
        ("a", 1, None, "X"),
        ("b", 1, 2.0, "y"),
        ("c", 1, 5.0, "w"),
    ]
    again = incremental.upsert(incremental.upsert(target, source, ["k", "t"]), source.filter("k is not null"), ["k", "t"])
    assert sorted(map(tuple, again.filter("k is not null").collect())) == sorted(
        map(tuple, incremental.upsert(target, source, ["k", "t"]).filter("k is not null").collect())
    )


def test_upsert_columns_keeps_unlisted_columns(spark):
    target = spark.createDataFrame([("a", 1, 1.0, "x"), ("a", 1, 9.0, "q")], SCHEMA)
    source = spark.createDataFrame([("a", 1, 7.0, "X"), ("d", 2, 4.0, "d")], SCHEMA)
    rows = sorted(map(tuple, incremental.upsert_columns(target, source, ["k", "t"], ["v"]).collect()))
    assert rows == [("a", 1, 7.0, "q"), ("a", 1, 7.0, "x"), ("d", 2, 4.0, "d")]


def test_ambiguous_merge_is_rejected(spark):
    target = spark.createDataFrame([("a", 1, 1.0, "x")], SCHEMA)
    source = spark.createDataFrame([("a", 1, 2.0, "y"), ("a", 1, 3.0, "z")], SCHEMA)
    with pytest.raises(incremental.AmbiguousMergeError):
        incremental.assert_unique_source(target, source, ["k", "t"])


def test_insert_new_only_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1, 1.0, "x")], SCHEMA)
    source = spark.createDataFrame([("a", 1, 2.0, "y"), ("b", 1, 3.0, "z"), ("b", 1, 4.0, "z")], SCHEMA)
    once = incremental.insert_new_only(target, source, ["k", "t"])
    assert sorted(map(tuple, once.collect())) == [("a", 1, 1.0, "x"), ("b", 1, 3.0, "z"), ("b", 1, 4.0, "z")]
    twice = incremental.insert_new_only(once, source, ["k", "t"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_as_of_latest_per_key(spark):
    rows = [(1, "a", "t1", 1.0, 1), (2, "a", "t1", 2.0, 2), (3, None, None, 3.0, 1), (4, None, None, 4.0, 1), (5, "b", "t", 5.0, 9)]
    df = spark.createDataFrame(rows, "record_id long, sensor_id string, timestamp string, reading_value double, batch_id long")
    got = sorted(r.record_id for r in incremental.read_as_of(df, 5, ["sensor_id", "timestamp"]).collect())
    assert got == [2, 4]

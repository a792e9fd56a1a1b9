"""Statistical jobs: exact ones against expected-result SQL or a brute-force pandas version,
sketch-based and sampled ones against their error bounds."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorhouse.operators import statistics
from sensorhouse.plans import stats, stats_sql
from sensorhouse.plans.sensor import sensor_silver_frame
from tests.oracle import assert_matches

EXACT = [
    (stats.zscore_anomalies, stats_sql.ZSCORE_ANOMALIES_SQL),
    (stats.sensor_rolling_average, stats_sql.SENSOR_ROLLING_AVERAGE_SQL),
    (stats.sensor_silence_gaps, stats_sql.SENSOR_SILENCE_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[c[0].__name__ for c in EXACT])
def test_exact_jobs_match_expected_sql(spark, small, job, sql):
    assert_matches(job(spark, small), small, sql, rel=1e-7)


@pytest.mark.parametrize("job,sql", EXACT, ids=[c[0].__name__ for c in EXACT])
def test_exact_jobs_on_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql, rel=1e-7)


def test_approx_active_sensors_within_bounds(spark, small):
    silver = sensor_silver_frame(spark, small)
    exact = {
        (r["date"], r["hour"]): (r["n"], r["rows"])
        for r in silver.groupBy("date", "hour").agg(F.count_distinct("sensor_id").alias("n"), F.count(F.lit(1)).alias("rows")).collect()
    }
    got = stats.approx_active_sensors_hourly(spark, small).collect()
    assert len(got) == len(exact)
    for r in got:
        n, rows = exact[(r["date"], r["hour"])]
        assert r["rows"] == rows
        if n >= 100:
            assert abs(r["approx_sensors"] - n) <= 0.1 * n
        else:
            assert abs(r["approx_sensors"] - n) <= 2


def test_quantiles_rank_within_one_percent(spark, small):
    silver = sensor_silver_frame(spark, small).filter(F.col("reading_value").isNotNull())
    values = silver.select("sensor_type", "reading_value").toPandas()
    for r in stats.reading_quantiles_by_type(spark, small).collect():
        v = np.sort(values.loc[values.sensor_type == r["sensor_type"], "reading_value"].to_numpy())
        assert r["n"] == len(v)
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            rank = np.searchsorted(v, r[name], side="right")
            assert abs(rank - q * len(v)) <= 0.01 * len(v) + 1


def test_frequent_sensors_bounds(spark, small):
    silver = sensor_silver_frame(spark, small)
    counts = {r["sensor_id"]: r["count"] for r in silver.groupBy("sensor_id").count().collect()}
    n = sum(counts.values())
    got = {r["sensor_id"]: r["approx_rows"] for r in stats.frequent_sensors(spark, small).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(got)
    for s, approx in got.items():
        assert counts[s] >= 0.005 * n
        assert abs(approx - counts[s]) <= 0.005 * n


def test_stratified_sample_is_reproducible_and_within_bounds(spark, small):
    a = stats.stratified_reading_sample(spark, small, seed=7)
    b = stats.stratified_reading_sample(spark, small.rstrip("/") + "/", seed=7)
    ids_a = sorted(r["bronze_record_id"] for r in a.collect())
    assert ids_a == sorted(r["bronze_record_id"] for r in b.collect())
    assert len(ids_a) == len(set(ids_a))
    silver = sensor_silver_frame(spark, small)
    per_type = {r["sensor_type"]: r["count"] for r in silver.groupBy("sensor_type").count().collect()}
    got = {r["sensor_type"]: r["count"] for r in a.groupBy("sensor_type").count().collect()}
    for t, n in per_type.items():
        exp, sd = n * 0.01, math.sqrt(n * 0.01 * 0.99)
        assert abs(got.get(t, 0) - exp) <= 4 * sd + 1e-9


def _clip_brute_force(values: np.ndarray, k: float = 3.0):
    kept = values.copy()
    iterations = 0
    while True:
        m, s = kept.mean(), kept.std(ddof=1) if len(kept) > 1 else float("nan")
        if len(kept) < 2 or np.isnan(s):
            break
        keep = np.abs(kept - m) <= k * s
        if keep.all():
            break
        kept = kept[keep]
        iterations += 1
        if len(kept) < 3:
            break
    std = kept.std(ddof=1) if len(kept) > 1 else None
    return len(kept), len(values) - len(kept), iterations, kept.mean(), std


def test_sigma_clipping_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = []
    # Made-up readings: a normal cloud with a few far outliers per group, plus tiny groups.
    for g in range(6):
        vals = list(rng.normal(20, 1, 60)) + [80.0 + g, -40.0, 55.0]
        rows += [(f"S{g}", "2025-03-01", float(v)) for v in vals]
    rows += [("T1", "2025-03-01", 5.0), ("T2", "2025-03-01", 1.0), ("T2", "2025-03-01", 9.0)]
    df = spark.createDataFrame(rows, "sensor_id string, date string, reading_value double")
    got = {r["sensor_id"]: r for r in statistics.sigma_clipped_stats(df, ("sensor_id", "date")).collect()}
    pdf = pd.DataFrame(rows, columns=["sensor_id", "date", "reading_value"])
    for sid, grp in pdf.groupby("sensor_id"):
        kept, removed, it, mean, std = _clip_brute_force(grp.reading_value.to_numpy())
        r = got[sid]
        assert (r["kept"], r["removed"], r["iterations"]) == (kept, removed, it)
        assert math.isclose(r["clipped_mean"], mean, rel_tol=1e-9)
        if std is None:
            assert r["clipped_std"] is None
        else:
            assert math.isclose(r["clipped_std"], std, rel_tol=1e-9)


def test_sigma_clipping_joins_only_groups_with_outliers(spark, monkeypatch):
    # Made-up readings: one sensor of twenty has a far outlier.
    rows = [(f"S{s}", "2025-03-01", 20.0 + i % 5) for s in range(20) for i in range(30)] + [("S7", "2025-03-01", 900.0)]
    joined, join = [], statistics.join_group_stats

    def watched(data, stats, group_cols):
        joined.extend(r["sensor_id"] for r in stats.select("sensor_id").collect())
        return join(data, stats, group_cols)

    monkeypatch.setattr(statistics, "join_group_stats", watched)
    df = spark.createDataFrame(rows, "sensor_id string, date string, reading_value double")
    got = {r["sensor_id"]: (r["kept"], r["removed"], r["iterations"]) for r in statistics.sigma_clipped_stats(df).collect()}
    assert joined == ["S7"]
    assert got == {f"S{s}": (30, int(s == 7), int(s == 7)) for s in range(20)}


def test_hot_group_is_joined_by_several_tasks(spark):
    # Made-up readings: one sensor sends nearly all of a day.
    sensor = F.when(F.col("id") < 990, "HOT").otherwise("COLD")
    rows = spark.range(1000).select("id", sensor.alias("sensor_id"), statistics.slot_of("id").alias("_slot"))
    stats_rows = rows.groupBy("sensor_id").agg(F.count("*").alias("n"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = statistics.join_group_stats(rows, stats_rows, ["sensor_id"]).withColumn("task", F.spark_partition_id())
        got = joined.collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(r.id for r in got) == list(range(1000))
    assert {(r.sensor_id, r.n) for r in got} == {("HOT", 990), ("COLD", 10)}
    assert len({r.task for r in got if r.sensor_id == "HOT"}) > 2


def test_silence_gaps_shorter_than_an_hour(spark):
    # Made-up reading times of one sensor, one of them repeated.
    times = ["10:00:00", "10:10:00", "10:10:00", "10:50:00", "11:05:00"]
    df = spark.createDataFrame([("S", f"2025-03-01 {t}") for t in times], "sensor_id string, timestamp string")
    df = df.withColumn("timestamp", F.to_timestamp("timestamp"))
    got = statistics.silence_gaps(df, min_gap_micros=15 * 60_000_000).collect()
    assert [(r.gap_start.minute, r.gap_end.minute) for r in got] == [(10, 50)]


def test_rolling_average_across_day_boundary(spark):
    # Made-up readings of one sensor around midnight.
    rows = [
        (1, "S", "2025-03-01 10:00:00", 1.0),
        (2, "S", "2025-03-01 23:00:00", 2.0),
        (3, "S", "2025-03-02 01:00:00", None),
        (4, "S", "2025-03-02 09:59:59", 4.0),
        (5, "S", "2025-03-02 10:00:00", 8.0),
        (6, "S", "2025-03-02 10:00:00", 16.0),
    ]
    df = spark.createDataFrame(rows, "bronze_record_id long, sensor_id string, timestamp string, reading_value double")
    df = df.withColumn("timestamp", F.to_timestamp("timestamp"))
    got = {r["bronze_record_id"]: (r["rolling_avg"], r["rolling_count"]) for r in statistics.rolling_average(df).collect()}
    assert got[1] == (1.0, 1)
    assert got[3] == (1.5, 2)
    assert got[4] == (7.0 / 3, 3)
    assert got[5] == (30.0 / 4, 4) and got[6] == (30.0 / 4, 4)

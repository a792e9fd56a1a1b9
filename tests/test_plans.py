"""Plan-level properties: no Python evaluation, pruning at the scan, lazy construction,
and results that do not depend on how the input is partitioned."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorhouse.operators import cleaning, gold, incremental, reports, statistics
from sensorhouse.plans import sensor
from sensorhouse.plans.sensor import sensor_silver_frame
from sensorhouse.sources import tables
from sensorhouse.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, tiny):
    text = plan_text(reports.sensor_silver_summary(sensor.computed_sensor_silver(spark, tiny)))
    assert "corrupted_field" not in text and "source_file" not in text
    assert "PushedFilters: [IsNotNull(sensor_id), IsNotNull(sensor_type)]" in text


def test_partition_filter_reaches_the_scan(spark, tiny):
    stored = sensor.sensor_silver_build(spark, tiny)
    path = stored.inputFiles()[0].split("/date=")[0]
    recent = reports.top_sensors_recent(read_table(spark, path), datetime(2025, 3, 20).date())
    text = plan_text(recent)
    assert "PartitionFilters: [isnotnull(date" in text and "date#" in text


# Made-up raw readings: a few sensors (some padded or lower-case), clashing instants,
# repeated loads and NULLs.
raw_rows = st.lists(
    st.tuples(
        st.sampled_from(["TMP-0000001", " TMP-0000001 ", "tmp-0000002", "VIB-0000003", None]),
        st.sampled_from(["temperature", "vibration", "light", None]),
        st.integers(min_value=0, max_value=40),
        st.one_of(st.none(), st.floats(min_value=-100, max_value=600, allow_nan=False)),
        st.integers(min_value=1, max_value=3),
    ),
    min_size=1,
    max_size=40,
)


def _bronze(spark, rows):
    t0 = datetime(2025, 3, 1)
    data = [
        (sid, typ, (t0 + timedelta(minutes=17 * m)).isoformat(), v, "u", None, "site", 50.0, 3,
         t0 + timedelta(days=load), i, load)
        for i, (sid, typ, m, v, load) in enumerate(rows)
    ]
    schema = (
        "sensor_id string, sensor_type string, timestamp string, reading_value double, unit string, status string, "
        "location string, battery_level double, signal_strength bigint, ingestion_timestamp timestamp, "
        "bronze_record_id bigint, batch_id bigint"
    )
    return spark.createDataFrame(data, schema)


def _key(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=raw_rows)
def test_silver_and_gold_do_not_depend_on_partitioning(spark, rows):
    bronze = _bronze(spark, rows)
    now = datetime(2025, 4, 1)
    cols = ["sensor_id", "timestamp", "reading_value", "bronze_record_id", "quality_score"]
    a = cleaning.sensor_silver(bronze.coalesce(1), now)
    b = cleaning.sensor_silver(bronze.repartition(7), now)
    assert _key(a, cols) == _key(b, cols)
    daily_cols = ["date", "sensor_id", "total_readings", "anomaly_count", "sensor_health_score"]
    assert _key(gold.daily_sensor_metrics(a, now), daily_cols) == _key(gold.daily_sensor_metrics(b, now), daily_cols)
    funnel = reports.cleansing_funnel(bronze, a).first()
    assert funnel.rows_in - funnel.lost_bad_timestamp - funnel.lost_missing_keys - funnel.lost_duplicates == funnel.rows_out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=raw_rows)
def test_dedup_and_upsert_are_idempotent(spark, rows):
    bronze = _bronze(spark, rows)
    now = datetime(2025, 4, 1)
    silver = cleaning.sensor_silver(bronze, now)
    keys = ["sensor_id", "timestamp"]
    once = cleaning.dedup_latest(bronze, keys, ["ingestion_timestamp", "bronze_record_id"])
    twice = cleaning.dedup_latest(once, keys, ["ingestion_timestamp", "bronze_record_id"])
    assert _key(once, ["bronze_record_id"]) == _key(twice, ["bronze_record_id"])
    source = incremental.latest_per_key(silver, keys, ["bronze_record_id"]).filter(F.col("sensor_id").isNotNull())
    target = silver.limit(0)
    first = incremental.upsert(target, source, keys)
    second = incremental.upsert(first, source, keys)
    cols = ["sensor_id", "timestamp", "bronze_record_id"]
    assert _key(first, cols) == _key(second, cols)


def test_table_summary_stores_a_preview(spark, tiny):
    columns = [r.column_name for r in sensor.table_summary(spark, tiny).collect()]
    preview = read_table(spark, sensor.table_preview_path(spark, tiny))
    assert preview.count() == 5 and preview.columns == columns


def test_sorted_write_rebalances_once_and_sorts_after(spark):
    df = spark.range(10).withColumn("day", F.lit("a"))
    prepared = tables._prepare(df, ("day",), ("id",))._jdf.queryExecution().optimizedPlan().toString()
    assert prepared.count("RebalancePartitions") == 1 and prepared.index("Sort") < prepared.index("RebalancePartitions")

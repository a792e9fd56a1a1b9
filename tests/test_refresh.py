"""Daily metrics refreshed load by load, loads taken back out, loads stored twice: the stored
tables must equal a full build, and days that a load does not touch must keep their files."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from sensorhouse.plans import incremental_sql, refresh, rollback, sensor_sql
from sensorhouse.plans.common import load
from sensorhouse.plans.pipeline import SENSOR_TABLES, store_sensor_layers
from sensorhouse.sources.tables import WriteVerificationError, append_bronze, partition_files, read_table, replace_table, verify_write
from tests.oracle import assert_matches, normalize

NOW = datetime(2025, 5, 1, tzinfo=timezone.utc)
GENERATED = {"gold_processing_timestamp", "silver_processing_timestamp", "silver_record_id"}


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def rows(df):
    return normalize([tuple(r) for r in df.select(*sorted(set(df.columns) - GENERATED)).collect()], 9)


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_refreshed_metrics_match_expected_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_matches(refresh.sensor_daily_metrics_incremental(spark, folder), folder, sensor_sql.SENSOR_DAILY_METRICS_SQL)


def made_up_loads(spark):
    """Made-up loads: the second touches two days, the third takes the only reading of a day away."""
    at = lambda n: datetime(2025, 3, 10 + n, tzinfo=timezone.utc)
    loads = [
        (1, "A", "2025-03-01T01:00:00", 1.0), (1, "A", "2025-03-02T01:00:00", 2.0), (1, "A", "2025-03-03T01:00:00", 3.0),
        (2, "A", "2025-03-02T02:00:00", 4.0), (2, "B", "2025-03-04T02:00:00", 5.0), (2, "B", "not-a-time", 5.0),
        (3, "A", "2025-03-03T01:00:00", None), (4, "A", "2025-03-02T01:00:00", 9.0),
    ]
    values = [(i, b, s, "light", t, v, at(b)) for i, (b, s, t, v) in enumerate(loads)]
    df = spark.createDataFrame(
        values,
        "bronze_record_id long, batch_id long, sensor_id string, sensor_type string, timestamp string, reading_value double, "
        "ingestion_timestamp timestamp",
    )
    return df.selectExpr(
        "*", "'lux' as unit", "'NORMAL' as status", "'x' as location", "90D as battery_level", "4L as signal_strength"
    )


def stamps(df):
    return {(str(r.date), r.refreshed_by) for r in df.select("date", "refreshed_by").distinct().collect()}


def test_only_touched_days_are_replaced(spark):
    bronze, root = made_up_loads(spark), scratch()
    files = lambda: partition_files(spark, f"{root}/sensor_metrics_daily", ["date=*"])
    refresh.start_daily_metrics(bronze, root, 1, NOW)
    before = files()
    days = refresh.refresh_daily_metrics(bronze.filter("batch_id <= 2"), root, NOW)
    assert [str(d) for d in days] == ["2025-03-02", "2025-03-04"]
    changed = {f.rsplit("/", 1)[1] for f, names in files().items() if before.get(f) != names}
    assert changed == {"date=2025-03-02", "date=2025-03-04"}
    assert stamps(refresh.daily_metrics_table(bronze, root)) == {
        ("2025-03-01", 1), ("2025-03-02", 2), ("2025-03-03", 1), ("2025-03-04", 2)
    }
    # The reading of 3 March was withdrawn: its day has no metrics any more.
    refresh.refresh_daily_metrics(bronze.filter("batch_id <= 3"), root, NOW)
    refresh.refresh_daily_metrics(bronze, root, NOW)
    one_by_one = refresh.daily_metrics_table(bronze, root)
    assert stamps(one_by_one) == {("2025-03-01", 1), ("2025-03-02", 4), ("2025-03-04", 2)}
    expected = rows(one_by_one)
    # Nothing is pending, and repeating a load changes nothing.
    assert refresh.refresh_daily_metrics(bronze, root, NOW) == []
    refresh.refresh_daily_metrics(bronze, root, NOW, again=(2, 4))
    assert rows(refresh.daily_metrics_table(bronze, root)) == expected
    # All loads in one pass give the same table.
    other = scratch()
    refresh.start_daily_metrics(bronze, other, 1, NOW)
    refresh.refresh_daily_metrics(bronze, other, NOW)
    assert rows(refresh.daily_metrics_table(bronze, other)) == expected


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_rollback_matches_expected_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_matches(rollback.load_rollback(spark, folder), folder, incremental_sql.LOAD_ROLLBACK_SQL)


def test_tables_after_a_rollback_equal_a_build_without_the_load(spark, tiny):
    readings = load(spark, tiny, "sensor_readings")
    root, clean = scratch(), scratch()
    store_sensor_layers(readings, root, NOW)
    files = lambda: {n: partition_files(spark, f"{root}/{p}", ["*"]) for n, p in SENSOR_TABLES.items()}
    tables = lambda at: {n: rows(read_table(spark, f"{at}/{p}")) for n, p in SENSOR_TABLES.items()}
    untouched = files()
    assert rollback.roll_back_load(spark, root, 999, NOW).isEmpty() and files() == untouched

    changed = rollback.roll_back_load(spark, root, 20, NOW)
    days = {f"date={r.date}" for r in changed.collect()}
    after = files()
    for name in set(SENSOR_TABLES) - {"sensor_bronze"}:
        for folder, names in untouched[name].items():
            day = next(part for part in folder.split("/") if part.startswith("date="))
            assert (after[name].get(folder) == names) == (day not in days), folder
    store_sensor_layers(readings.filter("batch_id <> 20"), clean, NOW)
    expected = tables(clean)
    assert tables(root) == expected
    assert rollback.roll_back_load(spark, root, 20, NOW).isEmpty()
    assert files() == after and tables(root) == expected


def test_a_load_repeated_on_another_day_is_stored_once(spark):
    path = f"{scratch()}/bronze"
    of_load = lambda n: made_up_loads(spark).filter(F.col("batch_id") == n)
    append_bronze(of_load(1), path, 1)
    append_bronze(of_load(2), path, 2)
    later = of_load(1).withColumn("ingestion_timestamp", F.expr("ingestion_timestamp + interval 1 day"))
    append_bronze(later, path, 1)
    got = {(r.batch_id, str(r.ingestion_date)): r["count"] for r in read_table(spark, path).groupBy("batch_id", "ingestion_date").count().collect()}
    assert got == {(1, "2025-03-12"): 3, (2, "2025-03-12"): 3}


def test_a_table_that_lost_rows_is_noticed(spark):
    path = f"{scratch()}/t"
    replace_table(spark.range(5), path)
    assert verify_write(spark, path, 5) == 5
    with pytest.raises(WriteVerificationError, match="expected 6 rows, read back 5"):
        verify_write(spark, path, 6)

"""Daily sensor metrics kept current load by load.

Late readings make a load touch days long past, but never all of them. The usable readings
of every load are added to a table stored by reading date. A refresh recomputes the metrics
of the days that new loads touch, from that table's partitions of these days, and replaces
just these partitions of gold. Nothing merges or rewrites what earlier loads brought; a load
added twice changes nothing, as only one delivery of a reading counts.

Tables below the root folder:

* ``readings_by_day`` (date): usable readings of every applied load
* ``sensor_metrics_daily`` (date): daily metrics and the load that last refreshed the day
* ``applied_loads``: load numbers whose days are refreshed in gold
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.operators import cleaning, gold
from sensorhouse.plans.common import run_time, store
from sensorhouse.plans.sensor import GOLD_PARTITIONS, sensor_bronze
from sensorhouse.sources.tables import (
    append_table,
    read_table,
    replace_partitions,
    replace_table,
    table_exists,
)

def usable_readings(bronze: DataFrame) -> DataFrame:
    """Bronze rows that can reach silver, with their time parsed and its UTC date."""
    rows = cleaning.drop_missing_keys(cleaning.parse_timestamps(bronze))
    return rows.withColumn("date", F.to_date("timestamp")).withColumn("batch_id", F.col("batch_id").cast("bigint"))


def silver_of_days(readings: DataFrame, now: datetime | None) -> DataFrame:
    """Silver of the days whose usable readings ``readings`` holds in full: the latest
    delivery of each raw sensor id and instant, refined."""
    latest = cleaning.dedup_latest(readings, ["sensor_id", "timestamp"], ["ingestion_timestamp", "bronze_record_id"])
    return cleaning.finish_sensor_silver(latest.drop("date"), now)


def _refresh(bronze: DataFrame, root: str, loads: list[int], now: datetime, at_least: int) -> list[date]:
    """Store the readings of ``loads`` and recompute the metrics of the days they touch."""
    spark = bronze.sparkSession
    rows = usable_readings(bronze.filter(F.col("batch_id").isin(loads)))
    # One row per touched day.
    touched = [r.date for r in rows.select("date").distinct().collect()]
    if touched:
        append_table(rows, f"{root}/readings_by_day", GOLD_PARTITIONS)
        of_days = read_table(spark, f"{root}/readings_by_day", rows.schema).filter(F.col("date").isin(touched))
        newest = of_days.groupBy("date").agg(F.greatest(F.max("batch_id"), F.lit(at_least)).alias("refreshed_by"))
        daily = gold.daily_sensor_metrics(silver_of_days(of_days, now), now).join(newest, "date")
        scope = [f"date={day}" for day in touched]
        replace_partitions(daily, f"{root}/sensor_metrics_daily", GOLD_PARTITIONS, scope)
    applied = spark.createDataFrame([(b,) for b in loads], "batch_id bigint")
    append_table(applied, f"{root}/applied_loads")
    return sorted(touched)


def start_daily_metrics(bronze: DataFrame, root: str, last_load: int, now: datetime) -> None:
    """Build the tables anew from the loads up to ``last_load``."""
    spark = bronze.sparkSession
    nothing = usable_readings(bronze).limit(0)
    replace_table(nothing, f"{root}/readings_by_day", GOLD_PARTITIONS)
    metrics = gold.daily_sensor_metrics(silver_of_days(nothing, now), now).withColumn("refreshed_by", F.lit(0).cast("bigint"))
    replace_table(metrics, f"{root}/sensor_metrics_daily", GOLD_PARTITIONS)
    replace_table(spark.createDataFrame([], "batch_id bigint"), f"{root}/applied_loads")
    loads = [r.batch_id for r in bronze.filter(F.col("batch_id") <= last_load).select("batch_id").distinct().collect()]
    _refresh(bronze, root, loads, now, at_least=last_load)


def refresh_daily_metrics(bronze: DataFrame, root: str, now: datetime, again: tuple[int, ...] = ()) -> list[date]:
    """Apply every load of ``bronze`` that gold does not hold yet; returns the days replaced.

    Several pending loads are applied in one pass, which leaves the same table as applying
    them one by one. A load is noted as applied last, so a refresh that was stopped is done
    again by the next one, with the same result. Loads named in ``again`` are repeated.
    """
    spark = bronze.sparkSession
    path = f"{root}/applied_loads"
    done = {r.batch_id for r in read_table(spark, path).distinct().collect()} if table_exists(spark, path) else set()
    held = {r.batch_id for r in bronze.select("batch_id").distinct().collect()}
    pending = sorted(b for b in held if b is not None and (b not in done or b in again))
    return _refresh(bronze, root, pending, now, at_least=0) if pending else []


def daily_metrics_table(bronze: DataFrame, root: str) -> DataFrame:
    """The stored daily metrics with ``refreshed_by``, the latest load that touched the day."""
    schema = gold.daily_sensor_metrics(silver_of_days(usable_readings(bronze), None)).schema.add("refreshed_by", "long")
    return read_table(bronze.sparkSession, f"{root}/sensor_metrics_daily", schema).select(*schema.names)


def sensor_daily_metrics_incremental(
    spark: SparkSession, data_dir: str, initial_loads: int = 10, now: datetime | None = None
) -> DataFrame:
    """Daily metrics of the first ``initial_loads`` loads, brought up to date by refreshing
    only the days that later loads touch."""
    now = run_time(now)
    bronze = sensor_bronze(spark, data_dir)
    root = store(spark, data_dir, "refreshed")
    start_daily_metrics(bronze, root, initial_loads, now)
    refresh_daily_metrics(bronze, root, now)
    return daily_metrics_table(bronze, root)

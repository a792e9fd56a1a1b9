"""Taking a faulty load back out of the stored sensor tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.operators import cleaning
from sensorhouse.plans.common import load, run_time, store
from sensorhouse.plans.pipeline import (
    BRONZE_PARTITIONS,
    SENSOR_GOLD,
    SENSOR_TABLES,
    read_sensor_bronze,
    store_sensor_layers,
)
from sensorhouse.plans.sensor import GOLD_PARTITIONS, SILVER_PARTITIONS, restore_partition_values
from sensorhouse.session import materialize
from sensorhouse.sources.tables import read_table, replace_partitions

KEY = ["sensor_id", "timestamp"]


def changes_without(bronze: DataFrame, batch_id: int, now: datetime) -> DataFrame:
    """Silver rows that differ if load ``batch_id`` had never arrived, with ``change``.

    ``removed`` rows came from the load; ``restored`` ones are those it had replaced. Only
    deliveries of the readings that the load holds are compared, so the rest of bronze is
    filtered, not sorted again.
    """
    usable = cleaning.drop_missing_keys(cleaning.parse_timestamps(bronze))
    of_load = F.col("batch_id") == batch_id
    rivals = materialize(usable.join(usable.filter(of_load).select(*KEY).distinct(), KEY, "left_semi"))

    def latest(rows: DataFrame) -> DataFrame:
        kept = cleaning.dedup_latest(rows, KEY, ["ingestion_timestamp", "bronze_record_id"])
        return cleaning.finish_sensor_silver(kept, now)

    before, after = latest(rivals), latest(rivals.filter(~of_load))
    removed = before.join(after, "bronze_record_id", "left_anti").withColumn("change", F.lit("removed"))
    restored = after.join(before, "bronze_record_id", "left_anti").withColumn("change", F.lit("restored"))
    return removed.unionByName(restored)


def roll_back_load(spark: SparkSession, root: str, batch_id: int, now: datetime) -> DataFrame:
    """Remove load ``batch_id`` from the tables below ``root`` as if it had never arrived.

    Returns the silver rows that changed (see :func:`changes_without`). Silver and gold are
    rewritten for the days of these rows only. Bronze comes last: what changes follows from
    bronze alone, so a rollback that was stopped is completed by running it again. A load
    that bronze does not hold changes nothing.
    """
    paths = {name: f"{root}/{place}" for name, place in SENSOR_TABLES.items()}
    bronze = read_sensor_bronze(spark, paths["sensor_bronze"])
    changes = materialize(changes_without(bronze, batch_id, now))
    days = [r.date for r in changes.select("date").distinct().collect()]  # one row per day
    if days:
        scope = [f"date={day}" for day in days]
        # Restored rows take ids below zero, which a full build never gives.
        restored = changes.filter("change = 'restored'").drop("change").withColumn("silver_record_id", -1 - F.col("bronze_record_id"))

        def silver_of_days() -> DataFrame:
            stored = read_table(spark, paths["sensor_silver"], restored.schema).select(*restored.columns)
            return restore_partition_values(stored.filter(F.col("date").isin(days)))

        kept = silver_of_days().join(changes, "bronze_record_id", "left_anti").select(*restored.columns)
        # The write must not read the partitions it replaces.
        repaired = materialize(kept.unionByName(restored))
        replace_partitions(repaired, paths["sensor_silver"], SILVER_PARTITIONS, scope, sort_by=KEY)
        for name, build in SENSOR_GOLD.items():
            replace_partitions(build(silver_of_days(), now), paths[name], GOLD_PARTITIONS, scope)
    replace_partitions(
        bronze.limit(0), paths["sensor_bronze"], BRONZE_PARTITIONS, [f"ingestion_date=*/batch_id={int(batch_id)}"]
    )
    return changes


def load_rollback(spark: SparkSession, data_dir: str, batch_id: int = 20, now: datetime | None = None) -> DataFrame:
    """Build the sensor tables, take load ``batch_id`` back out and return the silver rows
    that this removed or restored."""
    now = run_time(now)
    root = store(spark, data_dir, "rollback")
    store_sensor_layers(load(spark, data_dir, "sensor_readings"), root, now)
    return roll_back_load(spark, root, batch_id, now).select(
        "bronze_record_id", "change", "sensor_id", "sensor_type", "timestamp", "date", "reading_value", "quality_score"
    )

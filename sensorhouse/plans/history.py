"""History of the sensor registry: which gateway carried a sensor when, as validity periods
(type 2 history), and the period that each reading belongs to.

The stored history is merged with what the registry and the mountings say now: a period
keeps its ``sensor_key`` for as long as it exists, a change closes the open period and opens
a new one with a new key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorhouse.operators.intervals import during
from sensorhouse.plans.common import load, store
from sensorhouse.plans.sensor import GOLD_PARTITIONS, sensor_silver_frame
from sensorhouse.session import materialize
from sensorhouse.sources.tables import read_table, replace_table, table_exists

HISTORY_COLUMNS = [
    "sensor_key", "sensor_id", "effective_from", "effective_to", "is_current", "device_id", "location", "firmware_version"
]


def carrier_periods(registry: DataFrame, mounts: DataFrame) -> DataFrame:
    """One row per sensor and longest stretch of time with the same carrying gateway.

    A sensor's time runs from ``installed_on`` up to ``decommissioned_on`` (NULL: no end). Of
    several mountings at one moment the latest counts, then the one with the highest id;
    ``device_id`` is NULL while no gateway carries the sensor. The periods of a sensor
    neither overlap nor leave gaps.
    """
    sensors = registry.select(
        "sensor_id",
        "location",
        "firmware_version",
        F.col("installed_on").cast("timestamp").alias("since"),
        F.col("decommissioned_on").cast("timestamp").alias("until"),
    ).filter("until is null or until > since")
    edges = (
        sensors.join(mounts.select("sensor_id", F.explode(F.array("mounted_at", "removed_at")).alias("at")), "sensor_id")
        .filter("at > since and (until is null or at < until)")
        .select("sensor_id", "at")
        .union(sensors.select("sensor_id", "since"))
        .distinct()
    )
    in_order = Window.partitionBy("sensor_id").orderBy("at")
    stretches = edges.withColumn("next", F.lead("at").over(in_order))
    carried = mounts.select(F.col("sensor_id").alias("carried"), "device_id", "mount_id", "mounted_at", "removed_at")
    mounted = (F.col("carried") == F.col("sensor_id")) & F.expr("mounted_at <= at and (removed_at is null or at < removed_at)")
    with_device = (
        stretches.join(carried, mounted, "left")
        .groupBy("sensor_id", "at", "next")
        .agg(F.max_by("device_id", F.struct("mounted_at", "mount_id")).alias("device_id"))
    )
    changed = ~F.col("device_id").eqNullSafe(F.lag("device_id").over(in_order)) | F.lag("at").over(in_order).isNull()
    periods = (
        with_device.withColumn("changed", changed.cast("int"))
        .withColumn("nth", F.sum("changed").over(in_order))
        .groupBy("sensor_id", "nth")
        .agg(
            F.min("at").alias("effective_from"),
            F.max_by("next", "at").alias("next"),
            F.first("device_id").alias("device_id"),
        )
    )
    return periods.join(sensors, "sensor_id").select(
        "sensor_id",
        "effective_from",
        F.coalesce("next", "until").alias("effective_to"),
        F.coalesce("next", "until").isNull().alias("is_current"),
        "device_id",
        "location",
        "firmware_version",
    )


def merge_history(spark: SparkSession, periods: DataFrame, path: str) -> DataFrame:
    """Bring the stored history up to date with ``periods`` and return it.

    A period is known by its sensor and start and keeps its key; new ones get keys above
    those given so far. If nothing changed, the stored table is left as it is.
    """
    known = read_table(spark, path) if table_exists(spark, path) else None
    if known is None:
        merged = periods.withColumn("sensor_key", F.monotonically_increasing_id())
    else:
        top = known.agg(F.max("sensor_key")).first()[0]
        fresh = F.lit(-1 if top is None else top) + 1 + F.monotonically_increasing_id()
        held = known.select("sensor_id", "effective_from", F.col("sensor_key").alias("held"))
        merged = periods.join(held, ["sensor_id", "effective_from"], "left").withColumn("sensor_key", F.coalesce("held", fresh))
    merged = materialize(merged.select(*HISTORY_COLUMNS))
    if known is None or not merged.exceptAll(known).isEmpty() or not known.exceptAll(merged).isEmpty():
        replace_table(merged, path)
    return read_table(spark, path, merged.schema)


def with_sensor_key(silver: DataFrame, history: DataFrame) -> DataFrame:
    """Silver rows with the key of the period they fall into, NULL outside all periods."""
    periods = history.select("sensor_id", "effective_from", "effective_to", "sensor_key")
    found = during(silver, periods, ["sensor_id"], "timestamp", "effective_from", "effective_to", how="left")
    return found.select(*silver.columns, "sensor_key")


def sensor_registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the registry's history, store silver with the key of each reading's period, and
    return the periods with their number of readings and mean reading."""
    periods = carrier_periods(load(spark, data_dir, "sensor_registry"), load(spark, data_dir, "device_sensors"))
    history = merge_history(spark, periods, store(spark, data_dir, "history", "sensor_registry"))
    keyed = with_sensor_key(sensor_silver_frame(spark, data_dir), history)
    path = store(spark, data_dir, "history", "sensor_silver")
    replace_table(keyed, path, GOLD_PARTITIONS)
    readings = (
        read_table(spark, path, keyed.schema)
        .filter("sensor_key is not null")
        .groupBy("sensor_key")
        .agg(F.count("*").alias("readings"), F.avg("reading_value").alias("avg_reading"))
    )
    return history.join(readings, "sensor_key", "left").select(
        *HISTORY_COLUMNS, F.coalesce("readings", F.lit(0)).alias("readings"), "avg_reading"
    )

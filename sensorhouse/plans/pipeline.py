"""End-to-end pipelines: landing files to bronze, silver and gold, restartable.

Sensor landing layout: ``<landing>/batch_id=<n>/<file>.json``, one folder per load, each
file one JSON array. Device landing layout: JSON Lines files in one folder.

Bronze is partitioned by ingestion date and load. Re-running a load replaces what is stored
of it, under whatever ingestion date, so a run stopped at any point and started again never
stores a load twice. Pending loads are
ingested together in one job, each stamped with its own load time. Silver and gold are
full refreshes.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sensorhouse.operators import cleaning, gold, profiling
from sensorhouse.operators.lineage import add_lineage
from sensorhouse.plans.sensor import GOLD_PARTITIONS, store_silver
from sensorhouse.rules import DEVICE_RAW_SCHEMA, SENSOR_LANDING_SCHEMA
from sensorhouse.session import use_utc
from sensorhouse.sources.landing import read_json_array, read_json_lines
from sensorhouse.sources.tables import (
    WriteVerificationError,
    append_table,
    read_table,
    replace_partitions,
    replace_table,
    table_exists,
    write_and_verify,
)

BRONZE_PARTITIONS = ("ingestion_date", "batch_id")
SENSOR_BRONZE_COLUMNS = [f.name for f in SENSOR_LANDING_SCHEMA.fields] + [
    "ingestion_timestamp",
    "ingestion_date",
    "batch_id",
    "source_file",
    "bronze_record_id",
]

SENSOR_GOLD = {
    "sensor_metrics_daily": gold.daily_sensor_metrics,
    "sensor_metrics_hourly": gold.hourly_sensor_metrics,
    "sensor_anomalies": gold.anomaly_alerts,
}
# Where the tables of the sensor profile lie below their root folder.
SENSOR_TABLES = {
    "sensor_bronze": "bronze/sensor_bronze",
    "sensor_silver": "silver/sensor_silver",
    **{name: f"gold/{name}" for name in SENSOR_GOLD},
}


def loads_log_path(bronze_path: str) -> str:
    return bronze_path.rstrip("/") + "_loads"


def stored_loads(spark: SparkSession, bronze_path: str) -> set[int]:
    """Load numbers recorded as stored in the bronze load log."""
    path = loads_log_path(bronze_path)
    if not table_exists(spark, path):
        return set()
    return {r["batch_id"] for r in read_table(spark, path).select("batch_id").distinct().collect()}


def ingest_sensor_loads(
    spark: SparkSession,
    landing_root: str,
    bronze_path: str,
    load_times: Mapping[int, datetime],
) -> DataFrame:
    """Append every landing load not yet stored to bronze and return per-load profiles.

    ``load_times`` maps each load number to its load time (``now`` of that load). Loads
    already recorded in the load log are skipped. Each landed record becomes one row,
    repeats included; nothing is cleaned. Per load, the profile holds the rows read back,
    NULL counts of sensor_id, sensor_type and timestamp, and the rows repeating a raw
    (sensor_id, timestamp) key.
    """
    use_utc(spark)
    done = stored_loads(spark, bronze_path)
    pending = sorted(b for b in load_times if b not in done)
    if not pending:
        return read_table(spark, loads_log_path(bronze_path))
    root = landing_root.rstrip("/")
    raw = read_json_array(spark, [f"{root}/batch_id={b}" for b in pending], SENSOR_LANDING_SCHEMA, base_path=root)
    stamp = F.create_map(*[x for b in pending for x in (F.lit(b).cast("bigint"), F.lit(load_times[b]).cast("timestamp"))])
    bronze = raw.withColumn("batch_id", F.col("batch_id").cast("bigint"))
    bronze = bronze.withColumns(
        {
            "ingestion_timestamp": stamp[F.col("batch_id")],
            "source_file": F.col("_metadata.file_path"),
            "bronze_record_id": F.monotonically_increasing_id(),
        }
    ).withColumn("ingestion_date", F.to_date("ingestion_timestamp"))
    rows = bronze.select(*SENSOR_BRONZE_COLUMNS)
    counted = Observation()
    replace_partitions(
        rows.observe(counted, F.count(F.lit(1)).alias("rows")),
        bronze_path,
        BRONZE_PARTITIONS,
        [f"ingestion_date=*/batch_id={b}" for b in pending],
        rebalance=False,  # a landing file belongs to one load
    )

    written = read_table(spark, bronze_path, rows.schema).filter(F.col("batch_id").isin(pending))
    per_key = written.groupBy("batch_id", "sensor_id", "timestamp").agg(F.count(F.lit(1)).alias("_n"))
    profile = (
        written.groupBy("batch_id")
        .agg(
            F.max("ingestion_timestamp").alias("ingestion_timestamp"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("source_file").alias("source_files"),
            F.count_if(F.col("sensor_id").isNull()).alias("null_sensor_id"),
            F.count_if(F.col("sensor_type").isNull()).alias("null_sensor_type"),
            F.count_if(F.col("timestamp").isNull()).alias("null_timestamp"),
        )
        .join(
            per_key.groupBy("batch_id").agg((F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("duplicate_key_rows")),
            "batch_id",
        )
    )
    # One small row per pending load: materialise once for the check and the log.
    profile_rows = profile.collect()
    sent, stored = int(counted.get.get("rows", 0)), sum(r["rows"] for r in profile_rows)
    if sent != stored:
        raise WriteVerificationError(f"{bronze_path}: wrote {sent} rows, read back {stored}")
    # A load whose files hold no records is logged too, so that it is not tried again.
    empty = sorted(set(pending) - {r["batch_id"] for r in profile_rows})
    profile = spark.createDataFrame(
        [tuple(r) for r in profile_rows] + [(b, load_times[b], *[0] * (len(profile.columns) - 2)) for b in empty],
        profile.schema,
    )
    append_table(profile, loads_log_path(bronze_path))
    return read_table(spark, loads_log_path(bronze_path))


def read_sensor_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    return read_table(spark, bronze_path).select(*SENSOR_BRONZE_COLUMNS)


def run_sensor_pipeline(
    spark: SparkSession,
    landing_root: str,
    load_times: Mapping[int, datetime],
    root: str,
    now: datetime,
) -> DataFrame:
    """Landing files to bronze (appended per load), silver and the three gold tables
    (replaced). Returns one row per stored table with its row count, read back."""
    bronze_path = f"{root}/{SENSOR_TABLES['sensor_bronze']}"
    ingest_sensor_loads(spark, landing_root, bronze_path, load_times)
    refine_sensor_bronze(spark, root, now)
    return table_counts(spark, {name: f"{root}/{place}" for name, place in SENSOR_TABLES.items()})


def refine_sensor_bronze(spark: SparkSession, root: str, now: datetime) -> None:
    """Replace silver and the three gold tables by what stored bronze gives."""
    bronze = read_sensor_bronze(spark, f"{root}/{SENSOR_TABLES['sensor_bronze']}")
    silver = store_silver(cleaning.sensor_silver(bronze, now), f"{root}/{SENSOR_TABLES['sensor_silver']}")
    for name, build in SENSOR_GOLD.items():
        write_and_verify(build(silver, now), f"{root}/{SENSOR_TABLES[name]}", GOLD_PARTITIONS)


def store_sensor_layers(readings: DataFrame, root: str, now: datetime) -> None:
    """Store landed readings as bronze and refine them, each table replaced."""
    bronze = cleaning.bronze_from_readings(readings).withColumn("ingestion_date", F.to_date("ingestion_timestamp"))
    replace_table(bronze.select(*SENSOR_BRONZE_COLUMNS), f"{root}/{SENSOR_TABLES['sensor_bronze']}", BRONZE_PARTITIONS)
    refine_sensor_bronze(readings.sparkSession, root, now)


def table_counts(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """One row per stored table: its name and the rows read back from it."""
    counts = None
    for name, path in tables.items():
        c = read_table(spark, path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


# ---------------------------------------------------------------- device profile


def ingest_device_files(spark: SparkSession, folder: str, bronze_path: str, now: datetime) -> dict[str, DataFrame]:
    """Load every JSON Lines file of ``folder`` into device bronze (replaced), failing on
    a malformed line or an empty folder, and profile the load: NULLs per column that has
    any, exact duplicate rows and reading statistics per type."""
    use_utc(spark)
    raw = read_json_lines(spark, folder, DEVICE_RAW_SCHEMA)
    bronze = add_lineage(raw, now, source_file="name").select(
        *[f.name for f in DEVICE_RAW_SCHEMA.fields], "ingestion_timestamp", "source_file", "ingestion_date"
    )
    stored = write_and_verify(bronze, bronze_path)
    nulls = profiling.null_profile(stored, "device_bronze").filter(F.col("null_count") > 0)
    profile = {
        "null_profile": nulls,
        "duplicates": profiling.exact_duplicate_count(stored, "device_bronze"),
        "reading_stats": profiling.reading_stats_by_type(stored),
    }
    # Each part is stored beside the table it describes.
    return {"bronze": stored} | {name: write_and_verify(df, f"{bronze_path}_{name}") for name, df in profile.items()}


DEVICE_GOLD = {
    "daily_sensor_averages": gold.daily_location_averages,
    "device_health_metrics": gold.device_health,
    "location_performance": gold.location_performance,
    "hourly_sensor_trends": gold.hourly_trends,
    "data_quality_metrics": gold.daily_quality_metrics,
}


def run_device_pipeline(spark: SparkSession, folder: str, root: str, now: datetime) -> DataFrame:
    """JSON Lines files to device bronze, silver and five gold tables, each replaced, so
    a second or restarted run ends with the same stored rows. Returns the row count of
    every stored table, read back."""
    bronze_path = f"{root}/bronze/device_bronze"
    bronze = ingest_device_files(spark, folder, bronze_path, now)["bronze"]
    silver_path = f"{root}/silver/device_silver"
    silver = write_and_verify(cleaning.device_silver(bronze, now), silver_path, ("reading_date",))
    tables = {"device_bronze": bronze_path, "device_silver": silver_path}
    for name, build in DEVICE_GOLD.items():
        write_and_verify(build(silver, now), f"{root}/gold/{name}")
        tables[name] = f"{root}/gold/{name}"
    return table_counts(spark, tables)

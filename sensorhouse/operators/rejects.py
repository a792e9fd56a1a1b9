"""Bronze rows that silver leaves out, each with its reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorhouse.functions.expressions import parse_iso_utc

# The rows of one key are dealt over this many join keys, so that a key repeated very often
# is not one task.
SLOTS = 16


def rejected_rows(readings: DataFrame, record_id: str = "record_id") -> DataFrame:
    """The rows of ``readings`` that do not reach silver, with ``reason`` and ``kept_record_id``.

    The first reason that applies counts: ``bad_timestamp`` (missing or unparseable),
    ``missing_key`` (no sensor id or type), ``duplicate`` (another delivery of the same raw
    sensor id and instant is kept, the one of the latest load, then the highest record id).
    Duplicates name the record that was kept. Rows with that record's id are copies of it:
    one of them is kept, the others are rejected and name their own id.
    """
    columns = readings.columns
    rows = readings.withColumn("_at", parse_iso_utc("timestamp")).withColumn(
        "reason",
        F.when(F.col("_at").isNull(), F.lit("bad_timestamp")).when(
            F.col("sensor_id").isNull() | F.col("sensor_type").isNull(), F.lit("missing_key")
        ),
    )
    none = F.lit(None).cast(readings.schema[record_id].dataType)
    unusable = rows.filter("reason is not null").select(*columns, "reason", none.alias("kept_record_id"))

    usable = rows.filter("reason is null")
    repeated = (
        usable.groupBy("sensor_id", "_at")
        .agg(F.count("*").alias("_n"), F.max(F.struct("ingestion_timestamp", record_id))[record_id].alias("kept_record_id"))
        .filter("_n > 1")
        .select("sensor_id", "_at", "kept_record_id", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))).alias("_slot"))
    )
    duplicates = (
        usable.withColumn("_slot", F.pmod(F.xxhash64(record_id), F.lit(SLOTS)).cast("int"))
        .join(repeated, ["sensor_id", "_at", "_slot"])
        .select(*columns, F.lit("duplicate").alias("reason"), "kept_record_id")
    )
    replaced = duplicates.filter(F.col(record_id) != F.col("kept_record_id"))
    # All copies of a kept record but one.
    spare = (
        duplicates.filter(F.col(record_id) == F.col("kept_record_id"))
        .groupBy(record_id)
        .agg(F.first(F.struct(*duplicates.columns)).alias("_row"), F.count("*").alias("_n"))
        .filter("_n > 1")
        .select("_row", F.explode(F.sequence(F.lit(2), F.col("_n"))))
        .select("_row.*")
    )
    return unusable.unionByName(replaced).unionByName(spare)

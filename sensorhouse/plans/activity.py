"""Distinct active sensors of any period, from one small sketch per day and sensor type.

A sketch estimates how many different ids it has seen, takes at most 16 kB however many
there were, and can be united with others. Counts over a week or a month come from uniting
the stored sketches, so silver is read once, when a day is summarised.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.plans.common import store
from sensorhouse.plans.sensor import GOLD_PARTITIONS, sensor_silver_frame
from sensorhouse.sources.tables import read_table, replace_partitions, replace_table

# 2^14 registers: a standard error below 1%.
REGISTERS_LOG2 = 14
SUMMARY_SCHEMA = "sensor_type string, sensors binary, date date"


def store_activity(silver: DataFrame, path: str, days: Sequence[date] | None = None) -> None:
    """Store one sketch of the active sensors per (date, sensor_type) of ``silver``.

    With ``days``, only the sketches of these days are renewed and the others keep their files.
    """
    rows = silver if days is None else silver.filter(F.col("date").isin(list(days)))
    sketches = rows.groupBy("date", "sensor_type").agg(F.hll_sketch_agg("sensor_id", REGISTERS_LOG2).alias("sensors"))
    if days is None:
        replace_table(sketches, path, GOLD_PARTITIONS)
    elif days:
        replace_partitions(sketches, path, GOLD_PARTITIONS, [f"date={day}" for day in days])


def active_sensors(summaries: DataFrame, periods: Sequence[int]) -> DataFrame:
    """For every stored date and each length in ``periods`` (days), the estimated number of
    distinct sensors in the period that ends there, per type and (type NULL) for all types."""
    ends = summaries.select(F.col("date").alias("end_date")).distinct()
    # Every day counts for the periods that end up to their length less one day later.
    lengths = F.explode(F.array(*[F.lit(n) for n in periods]))
    reached = summaries.select("*", lengths.alias("days")).select(
        "*", F.explode(F.sequence("date", F.date_add("date", F.col("days") - 1))).alias("end_date")
    )
    return (
        reached.join(ends, "end_date")
        .withColumn("sensor_type", F.explode(F.array("sensor_type", F.lit(None).cast("string"))))
        .groupBy("end_date", "days", "sensor_type")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sensors")).alias("active_sensors"))
        .select("end_date", "days", "sensor_type", F.date_sub("end_date", F.col("days") - 1).alias("start_date"), "active_sensors")
    )


def active_sensors_any_period(spark: SparkSession, data_dir: str, periods: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Summarise silver by day and type, then count the active sensors of the last 1, 7 and 30
    days before every date from these summaries alone."""
    path = store(spark, data_dir, "summaries", "active_sensors")
    store_activity(sensor_silver_frame(spark, data_dir), path)
    return active_sensors(read_table(spark, path, spark.createDataFrame([], SUMMARY_SCHEMA).schema), periods)

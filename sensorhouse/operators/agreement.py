"""Readings that reach the house twice, through their sensor and through a gateway."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_agreement(own: DataFrame, carried: DataFrame) -> DataFrame:
    """Per day and sensor: readings of both sides, counted once, and where they disagree.

    Both sides have ``sensor_id, timestamp, reading_value``. All rows of a sensor within one
    UTC second are one reading. A reading found on both sides is ``conflicting`` if no value
    of one side equals one of the other, NULL being a value. Values are compared by grouping
    on them, so a second with very many rows is never gathered.
    """
    columns = ["sensor_id", "timestamp", "reading_value"]
    rows = own.select(*columns, F.lit(True).alias("own")).unionByName(carried.select(*columns, F.lit(False).alias("own")))
    values = rows.groupBy("sensor_id", F.date_trunc("second", "timestamp").alias("second"), "reading_value").agg(
        F.bool_or("own").alias("by_sensor"), F.bool_or(~F.col("own")).alias("by_device")
    )
    readings = values.groupBy("sensor_id", "second").agg(
        F.bool_or("by_sensor").alias("by_sensor"),
        F.bool_or("by_device").alias("by_device"),
        F.bool_or(F.col("by_sensor") & F.col("by_device")).alias("agree"),
    )
    s, d = F.col("by_sensor"), F.col("by_device")
    return readings.groupBy(F.to_date("second").alias("date"), "sensor_id").agg(
        F.count("*").alias("readings"),
        F.count_if(s & d).alias("in_both"),
        F.count_if(s & ~d).alias("sensor_only"),
        F.count_if(~s & d).alias("device_only"),
        F.count_if(s & d & ~F.col("agree")).alias("conflicting"),
    )

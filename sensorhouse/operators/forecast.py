"""Forecast of each sensor's daily health class from its past daily metrics.

A random forest learns from weeks that are over: what the metrics before a day said about
the classes of the seven days from it on. All inputs are one aggregate per sensor.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorhouse.session import new_run_path
from sensorhouse.sources.tables import read_table

CLASSES = ("HEALTHY", "WARNING", "CRITICAL")
# The daily metrics that a forecast is made from.
METRICS = [
    "sensor_id", "date", "location", "sensor_type", "total_readings", "avg_battery_level", "avg_signal_strength", "sensor_health_score"
]
FEATURES = [
    "last_class", "last_battery", "last_signal", "mean_battery", "mean_signal", "battery_ahead", "healthy_share", "critical_share", "ahead"
]


def outlook(daily: DataFrame, start: date, days: int = 7) -> DataFrame:
    """Per sensor with metrics before ``start`` and each of ``days`` dates from it on: what is
    known before ``start``. ``last_health`` is the class of the sensor's latest row; of one
    date, the row with most readings, then the first location and type."""
    day, health = F.datediff("date", F.lit(start)), F.col("sensor_health_score")
    latest = F.struct(-day, -F.col("total_readings"), "location", "sensor_type")
    battery, signal = F.col("avg_battery_level"), F.col("avg_signal_strength")
    # A drift needs readings on two days.
    drift = F.coalesce(F.regr_slope(battery, day.cast("double")), F.lit(0.0))
    known = (
        daily.filter(F.col("date") < F.lit(start))
        .groupBy("sensor_id")
        .agg(
            F.min_by(health, latest).alias("last_health"),
            F.min_by(battery, latest).alias("last_battery"),
            F.min_by(signal, latest).alias("last_signal"),
            F.avg(battery).alias("mean_battery"),
            F.avg(signal).alias("mean_signal"),
            F.when(F.min("date") < F.max("date"), drift).otherwise(0.0).alias("drift"),
            F.avg((health == "HEALTHY").cast("int")).alias("healthy_share"),
            F.avg((health == "CRITICAL").cast("int")).alias("critical_share"),
        )
    )
    return (
        known.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .withColumn("date", F.date_add(F.lit(start), F.col("ahead")))
        .withColumn("battery_ahead", F.col("last_battery") + F.col("drift") * (F.col("ahead") + 1))
        .withColumn("last_class", _number("last_health"))
    )


def _number(health: str):
    return F.array_position(F.array(*[F.lit(c) for c in CLASSES]), F.col(health)).cast("double") - 1


def train(daily: DataFrame, before: date, weeks: Sequence[int] = (1, 2), trees: int = 40) -> PipelineModel | None:
    """Fit on the last weeks that end by ``before``; None if they hold fewer than two classes.

    Rows dated ``before`` or later are never read.
    """
    past = daily.filter(F.col("date") < F.lit(before))
    found = past.select("sensor_id", "date", _number("sensor_health_score").alias("label"))
    rows = None
    for week in weeks:
        of_week = outlook(past, before - timedelta(days=7 * week)).join(found, ["sensor_id", "date"]).select(*FEATURES, "label")
        rows = of_week if rows is None else rows.unionByName(of_week)
    # The forest reads the rows again for every level of its trees.
    path = new_run_path(daily.sparkSession, "health-training-rows")
    rows.write.parquet(path)
    rows = read_table(daily.sparkSession, path, rows.schema)
    if rows.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=trees, maxDepth=7, seed=5)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows)


def forecast(daily: DataFrame, model: PipelineModel | None, start: date) -> DataFrame:
    """``sensor_id, date, predicted_health, last_health`` for seven dates from ``start`` on.
    Without a model the last class is the forecast."""
    known = outlook(daily, start)
    if model is None:
        return known.select("sensor_id", "date", F.col("last_health").alias("predicted_health"), "last_health")
    named = F.element_at(F.array(*[F.lit(c) for c in CLASSES]), F.col("prediction").cast("int") + 1)
    return model.transform(known).select("sensor_id", "date", named.alias("predicted_health"), "last_health")

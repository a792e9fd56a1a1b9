"""The sensor layers kept current from a message stream.

Every micro-batch brings bronze, silver and gold up to date:

* ``bronze`` keeps every delivery, one partition per micro-batch
* ``silver`` holds the latest delivery of each (sensor_id, event_time), refined, in slots of
  a few hours
* ``daily_parts`` holds what each slot adds to the daily metrics
* ``gold`` holds the daily metrics, by date

A batch rewrites the slots that its messages fall into, however late they are, and adds the
parts of the touched days up again. A delivery that replaces another therefore takes back
what that one had added. Each write replaces whole partitions by a result that depends on
the messages alone, so a batch that is repeated after a stop leaves the same tables.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorhouse.operators import cleaning
from sensorhouse.rules import SENSOR_RULES
from sensorhouse.session import materialize
from sensorhouse.sources.tables import has_data, overwrite_partitions, read_table, replace_partitions
from sensorhouse.streaming.telemetry import run_until_caught_up

# The id as sent stays beside the normalised one: later deliveries are matched by it.
KEY = ["sent_id", "event_time"]
ORDER = ["arrival_time", "stream_partition", "stream_offset"]


def refined(messages: DataFrame) -> DataFrame:
    """Messages by the rules of sensor silver: normalised ids, defaults, anomaly flag, quality."""
    df = cleaning.normalize_ids(messages)
    df = cleaning.fill_defaults(df, {c: v for c, v in SENSOR_RULES.defaults.items() if c in df.columns})
    return cleaning.score_quality(cleaning.flag_anomalies(df))


def daily_parts(silver: DataFrame) -> DataFrame:
    """What each slot adds to the daily metrics of a sensor and type."""
    r = F.col("reading_value")
    return (
        cleaning.filter_min_quality(silver)
        .groupBy("event_slot", F.to_date("event_time").alias("date"), "sensor_id", "sensor_type")
        .agg(
            F.count("*").alias("total_readings"),
            F.sum(r).alias("sum_reading"),
            F.min(r).alias("min_reading"),
            F.max(r).alias("max_reading"),
            F.sum("quality_score").alias("sum_quality"),
            F.count_if("is_anomaly").alias("anomaly_count"),
            F.min("event_time").alias("first_reading_timestamp"),
            F.max("event_time").alias("last_reading_timestamp"),
        )
    )


def daily_metrics(parts: DataFrame) -> DataFrame:
    """Daily metrics per sensor and type from the parts of all their slots."""
    n = F.sum("total_readings")
    return parts.groupBy("date", "sensor_id", "sensor_type").agg(
        n.alias("total_readings"),
        (F.sum("sum_reading") / n).alias("avg_reading"),
        F.min("min_reading").alias("min_reading"),
        F.max("max_reading").alias("max_reading"),
        (F.sum("sum_quality") / n).alias("avg_quality_score"),
        F.sum("anomaly_count").alias("anomaly_count"),
        F.min("first_reading_timestamp").alias("first_reading_timestamp"),
        F.max("last_reading_timestamp").alias("last_reading_timestamp"),
    )


def apply_batch(batch: DataFrame, batch_id: int, root: str, slot_hours: int = 6) -> None:
    """Bring the tables below ``root`` up to date with one micro-batch of messages.

    Shorter slots (``slot_hours`` must divide 24) make a batch rewrite less of a large
    silver table, longer ones leave fewer files. Tables keep the slots they began with.
    """
    spark = batch.sparkSession
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        overwrite_partitions(batch.withColumn("stream_batch", F.lit(batch_id)), f"{root}/bronze", ("stream_batch",))
        hour = F.lpad((F.hour("event_time") - F.hour("event_time") % slot_hours).cast("string"), 2, "0")
        slot = F.concat(F.date_format("event_time", "yyyy-MM-dd-"), hour)
        new = refined(batch.withColumn("sent_id", F.col("sensor_id"))).withColumn("event_slot", slot)
        # One row per slot that has messages in this batch.
        slots = sorted(r.event_slot for r in new.select("event_slot").distinct().collect())
        if not slots:
            return
        rows = new
        if has_data(spark, f"{root}/silver"):
            held = read_table(spark, f"{root}/silver", new.schema).filter(F.col("event_slot").isin(slots))
            rows = held.select(*new.columns).unionByName(new)
        silver = materialize(cleaning.dedup_latest(rows, KEY, ORDER))
        overwrite_partitions(silver, f"{root}/silver", ("event_slot",))

        parts = daily_parts(silver)
        replace_partitions(parts, f"{root}/daily_parts", ("event_slot",), [f"event_slot={s}" for s in slots])
        days = sorted({s[:10] for s in slots})
        of_days = read_table(spark, f"{root}/daily_parts", parts.schema).filter(F.substring("event_slot", 1, 10).isin(days))
        replace_partitions(daily_metrics(of_days), f"{root}/gold", ("date",), [f"date={d}" for d in days])
    finally:
        batch.unpersist()


def start_sensor_layers(messages: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Apply all messages available now, batch by batch, then stop; restartable from ``checkpoint``.

    To follow a stream without end, pass :func:`apply_batch` to ``foreachBatch`` with a
    processing-time trigger instead.
    """
    writer = messages.writeStream.outputMode("append").foreachBatch(lambda batch, n: apply_batch(batch, n, root))
    return run_until_caught_up(writer, checkpoint)


def stored_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The daily metrics as stored."""
    columns = "sensor_id string, sensor_type string, total_readings bigint, avg_reading double, min_reading double, "
    columns += "max_reading double, avg_quality_score double, anomaly_count bigint, first_reading_timestamp timestamp, "
    columns += "last_reading_timestamp timestamp"
    schema = f"date date, {columns}"
    return spark.read.schema(schema).parquet(f"{root}/gold").select("date", *[c.split()[0] for c in columns.split(", ")])

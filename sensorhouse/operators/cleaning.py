"""Silver-layer refinement for both profiles.

Sensor silver: parse reading times, drop rows without a usable time or key, keep the
latest delivery of each (sensor, instant), normalise ids, fill defaults, flag anomalies
and score quality. Device silver: drop exact copies, flag quality and low batteries,
parse times and add time features. Every step is a lazy DataFrame transformation.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorhouse.functions.expressions import (
    calendar_columns,
    normalize_id,
    outside_range,
    parse_iso_utc,
    parse_iso_utc_or_fail,
)
from sensorhouse.rules import DEVICE_RULES, SENSOR_RULES, DeviceRules, SensorRules

SENSOR_SILVER_COLUMNS = [
    "silver_record_id",
    "sensor_id",
    "sensor_type",
    "timestamp",
    "date",
    "year",
    "month",
    "day",
    "hour",
    "reading_value",
    "unit",
    "status",
    "location",
    "battery_level",
    "signal_strength",
    "is_anomaly",
    "quality_score",
    "bronze_record_id",
    "ingestion_timestamp",
    "silver_processing_timestamp",
]

DEVICE_SILVER_COLUMNS = [
    "device_id",
    "sensor_type",
    "reading_value",
    "unit",
    "location",
    "timestamp",
    "battery_level",
    "signal_strength",
    "firmware_version",
    "ingestion_timestamp",
    "source_file",
    "ingestion_date",
    "quality_flag",
    "alert_low_battery",
    "reading_hour",
    "reading_day_of_week",
    "reading_date",
    "processing_timestamp",
]


def _ts_literal(now: datetime | None) -> Column:
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


# ---------------------------------------------------------------- sensor profile steps


def parse_timestamps(df: DataFrame, column: str = "timestamp", on_error: str = "drop") -> DataFrame:
    """Replace ISO text with a timestamp.

    ``on_error="drop"`` drops rows whose text is NULL or unparseable (the sensor rule);
    ``on_error="fail"`` keeps NULL text as NULL and fails the job on unparseable text
    (the device rule).
    """
    if on_error == "drop":
        return df.withColumn(column, parse_iso_utc(column)).filter(F.col(column).isNotNull())
    if on_error == "fail":
        return df.withColumn(column, parse_iso_utc_or_fail(column))
    raise ValueError("on_error must be 'drop' or 'fail'")


def normalize_ids(df: DataFrame, column: str = "sensor_id") -> DataFrame:
    """Upper-case ids and strip leading and trailing spaces (tabs are kept)."""
    return df.withColumn(column, normalize_id(column))


def drop_missing_keys(df: DataFrame, columns=SENSOR_RULES.required_columns) -> DataFrame:
    """Drop rows with a NULL in any key column; empty strings stay."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def dedup_latest(df: DataFrame, keys, order_by, ascending: bool = False) -> DataFrame:
    """Keep one row per key: the first by ``order_by`` (descending unless ``ascending``).

    ``row_number() == 1`` lets Spark insert a map-side group limit before the shuffle,
    so even a key repeated millions of times ships one row per map task.
    """
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    order = [F.col(c).asc() if ascending else F.col(c).desc() for c in order_by]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def fill_defaults(df: DataFrame, defaults=SENSOR_RULES.defaults) -> DataFrame:
    """Replace NULLs of the given columns with their defaults."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in defaults.items()}
    )


def flag_anomalies(df: DataFrame, rules: SensorRules = SENSOR_RULES) -> DataFrame:
    """``is_anomaly``: reading strictly outside its type's range; NULL or unlisted gives false."""
    return df.withColumn("is_anomaly", outside_range("sensor_type", "reading_value", rules.valid_ranges))


def quality_score_expr(rules: SensorRules = SENSOR_RULES) -> Column:
    """0 for a NULL reading, 50 for an anomaly, 100 for good battery and signal, else 75."""
    return (
        F.when(F.col("reading_value").isNull(), F.lit(0))
        .when(F.col("is_anomaly"), F.lit(50))
        .when(
            (F.col("battery_level") > F.lit(rules.good_battery_above))
            & (F.col("signal_strength") >= F.lit(rules.good_signal_at_least)),
            F.lit(100),
        )
        .otherwise(F.lit(75))
        .cast("int")
    )


def score_quality(df: DataFrame, rules: SensorRules = SENSOR_RULES) -> DataFrame:
    return df.withColumn("quality_score", quality_score_expr(rules))


def add_calendar_columns(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    return df.withColumns(calendar_columns(ts))


def sensor_silver(
    bronze: DataFrame,
    now: datetime | None = None,
    rules: SensorRules = SENSOR_RULES,
    normalize_first: bool = False,
    per: tuple = (),
) -> DataFrame:
    """Refine bronze sensor rows into the 20 silver columns.

    Among rows equal in raw ``sensor_id`` and parsed instant, the row of the latest load
    wins, then the highest ``bronze_record_id``. Ids are normalised after that step unless
    ``normalize_first`` is set, in which case padded and lower-case spellings collapse too.
    With ``per`` (for example ``("batch_id",)``) the rule applies within each value of
    those columns, as if each were cleaned alone, and the columns are kept.
    """
    df = parse_timestamps(bronze, "timestamp")
    df = drop_missing_keys(df, rules.required_columns)
    if normalize_first:
        df = df.withColumn("sensor_id", normalize_id("sensor_id"))
    df = dedup_latest(df, [*per, "sensor_id", "timestamp"], ["ingestion_timestamp", "bronze_record_id"])
    return finish_sensor_silver(df, now, rules, keep=per)


def finish_sensor_silver(
    df: DataFrame, now: datetime | None, rules: SensorRules = SENSOR_RULES, keep: tuple = ()
) -> DataFrame:
    """Row-local silver steps after deduplication: normalise, fill, flag, score, stamp."""
    df = normalize_ids(df, "sensor_id")
    df = fill_defaults(df, rules.defaults)
    df = flag_anomalies(df, rules)
    df = score_quality(df, rules)
    df = add_calendar_columns(df, "timestamp")
    df = df.withColumns(
        {
            "silver_processing_timestamp": _ts_literal(now),
            "silver_record_id": F.monotonically_increasing_id(),
        }
    )
    return df.select(*SENSOR_SILVER_COLUMNS, *keep)


def bronze_from_readings(readings: DataFrame) -> DataFrame:
    """View a landed-readings table as bronze: its ``record_id`` is the bronze record id."""
    return readings.withColumnRenamed("record_id", "bronze_record_id")


def filter_min_quality(df: DataFrame, min_score: int = SENSOR_RULES.min_gold_quality) -> DataFrame:
    """Keep silver rows whose quality score reaches ``min_score`` (50 drops NULL readings)."""
    return df.filter(F.col("quality_score") >= F.lit(min_score))


# ---------------------------------------------------------------- device profile steps


def dedup_exact(df: DataFrame, subset=None) -> DataFrame:
    """Drop rows equal to another in every column (or in ``subset``).

    Partial aggregation collapses copies on the map side before the shuffle.
    """
    return df.dropDuplicates(subset) if subset else df.dropDuplicates()


def flag_quality(df: DataFrame, rules: DeviceRules = DEVICE_RULES) -> DataFrame:
    """``quality_flag``: NULL_READING, else OUT_OF_RANGE when strictly outside, else VALID."""
    return df.withColumn(
        "quality_flag",
        F.when(F.col("reading_value").isNull(), F.lit("NULL_READING"))
        .when(outside_range("sensor_type", "reading_value", rules.valid_ranges), F.lit("OUT_OF_RANGE"))
        .otherwise(F.lit("VALID")),
    )


def flag_low_battery(df: DataFrame, rules: DeviceRules = DEVICE_RULES) -> DataFrame:
    """``alert_low_battery``: battery below the threshold; NULL battery gives false."""
    return df.withColumn(
        "alert_low_battery",
        F.coalesce(F.col("battery_level") < F.lit(rules.low_battery_below), F.lit(False)),
    )


def add_time_features(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """reading_hour, reading_day_of_week (Monday 0 .. Sunday 6) and reading_date."""
    return df.withColumns(
        {
            "reading_hour": F.hour(ts),
            "reading_day_of_week": F.weekday(ts),
            "reading_date": F.to_date(ts),
        }
    )


def nan_to_null(df: DataFrame, column: str) -> DataFrame:
    """Treat NaN as missing, as the device profile's rules do."""
    c = F.col(column)
    return df.withColumn(column, F.when(~F.isnan(c), c))


def device_silver(bronze: DataFrame, now: datetime | None = None, rules: DeviceRules = DEVICE_RULES) -> DataFrame:
    """Refine device bronze: NaN to NULL, exact dedup, flags, parsed time, time features.

    Only the exact dedup removes rows; unparseable time text fails the job.
    """
    df = nan_to_null(bronze, "reading_value")
    df = dedup_exact(df)
    df = flag_quality(df, rules)
    df = flag_low_battery(df, rules)
    df = parse_timestamps(df, "timestamp", on_error="fail")
    df = add_time_features(df, "timestamp")
    df = df.withColumn("processing_timestamp", _ts_literal(now))
    return df.select(*DEVICE_SILVER_COLUMNS)


def filter_valid(df: DataFrame) -> DataFrame:
    """Keep device rows flagged VALID."""
    return df.filter(F.col("quality_flag") == F.lit("VALID"))

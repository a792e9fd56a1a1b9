"""Profiling of raw (bronze) tables: NULLs, duplicates, distributions and summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorhouse.functions.expressions import in_utc_date, parse_iso_utc, pct, round_half_even
from sensorhouse.operators.combine import one_row_join, with_totals


def null_profile(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """NULL count and percent per column (NaN and empty strings are not NULL).

    One aggregate computes every column's count in a single pass; ``stack`` then turns
    the one row into one row per column.
    """
    columns = list(columns) if columns is not None else list(df.columns)
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(columns))
    stacked = counts.selectExpr("_total", f"stack({len(columns)}, {pairs}) as (column_name, null_count)")
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        F.col("_total").alias("total_count"),
        pct("null_count", "_total").alias("null_pct"),
    )


def key_duplicate_count(df: DataFrame, keys: Sequence[str] = ("sensor_id", "timestamp")) -> DataFrame:
    """Rows, distinct key tuples (NULL equals NULL) and the rows that repeat a key.

    Counting per key first is a map-side combined aggregate; the second aggregate sums
    one row per key.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_records"),
        F.count(F.lit(1)).alias("distinct_keys"),
    ).select(
        "total_records",
        "distinct_keys",
        (F.col("total_records") - F.col("distinct_keys")).alias("duplicate_records"),
        pct(F.col("total_records") - F.col("distinct_keys"), "total_records").alias("duplicate_pct"),
    )


def exact_duplicate_count(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows over all columns (NULL equals NULL) and their difference."""
    counted = key_duplicate_count(df, df.columns)
    return counted.select(
        F.lit(table_name).alias("table_name"),
        "total_records",
        F.col("distinct_keys").alias("distinct_records"),
        F.col("duplicate_records"),
    )


def reading_stats_by_type(df: DataFrame, value: str = "reading_value") -> DataFrame:
    """Per sensor type: non-NULL count, mean, min, max and sample std, each rounded half
    to even to 2 places. NaN counts as NULL."""
    v = F.col(value)
    v = F.when(~F.isnan(v), v)
    agg = df.groupBy("sensor_type").agg(
        F.count(v).alias("reading_count"),
        F.avg(v).alias("mean_reading"),
        F.min(v).alias("min_reading"),
        F.max(v).alias("max_reading"),
        F.stddev_samp(v).alias("std_reading"),
    )
    return agg.select(
        "sensor_type",
        "reading_count",
        *[round_half_even(c, 2).alias(c) for c in ("mean_reading", "min_reading", "max_reading", "std_reading")],
    )


def partition_distribution(df: DataFrame, ts: str = "ingestion_timestamp") -> DataFrame:
    """Row count per UTC ingestion date, ascending."""
    return (
        df.groupBy(in_utc_date(ts).alias("ingestion_date"))
        .agg(F.count(F.lit(1)).alias("record_count"))
        .orderBy("ingestion_date")
    )


def _time_range(df: DataFrame, earliest: str, latest: str) -> DataFrame:
    """Range of the raw time text, in an aggregate of its own: beside distinct counts, the
    smallest and largest text make Spark sort every row once per count."""
    return df.agg(F.min("timestamp").alias(earliest), F.max("timestamp").alias(latest))


def sensor_bronze_summary(df: DataFrame) -> DataFrame:
    """One row: rows, distinct raw ids and types, raw time-text range, load dates."""
    counts = df.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("sensor_id").alias("unique_sensors"),
        F.count_distinct("sensor_type").alias("sensor_types"),
        F.count_distinct(in_utc_date("ingestion_timestamp")).alias("ingestion_batches"),
    )
    return one_row_join(counts, _time_range(df, "earliest_reading", "latest_reading")).select(
        "total_records", "unique_sensors", "sensor_types", "earliest_reading", "latest_reading", "ingestion_batches"
    )


def device_bronze_summary(df: DataFrame) -> DataFrame:
    """One row: rows, files, devices, locations and the raw time-text range."""
    counts = df.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("source_file").alias("source_files"),
        F.count_distinct("device_id").alias("unique_devices"),
        F.count_distinct("location").alias("unique_locations"),
    )
    return one_row_join(counts, _time_range(df, "min_timestamp", "max_timestamp"))


def value_distribution(df: DataFrame, column: str = "sensor_type") -> DataFrame:
    """Count and percent of all rows per value (NULL is a value), most frequent first."""
    per_value = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    totals = per_value.agg(F.sum("count").alias("_all"))
    return (
        with_totals(per_value, totals)
        .select("value", "count", pct("count", "_all").alias("pct"))
        .orderBy(F.col("count").desc(), F.col("value").asc_nulls_last())
    )


def table_summary(df: DataFrame, n: int = 5) -> tuple[DataFrame, DataFrame]:
    """One row per column (position, name, simple type, row and column counts) and a
    preview of ``n`` rows. Column metadata comes from the schema; only the row count
    reads data."""
    spark = df.sparkSession
    fields = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    cols = spark.createDataFrame(fields, "position int, column_name string, data_type string")
    totals = df.agg(F.count(F.lit(1)).alias("row_count"))
    summary = with_totals(cols, totals).select(
        "position", "column_name", "data_type", "row_count", F.lit(len(fields)).cast("int").alias("column_count")
    ).orderBy("position")
    return summary, df.limit(n)


def late_arrival_report(df: DataFrame, ts: str = "timestamp", loaded: str = "ingestion_timestamp") -> DataFrame:
    """Per load: readings with a parseable time, how many arrived on time (reading date
    at most one day before the load date) or late, the longest lag, and readings dated
    after their load."""
    t = parse_iso_utc(ts)
    lag = F.datediff(in_utc_date(loaded), F.to_date(t))
    rows = df.select("batch_id", t.alias("_t"), lag.alias("_lag"), F.col(loaded).alias("_loaded")).filter(
        F.col("_t").isNotNull()
    )
    return rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_lag") <= 1).alias("on_time"),
        F.count_if(F.col("_lag") > 1).alias("late"),
        F.max("_lag").cast("int").alias("max_lag_days"),
        F.count_if(F.col("_t") > F.col("_loaded")).alias("future"),
    )


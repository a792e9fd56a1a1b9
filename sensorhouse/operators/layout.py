"""Table upkeep: file layout, compaction, Z-order clustering, retention and metrics.

Rewrites always go to a new path: a Parquet folder cannot be read and overwritten in one
job, and writing elsewhere leaves the source intact if a job fails halfway.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampNTZType, TimestampType

from sensorhouse.session import use_timestamp_statistics
from sensorhouse.sources.tables import read_table

# A plan with many more partitions takes long to prepare.
PARTITIONS_PER_WRITE = 100
UNION_CONF = "spark.sql.unionOutputPartitioning"


def table_metrics(spark: SparkSession, path: str) -> DataFrame:
    """One row: rows in the table's current files, file count, total bytes, and the
    column names in schema order (partition columns included).

    Rows are counted per file from the ``_metadata`` column, which Parquet answers from
    footers; the per-file rows are then summed.
    """
    df = read_table(spark, path)
    names = df.columns
    per_file = df.select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s")).groupBy(
        "f", "s"
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_file.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_records"),
        F.count(F.lit(1)).alias("num_files"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("size_in_bytes"),
    ).select(
        "total_records",
        "num_files",
        "size_in_bytes",
        F.lit(len(names)).cast("int").alias("num_columns"),
        F.array(*[F.lit(n) for n in names]).alias("columns"),
    )


def compact_table(
    spark: SparkSession,
    source: str,
    out: str,
    partition_by: Sequence[str],
    rows_per_file: int = 1_000_000,
) -> DataFrame:
    """Rewrite a many-file partitioned table as fewer, larger files at ``out``.

    ``source`` is stored by the columns of ``partition_by``, and so is the new table. Each
    partition gets at most ``min(input files, ceil(rows / rows_per_file))`` files. A file is
    written by one task that reads the files it replaces, so no row is shuffled and a large
    partition is still written by several tasks. Returns the compacted table.
    """
    use_timestamp_statistics(spark)
    df = read_table(spark, source)
    keys = list(partition_by)
    sizes = (
        df.select(*keys, F.col("_metadata.file_path").alias("_f"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"), F.count_distinct("_f").alias("_files"))
        .collect()  # one row per partition
    )
    joined = []
    for size in sizes:
        of_partition = reduce(Column.__and__, [F.col(k).eqNullSafe(F.lit(size[k])) for k in keys])
        joined.append(df.filter(of_partition).coalesce(min(size["_files"], math.ceil(size["_rows"] / rows_per_file))))
    joined = joined or [df]
    # By default, a union of parts with one task each would run as a single task.
    own = spark.conf.get(UNION_CONF, None)
    spark.conf.set(UNION_CONF, False)
    try:
        for start in range(0, len(joined), PARTITIONS_PER_WRITE):
            rows = reduce(DataFrame.unionAll, joined[start : start + PARTITIONS_PER_WRITE])
            # Only the last write marks the table as complete.
            last = start + PARTITIONS_PER_WRITE >= len(joined)
            writer = rows.write.mode("append" if start else "overwrite").partitionBy(*keys)
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", last).parquet(out)
    finally:
        spark.conf.unset(UNION_CONF) if own is None else spark.conf.set(UNION_CONF, own)
    return read_table(spark, out, df.schema).select(*df.columns)


# With fewer ranges per column, a value at the edge of two would still admit too many files.
LEAST_RANGES = 6


def _bit_interleave(buckets: Sequence[Column], bits: int) -> Column:
    """Interleave the low ``bits`` bits of each bucket number into one Z-order key."""
    n = len(buckets)
    z = F.lit(0).cast("bigint")
    for i in range(bits):
        for j, b in enumerate(buckets):
            bit = F.shiftright(b.cast("bigint"), i).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, i * n + (n - 1 - j)))
    return z


def _order_key(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.unix_micros(F.col(column).cast("timestamp")).cast("double")
    if isinstance(dtype, NumericType):
        return F.col(column).cast("double")
    return F.col(column).cast("string")


def _range_buckets(
    df: DataFrame, column: str, buckets: int, total: int, sample_rows: int = 50_000, seed: int = 17
) -> Column:
    """Bucket number (0 .. buckets-1) of each row by the column's order.

    Boundaries are quantiles taken from a bounded sample (about ``sample_rows`` of the
    ``total`` rows), so buckets preserve order and no global sort is needed. NULLs fall
    in bucket 0.
    """
    key = _order_key(df, column)
    fraction = min(1.0, sample_rows / max(total, 1))
    sample = df.select(key.alias("k")).filter(F.col("k").isNotNull()).sample(False, fraction, seed)
    if isinstance(sample.schema["k"].dataType, StringType):
        values = sorted(r["k"] for r in sample.collect())
        bounds = [values[(len(values) * i) // buckets] for i in range(1, buckets)] if values else []
        arr = F.array(*[F.lit(b) for b in bounds]) if bounds else F.array().cast("array<string>")
    else:
        qs = [i / buckets for i in range(1, buckets)]
        got = sample.approxQuantile("k", qs, 0.001) if total else []
        arr = F.array(*[F.lit(float(b)) for b in got]) if got else F.array().cast("array<double>")
    # Every step-th bound first, then the few bounds after the last of those below the key.
    step = math.isqrt(buckets) + 1
    below = lambda bounds: F.coalesce(F.size(F.filter(bounds, lambda b: b < key)), F.lit(0))
    coarse = below(F.filter(arr, lambda _, i: i % step == step - 1)) * step
    return coarse + below(F.slice(arr, coarse + 1, step))


def cluster_table(
    spark: SparkSession,
    df: DataFrame,
    out: str,
    columns: Sequence[str],
    num_files: int | None = None,
    bits: int = 6,
    rows_per_file: int = 1_000_000,
) -> DataFrame:
    """Rewrite rows at ``out`` clustered over ``columns``.

    Each column is cut into ranges of about equal rows (quantiles of a bounded sample), at
    least six of them, and every file holds the rows of one cell: one range of each column.
    A filter on any one column therefore skips most files, also at a range's edge. A cell with
    more rows than a file should hold, as a busy key makes, is spread by row hash over several
    files, each written by its own task. Within a file, rows are in Z-order, which narrows its
    row groups in all columns. ``df`` is read several times (count, samples, cell sizes,
    rewrite), so it should be a stored table.
    """
    use_timestamp_statistics(spark)
    total = df.count()
    wanted = num_files or math.ceil(total / rows_per_file)
    ranges = max(LEAST_RANGES, math.ceil(wanted ** (1 / len(columns))))
    cell = F.lit(0)
    for c in columns:
        cell = cell * ranges + _range_buckets(df, c, ranges, total)
    z = _bit_interleave([_range_buckets(df, c, 1 << bits, total) for c in columns], bits)
    keyed = df.withColumns({"_cell": cell.cast("int"), "_z": z})
    per_file = math.ceil(total / max(wanted, 1))
    cells, files = [], 0
    for r in keyed.groupBy("_cell").count().collect():  # one row per cell, fewer than files
        parts = math.ceil(r["count"] / per_file)
        cells.append((r["_cell"], files, parts))
        files += parts
    places = F.broadcast(spark.createDataFrame(cells, "_cell int, _first int, _parts int"))
    part = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col("_parts")).cast("int")
    (
        keyed.join(places, "_cell")
        .repartitionById(max(files, 1), F.col("_first") + part)
        .sortWithinPartitions("_z", *columns)
        .select(*df.columns)
        .write.mode("overwrite")
        .parquet(out)
    )
    return read_table(spark, out, df.schema).select(*df.columns)


def apply_retention(df: DataFrame, column: str, days: int, today: date) -> DataFrame:
    """Keep rows whose date column is on or after ``today - days`` (the cut-off day kept).

    On a table partitioned by ``column`` the filter prunes whole partitions at the scan.
    """
    return df.filter(F.col(column) >= F.date_sub(F.lit(today), days))


# Retention in days per layer.
RETENTION_DAYS = {"bronze": 90, "silver": 365, "gold": 730}

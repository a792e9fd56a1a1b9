"""Stored Parquet tables: read, replace, append and read-back verification.

Tables are plain Parquet folders, optionally partitioned. Before a partitioned write the
rows are rebalanced on the partition columns: adaptive execution then splits a hot
partition (one busy day, one dominant sensor type) into several tasks and files instead
of funnelling it through a single writer, while small partitions still get one file.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorhouse.session import use_timestamp_statistics


class WriteVerificationError(RuntimeError):
    """The rows read back from a table differ in number from the rows written."""


def _prepare(df: DataFrame, partition_by: Sequence[str] | None, sort_by: Sequence[str] | None) -> DataFrame:
    keys = list(partition_by or ())
    balanced = df.hint("rebalance", *keys)
    return balanced.sortWithinPartitions(*keys, *sort_by) if sort_by else balanced


def _writer(
    df: DataFrame,
    mode: str,
    partition_by: Sequence[str] | None,
    max_records_per_file: int | None,
    sort_by: Sequence[str] | None = None,
    rebalance: bool = True,
):
    use_timestamp_statistics(df.sparkSession)
    w = (_prepare(df, partition_by, sort_by) if rebalance else df).write.mode(mode).option("compression", "snappy")
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", int(max_records_per_file))
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Scan a stored table, partition columns included. A schema makes an empty or
    missing partitioned table readable and skips footer inference."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    max_records_per_file: int | None = None,
    sort_by: Sequence[str] | None = None,
) -> None:
    """Full refresh: replace every row and the schema of the table at ``path``.

    The write always leaves a readable table, even when ``df`` is empty. With ``sort_by``
    every file is sorted on these columns, so its min/max statistics let filters skip it.
    """
    _writer(df, "overwrite", partition_by, max_records_per_file, sort_by).parquet(path)


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "append",
    partition_by: Sequence[str] | None = None,
    max_records_per_file: int | None = None,
) -> None:
    """Write a table in ``mode`` (``append``, ``overwrite``, ``error`` or ``ignore``),
    partitioned or not, as Snappy-compressed Parquet."""
    _writer(df, mode, partition_by, max_records_per_file).parquet(path)


def append_bronze(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one load in bronze under its load number.

    Bronze is partitioned by ingestion date and load. Storing the same load again replaces
    it instead of adding a second copy, also when it comes with another ingestion date.
    """
    rows = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    if "ingestion_date" not in rows.columns:
        rows = rows.withColumn("ingestion_date", F.to_date("ingestion_timestamp"))
    replace_partitions(rows, path, ("ingestion_date", "batch_id"), [f"ingestion_date=*/batch_id={int(batch_id)}"])


def append_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    max_records_per_file: int | None = None,
) -> None:
    """Append rows to the table at ``path``, creating it on first use."""
    _writer(df, "append", partition_by, max_records_per_file).parquet(path)


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    max_records_per_file: int | None = None,
    sort_by: Sequence[str] | None = None,
    rebalance: bool = True,
) -> None:
    """Replace only the partitions present in ``df``; other partitions stay.

    Rewriting a load whose partitions already exist therefore never duplicates it, which
    makes a restarted load idempotent. Without ``rebalance`` rows are written by the tasks
    that read them, for input whose files each belong to one partition anyway.
    """
    writer = _writer(df, "overwrite", partition_by, max_records_per_file, sort_by, rebalance)
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)


def partition_files(spark: SparkSession, path: str, scope: Iterable[str]) -> dict[str, set[str]]:
    """Data files of each partition folder below the folders that ``scope`` names.

    ``scope`` holds paths relative to the table, such as ``date=2025-03-01``, in which ``*``
    stands for any value. Only the listing of these folders is read.
    """
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[str, set[str]] = {}
    for folder in scope:
        for status in fs.globStatus(hadoop_path(f"{path}/{folder}")) or ():
            files = fs.listFiles(status.getPath(), True)
            while files.hasNext():
                file = files.next().getPath()
                if file.getName()[0] not in "._":
                    found.setdefault(file.getParent().toString(), set()).add(file.getName())
    return found


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    scope: Iterable[str],
    sort_by: Sequence[str] | None = None,
    rebalance: bool = True,
) -> None:
    """Replace everything stored below the partition folders that ``scope`` names by ``df``.

    As :func:`overwrite_partitions`, but a partition in ``scope`` for which ``df`` has no
    rows ends up empty instead of keeping its old ones. Folders outside ``scope`` keep
    their files. For ``scope`` see :func:`partition_files`.
    """
    scope = list(scope)
    spark = df.sparkSession
    before = partition_files(spark, path, scope)
    overwrite_partitions(df, path, partition_by, sort_by=sort_by, rebalance=rebalance)
    after = partition_files(spark, path, scope)
    # New rows come in new files: a folder with its old ones was not written.
    empty_folders(spark, df.schema, [folder for folder, files in before.items() if after.get(folder) == files])


def empty_folders(spark: SparkSession, schema: StructType, folders: Iterable[str]) -> None:
    """Overwrite partition folders with no rows. A partitioned write of nothing leaves no
    data file behind, so the folders hold a success marker only."""
    nothing = spark.createDataFrame([], schema)

    def overwrite(folder: str) -> None:
        nothing.write.mode("overwrite").partitionBy(schema.names[0]).parquet(folder)

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(overwrite, folders))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Parquet table."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath.suffix("/_SUCCESS")))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when the folder at ``path`` holds committed files or partitions.

    Unlike :func:`table_exists`, it also sees tables written by dynamic partition
    overwrite only, which leaves no success marker.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and any(s.getPath().getName()[0] not in "._" for s in fs.listStatus(hpath))


def count_rows(spark: SparkSession, path: str, schema: StructType | None = None) -> int:
    """Row count of a stored table (answered from Parquet footers)."""
    return read_table(spark, path, schema).agg(F.count(F.lit(1))).first()[0]


def verify_write(spark: SparkSession, path: str, expected_rows: int, schema: StructType | None = None) -> int:
    """Read a table back and check its row count; returns the count."""
    got = count_rows(spark, path, schema)
    if got != expected_rows:
        raise WriteVerificationError(f"{path}: expected {expected_rows} rows, read back {got}")
    return got


def replace_counted(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    max_records_per_file: int | None = None,
    sort_by: Sequence[str] | None = None,
) -> int:
    """Replace the table with ``df`` and return the number of rows written.

    The count rides along the write through ``DataFrame.observe``, so the rows are
    computed once.
    """
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    replace_table(observed, path, partition_by, max_records_per_file, sort_by)
    return int(obs.get.get("rows", 0))


def write_and_verify(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    max_records_per_file: int | None = None,
) -> DataFrame:
    """Replace the table with ``df``, then read it back and compare row counts. Returns
    the stored table."""
    written = replace_counted(df, path, partition_by, max_records_per_file)
    verify_write(df.sparkSession, path, written, df.schema)
    return read_table(df.sparkSession, path, df.schema).select(*df.columns)

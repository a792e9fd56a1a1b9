"""Incremental maintenance of plain Parquet tables: keyed upserts, insert-if-new,
point-in-time reads of append-only tables and load history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class AmbiguousMergeError(ValueError):
    """Several source rows match one target row."""


def _tagged(df: DataFrame, keys: Sequence[str], tag: str) -> DataFrame:
    cols = df.columns
    return df.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.struct(*[F.col(c) for c in cols]).alias(tag))


def _merge_join(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer equi-join carrying each side's whole row as a struct. Keys compare
    with ``=``, so a NULL key never matches."""
    t = _tagged(target, keys, "_t")
    s = _tagged(source, keys, "_s")
    cond = None
    for k in keys:
        c = t[f"_k_{k}"] == s[f"_k_{k}"]
        cond = c if cond is None else cond & c
    return t.join(s, cond, "full_outer").select("_t", "_s")


def assert_unique_source(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> None:
    """Raise if two source rows share a key that the target holds (an ambiguous merge)."""
    dup = (
        source.filter(F.greatest(*[F.col(k).isNull() for k in keys]) == F.lit(False))
        .groupBy(*keys)
        .count()
        .filter(F.col("count") > 1)
        .join(target.select(*keys), list(keys), "left_semi")
    )
    if not dup.isEmpty():
        raise AmbiguousMergeError("several source rows match one target row")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Matched target rows take every source value (NULLs included), unmatched source
    rows are inserted, other target rows stay. Columns follow the target's order."""
    return upsert_columns(target, source, keys, update_columns=None)


def upsert_columns(
    target: DataFrame, source: DataFrame, keys: Sequence[str], update_columns: Sequence[str] | None
) -> DataFrame:
    """As :func:`upsert`, but matched rows change only ``update_columns`` (empty or None
    means all). Inserted rows take every source column. Several target rows with one key
    all update."""
    cols = target.columns
    update = set(update_columns or cols)
    joined = _merge_join(target, source.select(*cols), keys)
    matched = F.col("_t").isNotNull() & F.col("_s").isNotNull()

    def pick(c: str) -> Column:
        t, s = F.col("_t").getField(c), F.col("_s").getField(c)
        if c in update:
            return F.when(F.col("_s").isNotNull(), s).otherwise(t)
        return F.when(matched | F.col("_s").isNull(), t).otherwise(s)

    return joined.select(*[pick(c).alias(c) for c in cols])


def insert_new_only(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows plus the source rows whose key the target does not hold (a NULL key
    is never held). Target rows are unchanged; source rows with a held key are dropped
    even if their values differ."""
    new = source.select(*target.columns).join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key (NULL equals NULL): the first by ``order`` descending."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def read_as_of(
    df: DataFrame,
    batch_id: int,
    keys: Sequence[str] | None = None,
    order: Sequence[str] = ("batch_id", "record_id"),
) -> DataFrame:
    """State of an append-only table right after load ``batch_id``; with ``keys``, only
    the latest row per key (highest batch, then highest record id)."""
    upto = df.filter(F.col("batch_id") <= F.lit(batch_id))
    return latest_per_key(upto, keys, order) if keys else upto


def load_history(df: DataFrame, n: int = 5) -> DataFrame:
    """The last ``n`` loads: load time, rows and distinct source files, newest first."""
    return (
        df.groupBy("batch_id")
        .agg(
            F.max("ingestion_timestamp").alias("ingestion_timestamp"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("source_file").alias("source_files"),
        )
        .orderBy(F.col("batch_id").desc())
        .limit(n)
    )

"""Helpers shared by the corpus operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# ASCII white space as a regular-expression class; everything else belongs to words.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def text_of(name: str = "text") -> Column:
    """The text column with NULL read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that no model may learn labels from."""
    key = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return F.crc32(key.cast("binary")) % 4 == 2


def shards(rows: int, per_shard: int) -> int:
    """Number of groups that keeps about ``per_shard`` rows in each."""
    return max(1, math.ceil(rows / per_shard))


def keep_one_row_each(docs: DataFrame, keys: DataFrame, digest: Column, doc_id: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id and ``digest`` are in ``keys`` (id, digest), one row per key.

    Columns of ``docs`` pass through unchanged whatever their names. Rows that repeat a
    key give one row; a NULL id matches a NULL key.
    """
    wanted = keys.select(
        F.coalesce("id", F.lit(0)).alias("k"), F.col("id").isNull().alias("none"), F.col("digest").alias("d")
    ).distinct()
    rows = docs.select(
        F.coalesce(F.col(f"`{doc_id}`"), F.lit(0)).alias("k"),
        F.col(f"`{doc_id}`").isNull().alias("none"),
        digest.alias("d"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
    )
    # The window needs the same partitioning and order as the join, so it adds no shuffle.
    first = Window.partitionBy("k", "none", "d").orderBy("k", "none", "d")
    return (
        rows.join(wanted, ["k", "none", "d"], "left_semi")
        .withColumn("nth", F.row_number().over(first))
        .filter("nth = 1")
        .select("doc.*")
    )

"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected to appear target / size times. Adding these
expectations up along the source and starting from one random offset, a document is
emitted once for each whole number its step crosses. One half of a source is walked from
short to long documents and the other half back, which keeps the words taken close to the
target whatever the offset.

The running sum is spread over tasks: documents are dealt into buckets (size class and
hash shard), each bucket counts its rows, and a small table of bucket counts says where
each bucket starts. So a source with most of the corpus is summed by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorhouse.llm.rows import WORD, shards, text_of
from sensorhouse.session import materialize


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeat: int) -> DataFrame:
    """``source, source_size, target`` from rows (source, size).

    Sources in code-point order, NULL last, take ``weights`` in turn and share the total
    size. A target stops at ``max_repeat`` times its source's size and the excess is
    shared again by weight among the others until none is above. The table holds one row
    per source; only totals reach the driver.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights) + 1)
    table = materialize(
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .select("source", "source_size", turn.alias("weight"), (F.col("source_size") * max_repeat).alias("most"))
    )
    total, weight = table.agg(F.sum("source_size"), F.sum("weight")).first()
    level, capped = (total or 0) / (weight or 1), -1
    while True:
        full = F.col("most") <= F.col("weight") * level
        n, held, weight = table.agg(
            F.count_if(full), F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if n == capped or not weight:
            break
        capped, level = n, ((total or 0) - (held or 0)) / weight
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.lit(float(level)))
    return table.select("source", "source_size", target.alias("target"))


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeat: int = 3,
    seed: int = 17,
    carry: Sequence[str] | None = None,
    per_bucket: int = 1 << 18,
    text: str = "text",
    source: str = "source",
    order_by: str = "doc_id",
) -> DataFrame:
    """One row per input row: ``doc`` (a struct of the ``carry`` columns, all by default),
    ``size, source_size, target, copies``.

    ``size`` counts the words of the whole text (NULL: 0). ``copies`` is how often the mix
    takes the document, at most ``max_repeat``. The same table and seed give the same mix.
    Rows with a NULL source form one source; repeated rows are sampled row by row; an
    empty table gives an empty mix.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in (docs.columns if carry is None else carry)])
    rows = docs.select(
        kept.alias("doc"),
        F.regexp_count(text_of(f"`{text}`"), F.lit(WORD)).cast("long").alias("size"),
        F.col(f"`{source}`").alias("source"),
        F.col(f"`{order_by}`").alias("id"),
    )
    sized = materialize(rows.select("source", "size", "id"))
    targets = source_targets(sized, weights, max_repeat)

    # NULL sources need plain keys, so that windows and joins share one partitioning.
    split = shards(sized.count(), per_bucket)
    keys = ["name", "none", "class", "shard"]
    way = F.when(F.xxhash64("id") % 2 == 0, 1).otherwise(-1)

    def in_buckets(df: DataFrame) -> DataFrame:
        """Adds the bucket keys and ``step``, the order within a bucket. The keys are never
        NULL, which spares the join a filter that would count the words again."""
        size_class = F.floor(F.log2(F.col("size") + 1)).cast("int")
        return df.select(
            "*",
            F.coalesce("source", F.lit("")).alias("name"),
            F.col("source").isNull().alias("none"),
            F.coalesce(F.when(way > 0, size_class).otherwise(99 - size_class), F.lit(0)).alias("class"),
            F.coalesce(F.pmod(F.shiftright(F.xxhash64("id"), 1), F.lit(split)), F.lit(0)).alias("shard"),
            (F.col("size") * way).alias("step"),
        )

    before = Window.partitionBy("name", "none").orderBy("class", "shard").rowsBetween(Window.unboundedPreceding, -1)
    counts = in_buckets(sized).groupBy("source", *keys).count()
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "name", "none"), F.lit(10**15)) / F.lit(float(10**15))
    starts = (
        counts.withColumn("start", F.coalesce(F.sum("count").over(before), F.lit(0)))
        .join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .select(*keys, "start", "source_size", "target", rate.cast("decimal(17,15)").alias("rate"), offset.cast("decimal(16,15)").alias("offset"))
    )
    # Exact decimals: a rate of 3 crosses exactly three whole numbers everywhere.
    crossed = lambda n: F.floor(n.cast("decimal(15,0)") * F.col("rate") + F.col("offset")).cast("long")
    return (
        in_buckets(rows)
        .withColumn("nth", F.row_number().over(Window.partitionBy(*keys).orderBy("step", "id")))
        .join(starts, keys)
        .withColumn("nth", F.col("start") + F.col("nth"))
        .select("doc", "size", "source_size", "target", (crossed(F.col("nth")) - crossed(F.col("nth") - 1)).alias("copies"))
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: columns of ``docs``, each document once per copy taken."""
    taken = mix(docs, **options).filter("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")

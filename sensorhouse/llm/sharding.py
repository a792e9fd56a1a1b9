"""Placing documents in shards by a weighted hash tree.

Shards hang below racks, racks below regions. A document descends from the root: at each
level every child draws a number from the hash of the document's id and the child's place,
scaled by the child's weight, and the smallest draw wins. A child therefore gets documents
in proportion to its weight, and a changed weight moves documents only into or out of the
subtrees whose weight it changes.

A shard added to a running corpus opens a region of its own (:func:`with_new_shard`). No
other subtree changes its weight then, so documents move into the new shard and nowhere else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorhouse.llm.rows import shards as split_count
from sensorhouse.llm.rows import text_of
from sensorhouse.session import materialize
from sensorhouse.sources.tables import read_table, replace_table

# Regions, their racks and the weight of each shard in them.
Tree = Sequence[Sequence[Sequence[float]]]
# Bytes that a document takes in a shard beside its text.
ROW_BYTES = 16


def even_tree(shards: int, racks: int = 2, shards_per_rack: int = 5) -> list[list[list[float]]]:
    """A tree of ``shards`` equal shards in full racks and regions; the last may be smaller."""
    if shards < 1:
        raise ValueError("a tree needs at least one shard")
    filled = [[1.0] * min(shards_per_rack, shards - at) for at in range(0, shards, shards_per_rack)]
    return [filled[at : at + racks] for at in range(0, len(filled), racks)]


def with_new_shard(tree: Tree, weight: float = 1.0) -> list[list[list[float]]]:
    """The tree with one more shard, which gets the next number, in a region of its own."""
    return [*tree, [[weight]]]


def shard_of(doc_id: Column, tree: Tree) -> Column:
    """The number of a document's shard; shards are numbered from 0 in the order of the tree.

    Only the id and the tree decide. Documents with a NULL id share one shard. A shard of
    weight 0 keeps its number and gets nothing.
    """
    racks = [[float(sum(rack)) for rack in region] for region in tree]
    regions = [sum(region) for region in racks]
    if min((w for region in tree for rack in region for w in rack), default=0) < 0 or not sum(regions):
        raise ValueError("shard weights must not be negative, nor all be zero")
    sizes = [len(rack) for region in tree for rack in region]
    starts = iter([sum(sizes[:i]) for i in range(len(sizes))])
    first = [[next(starts) for _ in region] for region in tree]

    def nested(values) -> Column:
        return F.array(*[nested(v) for v in values]) if isinstance(values, (list, tuple)) else F.lit(values)

    def child(weights: Column, *above: Column) -> Column:
        """Place of the child with the smallest draw, -ln(u) / weight."""

        def draw(weight: Column, place: Column) -> Column:
            bits = F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(len(above)), *above, place), 11)
            u = (bits.cast("double") + 0.5) / F.lit(float(1 << 53))
            return F.when(weight > 0, F.struct((-F.ln(u) / weight).alias("draw"), place.alias("place")))

        return F.array_min(F.transform(weights, draw))["place"]

    def bound(value: Column, use) -> Column:
        """``use(value)`` with the value computed once for each row."""
        return F.element_at(F.transform(F.array(value), use), 1)

    def below(region: Column) -> Column:
        return bound(
            child(nested(racks)[region], region),
            lambda rack: nested(first)[region][rack] + child(nested(tree)[region][rack], region, rack),
        )

    return bound(child(nested(regions)), below)


def placed_documents(
    docs: DataFrame,
    tree: Tree,
    grown: Tree | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    per_bucket: int = 1 << 18,
) -> DataFrame:
    """One row per input row: ``doc_id, size, text_crc32, shard, slot, grown_shard``.

    ``size`` is the text in UTF-8 bytes and 16 more, ``slot`` the row's place in its shard,
    gapless from 0, and ``grown_shard`` its shard in the tree ``grown`` (NULL without one).
    NULL texts are empty, repeated rows are placed each time and an empty table gives no
    rows. Slots are counted in buckets of about ``per_bucket`` rows, which start where the
    counts of the buckets before them end, so that no task sorts a whole shard.
    """
    key = F.col(f"`{doc_id}`")
    body = text_of(f"`{text}`")
    rows = materialize(
        docs.select(
            key.alias("doc_id"),
            (F.octet_length(body) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(body.cast("binary")).alias("text_crc32"),
            shard_of(key, tree).alias("shard"),
            (F.lit(None).cast("int") if grown is None else shard_of(key, grown)).alias("grown_shard"),
        )
    )
    order = ["doc_id", "text_crc32", "size"]
    buckets = split_count(rows.count(), per_bucket)
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("shard", "bucket")
        .count()
        .select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    nth = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy(*order))
    return (
        dealt.withColumn("nth", nth)
        .join(starts, ["shard", "bucket"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("nth") - 1).alias("slot"), "grown_shard")
    )


def write_shards(docs: DataFrame, path: str, tree: Tree, doc_id: str = "doc_id", column: str = "shard") -> DataFrame:
    """Store ``docs`` with one folder per shard and return them as stored, ``column`` last.

    A large shard is written by several tasks. ``column`` must not be a column of ``docs``.
    """
    if column in docs.columns:
        raise ValueError(f"the documents already have a column {column!r}; name another one")
    sharded = docs.withColumn(column, shard_of(F.col(f"`{doc_id}`"), tree))
    replace_table(sharded, path, (column,))
    return read_table(docs.sparkSession, path, sharded.schema)

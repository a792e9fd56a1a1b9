"""Exact deduplication by naming blocks.

Each normalised text is cut into fixed-size blocks. The distinct blocks are sorted and
numbered, so that equal blocks share one integer name and different blocks never do.
Adjacent names are then paired and the distinct pairs sorted and numbered in the same
way, level by level, until every document is down to a single name: its identity. Two
documents are equal exactly when they end at the same level with the same name.

Only DataFrame functions are used. Block texts are shuffled once, after map-side removal
of repeats; later levels move integers. The text side looks names up by a 64-bit hash,
which is safe because naming has seen all distinct blocks: hashes shared by different
blocks are found there and told apart by comparing the blocks themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorhouse.llm.rows import SPACE, keep_one_row_each, text_of
from sensorhouse.session import materialize

# The second half of a pair whose document has an odd number of names left.
NO_NAME = -1


def normalised(text: str) -> Column:
    """The text with each run of ASCII white space as one space; NULL as the empty text."""
    return F.regexp_replace(text_of(f"`{text}`"), SPACE + "+", " ")


def _digest(normal: Column) -> Column:
    return F.sha2(normal.cast("binary"), 256)


def _blocks(text: Column, block_chars: int) -> Column:
    found = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    return F.when(text == "", F.array(F.lit(""))).otherwise(found)


def _number(distinct: DataFrame, by: list[str]) -> DataFrame:
    """Distinct rows with an integer name each: their place in sorted order per partition."""
    return distinct.sortWithinPartitions(*by).withColumn("name", F.monotonically_increasing_id())


def duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    block_chars: int = 16_384,
    hash_bits: int = 64,
) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after replacing each run of ASCII white space by one
    space; NULL counts as empty. Of equal texts the row with the smallest id stays; a
    NULL id comes last, and of rows repeated with the same id exactly one is ``kept``.
    An empty table gives an empty result; other columns are ignored. ``hash_bits`` below
    64 only makes hash clashes likelier, for tests.
    """
    normal = docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"),
        normalised(text).alias("text"),
    )

    def hashed(block: Column) -> Column:
        h = F.xxhash64(block)
        return h if hash_bits == 64 else F.pmod(h, F.lit(1 << hash_bits))

    blocks = normal.select(F.explode(_blocks(F.col("text"), block_chars)).alias("block")).distinct()
    names = materialize(_number(blocks, ["block"]).select(hashed(F.col("block")).alias("h"), "name"))
    # With 64 bits a clash is expected once in about 10^19 / blocks^2 corpora, so the list
    # stays tiny; its blocks are compared as text.
    shared = [r.h for r in names.groupBy("h").count().filter("count > 1").select("h").collect()]
    which = lambda block: F.lit(0)
    names = names.withColumn("k", F.lit(0))
    if shared:
        clashing = sorted(r.block for r in blocks.filter(hashed(F.col("block")).isin(shared)).collect())
        order = F.array(*[F.lit(b) for b in clashing])
        which = lambda block: F.array_position(order, block).cast("int")
        told_apart = docs.sparkSession.createDataFrame(
            [(b, -2 - i, i + 1) for i, b in enumerate(clashing)], "block string, name long, k int"
        ).select(hashed(F.col("block")).alias("h"), "name", "k")
        names = names.filter(~F.col("h").isin(shared)).unionByName(told_apart)

    rows = materialize(
        normal.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            _digest(F.col("text")).alias("text_sha256"),
            F.transform(
                _blocks(F.col("text"), block_chars),
                lambda b: F.struct(hashed(b).alias("h"), which(b).alias("k")),
            ).alias("blocks"),
        )
    )
    level = (
        rows.select("row", F.size("blocks").alias("left"), F.posexplode("blocks").alias("pos", "b"))
        .select("row", "left", "pos", F.col("b.h").alias("h"), F.col("b.k").alias("k"))
        .join(names, ["h", "k"])
        .select("row", "left", "pos", "name")
    )
    identities = level.filter("left = 1").select("row", F.lit(0).alias("level"), "name")
    longest = rows.agg(F.max(F.size("blocks"))).first()[0] or 1
    depth = 0
    while longest > 1:
        depth, longest = depth + 1, (longest + 1) // 2
        half = lambda odd: F.max(F.when(F.col("pos") % 2 == odd, F.col("name")))
        pairs = materialize(
            level.filter("left > 1")
            .groupBy("row", F.floor(F.col("pos") / 2).cast("int").alias("at"), "left")
            .agg(half(0).alias("a"), F.coalesce(half(1), F.lit(NO_NAME)).alias("b"))
            .select("row", F.ceil(F.col("left") / 2).cast("int").alias("left"), F.col("at").alias("pos"), "a", "b")
        )
        pair_names = materialize(_number(pairs.select("a", "b").distinct(), ["a", "b"]))
        level = pairs.join(pair_names, ["a", "b"]).select("row", "left", "pos", "name")
        identities = identities.unionByName(
            level.filter("left = 1").select("row", F.lit(depth).alias("level"), "name")
        )

    named = rows.drop("blocks").join(identities, "row")
    groups = named.groupBy("level", "name").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("first"),
        F.count("*").alias("group_size"),
    )
    return named.join(groups, ["level", "name"]).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )


def without_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged."""
    groups = duplicate_groups(docs, doc_id, text)
    kept = groups.filter("kept").select(F.col("doc_id").alias("id"), F.col("text_sha256").alias("digest"))
    return keep_one_row_each(docs, kept, _digest(normalised(text)), doc_id)

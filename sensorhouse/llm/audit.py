"""What each filter of a filter chain removes, in every order the chain could run.

The ids of the documents that fail a filter are stored as one table per filter. Documents
are then split by these tables, one after the other: a left-anti join gives those a filter
lets through, a left-semi join those it removes. After the last table every document is in
one of 2^n classes, which say what it fails. The survivors of a prefix of filters are the
classes that fail none of them, its removals those that fail only the last one, and so on
for redundant hits and lost labels; one pass over the tables serves all orders.

Only ids pass through the joins, each document once per filter. The classes are counted
per part before anything is expanded to orders, so a part with most documents costs no more.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorhouse.llm.rows import WORD, text_of
from sensorhouse.session import materialize, new_run_path

# Failure conditions on a text and its words.
TEXT_FILTERS: dict[str, Callable[[Column, Column], Column]] = {
    # under 200 words
    "A": lambda text, words: F.size(words) < 200,
    # fewer than half of the words are distinct
    "B": lambda text, words: 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
    # more than 2% capital letters
    "C": lambda text, words: 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.char_length(text),
    # holds a sign of markup or code
    "D": lambda text, words: text.rlike("[#$%&*|]"),
}
# Identical to the text of a document with a smaller id.
COPIES = "E"
# The rows of a large group of copies are dealt over this many join keys.
SLOTS = 32


def _copies(rows: DataFrame) -> DataFrame:
    """``row`` of every document whose text a document with a smaller id holds; a NULL id
    counts as larger than any other."""
    first = rows.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    dealt = first.select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))).alias("slot"))
    return (
        rows.select("row", "id", "digest", F.pmod("row", F.lit(SLOTS)).cast("int").alias("slot"))
        .join(dealt, ["digest", "slot"])
        .filter("first < id or (first is not null and id is null)")
        .select("row")
    )


def failed_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Callable[[Column, Column], Column]] = TEXT_FILTERS,
    copies: str | None = COPIES,
    doc_id: str = "doc_id",
    text: str = "text",
    part: str = "source",
) -> DataFrame:
    """``part, fails, documents, good, toxic``: documents per part and set of failed filters.

    ``fails`` has bit i set for the i-th filter, ``copies`` being the last. ``good`` and
    ``toxic`` count those that ``labels`` (doc_id, quality, toxic) marks with 1. A NULL
    text is empty and a NULL part the part with the empty name. Repeated rows count each
    time; repeated labels count once. An empty table gives no rows.
    """
    spark = docs.sparkSession
    names = [*filters, *([copies] if copies else [])]
    measured = (
        docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{part}`").alias("part"), text_of(f"`{text}`").alias("text"))
        .withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
        .select(
            F.monotonically_increasing_id().alias("row"),
            "id",
            F.coalesce("part", F.lit("")).alias("part"),
            F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"),
            F.array_compact(
                F.array(*[F.when(fails(F.col("text"), F.col("words")), F.lit(f)) for f, fails in filters.items()])
            ).alias("fails"),
        )
    )
    rows = materialize(measured)

    failing = rows.select("row", F.explode("fails").alias("filter"))
    if copies:
        failing = failing.unionByName(_copies(rows).withColumn("filter", F.lit(copies)))
    path = new_run_path(spark, "failing-ids")
    failing.write.partitionBy("filter").parquet(path)
    stored = spark.read.schema("row long, filter string").parquet(path)

    marked = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    split = rows.select("row", "id", "part").join(marked, "id", "left").select(
        "row", "part", "good", "toxic", F.lit(0).alias("fails")
    )
    for bit, name in enumerate(names):
        split = materialize(split)
        ids = stored.filter(F.col("filter") == name).select("row")
        removed = split.join(ids, "row", "left_semi").withColumn("fails", F.col("fails") + F.lit(1 << bit))
        split = split.join(ids, "row", "left_anti").unionByName(removed)
    return split.groupBy("part", "fails").agg(
        F.count("*").alias("documents"),
        F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"),
    )


def filter_steps(classes: DataFrame, names: str) -> DataFrame:
    """One row per part, order of the filters and step, zeros included.

    ``classes`` comes from :func:`failed_filters` over the filters ``names`` (one letter
    each). Columns: ``part, filter_order, step, filter``, then document counts: ``kept``
    after the step, ``removed`` by it, ``redundant`` (fail its filter, removed earlier),
    ``unique_fails`` (fail its filter only), ``good_lost`` and ``toxic_lost`` (labelled ones
    removed by it) and ``shapley``, what its filter removes over all orders together.
    """
    n = len(names)
    prefixes = [(before, bit) for bit in range(n) for before in range(1 << n) if not before >> bit & 1]
    orders = [
        ("".join(names[i] for i in order), at + 1, names[bit], sum(1 << i for i in order[:at]), bit)
        for order in permutations(range(n))
        for at, bit in enumerate(order)
    ]
    steps = classes.sparkSession.createDataFrame(orders, "filter_order string, step int, filter string, before int, bit int")
    # How many orders run exactly the filters ``before`` ahead of this one.
    ways = F.element_at(
        F.array(*[F.lit(math.factorial(k) * math.factorial(n - 1 - k)) for k in range(n)]), F.bit_count("before") + 1
    )

    hit = F.col("fails").bitwiseAND(F.col("own")) != 0
    gone = F.col("fails").bitwiseAND(F.col("before")) != 0
    total = lambda when, what="documents": F.coalesce(F.sum(F.when(when, F.col(what))), F.lit(0))
    counts = (
        classes.select(
            "*",
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(before).alias("before"), F.lit(bit).alias("bit"), F.lit(1 << bit).alias("own"))
                        for before, bit in prefixes
                    ]
                )
            ),
        )
        .groupBy("part", "before", "bit")
        .agg(
            total(~gone & ~hit).alias("kept"),
            total(hit & ~gone).alias("removed"),
            total(hit & gone).alias("redundant"),
            total(F.col("fails") == F.col("own")).alias("unique_fails"),
            total(hit & ~gone, "good").alias("good_lost"),
            total(hit & ~gone, "toxic").alias("toxic_lost"),
        )
    )
    shapley = counts.groupBy("part", "bit").agg(F.sum(F.col("removed") * ways).alias("shapley"))
    # The list of steps has n! * n rows, whatever the number of documents.
    return (
        counts.join(shapley, ["part", "bit"])
        .join(F.broadcast(steps), ["before", "bit"])
        .select(
            "part", "filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails", "good_lost",
            "toxic_lost", "shapley",
        )
    )

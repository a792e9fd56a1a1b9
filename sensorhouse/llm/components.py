"""Connected components of a link table, kept distributed throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorhouse.session import materialize


def component_roots(links: DataFrame) -> DataFrame:
    """``node, root`` for every node in ``links`` (a, b): the smallest node it can reach.

    Alternates two star steps. The large step hangs each node's larger neighbours on the
    smallest node of its neighbourhood, the small step does the same with its smaller
    neighbours; the links shrink to one star per component in a logarithmic number of
    rounds. Neighbourhoods are only aggregated and joined, never gathered, so a node with
    very many links stays spread over tasks. Links from a node to itself keep it as its own root.
    """
    alone = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    stars = materialize(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = None
    while True:
        # Large step: both directions, re-hang the larger ends.
        both = stars.union(stars.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Small step: every link now points from a larger to a smaller node.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b")
        stars = materialize(small.union(low.select("a", F.col("low").alias("b"))).distinct())
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    return alone.join(stars.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("root")
    )

"""Shards: every row placed once, gapless slots, shares by weight, and movement only into what grows."""

from __future__ import annotations

import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sensorhouse.llm import sharding

SCHEMA = "doc_id long, text string, shard string, slot int, bucket int"


def shards(spark, ids, tree):
    df = spark.range(ids).select("id", sharding.shard_of(F.col("id"), tree).alias("s"))
    return {r.id: r.s for r in df.collect()}


def test_rows_and_slots(spark):
    rows = [(i, ["same", "ö" * i, None, ""][i % 4], "x", 0, 0) for i in range(3000)]
    rows += [(7, rows[7][1], None, None, None)] * 20 + [(None, "n", "x", 0, 0), (None, "m" * 100_000, "x", 0, 0)]
    tree = sharding.even_tree(40)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = sharding.placed_documents(docs, tree, sharding.with_new_shard(tree), per_bucket=100).collect()
    key = lambda i, size, crc: (i is None, i or 0, size, crc)
    expected = [key(r[0], len((r[1] or "").encode()) + 16, zlib.crc32((r[1] or "").encode())) for r in rows]
    assert sorted(key(r.doc_id, r["size"], r.text_crc32) for r in got) == sorted(expected)
    slots, of_id = defaultdict(list), {}
    for r in got:
        slots[r.shard].append(r.slot)
        assert of_id.setdefault(r.doc_id, r.shard) == r.shard
        assert r.grown_shard in (r.shard, 40)
    assert set(slots) <= set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_and_without_growth(spark):
    tree = sharding.even_tree(3)
    assert sharding.placed_documents(spark.createDataFrame([], SCHEMA), tree).collect() == []
    (row,) = sharding.placed_documents(spark.createDataFrame([(1, "a", "x", 0, 0)], SCHEMA), tree).collect()
    assert row.grown_shard is None and row.slot == 0


def test_shares_follow_weights_and_changes_stay_in_their_subtree(spark):
    n = 40_000
    tree = [[[1.0, 3.0], [2.0]], [[4.0, 0.0], [2.0]]]
    before = shards(spark, n, tree)
    share = [sum(s == i for s in before.values()) / n for i in range(6)]
    assert share == pytest.approx([1 / 12, 3 / 12, 2 / 12, 4 / 12, 0, 2 / 12], abs=0.01)
    # A heavier shard draws rows into its region; nothing moves between the others' subtrees.
    after = shards(spark, n, [[[1.0, 6.0], [2.0]], tree[1]])
    moved = [(before[i], after[i]) for i in before if before[i] != after[i]]
    assert moved and all(new < 3 for _, new in moved)
    # New shards take rows only into themselves, one after the other.
    for at in (6, 7, 8):
        grown = sharding.with_new_shard(tree)
        after = shards(spark, n, grown)
        moved = [after[i] for i in before if before[i] != after[i]]
        assert set(moved) == {at} and len(moved) / n == pytest.approx(1 / (7 + at), abs=0.01)
        tree, before = grown, after


def test_trees(spark):
    assert sharding.even_tree(12) == [[[1.0] * 5, [1.0] * 5], [[1.0, 1.0]]]
    for wrong in ([[[0.0]]], [[[-1.0, 2.0]]], []):
        with pytest.raises(ValueError):
            sharding.shard_of(F.lit(1), wrong)


def test_only_built_in_functions(spark):
    docs = spark.range(10).selectExpr("id as doc_id", "'t' as text")
    plan = sharding.placed_documents(docs, sharding.even_tree(40))._jdf.queryExecution().toString()
    assert "Python" not in plan and "InArrow" not in plan and "InPandas" not in plan


def test_stored_shards(spark, tmp_path):
    docs = spark.range(200).selectExpr("id as doc_id", "cast(id as string) as text")
    tree = sharding.even_tree(4)
    stored = sharding.write_shards(docs, f"{tmp_path}/shards", tree)
    assert {r.doc_id: (r.text, r.shard) for r in stored.collect()} == {
        i: (str(i), s) for i, s in shards(spark, 200, tree).items()
    }
    with pytest.raises(ValueError):
        sharding.write_shards(docs, f"{tmp_path}/other", tree, column="text")

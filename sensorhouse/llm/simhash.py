"""Near-duplicate detection: SimHash fingerprints joined through a binary trie.

Fingerprints are leaves of a binary trie. The self-join walks pairs of trie nodes
together, adds up the bits in which the two paths differ and drops a pair as soon as it
exceeds the allowed distance. The first levels of that walk are done by Spark: every
fingerprint goes to each pair of top nodes it can still belong to, and each pair of
subtrees is finished in one task. Bits that are set in about half of all fingerprints
come first, because they split even a dense group of near copies into small subtrees.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorhouse.llm.components import component_roots
from sensorhouse.llm.rows import keep_one_row_each, text_of
from sensorhouse.session import materialize

BITS = 64
HASH_SEED = 42
# Shingles hashed and node pairs walked at a time; bounds memory, not the work done.
CHUNK = 1 << 16
FRONTIER = 1 << 19
# Trie levels always walked by Spark, so that the subtrees keep many tasks busy.
LEAST_DEPTH = 5


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Unsigned SimHash of a text: A-Z lower-cased, words split at ASCII white space,
    ``shingle`` words per feature, repeats counted. A shorter text is one feature; no
    words give 0. A bit is set when more than half of the features have it set."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    starts, ends = starts[:n].tolist(), (ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]).tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, n, CHUNK):
        spans = zip(starts[at : at + CHUNK], ends[at : at + CHUNK])
        hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in spans], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def _digest(text: str) -> Column:
    return F.xxhash64(text_of(f"`{text}`"))


def fingerprints(docs: DataFrame, shingle: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, digest, fp`` per input row: a hash of the text and its SimHash, both as
    signed 64-bit integers."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(2)], np.uint64)
            columns = [batch.column(0), batch.column(1), pa.array(fps.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digest", "fp"])

    rows = docs.select(
        F.col(f"`{doc_id}`").cast("long").alias("doc_id"), _digest(text).alias("digest"), text_of(f"`{text}`").alias("text")
    )
    return rows.mapInArrow(hash_batches, "doc_id long, digest long, fp long")


def _split(keys: np.ndarray, low: np.ndarray, high: np.ndarray, bit: int) -> np.ndarray:
    """Where the one-branch starts in each sorted key range [low, high)."""
    shift = np.uint64(bit)
    first_one = ((keys[low] >> shift) | np.uint64(1)) << shift
    return np.clip(np.searchsorted(keys, first_one), low, high)


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of a[i] and b[i]; ``parent`` always points at each set's smallest index."""
    while True:
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
        while (parent != (up := parent[parent])).any():
            parent[:] = up


def join_subtrees(
    left: np.ndarray, right: np.ndarray, budget: int, top_bit: int, spent: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Links between two sorted, distinct fingerprint arrays at most ``budget`` bits apart.

    Walks both subtries from ``top_bit`` down; ``spent`` bits differ above it already. Pass the same array twice to join a subtree
    with itself. Returned are links that connect exactly the fingerprints which such pairs
    connect, at most one per fingerprint.
    """
    own = left is right
    both = left if own else np.concatenate((left, right))
    shift = 0 if own else len(left)
    parent = np.arange(len(both))
    start = [np.array([x]) for x in (0, len(left), 0, len(right), spent)]
    todo = [(top_bit, start)]
    while todo:
        bit, (a0, a1, b0, b1, apart) = todo.pop()
        if len(a0) > FRONTIER:
            cut = len(a0) // 2
            todo += [(bit, [x[:cut] for x in (a0, a1, b0, b1, apart)]), (bit, [x[cut:] for x in (a0, a1, b0, b1, apart)])]
            continue
        leaf = (a1 - a0 == 1) & (b1 - b0 == 1)
        if leaf.any():
            i, j = a0[leaf], b0[leaf]
            near = np.bitwise_count(left[i] ^ right[j]) <= budget
            _merge(parent, i[near], j[near] + shift)
            a0, a1, b0, b1, apart = (x[~leaf] for x in (a0, a1, b0, b1, apart))
        if not len(a0) or bit < 0:
            continue
        am, bm = _split(left, a0, a1, bit), _split(right, b0, b1, bit)
        same = (a0 == b0) if own else np.zeros(len(a0), bool)
        parts = [(a0, am, b0, bm, apart), (am, a1, bm, b1, apart), (a0, am, bm, b1, apart + 1)]
        # The two crossed children of a node paired with itself are the same pair.
        parts.append(tuple(x[~same] for x in (am, a1, b0, bm, apart + 1)))
        pairs = [np.concatenate(x) for x in zip(*parts)]
        alive = (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= budget)
        todo.append((bit - 1, [x[alive] for x in pairs]))
    hung = np.flatnonzero(parent != np.arange(len(both)))
    return both[hung], both[parent[hung]]


def near_links(distinct: DataFrame, max_bits: int, per_subtree: int) -> DataFrame:
    """Links (a, b) connecting all of the distinct ``fp`` values within ``max_bits`` bits."""
    ones = [F.sum(F.shiftrightunsigned("fp", i).bitwiseAND(F.lit(1))).alias(f"b{i}") for i in range(BITS)]
    counts = distinct.agg(F.count("*").alias("n"), *ones).first()
    n = counts["n"]
    balance = [abs((counts[f"b{i}"] or 0) * 2 - n) for i in range(BITS)]
    order = sorted(range(BITS), key=lambda i: (balance[i], i))
    depth = min(32, max(LEAST_DEPTH, int(np.ceil(np.log2(max(n, 1) / per_subtree)))))
    flips = [sum(1 << b for b in some) for k in range(max_bits + 1) for some in combinations(range(depth), k)]

    def reorder(fps: np.ndarray, back: bool = False) -> np.ndarray:
        out = np.zeros(len(fps), np.uint64)
        for to, bit in enumerate(order):
            source, target = (BITS - 1 - to, bit) if back else (bit, BITS - 1 - to)
            out |= ((fps >> np.uint64(source)) & np.uint64(1)) << np.uint64(target)
        return out

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                keys = reorder(batch.column(0)[at : at + CHUNK].to_numpy(zero_copy_only=False).view(np.uint64))
                top = (keys >> np.uint64(BITS - depth)).astype(np.int64)
                for flip in flips:
                    other = top ^ flip
                    columns = [np.minimum(top, other), np.maximum(top, other), keys.view(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["low", "high", "key"])

    def walk(pair: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.sort(rows["key"].to_numpy().view(np.uint64))
        low, high = pair
        if low == high:
            a, b = join_subtrees(keys, keys, max_bits, BITS - 1 - depth)
        else:
            cut = np.searchsorted(keys, np.uint64(int(high) << (BITS - depth)))
            left, right = keys[:cut], keys[cut:]
            if not len(left) or not len(right):
                return pd.DataFrame({"a": [], "b": []}, dtype="int64")
            a, b = join_subtrees(left, right, max_bits, BITS - 1 - depth, int(low ^ high).bit_count())
        return pd.DataFrame({"a": reorder(a, True).view(np.int64), "b": reorder(b, True).view(np.int64)})

    dealt = distinct.select("fp").mapInArrow(deal, "low long, high long, key long")
    return dealt.groupBy("low", "high").applyInPandas(walk, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    max_bits: int = 2,
    per_subtree: int = 1 << 15,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per input row: ``doc_id, fingerprint, component_id, component, digest``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable over links, the document itself
    included, and ``component`` a fingerprint that names it too. NULL and empty texts have fingerprint zero and link like any other. A NULL
    id never names a component unless the component has no other. Equal fingerprints are
    joined once, so copies cost nothing. An empty table gives an empty result.
    """
    rows = materialize(fingerprints(docs, shingle, doc_id, text))
    distinct = materialize(rows.groupBy("fp").agg(F.min("doc_id").alias("first")))
    roots = materialize(component_roots(materialize(near_links(distinct, max_bits, per_subtree))))
    found = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )
    named = found.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = found.join(named, "root").select("fp", "root", "component_id")
    shown = lambda fp: F.lower(F.lpad(F.hex(fp), 16, "0"))
    return rows.join(labels, "fp").select(
        "doc_id", shown("fp").alias("fingerprint"), "component_id", shown("root").alias("component"), "digest"
    )


def without_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each component of near duplicates, that with the smallest id;
    columns unchanged."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "digest")).alias("first")
    kept = near_duplicates(docs, doc_id=doc_id, text=text, **options).groupBy("component").agg(first)
    keys = kept.select(F.col("first.doc_id").alias("id"), F.col("first.digest").alias("digest"))
    return keep_one_row_each(docs, keys, _digest(text), doc_id)

"""Removing passages that an earlier document already holds.

A passage is a window of consecutive words. Windows are compared whole, in groups that fit
into memory; within a group, a dictionary holds the smallest document of each window.

Only windows that can repeat are sent around. Every window has one anchor, the short word
sequence anywhere in it with the smallest hash, and windows are grouped by anchor. Equal
windows have equal anchors, so windows whose anchor stands in one document only are unique,
and a run of neighbouring windows around one anchor travels as one piece of text. A piece that
a document repeats travels once, with all its places. Where an anchor leaves a group too large,
its windows are grouped by the hash of the whole window.

Passages that a large share of all documents hold would still meet in one task. A sample of the
documents names them; their smallest document is then found over all documents by partial
minimums, and their windows are judged where they stand instead of being sent around.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorhouse.llm.rows import text_of

WINDOW = 13
ANCHOR = 5
# Anchors in more documents than this get one group per whole window.
GROUP = 50_000
REMEMBERED = 700_000
# Documents read to find frequent passages, and the sampled documents that must hold one.
SAMPLE = 10_000
SURE = 20
# Stands for a NULL id in comparisons.
NO_ID = (1 << 63) - 1
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """A 64-bit hash per word."""

    def __missing__(self, word: bytes) -> int:
        code = self[word] = xxhash.xxh64_intdigest(word)
        return code


_hashes = WordHashes()


def anchors(words: list[bytes], window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hashes with the first and last window start that each is the anchor of."""
    if len(words) < window:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    if len(_hashes) > REMEMBERED:
        _hashes.clear()
    codes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    n = len(codes) - anchor + 1
    mixed = codes[:n].copy()
    for i in range(1, anchor):
        mixed = mixed * MIX + codes[i : i + n]
    mixed = (mixed ^ (mixed >> np.uint64(31))) * MIX
    at = np.lib.stride_tricks.sliding_window_view(mixed, window - anchor + 1).argmin(1)
    at += np.arange(len(at))
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    return mixed[at[first]], first, np.append(first[1:], len(at)) - 1


def _split(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").split()


def _whole_windows(words: list[bytes], window: int, first: np.ndarray, last: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Start and words of each window from each of ``first`` to its ``last``."""
    for a, b in zip(first.tolist(), last.tolist()):
        for i in range(a, b + 1):
            yield i, b" ".join(words[i : i + window])


def frequent_windows(rows: DataFrame, window: int, anchor: int, group: int, sample: int = SAMPLE) -> tuple[np.ndarray, dict[bytes, int]]:
    """Anchors in more than ``group`` documents, and the smallest id that holds each window as frequent.

    Frequency is judged on about ``sample`` rows of ``rows`` (id, text), the ids on all rows. An
    anchor or window must stand in at least about ``SURE`` sampled documents, so both results are
    bounded by the words in the sample, whatever the size of the table.
    """
    total = rows.count()
    if total <= group:
        return np.empty(0, np.uint64), {}
    fraction = min(1.0, sample / total)
    seen = rows.select("text").sample(fraction, seed=1)
    often = F.col("count") > max(group * fraction, SURE * (1 - fraction))

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(anchors(_split(t.as_py()), window, anchor)[0]) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*found, np.empty(0, np.uint64)]).view(np.int64))], ["anchor"])

    counted = seen.mapInArrow(list_anchors, "anchor long").groupBy("anchor").count().filter(often)
    hot = np.array([r.anchor for r in counted.collect()], np.int64).view(np.uint64)
    if not len(hot):
        return hot, {}

    def hot_windows(text: str) -> Iterator[tuple[int, bytes]]:
        words = _split(text)
        hashes, first, last = anchors(words, window, anchor)
        of = np.isin(hashes, hot)
        return _whole_windows(words, window, first[of], last[of])

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in batch.column(0):
                yield pa.RecordBatch.from_arrays([pa.array({whole for _, whole in hot_windows(t.as_py())}, pa.binary())], ["whole"])

    counted = seen.mapInArrow(list_windows, "whole binary").groupBy("whole").count().filter(often)
    common = rows.sparkSession.sparkContext.broadcast({bytes(r.whole) for r in counted.collect()})

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, lowest = common.value, {}
        for batch in batches:
            for doc, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                for _, whole in hot_windows(t.as_py()):
                    if whole in wanted and doc < lowest.get(whole, doc + 1):
                        lowest[whole] = doc
        yield pa.RecordBatch.from_arrays([pa.array(lowest, pa.binary()), pa.array(lowest.values(), pa.int64())], ["whole", "id"])

    ids = rows.select("id", "text").mapInArrow(smallest, "whole binary, id long").groupBy("whole").agg(F.min("id").alias("id"))
    return hot, {bytes(r.whole): r.id for r in ids.collect()}


def without_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW, anchor: int = ANCHOR, group: int = GROUP,
    texts: bool = True,
) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256, kept_text`` per row of ``docs``.

    Words are runs of anything but ASCII white space. A word goes when a window of
    ``window`` consecutive words that covers it also starts in a document with a smaller
    id; windows are judged on the input. ``kept_text`` joins the other words by one space; without ``texts`` it is NULL.
    NULL counts as empty, a NULL id as larger than all others; rows that share an id never
    remove from each other. An empty table gives an empty result.
    """
    # Texts are joined twice on the same columns, so that Spark shuffles them once.
    rows = docs.select(
        F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit(NO_ID)).alias("id"),
        F.xxhash64(text_of(f"`{text}`")).alias("digest"),
        text_of(f"`{text}`").alias("text"),
    )

    hot, lowest = frequent_windows(rows, window, anchor, group)
    frequent = docs.sparkSession.sparkContext.broadcast(lowest)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.setdiff1d(anchors(_split(t.as_py()), window, anchor)[0], hot) for t in batch.column(2)]
            of = np.repeat(np.arange(len(found)), [len(f) for f in found])
            hashes = pa.array(np.concatenate([*found, np.empty(0, np.uint64)]).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(of), batch.column(1).take(of), hashes], ["id", "digest", "anchor"])

    same = Window.partitionBy("anchor")
    shared = (
        rows.select("id", "digest", "text").mapInArrow(find, "id long, digest long, anchor long")
        .select("id", "digest", "anchor", F.min("id").over(same).alias("low"), F.max("id").over(same).alias("high"), F.count("*").over(same).alias("n"))
        .filter("low < high")
        .select("id", "digest", F.when(F.col("n") <= group, F.col("anchor")).alias("small"), F.when(F.col("n") > group, F.col("anchor")).alias("large"))
        .groupBy("id", "digest").agg(F.collect_set("small").alias("small"), F.collect_set("large").alias("large"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "id", "digest", "starts", "words"]
        known = frequent.value
        for batch in batches:
            for doc, digest, value, small, large in zip(*(batch.column(i) for i in range(5))):
                words = _split(value.as_py())
                hashes, first, last = anchors(words, window, anchor)
                hashes = hashes.view(np.int64)
                few, many = (np.isin(hashes, x.values.to_numpy(zero_copy_only=False)) for x in (small, large))
                many |= np.isin(hashes, hot.view(np.int64))
                # Group and places of each piece; equal pieces have equal anchors, so they share a group.
                pieces: dict[bytes, tuple[int, array]] = {}
                for part, a, b in zip(hashes[few].tolist(), first[few].tolist(), last[few].tolist()):
                    pieces.setdefault(b" ".join(words[a : b + window]), (part, array("i")))[1].append(a)
                for i, whole in _whole_windows(words, window, first[many], last[many]):
                    low = known.get(whole)
                    if low is None:
                        pieces.setdefault(whole, (xxhash.xxh64_intdigest(whole) - (1 << 63), array("i")))[1].append(i)
                    elif low < doc.as_py():  # judged here; a piece without words carries the places on
                        pieces.setdefault(b"", (digest.as_py(), array("i")))[1].append(i)
                parts = pa.array([part for part, _ in pieces.values()], pa.int64())
                places = pa.array([at.tobytes() for _, at in pieces.values()], pa.binary())
                ids = [pa.array(np.full(len(parts), x.as_py(), np.int64)) for x in (doc, digest)]
                yield pa.RecordBatch.from_arrays([parts, *ids, places, pa.array(pieces, pa.binary())], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by group and then by id, so a window is first reached by its smallest document."""
        part, seen = None, {}
        for batch in batches:
            out: list[tuple] = []
            columns = [c.to_pylist() for c in batch.columns]
            for of, doc, digest, starts, text_part in zip(*columns):
                if not text_part:
                    out.append((doc, digest, starts, 1))
                    continue
                if of != part:
                    part, seen = of, {}
                words, repeated = text_part.split(b" "), 0
                for i in range(len(words) - window + 1):
                    if seen.setdefault(b" ".join(words[i : i + window]), doc) < doc:
                        repeated |= 1 << i
                if repeated:
                    out.append((doc, digest, starts, repeated))
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64()]
            found = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(found, kinds)], ["id", "digest", "starts", "repeated"])

    keys = ["id", "digest"]
    # A document may hold frequent passages only, so all documents are looked at.
    none = F.array().cast("array<long>")
    pieces = rows.join(shared, keys, "left").select("id", "digest", "text", *[F.coalesce(c, none).alias(c) for c in ("small", "large")])
    pieces = pieces.mapInArrow(cut, "part long, id long, digest long, starts binary, words binary")
    removed = (
        pieces.repartition("part").sortWithinPartitions("part", "id")
        .mapInArrow(compare, "id long, digest long, starts binary, repeated long")
        .groupBy(*keys).agg(F.collect_set(F.struct("starts", "repeated")).alias("repeats"))
        .select(*keys, F.col("repeats.starts").alias("starts"), F.col("repeats.repeated").alias("repeated"))
    )

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, value, starts, repeated in zip(*(batch.column(i) for i in range(4))):
                words = _split(value.as_py())
                n = len(words)
                if starts.is_valid:
                    edges = np.zeros(n + 1, np.int64)
                    places = starts.values.to_pylist()
                    at = np.frombuffer(b"".join(places), np.int32)
                    bits = np.repeat(repeated.values.to_numpy(zero_copy_only=False), [len(x) // 4 for x in places])
                    for i in range(window - anchor + 1):
                        hit = at[(bits >> i) & 1 == 1] + i
                        np.add.at(edges, hit, 1)
                        np.add.at(edges, hit + window, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:n]) == 0)]
                kept = b" ".join(words)
                out.append((doc.as_py(), n, n - len(words), hashlib.sha256(kept).hexdigest(), kept.decode("utf-8") if texts else None))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    joined = rows.join(removed, keys, "left").select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "text", "starts", "repeated")
    return joined.mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")

"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed into dictionary phrases as a compressor would: the longest phrase seen so
far plus one more word becomes the next phrase. Texts that compress well together share
many phrases, so the minimum hashes of their phrase sets agree in many places.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorhouse.llm.rows import text_of

PLACES = 128
EMPTY = 0xFFFF
# Past its first 12 bytes, a word is cut after the next byte of this set. As cuts follow the
# bytes, one added character moves few of them.
CUTS = re.escape(bytes(range(33, 256, 4)))
SYMBOL = re.compile(rb"[^\x20\x09-\x0D]{12,60}?[" + CUTS + rb"]|[^\x20\x09-\x0D]{1,61}")
# Id ranges per shuffle partition; more of them even out the partitions.
RANGES = 8


def symbols(text: str) -> list[bytes]:
    """The words of a text; long ones, as in scripts without spaces, in pieces."""
    return SYMBOL.findall(text.encode("utf-8", "replace"))


def parse(text: str, known: set[bytes], phrase: bytes = b"") -> bytes:
    """Add the phrases of ``text`` to ``known``; returns the phrase left open at its end."""
    for word in symbols(text):
        phrase += word
        if phrase in known:
            phrase += b" "
        else:
            known.add(phrase)
            phrase = b""
    return phrase


def signature(known: set[bytes]) -> np.ndarray:
    """Smallest hash in each of 128 places that the phrase hashes fall into, 16 bits each."""
    out = np.full(PLACES, EMPTY, np.uint16)
    if known:
        codes = np.fromiter(map(zlib.crc32, known), np.uint64, len(known)) * np.uint64(0x9E3779B97F4A7C15)
        codes = np.sort((codes ^ (codes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9))
        place = (codes >> np.uint64(57)).astype(np.int64)
        first = np.concatenate(([True], place[1:] != place[:-1]))
        # The lower bits of the smallest hash stand for all of it.
        out[place[first]] = (codes[first] & np.uint64(0xFFFF)) % np.uint64(EMPTY)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of places with the same smallest hash, among those filled in either; two empty texts are alike."""
    filled = (a != EMPTY) | (b != EMPTY)
    return float(((a == b) & filled).sum() / filled.sum()) if filled.any() else 1.0


def show(sign: np.ndarray) -> str:
    return sign.astype(">u2").tobytes().hex()


def with_next(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Rows ``bucket, ahead, id, text`` where each bucket is a range of ids in order, followed
    by a copy of the first row after it (``ahead``); the last range is followed by the first row.

    Ranges come from approximate quantiles, some for each of the session's shuffle partitions.
    """
    spark = docs.sparkSession
    last = (1 << 63) - 1
    rows = docs.select(
        F.col(f"`{doc_id}`").cast("long").alias("doc_id"),
        F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit(last)).alias("id"),
        text_of(f"`{text}`").alias("text"),
    )
    n = RANGES * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("id", [i / n for i in range(1, n)] or [0.5], max(10_000, n))).first()[0] or []
    bounds = np.array(sorted(set(cuts)), np.int64)

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy()))

    rows = rows.withColumn("bucket", range_of("id"))
    firsts = rows.groupBy("bucket").agg(F.min("id").alias("id")).orderBy("bucket").collect()  # one row per range
    if not firsts:
        return rows.select("bucket", F.lit(False).alias("ahead"), "doc_id", "id", "text")
    before = {r.id: firsts[i - 1].bucket for i, r in enumerate(firsts)}

    @F.pandas_udf("int")
    def range_before(ids: pd.Series) -> pd.Series:
        return ids.map(before).astype("Int32")

    places = F.array(
        F.struct(F.col("bucket"), F.lit(False).alias("ahead")),
        F.struct(range_before("id").alias("bucket"), F.lit(True).alias("ahead")),
    )
    return (
        rows.select(F.explode(places).alias("at"), "doc_id", "id", "text")
        .filter("at.bucket is not null")
        .select("at.bucket", "at.ahead", "doc_id", "id", "text")
    )


SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def phrase_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint of every text and of its edited text, with their likeness.

    The edited text has its last half replaced by the start of the next document in id
    order (after the last: the first). NULL counts as empty and a NULL id comes last; rows
    that repeat an id follow each other in order of a text hash. A single document is its
    own next. An empty table gives an empty result.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for bucket, ahead, doc, value in zip(*(batch.column(i) for i in range(4))):
                bucket, ahead, doc, value = bucket.as_py(), ahead.as_py(), doc.as_py(), value.as_py()
                half = len(value) - len(value) // 2
                # Both texts share their phrases up to the last word boundary before the cut.
                cut = max(value.rfind(c, 0, half) for c in " \t\n\v\f\r") + 1
                known: set[bytes] = set()
                left = parse(value[:cut], known)
                start = known.copy()
                parse(value[cut:], known, left)
                sign = signature(known)
                if held and held[0] == bucket and not held[1]:
                    _, _, before, old, old_half, old_cut, old_start, old_left, old_sign = held
                    edit = value[: len(old) - old_half]
                    parse(old[old_cut:old_half] + edit, old_start, old_left)
                    edited = signature(old_start)
                    digest = hashlib.sha256((old[:old_half] + edit).encode("utf-8", "replace")).hexdigest()
                    out.append((before, len(old), digest, show(old_sign), show(edited), likeness(old_sign, edited), likeness(old_sign, sign)))
                held = (bucket, ahead, doc, value, half, cut, start, left, sign)
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            names = [part.split()[0] for part in SCHEMA.split(", ")]
            columns = list(zip(*out)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    order = ["bucket", "ahead", "id", F.xxhash64("text")]
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = with_next(docs, doc_id, text).repartition(ranges, "bucket").sortWithinPartitions(*order)
    return rows.select("bucket", "ahead", "doc_id", "text").mapInArrow(compare, SCHEMA)

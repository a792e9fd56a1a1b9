"""Packing tokenised documents into fixed-length training sequences.

Documents are tokenised and only those longer than a sequence are cut. The pieces are then
packed by a grouping genetic algorithm: a solution is a set of bins, crossover injects
whole well-filled bins of one parent into the other, drops the bins that now hold a piece
twice, and puts the displaced pieces back by best fit. Pieces are dealt at random into
shards of bounded size; every shard is evolved on several islands, and after each epoch an
island's best solution migrates to the next island. A shard is finished as soon as it
needs no more bins than its total length allows at least.
"""

from __future__ import annotations

import bisect
import math
import random
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorhouse.llm.rows import shards
from sensorhouse.session import materialize

SEQUENCE = 4096
END_OF_TEXT = 1
# Words remembered by a Python worker; the memory is cleared when full.
REMEMBERED = 700_000


class WordIds(dict):
    """Token ids of words (UTF-8 without ASCII white space) as little-endian uint32 bytes.

    The tokenizer never joins characters across white space, so a text's ids are its
    words' ids in a row. Latin words are lower-cased and split from trailing punctuation
    first, which lets most words share an entry; all others go through the whole tokenizer.
    """

    def __init__(self, definition: str):
        super().__init__()
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.bytewise = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        core = text.rstrip("!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")
        low = core.lower()
        if not (low and low.isalpha() and max(low) < "ɐ" and unicodedata.is_normalized("NFC", text)):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        elif len(core) < len(text):
            ids = None
            found = self[low.encode()] + self[text[len(core) :].encode()]
        elif low != text:
            ids = None
            found = self[low.encode()]
        else:
            form = low if low.isascii() else self.bytewise.pre_tokenize_str(low)[0][0]
            ids = [t.id for t in self.tokenizer.model.tokenize(form)]
        if ids is not None:
            found = np.array(ids, "<u4").tobytes()
        self[word] = found
        return found

    def of(self, text: str | None) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, (text or "").encode("utf-8", "replace").split()))


_loaded: dict[int, WordIds] = {}


def word_ids(definition: str) -> WordIds:
    """One table per worker process and tokenizer."""
    key = zlib.crc32(definition.encode())
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = WordIds(definition)
    return _loaded[key]


def token_pieces(
    docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, lot`` per piece; ``lot`` is a fixed random number.

    A document is its token ids and a closing id 1; NULL and empty texts are that id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:  # a few MB, sent with the tasks
        definition = f.read()
    width = 4 * length

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end = word_ids(definition), np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            out: list[tuple] = []
            for i, (doc, value) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
                data = ids.of(value.as_py()) + end
                for at in range(0, len(data), width):
                    part = data[at : at + width]
                    crc = zlib.crc32(part)
                    lot = zlib.crc32(b"%d %d" % (i, at), crc)
                    out.append((doc, at // width, at // 4, len(part) // 4, crc, lot))
            columns = list(zip(*out)) or [()] * 6
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "lot"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, lot long")


Bins = list[list[int]]


def best_fit(bins: Bins, items: list[int], lengths: list[int], room: int) -> Bins:
    """Put ``items`` into the fullest bin that still takes them, opening bins as needed."""
    free = sorted((room - sum(lengths[i] for i in b), k) for k, b in enumerate(bins))
    for i in items:
        at = bisect.bisect_left(free, (lengths[i], -1))
        if at < len(free):
            left, k = free.pop(at)
            bins[k].append(i)
        else:
            left, k = room, len(bins)
            bins.append([i])
        if left > lengths[i]:
            bisect.insort(free, (left - lengths[i], k))
    return bins


def crossover(a: Bins, b: Bins, lengths: list[int], room: int, rng: random.Random) -> Bins:
    """A child of ``a`` that takes over some of the best-filled bins of ``b`` whole."""
    filled = sorted(b, key=lambda x: -sum(lengths[i] for i in x))[: max(1, len(b) // 2)]
    gift = [list(x) for x in rng.sample(filled, max(1, len(filled) // 2))]
    given = {i for x in gift for i in x}
    kept, displaced = [], []
    for x in a:
        if given.isdisjoint(x):
            kept.append(list(x))
        else:
            displaced += [i for i in x if i not in given]
    # The emptiest kept bins are opened too, so that their pieces can find better places.
    kept.sort(key=lambda x: -sum(lengths[i] for i in x))
    for x in kept[len(kept) - len(kept) // 20 - 1 :]:
        displaced += x
    kept = kept[: len(kept) - len(kept) // 20 - 1] if kept else kept
    return best_fit(kept + gift, sorted(displaced, key=lambda i: (-lengths[i], i)), lengths, room)


def fitness(bins: Bins, lengths: list[int], room: int) -> tuple[int, float]:
    """Fewer bins first, then fuller ones; smaller is better."""
    return len(bins), -sum((sum(lengths[i] for i in b) / room) ** 2 for b in bins)


def evolve(
    lengths: list[int], guests: list[Bins], room: int, generations: int, population: int, rng: random.Random
) -> Bins:
    """The best solution after some generations, starting from best fit and the guests."""
    least = math.ceil(sum(lengths) / room)
    order = sorted(range(len(lengths)), key=lambda i: (-lengths[i], i))
    people = guests + [best_fit([], order, lengths, room)]
    if min(map(len, people)) > least:
        while len(people) < population:
            people.append(best_fit([], sorted(order, key=lambda i: -lengths[i] * rng.uniform(0.8, 1)), lengths, room))
    people.sort(key=lambda b: fitness(b, lengths, room))
    for _ in range(generations):
        if len(people[0]) <= least:
            break
        mother, father = rng.sample(people[: max(2, population // 2)], 2)
        people[-1] = crossover(mother, father, lengths, room, rng)
        people.sort(key=lambda b: fitness(b, lengths, room))
    return people[0]


def _solve(problems: DataFrame, room: int, epochs: int, islands: int, generations: int, population: int) -> DataFrame:
    """``shard, bins`` (bin of each length, in order) for rows ``shard, lengths``."""

    def island(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in rows:
            out = []
            for r in frame.itertuples():
                lengths = [int(x) for x in r.lengths]
                guests = []
                for guest in (r.own, r.guest):
                    if guest is not None:
                        bins: Bins = [[] for _ in range(int(max(guest)) + 1)]
                        for i, k in enumerate(guest):
                            bins[int(k)].append(i)
                        guests.append(bins)
                rng = random.Random(f"{r.shard} {r.island} {r.epoch}")
                best = evolve(lengths, guests, room, generations, population, rng)
                of = np.empty(len(lengths), np.int32)
                for k, b in enumerate(best):
                    of[b] = k
                out.append((r.shard, r.island, r.lengths, of, len(best), -(-sum(lengths) // room)))
            yield pd.DataFrame(out, columns=["shard", "island", "lengths", "own", "n", "least"])

    schema = "shard long, island int, lengths array<int>, own array<int>, n int, least int"
    none = F.lit(None).cast("array<int>")
    state = problems.select(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"), "lengths",
        none.alias("own"), none.alias("guest"), F.lit(0).alias("epoch"),
    )
    solved = None
    for epoch in range(epochs):
        elites = materialize(state.repartition("shard", "island").mapInPandas(island, schema))
        best = Window.partitionBy("shard").orderBy("n", "island")
        ranked = elites.withColumn("nth", F.row_number().over(best)).filter("nth = 1")
        last = epoch == epochs - 1
        done = (ranked if last else ranked.filter("n <= least")).select("shard", F.col("own").alias("bins"))
        solved = done if solved is None else solved.unionByName(done)
        open_shards = ranked.filter("n > least").select("shard")
        if last or open_shards.isEmpty():
            break
        # Each island's elite moves on to the next island of its shard.
        guests = elites.select("shard", ((F.col("island") + 1) % islands).alias("island"), F.col("own").alias("guest"))
        state = (
            elites.join(open_shards, "shard", "left_semi")
            .join(guests, ["shard", "island"])
            .select("shard", "island", "lengths", "own", "guest", F.lit(epoch + 1).alias("epoch"))
        )
    return solved


def pack(
    pieces: DataFrame,
    room: int = SEQUENCE,
    per_shard: int = 8192,
    epochs: int = 3,
    islands: int = 2,
    generations: int = 12,
    population: int = 4,
) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows of :func:`token_pieces`.

    Sequences are gapless from offset 0 and hold at most ``room`` tokens. Pieces as long as
    a sequence stand alone. An empty table gives an empty result.
    """
    pieces = materialize(pieces)
    whole = pieces.filter(F.col("length") >= room).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    rest = pieces.filter(F.col("length") < room)
    split = shards(rest.count(), per_shard)
    rest = rest.withColumn("shard", F.pmod(F.col("lot"), F.lit(split)))
    place = Window.partitionBy("shard").orderBy(F.desc("length"), "doc_id", "piece", "lot")
    rest = rest.withColumn("place", F.row_number().over(place) - 1)
    lengths = F.reverse(F.array_sort(F.collect_list(F.col("length").cast("int"))))
    solved = _solve(
        rest.groupBy("shard").agg(lengths.alias("lengths")), room, epochs, islands, generations, population
    ).select("shard", F.posexplode("bins").alias("place", "bin"))
    before = Window.partitionBy("shard", "bin").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    packed = rest.join(solved, ["shard", "place"]).select(
        *pieces.columns,
        (F.col("shard") * (1 << 20) + F.col("bin")).alias("sequence_id"),
        F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"),
    )
    return packed.unionByName(whole).drop("lot")

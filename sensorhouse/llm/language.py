"""Language identification of mixed-language text.

Each word gets a score per language from its characters. The script of its letters first
narrows which languages can hold it at all. A Viterbi pass then labels the words of a
document, paying a penalty for every switch, so single odd words don't break a span.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorhouse.llm.rows import held_out

UNKNOWN = "und"
# Characters scored at a time; bounds memory only.
CHUNK = 1 << 19
# First code point of each script range.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x1100, "hangul"),
    (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"),
    (0x3100, "han"), (0xAC00, "hangul"), (0xD800, "other"), (0xF900, "han"), (0xFB00, "other"),
]
NAMES = sorted({name for _, name in SCRIPTS})


@functools.lru_cache(maxsize=1)
def letter_scripts() -> np.ndarray:
    """Script number plus one of every code point that is a letter, else 0."""
    starts = np.array([start for start, _ in SCRIPTS])
    numbers = np.array([NAMES.index(name) + 1 for _, name in SCRIPTS], np.uint8)
    points = np.arange(sys.maxunicode + 1)
    letters = np.fromiter((chr(c).isalpha() for c in points), bool, len(points))
    return np.where(letters, numbers[np.searchsorted(starts, points, "right") - 1], 0).astype(np.uint8)


@dataclass
class Words:
    """The words of some texts: where each starts, its script, and the n-gram around each character."""

    starts: np.ndarray
    scripts: np.ndarray
    sizes: np.ndarray
    grams: np.ndarray
    per_text: np.ndarray


def words_of(texts: list[str], bits: int) -> Words:
    """Split texts at white space and hash the three characters around each one, lower-cased."""
    low = [t.lower() for t in texts]
    points = np.frombuffer(f" {' '.join(low)} ".encode("utf-32-le", "replace"), np.uint32)
    space = (points == 32) | ((points >= 9) & (points <= 13))
    limits = np.cumsum([len(t) + 1 for t in low])
    plain = np.where(space, 32, points).astype(np.uint64)
    hashed = ((plain[:-2] * np.uint64(0x9E3779B97F4A7C15) + plain[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + plain[2:])
    hashed = (hashed * np.uint64(0x165667B19E3779F9)) >> np.uint64(64 - bits)
    inside = ~space
    keep = np.flatnonzero(inside)
    begins = np.flatnonzero(inside[1:] & space[:-1]) + 1
    starts = np.searchsorted(keep, begins)
    kinds = letter_scripts()[points[keep]]
    scripts = np.maximum.reduceat(kinds, starts) if len(starts) else kinds[:0]
    per_text = np.diff(np.searchsorted(begins, np.concatenate(([0], limits))))
    return Words(starts, scripts, np.diff(np.append(starts, len(keep))), hashed[keep - 1].astype(np.int64), per_text)


@dataclass
class LanguageModel:
    """Log probabilities per n-gram and language, and which scripts each language uses."""

    languages: list[str]
    table: np.ndarray
    scripts: np.ndarray
    bits: int

    def scores(self, words: Words) -> np.ndarray:
        """Per word and language, how much likelier than the best language, per character."""
        if not len(words.starts):
            return np.zeros((0, len(self.languages)), np.float32)
        totals = np.add.reduceat(self.table[words.grams], words.starts) / words.sizes[:, None]
        possible = self.scripts[words.scripts]
        totals = np.where(possible, totals, -50)
        totals -= totals.max(1, keepdims=True)
        totals[~possible.any(1)] = 0
        return totals.astype(np.float32)


def viterbi(scores: np.ndarray, starts: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """Best language per word of many documents at once.

    ``scores`` has a row per word; ``starts`` and ``sizes`` say where each document lies,
    longest first. All documents advance by one word per step.
    """
    n, kinds = len(starts), scores.shape[1]
    value, came = np.zeros((n, kinds), np.float32), np.zeros((len(scores), kinds), np.int16)
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if n else 0), "left")
    own = np.arange(kinds, dtype=np.int16)
    for t, k in enumerate(active):
        at, v = starts[:k] + t, value[:k]
        best = v.argmax(1)
        jump = v[np.arange(k), best][:, None] - penalty
        came[at] = np.where(v >= jump, own, best[:, None])
        value[:k] = np.maximum(v, jump) + scores[at]
    labels, state = np.zeros(len(scores), np.int16), value.argmax(1)
    for t in range(len(active) - 1, -1, -1):
        at = starts[: active[t]] + t
        labels[at] = state[: active[t]]
        state[: active[t]] = came[at, labels[at]]
    return labels


def train(
    docs: DataFrame, max_rows: int = 4000, bits: int = 16, doc_id: str = "doc_id", text: str = "text", lang: str = "lang"
) -> LanguageModel:
    """Fit on at most ``max_rows`` documents with a language, chosen by a hash of their ids.

    Held-out documents are never used.
    """
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang"))
    usable = rows.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out("id"))
    mark = F.xxhash64("id")
    # The highest hash among the chosen ids is a filter that needs no join.
    last = usable.select(mark.alias("h")).orderBy("h").limit(max_rows).agg(F.max("h")).first()[0]
    if last is None:
        return LanguageModel([], np.zeros((1 << bits, 0)), np.zeros((len(NAMES) + 1, 0), bool), bits)

    size = 1 << bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for of, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = seen.setdefault(of, np.zeros(size + len(NAMES) + 1, np.int64))
                words = words_of([value.as_py()], bits)
                counts[:size] += np.bincount(words.grams, minlength=size)
                counts[size:] += np.bincount(words.scripts, minlength=len(NAMES) + 1)
        blobs = pa.array([c.tobytes() for c in seen.values()], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), blobs], ["lang", "counts"])

    totals: dict[str, np.ndarray] = {}
    # All documents of a language meet in one task, which makes one row of them.
    chosen = usable.filter(mark <= last).select("lang", "text").repartition("lang")
    for r in chosen.mapInArrow(count, "lang string, counts binary").collect():
        totals[r.lang] = totals.get(r.lang, 0) + np.frombuffer(bytes(r.counts), np.int64)
    languages = sorted(totals)
    counts = np.array([totals[name] for name in languages], float)
    found, scripts = counts[:, :size] + 0.5, counts[:, size:]
    scripts[:, 0] = 0
    share = scripts / np.maximum(scripts.sum(1, keepdims=True), 1)
    table = np.log(found / found.sum(1, keepdims=True)).T.astype(np.float32)
    return LanguageModel(languages, np.ascontiguousarray(table), (share > 0.002).T, bits)


SPANS = "array<struct<lang:string,first_word:int,words:int>>"


def identify(docs: DataFrame, model: LanguageModel, penalty: float = 2.0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, spans`` per row of ``docs``.

    ``spans`` are the runs of words in one language; ``lang_pred`` has the most words with
    letters and ``score`` is its share of them. NULL texts, texts without letters and every
    text when nothing was learned are ``und`` with score 0 and no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # languages x 2**bits numbers

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = model.languages
        for batch in batches:
            texts = [t.as_py() or "" if names else "" for t in batch.column(1)]
            scores, letters, sizes, at = [], [], [], 0
            while at < len(texts):
                end, chars = at, 0
                while end < len(texts) and (end == at or chars < CHUNK):
                    chars += len(texts[end])
                    end += 1
                words = words_of(texts[at:end], model.bits)
                at = end
                scores.append(model.scores(words))
                letters.append(words.scripts > 0)
                sizes.append(words.per_text)
            if not texts:
                continue
            scores, letters, sizes = np.concatenate(scores), np.concatenate(letters), np.concatenate(sizes)
            first = np.cumsum(sizes) - sizes
            order = np.argsort(-sizes, kind="stable")
            labels = viterbi(scores, first[order], sizes[order], penalty) if len(scores) and names else None
            found: list = [(UNKNOWN, 0.0, [])] * len(texts)
            for i, (start, n) in enumerate(zip(first, sizes) if labels is not None else ()):
                own = labels[start : start + n]
                votes = np.bincount(own[letters[start : start + n]], minlength=len(names))
                if votes.sum():
                    cuts = np.concatenate(([0], np.flatnonzero(np.diff(own)) + 1, [len(own)])).tolist()
                    spans = [{"lang": names[own[a]], "first_word": a, "words": b - a} for a, b in zip(cuts, cuts[1:])]
                    best = int(votes.argmax())
                    found[i] = (names[best], float(votes[best] / votes.sum()), spans)
            lang, score, spans = zip(*found) if found else ((), (), ())
            kind = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("words", pa.int32())]))
            columns = [batch.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(spans, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "spans"])

    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(label, f"doc_id long, lang_pred string, score double, spans {SPANS}")

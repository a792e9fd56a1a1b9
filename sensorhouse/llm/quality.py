"""Quality classifier: a linear SVM on naive-Bayes scaled n-gram indicators.

Each n-gram a document holds is an indicator, scaled by the log ratio of its smoothed
counts in good and bad documents. A linear hinge-loss model is fitted on these values by
dual coordinate descent, and its margins are mapped to probabilities on documents kept
out of the fit. N-grams are taken over words and over word forms (letter case, digits,
signs, and whether a word repeats the one before), so layout and noise count as well as
vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorhouse.llm.rows import held_out

REMEMBERED = 700_000
THRESHOLD = 0.7
# Odd 64-bit multipliers that mix word codes into n-gram codes.
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def word_form(word: str) -> str:
    """The word with each run of lower-case, upper-case and digit characters as one of a, A, 0."""
    out = ""
    for c in word:
        kind = "a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "a" if c.isalpha() else c
        if not out or out[-1] != kind:
            out += kind
    return out


class WordCodes(dict):
    """A 64-bit code per word: a hash of the word above, a hash of its form below."""

    def __missing__(self, word: bytes) -> int:
        form = word_form(word.decode("utf-8", "replace")).encode()
        code = (xxhash.xxh32_intdigest(word) << 32) | xxhash.xxh32_intdigest(form)
        self[word] = code
        return code

    def of(self, text: str | None) -> np.ndarray:
        if len(self) > REMEMBERED:
            self.clear()
        words = (text or "").encode("utf-8", "replace").split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


_codes = WordCodes()


def features(text: str | None, bits: int) -> np.ndarray:
    """Sorted distinct feature numbers below 2**bits of a whole text."""
    codes = _codes.of(text)
    if not len(codes):
        return np.empty(0, np.int64)
    form = (codes & np.uint64(0xFFFFFFFF)) * MIX[0]
    form[1:] += (codes[1:] == codes[:-1]).astype(np.uint64)
    pair = form[:-1] * MIX[1] + form[1:]
    triple = pair[:-1] * MIX[2] + form[2:]
    grams = np.concatenate(((codes >> np.uint64(32)) * MIX[1], form * MIX[2], pair * MIX[0], triple * MIX[1]))
    return np.unique(grams >> np.uint64(64 - bits)).astype(np.int64)


@dataclass
class QualityModel:
    """Weights per feature number and the mapping of margins to probabilities."""

    weights: np.ndarray
    bias: float
    ratio: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def score(self, found: np.ndarray) -> float:
        value = self.slope * self.margin(found) + self.shift
        return float(1 / (1 + np.exp(-np.clip(value, -35, 35))))

    def margin(self, found: np.ndarray) -> float:
        scaled = self.ratio[found]
        norm = np.sqrt(scaled @ scaled) or 1.0
        return float(scaled @ self.weights[found]) / norm + self.bias


def descend(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, cost: np.ndarray, size: int, passes: int = 12) -> np.ndarray:
    """Hinge-loss weights by dual coordinate descent over (feature, value) rows of unit length.

    The last weight belongs to a constant feature of value one.
    """
    weights, alpha = np.zeros(size + 1), np.zeros(len(rows))
    rng = np.random.default_rng(7)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            at, value = rows[i]
            slack = signs[i] * (value @ weights[at] + weights[-1]) - 1
            new = min(max(alpha[i] - slack / 2, 0.0), cost[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * signs[i]
                weights[at] += step * value
                weights[-1] += step
                alpha[i] = new
    return weights


def fit(found: list[np.ndarray], good: np.ndarray, bits: int) -> QualityModel:
    """Fit on feature rows and their 0/1 labels; every fifth row only sets the probabilities.

    With a single class, or no rows, every text scores the smoothed share of good rows.
    """
    size = 1 << bits
    prior = float(np.log((good.sum() + 1) / ((1 - good).sum() + 1)))
    apart = np.arange(len(good)) % 5 == 4
    if len(set(good[~apart])) < 2:
        return QualityModel(np.zeros(size), 0.0, np.zeros(size), 0.0, prior)
    counts = np.ones((2, size))
    for row, label, out in zip(found, good, apart):
        if not out:
            counts[int(label), row] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    rows, labels = [], good[~apart]
    for row, out in zip(found, apart):
        if not out:
            value = ratio[row]
            rows.append((row, value / (np.sqrt(value @ value) or 1.0)))
    share = labels.mean()
    cost = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    weights = descend(rows, np.where(labels == 1, 1.0, -1.0), cost, size)
    model = QualityModel(weights[:-1], float(weights[-1]), ratio)
    # Logistic fit of margins on the rows kept apart, with labels pulled in slightly.
    x = np.array([model.margin(row) for row, out in zip(found, apart) if out])
    y = good[apart]
    pull = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    a, b = 2.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-(a * x + b)))
        w = p * (1 - p) + 1e-9
        gradient = np.array([((p - pull) * x).sum() + 1e-3 * a, (p - pull).sum()])
        hessian = np.array([[(w * x * x).sum() + 1e-3, (w * x).sum()], [(w * x).sum(), w.sum() + 1e-6]])
        a, b = np.array([a, b]) - np.linalg.solve(hessian, gradient).clip(-2, 2)
    model.slope, model.shift = float(max(a, 0.0)), float(b)
    return model


def train(
    docs: DataFrame, labels: DataFrame, max_rows: int = 8000, bits: int = 18, doc_id: str = "doc_id", text: str = "text"
) -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their ids.

    Held-out documents and NULL labels are never used; of conflicting labels of one
    document the lower counts.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("id"), "quality")
        .filter(F.col("quality").isNotNull() & F.col("id").isNotNull() & ~held_out("id"))
        .groupBy("id")
        .agg(F.min("quality").cast("int").alias("good"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t.as_py(), bits).astype("<i4").tobytes() for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, pa.binary())], ["id", "good", "found"])

    texts = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    rows = (
        texts.join(F.broadcast(chosen), "id")  # at most max_rows ids
        .select("id", "good", "text")
        .mapInArrow(describe, "id long, good int, found binary")
        .collect()
    )
    rows.sort(key=lambda r: (xxhash.xxh32_intdigest(str(r.id)), r.id, bytes(r.found)))
    rows = rows[:max_rows]
    found = [np.frombuffer(bytes(r.found), "<i4").astype(np.int64) for r in rows]
    return fit(found, np.array([min(r.good, 1) for r in rows], float), bits)


def scored(docs: DataFrame, model: QualityModel, columns: list[str], text: str = "text") -> DataFrame:
    """``doc`` (a struct of the given ``columns``) and ``score``, the probability of good
    quality from 0 to 1, per row of ``docs``.

    Reads whole texts; NULL and empty texts are scored as texts without any n-gram.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two arrays of 2**bits numbers
    bits = int(np.log2(len(model.weights)))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            scores = pa.array([known.score(features(t.as_py(), bits)) for t in batch.column(0)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(1), scores], ["doc", "score"])

    rows = docs.select(F.col(f"`{text}`").alias("text"), F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"))
    return rows.mapInArrow(rate, T.StructType([rows.schema["doc"], T.StructField("score", T.DoubleType())]))


def good_documents(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, columns unchanged."""
    return scored(docs, model, docs.columns, text).filter(F.col("score") >= threshold).select("doc.*")

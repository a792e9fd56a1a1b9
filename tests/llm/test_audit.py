"""The filter audit against a plain loop over documents, on small made-up rows."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest

from sensorhouse.llm import audit

DOCS = "doc_id long, text string, source string, part string, row int, fails string"
LABELS = "doc_id long, quality int, toxic int"
LONG = " ".join(f"w{i}" for i in range(250))


def rows():
    """Made-up texts for every filter; the last columns clash with names used inside."""
    texts = [LONG, LONG, "few words", "same " * 300, LONG + " $", LONG.upper(), LONG.upper() + " #", "", None, "few words", "A|B"]
    texts += ["copied text"] * 40 + [LONG + " x" * 260 + "&"]
    return [(i, t, ["a", "b", None, ""][i % 4], "p", 1, "f") for i, t in enumerate(texts)] + [
        (3, texts[3], "a", "p", 1, "f"),  # a repeated row
        (None, LONG, "a", None, None, None),
        (None, "alone", "a", None, None, None),
    ]


def labels():
    return [(i, i % 2, int(i % 3 == 0)) for i in range(0, 50, 2)] + [(1, 1, 1), (1, 1, 1), (5, None, 1), (None, 1, 1)]


def failed(documents):
    smallest = {}
    for i, text, *_ in documents:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    for i, text, *_ in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        first = smallest.get(text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": first is not None and (i is None or first < i),
        }
        yield {f for f, hit in fails.items() if hit}


def expected(documents, marks):
    good = {i for i, q, _ in marks if i is not None and q == 1}
    toxic = {i for i, _, t in marks if i is not None and t == 1}
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    out, shapley = {}, Counter()
    for part in {d[2] or "" for d in documents}:
        of_part = [(d[0], f) for d, f in zip(documents, failed(documents)) if (d[2] or "") == part]
        for order in permutations("ABCDE"):
            left = of_part
            for step, letter in enumerate(order, 1):
                removed = [i for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                shapley[part, letter] += len(removed)
                counts = (
                    len(left),
                    len(removed),
                    sum(letter in f for _, f in of_part) - len(removed),
                    sum(f == {letter} for _, f in of_part),
                    sum(i in good for i in removed),
                    sum(i in toxic for i in removed),
                )
                out[part, "".join(order), step] = dict(zip(names, counts), filter=letter)
    return {k: v | {"shapley": shapley[k[0], v["filter"]]} for k, v in out.items()}


def test_every_order_and_step(spark):
    docs = spark.createDataFrame(rows(), DOCS).repartition(3)
    steps = audit.filter_steps(audit.failed_filters(docs, spark.createDataFrame(labels(), LABELS)), "ABCDE").collect()
    got = {(r.part, r.filter_order, r.step): r.asDict() for r in steps}
    assert len(got) == len(steps) == 3 * 600
    for key, counts in expected(rows(), labels()).items():
        assert {k: got[key][k] for k in counts} == counts, key


def test_no_documents(spark):
    classes = audit.failed_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))
    assert audit.filter_steps(classes, "ABCDE").collect() == []


def test_own_filters_without_copies(spark):
    docs = spark.createDataFrame([(1, "x"), (1, "xy"), (2, None)], "doc_id long, text string").selectExpr("*", "'s' as source")
    classes = audit.failed_filters(
        docs, spark.createDataFrame([], LABELS), {"S": lambda text, words: text == "", "Y": lambda text, words: text.contains("y")}, copies=None
    )
    got = {(r.filter_order, r.step): (r.kept, r.removed) for r in audit.filter_steps(classes, "SY").collect()}
    assert got == {("SY", 1): (2, 1), ("SY", 2): (1, 1), ("YS", 1): (2, 1), ("YS", 2): (1, 1)}


@pytest.mark.parametrize("text", ["[A-Z]", "100%"])
def test_signs_are_found(spark, text):
    docs = spark.createDataFrame([(1, text, "s")], "doc_id long, text string, source string")
    (row,) = audit.failed_filters(docs, spark.createDataFrame([], LABELS)).collect()
    assert bool(row.fails & 8) == ("%" in text)

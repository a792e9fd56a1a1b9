"""Main text of page layouts that mislead by their names, long number tables in the search for
personal data, and more languages than a small integer can number."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorhouse.llm import language, pages, private

PROSE = "This is a paragraph of the article with quite a few words that go on and on for a while."
LEGAL = "All names used on these pages belong to their owners and may be protected by law in some countries of the world."
LAYOUTS = {  # made up for the test
    "text below the article": (f"<article><h1>News</h1><p>{PROSE}</p><p>{PROSE}</p></article><div>{LEGAL} {LEGAL}</div>", ["News", PROSE, PROSE]),
    "teasers beside the article in main": (
        f"<main><article><h1>News</h1><p>{PROSE}</p><p>{PROSE}</p></article><div><p>Other things happened too.</p></div></main>",
        ["News", PROSE, PROSE],
    ),
    "a topic named like a menu": (
        f"<article><p>{PROSE}</p><section id=related-work><p>{PROSE}</p></section><div class='share-price'>It rose.</div>"
        "<div class='related-posts'>Read this</div><div class=shareButtons>Share</div></article>",
        [PROSE, PROSE, "It rose."],
    ),
    "a headline in a header without article": (
        f"<header>Site</header><div class=content><header class='entry-header'><h1>News</h1></header><p>{PROSE}</p><p>{PROSE}</p></div>",
        ["News", PROSE, PROSE],
    ),
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_layouts(name):
    page, blocks = LAYOUTS[name]
    assert pages.main_text(f"<html><body><nav>Menu</nav>{page}<footer>c</footer></body></html>", {}) == "\n\n".join(blocks)


def test_best_region_against_all_regions():
    rng = random.Random(4)
    for _ in range(200):
        scores = [rng.choice([-3, -2, -1, 1, 2, 4]) for _ in range(rng.randint(0, 14))]
        sums = {(a, b): sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)}
        first, end = pages.best_region(scores)
        assert sum(scores[first:end]) == max([0, *sums.values()])


def test_numbers_in_a_long_row_are_proposed_like_in_a_short_one(spark):
    # Made-up phone numbers, none of them real.
    for n in (8, 9, 700):
        df = spark.createDataFrame([("569 555 7279 " * n,)], "t string").select(private.candidates(F.col("t")).alias("c"))
        found = {c.start for c in df.first().c if c.found == "569 555 7279"}
        assert found == {13 * i for i in range(n)}


def test_places_of_many_matches(spark):
    text = "".join(random.Random(2).choices(["a", "ö", "7", "77"], k=3000))
    got = spark.createDataFrame([(text,)], "t string").select(private.matches(F.col("t"), "7+").alias("m")).first().m
    assert len(got) > 2 * private.BATCH and all(text[s.start : s.end] == s.found for s in got)
    assert "".join(s.found for s in got) == text.replace("a", "").replace("ö", "")


def test_additions_never_overlap(spark):
    rng = random.Random(1)
    rows = [(r, s, 3, s + rng.randint(9, 30), rng.choice([0.7, 0.8, 0.9])) for r in (1, 2) for s in range(0, 6000 * (r - 1) + 90, 3)]
    got = private._without_overlap(spark.createDataFrame(rows, "row long, start int, kind int, end int, p double"))
    for r in got.collect():
        spans = sorted((s.start, s.end) for s in r.more)
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
        # Whatever was left out would overlap something that stayed.
        left_out = [x for x in rows if x[0] == r.row and x[4] == 0.9 and not any(a < x[3] and x[1] < b for a, b in spans)]
        assert len(left_out) <= len(spans) // 30


def test_more_than_127_languages():
    scores = np.full((4, 300), -9, np.float32)
    scores[[0, 1, 2, 3], [5, 130, 299, 299]] = 9
    labels = language.viterbi(scores, np.array([0]), np.array([4]), 1.0)
    assert labels.tolist() == [5, 130, 299, 299]


def test_candidates_meet_all_base_spans_that_overlap_them(spark):
    rng = random.Random(4)
    spans = lambda n: [(a, a + rng.choice([1, 30, 15_000])) for a in sorted(rng.sample(range(60_000), n))]
    texts = [(i, spans(n), spans(m)) for i, (n, m) in enumerate([(40, 50), (0, 5), (5, 0), (0, 0)])]
    rows = spark.createDataFrame(texts, "row int, base array<struct<start:int,end:int>>, proposed array<struct<start:int,end:int>>")
    overlapping = lambda base, c: [tuple(b) for b in base if b[0] < c[1] and c[0] < b[1]]
    got = [(r.row, tuple(r.c), overlapping(r.base, r.c)) for r in private._beside_base(rows).collect()]
    assert sorted(got) == sorted((i, c, overlapping(base, c)) for i, base, proposed in texts for c in proposed)

"""The corpus pipeline: what its stages keep, and how a named run resumes."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sensorhouse.llm import exact_dedup, quality, simhash


def test_a_failed_run_resumes(spark, tiny, monkeypatch):
    done, broken = [], [True]

    def stage(name):
        def step(spark, docs, sf_dir):
            if name == "second" and broken:
                raise RuntimeError("stopped for the test")
            done.append(name)
            return docs.filter(f"doc_id % {len(name)} <> 0")

        return name, step

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("first"), stage("second"), stage("last")])
    with pytest.raises(RuntimeError, match="stopped for the test"):
        corpus_pipeline.run(spark, tiny, name="resumed")
    broken.clear()
    got = corpus_pipeline.run(spark, tiny, name="resumed")
    assert done == ["first", "second", "last"]
    expected = spark.read.parquet(f"{tiny}/documents.parquet").filter("doc_id % 5 <> 0 and doc_id % 6 <> 0 and doc_id % 4 <> 0")
    assert got.count() == expected.count() > 0
    assert corpus_pipeline.run(spark, tiny, name="resumed").count() == got.count() and len(done) == 3
    corpus_pipeline.run(spark, tiny)
    assert len(done) == 6


def test_report_counts_what_stages_keep(spark, tmp_path, monkeypatch):
    rows = [(1, "a b c", "x"), (2, "a b", "x"), (3, None, "y"), (4, "d", None), (None, "e f", None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [
        ("short", lambda spark, docs, sf_dir: docs.filter("doc_id is null or doc_id in (1, 4)")),
        ("twice", lambda spark, docs, sf_dir: docs.union(docs)),
        ("packed", lambda spark, docs, sf_dir: docs.filter("doc_id = 4 or doc_id is null").select("doc_id", F.lit(0).alias("piece"))),
    ])
    got = {(r.step, r.stage, r.source): tuple(r)[3:] for r in corpus_pipeline.report(spark, str(tmp_path)).collect()}
    assert got == {
        (0, "documents", "x"): (2, 5, 1.0, 1.0), (1, "short", "x"): (1, 3, 0.5, 0.6), (2, "twice", "x"): (2, 6, 1.0, 1.2), (3, "packed", "x"): (0, 0, 0.0, 0.0),
        (0, "documents", "y"): (1, 0, 1.0, None), (1, "short", "y"): (0, 0, 0.0, None), (2, "twice", "y"): (0, 0, 0.0, None), (3, "packed", "y"): (0, 0, 0.0, None),
        (0, "documents", None): (2, 3, 1.0, 1.0), (1, "short", None): (2, 3, 1.0, 1.0), (2, "twice", None): (4, 6, 2.0, 2.0), (3, "packed", None): (4, 6, 2.0, 2.0),
    }


def test_stages_keep_what_they_should(spark, small):
    """Every stage against the documents its predecessor kept."""
    docs, good, single, apart, mixed, packed = corpus_pipeline.stage_tables(spark, small)
    model = quality.train(docs, spark.read.parquet(f"{small}/labels.parquet"))
    scores = quality.scored(docs, model, ["doc_id"]).filter(f"score >= {quality.THRESHOLD}")
    ids = lambda df: Counter(r.doc_id for r in df.select("doc_id").collect())
    assert ids(good) == ids(scores.select("doc.doc_id"))
    assert ids(single) == ids(exact_dedup.duplicate_groups(good).filter("kept"))
    components = simhash.near_duplicates(single, shingle=3, max_bits=2)
    assert apart.count() == components.select("component_id").distinct().count()
    assert set(ids(mixed)) <= set(ids(apart)) and max(ids(mixed).values()) <= 3
    assert ids(packed.filter("piece = 0")) == ids(mixed)
    assert all(df.columns == docs.columns for df in (good, single, apart, mixed))

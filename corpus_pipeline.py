"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns the ones it keeps, with
the same columns; the last returns the packed sequences. Stages are written as Parquet and
read again, so a named run that failed resumes after the last finished stage.

NULL and empty texts are documents without words: scored, compared and mixed like others.
Rows repeated in full are copies of which one stays. Empty input gives no sequences.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorhouse.llm import exact_dedup, jobs, mixing, packing, quality, simhash
from sensorhouse.llm.rows import WORD, text_of
from sensorhouse.session import new_run_path, table_path
from sensorhouse.sources.tables import table_exists


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents the quality classifier accepts."""
    model = quality.train(docs, jobs.read(spark, sf_dir, "labels"))
    return quality.good_documents(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each component of near duplicates."""
    return simhash.without_near_copies(docs, shingle=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixing.mixed_documents(docs, weights=(5, 2, 1), max_repeat=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces placed in training sequences."""
    return packing.pack(packing.token_pieces(docs, jobs.tokenizer_file()))


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def stage_tables(spark: SparkSession, sf_dir: str, name: str | None = None) -> list[DataFrame]:
    """The ``documents`` table and what each stage made of it, as stored.

    Without a ``name`` every run starts anew. With one, stages that an earlier run of that
    name has finished are read instead of computed.
    """
    tables = [jobs.read(spark, sf_dir, "documents")]
    root = table_path(spark, "corpus", name) if name else new_run_path(spark, "corpus")
    for step, stage in STAGES:
        path = f"{root}/{step}"
        if not table_exists(spark, path):
            stage(spark, tables[-1], sf_dir).write.mode("overwrite").parquet(path)
        tables.append(spark.read.parquet(path))
    return tables


def run(spark: SparkSession, sf_dir: str, name: str | None = None) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed sequences as stored.

    A run with a ``name`` resumes after the last stage that it finished before.
    """
    return stage_tables(spark, sf_dir, name)[-1]


def report(spark: SparkSession, sf_dir: str, name: str | None = None) -> DataFrame:
    """What each stage keeps of each source: ``step, stage, source, documents, words,
    documents_share, words_share``.

    Step 0 is the input, whose counts the shares refer to (NULL where it has no words). A
    document that mixing repeats counts each time. Packing keeps the documents that have a
    piece in a sequence. A source that a stage removes in full has a row of zeros.
    """
    tables = stage_tables(spark, sf_dir, name)
    packed = tables[-1].select(F.col("doc_id").alias("packed")).distinct()
    tables[-1] = tables[-2].join(packed, F.col("doc_id").eqNullSafe(F.col("packed")), "left_semi")
    words = F.regexp_count(text_of(), F.lit(WORD)).cast("long")
    counts = reduce(DataFrame.unionAll, [
        docs.groupBy("source").agg(F.count("*").alias("documents"), F.sum(words).alias("words")).select(F.lit(i).alias("step"), "*")
        for i, docs in enumerate(tables)
    ])
    # Every source of the input at every step, so that removed ones show as zeros.
    steps = F.sequence(F.lit(0), F.lit(len(STAGES)))
    zeros = tables[0].select("source").distinct().select(F.explode(steps).alias("step"), "source", F.lit(0), F.lit(0))
    kept = counts.unionAll(zeros).groupBy("step", "source").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words"))
    first = Window.partitionBy("source").orderBy("step")
    share = lambda c: F.try_divide(F.col(c), F.first(c).over(first)).alias(f"{c}_share")
    stages = F.array(*[F.lit(stage) for stage in ["documents", *(stage for stage, _ in STAGES)]])
    return kept.select("step", stages[F.col("step")].alias("stage"), "source", "documents", "words", share("documents"), share("words"))

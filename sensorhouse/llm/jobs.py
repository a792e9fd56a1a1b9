"""Corpus jobs of the form job(spark, data_dir) -> DataFrame over the ``documents``,
``pages``, ``labels`` and ``embeddings`` tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.llm import (
    audit,
    centroids,
    exact_dedup,
    language,
    mixing,
    packing,
    pages,
    passages,
    phrases,
    private,
    quality,
    sharding,
    simhash,
)
from sensorhouse.llm.rows import held_out

TOKENIZER = "word_bpe_49k.json"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer's path in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier one holds."""
    return passages.without_repeats(read(spark, data_dir, "documents"), texts=False).drop("kept_text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, with weights learned from pages that mark their article."""
    html = read(spark, data_dir, "pages")
    return pages.extract(html, pages.learn_weights(html))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces placed in sequences of at most 4096 tokens."""
    return packing.pack(packing.token_pieces(read(spark, data_dir, "documents"), tokenizer_file()))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"), shingle=3, max_bits=2)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = private.personal_data(read(spark, data_dir, "documents"))
    counts = [f"n_{kind}" for kind in private.KINDS]
    digest = F.sha2(private.shown("base").cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), private.shown("spans").alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    mix = mixing.mix(read(spark, data_dir, "documents"), weights=(5, 2, 1), max_repeat=3, carry=["doc_id"])
    return mix.select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality probability of every document, from a model of the labels not held out."""
    docs = read(spark, data_dir, "documents")
    model = quality.train(docs, read(spark, data_dir, "labels"))
    return quality.scored(docs, model, ["doc_id"]).select(
        "doc.doc_id",
        held_out("doc.doc_id").alias("held_out"),
        "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def phrase_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrase fingerprints of every document and of its edited text."""
    return phrases.phrase_fingerprints(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from documents not held out."""
    docs = read(spark, data_dir, "documents")
    found = language.identify(docs, language.train(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal up to white space."""
    return exact_dedup.duplicate_groups(read(spark, data_dir, "documents"))


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each text filter removes from each source at its place in every order of filters."""
    classes = audit.failed_filters(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return audit.filter_steps(classes, "ABCDE")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document among 40, and among 41 if one is added."""
    tree = sharding.even_tree(40)
    placed = sharding.placed_documents(read(spark, data_dir, "documents"), tree, sharding.with_new_shard(tree))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long"), "grown_shard"
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings grouped around 40 centroids, with exact integer distances."""
    return centroids.clustered_vectors(read(spark, data_dir, "embeddings"))

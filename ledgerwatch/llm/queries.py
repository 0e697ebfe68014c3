"""Jobs over a folder of corpus tables: one function ``(spark, tables_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import alignment, contamination, jaccard, mixing, packing, quality, repeats, sharding, toxicity, vectors
from ledgerwatch.llm.statistics import with_statistics
from ledgerwatch.session import fresh_dir

TOKENIZER = "word_bpe_49k.json"
FOLDS = 5
GOOD = 0.3
"""Least quality score of a document worth keeping."""


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Rows that no model learns from: a fifth of the documents, by the CRC-32 of the id's text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents, write the packed id blocks and read each document's ids back from them."""
    path = fresh_dir(spark, "tokens")
    packing.write_tokens(table(spark, tables_dir, "documents"), tokenizer_path(), path)
    return packing.read_documents(spark, path)


def scored_quality(labels: DataFrame, documents: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and a quality ``score``, by rules fitted on the labels outside the held-out fold."""
    sample = F.broadcast(quality.label_sample(labels.where(~held_out()), "quality"))
    rules = quality.fit_rules(with_statistics(documents.select("doc_id", "text").join(sample, "doc_id"), ["label"]))
    return with_statistics(documents, keep).select(*keep, rules.score().alias("score"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by a sparse rule ensemble."""
    scored = scored_quality(table(spark, tables_dir, "labels"), table(spark, tables_dir, "documents"), ["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with the sentences that cause it."""
    documents = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").where(~held_out())
    sample = quality.label_sample(labels, "toxic", toxicity.MOST_LABELS)
    model = toxicity.fit_toxicity(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    scored = toxicity.score_toxicity(documents, model, ["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_sentences")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix_sources(table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return contamination.contained_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return jaccard.jaccard_classes(table(spark, tables_dir, "documents"))


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return vectors.near_vectors(table(spark, tables_dir, "embeddings"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the 50-byte strings that documents before them have too."""
    return repeats.remove_repeats(table(spark, tables_dir, "documents")).drop("spans")


def even_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of as many documents each."""
    return sharding.sharded_documents(table(spark, tables_dir, "documents"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in every document."""
    return alignment.aligned_documents(table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"),
                                       tokenizer_path("piece_bpe_32k.model"))

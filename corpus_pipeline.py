"""From raw documents to token files: a corpus is cleaned, deduplicated, decontaminated, mixed and encoded.

Every stage works on the table that the stage before it stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm import queries as corpus
from ledgerwatch.llm.contamination import contained_items
from ledgerwatch.llm.jaccard import jaccard_classes
from ledgerwatch.llm.mixing import mix_sources, repeat_taken
from ledgerwatch.llm.packing import read_documents, write_tokens
from ledgerwatch.session import fresh_dir, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    A document without an id gets a negative one from its text, by which the later stages know it.
    """
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", -1 - F.pmod(F.xxhash64("text"), F.lit(1 << 62))))
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    scored = corpus.scored_quality(corpus.table(spark, sf_dir, "labels"), docs.select("doc_id", "text", others), ["row", "text"])
    return scored.where(F.col("score") >= corpus.GOOD).select("row.*", "text").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; documents without an id are not compared and stay."""
    groups = jaccard_classes(docs, k=5, least=80)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    once = Window.partitionBy("doc_id").orderBy("text")
    kept = docs.join(first, "doc_id").withColumn("_row", F.row_number().over(once)).where("_row = 1")
    return kept.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = contained_items(docs, corpus.table(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source meets its target."""
    return repeat_taken(docs, mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files; returns each document's place, length and checksum as read back from them."""
    path = fresh_dir(spark, "tokens")
    write_tokens(docs, corpus.tokenizer_path(), path)
    return read_documents(spark, path)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_copy),
    ("benchmark decontamination", drop_leaks),
    ("mixing sources to target weights", mix),
    ("token-ID output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = corpus.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

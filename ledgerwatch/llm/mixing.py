"""Mixing sources to target weights with weighted sampling without replacement.

Every source gets a target in words.  Whole passes over a source come first; the rest of its target
is filled with documents in the order of their exponential keys ``-ln(u) / weight`` (Efraimidis and
Spirakis), so a document of twice the quality weight is twice as likely to come early.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.columns import TEXT, with_computed
from ledgerwatch.llm.words import NO_LETTER, located_words, text_bytes
from ledgerwatch.session import stored

BUCKET_ROWS = 2_000
"""Expected documents in one sorted group; a large source has many groups."""


def document_sizes(documents: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The columns ``keep``, the ``size`` of each text in words and its quality ``weight``.

    The weight is the share of letters and digits among the bytes that are not white space, one
    hundredth at least.  A null or empty text has the size 0.
    """
    def measure(rows: pa.RecordBatch) -> list[pa.Array]:
        data, bounds = text_bytes(rows.column(TEXT))
        _, starts, lengths = located_words(data, bounds)
        owner = np.searchsorted(bounds, starts, side="right") - 1
        n = len(bounds) - 1
        letters = np.diff(np.concatenate([[0], np.cumsum(~NO_LETTER[data])])[bounds])
        filled = np.bincount(owner, weights=lengths, minlength=n)
        return [pa.array(np.bincount(owner, minlength=n).astype(np.int64)),
                pa.array(np.maximum(letters / np.maximum(filled, 1), 0.01))]

    return with_computed(documents, keep, "size bigint, weight double", measure)


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3.0, 1.0, 2.0), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """One row a source: ``source_no, source, n_docs, source_size, target``.

    Sources in code point order, null last, weigh ``weights`` in turn and split ``share`` of all
    words.  No target exceeds ``most`` times its source's size; what a source cannot take goes to
    the others by weight, until none is above its limit.
    """
    # One row a source from here on, so the windows over all of them stay small.
    sources = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = (sources.withColumn("source_no", F.row_number().over(order) - 1)
               .withColumn("_w", F.get(cycle, F.col("source_no") % len(weights)))
               .withColumn("_cap", most * F.col("source_size")))
    # Sources reach their limit in the order of limit / weight.  The common level is the budget left
    # by those already full over the weight of the rest, at the first source that stays below.
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_need = Window.orderBy(F.col("_cap") / F.col("_w"), "source_no")
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
             / (F.sum("_w").over(everything) - F.coalesce(F.sum("_w").over(before), F.lit(0.0))))
    sources = (sources.withColumn("_level", level)
               .withColumn("_level", F.when(F.col("_cap") / F.col("_w") > F.col("_level"), F.col("_level")))
               .withColumn("_level", F.max("_level").over(everything)))
    return sources.select("source_no", "source", "n_docs", "source_size",
                          F.least("_cap", F.coalesce(F.col("_level") * F.col("_w"), F.col("_cap"))).alias("target"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (3.0, 1.0, 2.0), share: float = 1.5,
                most: float = 2.0, seed: int = 1) -> DataFrame:
    """How often the mix takes each of ``documents(doc_id, text, source)``.

    Returns ``doc_id, source, size, source_size, target, copies, taken``; ``taken`` is ``copies``
    times ``size``.  The document at the border of a target is taken when at least half of it fits.
    Rows that share a ``doc_id`` count one by one, and equal rows may differ in ``copies``.  The same
    rows give the same mix, however they are stored.
    """
    sizes = stored(document_sizes(documents, ["doc_id", "source"]), "document-sizes")
    sources = source_targets(sizes, weights, share, most)
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("size")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = (sizes.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .drop("_source").withColumn("_key", -F.log(u) / F.col("weight"))
            # Groups by ranges of the key: about as many rows in each, and whole groups follow each other.
            .withColumn("_bucket", F.floor((1 - F.exp(-F.col("_key"))) * F.ceil(F.col("n_docs") / BUCKET_ROWS))))
    buckets = rows.groupBy("source_no", "_bucket").agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy("source_no").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("source_no", "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = (Window.partitionBy("source_no", "_bucket").orderBy("_key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    middle = F.col("_before") + F.col("_upto") - F.col("size") / 2
    return (rows.withColumn("_upto", F.sum("size").over(inside)).join(buckets, ["source_no", "_bucket"])
            .withColumn("_passes", passes)
            .withColumn("copies", (F.col("_passes") + F.when(
                middle <= F.col("target") - F.col("_passes") * F.col("source_size"), 1).otherwise(0)).cast("int"))
            .withColumn("copies", F.least(F.col("copies"), F.lit(int(-(-most // 1)))))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def repeat_taken(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``documents`` as often as the mix takes them; documents without an id are left out."""
    taken = mix.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    return (documents.join(taken.where("_copies > 0"), "doc_id")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*documents.columns))

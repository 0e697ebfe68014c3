"""Groups of documents with nearly the same word shingles: a T-occurrence search over inverted lists.

Two documents link when their shingle sets have a Jaccard similarity of at least ``least`` percent,
so they share ``T = least * (a + b) / (100 + least)`` shingles at their sizes ``a`` and ``b``.  The
search follows DivideSkip:

* Every document puts its smallest shingle hashes into inverted lists, enough of them that linked
  documents meet in several lists.
* Short lists are merged (the sort-merge join does it) and shared entries counted.  Long lists are
  skipped: a document may miss as many lists as it has entries to spare.
* Pairs that can still reach ``T`` are decided by binary probes of one full set into the other.

Equal sets are one class from the start.  Documents with more long lists than they can spare are
mostly members of large families of near copies.  Those are first linked to one member each, found
by min-hashes; their long lists are merged only between documents that are still apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.components import components
from ledgerwatch.llm.words import mix, shingle_sets, slices
from ledgerwatch.session import stored

LONG_LIST = 64
"""A list with more documents is long."""
BANDS, BAND_HASHES = 6, 3

_SIGNATURE = "doc_id bigint, n bigint, key_a bigint, key_b bigint, low array<bigint>, bands array<bigint>"


def _least_shared(n, least: int):
    """Shingles that a document of ``n`` shares with any document it links to, at least."""
    return -(-least * n // 100)


def _spare(n, least: int):
    """Entries in the lists beyond those needed to meet a linked document once."""
    return (n - _least_shared(n, least)) // 2 + 8


def _signatures(documents: DataFrame, k: int, least: int) -> DataFrame:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = mix(np.arange(1, BANDS * BAND_HASHES + 1, dtype=np.uint64))[:, None]
        for batch in batches:
            for rows in slices(batch, "text"):
                sets = shingle_sets(rows.column("text"), k)
                n = np.array([len(s) for s in sets], np.int64)
                low = n - _least_shared(n, least) + 1 + _spare(n, least)
                bands = []
                for s in sets:
                    # Min-hashes of the set's smallest hashes in each residue class, combined by threes.
                    least_of = np.full(BANDS * BAND_HASHES, np.iinfo(np.uint64).max)
                    group = (s % np.uint64(BANDS * BAND_HASHES)).astype(np.int64)
                    found, first = np.unique(group, return_index=True)
                    least_of[found] = s[first]
                    mixed = mix(least_of[:, None] ^ steps).reshape(BANDS, BAND_HASHES)
                    bands.append(mixed.sum(axis=1).view(np.int64) if len(s) else np.zeros(0, np.int64))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(n),
                     pa.array(np.array([s.sum() for s in sets], np.uint64).view(np.int64)),
                     pa.array(np.array([mix(s).sum() for s in sets], np.uint64).view(np.int64)),
                     pa.array([s[:m].view(np.int64) for s, m in zip(sets, low.tolist())], pa.list_(pa.int64())),
                     pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "n", "key_a", "key_b", "low", "bands"])

    return documents.select("doc_id", "text").mapInArrow(compute, _SIGNATURE)


def _needed(a: Column, b: Column, least: int) -> Column:
    return F.ceil(least * (a + b) / (100 + least))


def _sizes_fit(a: str, b: str, least: int) -> Column:
    return 100 * F.least(a, b) >= least * F.greatest(a, b)


def _meetings(entries: DataFrame, least: int) -> DataFrame:
    """Pairs of documents that meet in the short lists often enough to reach the needed overlap.

    ``entries(token, doc, n, skipped, rest)``: ``skipped`` counts the document's entries in long lists,
    ``rest`` its shingles outside all lists.
    """
    left, right = (entries.select("token", *[F.col(c).alias(f"{c}_{side}") for c in entries.columns if c != "token"])
                   for side in "ab")
    met = left.join(right, "token").where((F.col("doc_a") < F.col("doc_b")) & _sizes_fit("n_a", "n_b", least))
    most = (F.count(F.lit(1)) + F.least(F.first("skipped_a"), F.first("skipped_b"))
            + F.greatest(F.first("rest_a"), F.first("rest_b")))
    return (met.groupBy("doc_a", "doc_b").agg(most.alias("_most"), _needed(F.first("n_a"), F.first("n_b"), least).alias("_t"))
            .where("_most >= _t").select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")))


def _still_apart(sets: DataFrame, groups: DataFrame, least: int) -> DataFrame:
    """Candidate pairs ``a, b`` of different groups among documents ``(doc, shingles)``.

    Each document enters its shortest lists: one more than a document linked to it may miss, so linked
    documents meet.  At the sizes of a pair fewer may be missed, so it has to meet early on both sides.  Lists with documents of one group only are dropped before the merge.
    """
    entries = sets.select("doc", F.explode("shingles").alias("token"))
    lengths = entries.groupBy("token").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    ranked = F.array_sort(F.collect_list(F.struct(F.coalesce("length", F.lit(1)).alias("length"), "token")))
    n = F.size("_lists")
    entered = (entries.join(lengths, "token", "left").groupBy("doc").agg(ranked.alias("_lists"))
               .select("doc", n.alias("n"), F.posexplode(F.slice("_lists", F.lit(1), n - F.ceil(least * n / 100).cast("int") + 1)))
               .where("col.length > 1").select("doc", "n", F.col("pos").alias("place"), F.col("col.token").alias("token"))
               .join(groups.withColumnRenamed("node", "doc"), "doc", "left")
               .withColumn("group", F.coalesce("component_id", "doc")))
    mixed = entered.groupBy("token").agg(F.min("group").alias("_x"), F.max("group").alias("_y")).where("_x <> _y")
    entered = entered.join(mixed, "token", "left_semi")
    left, right = (entered.select("token", *[F.col(c).alias(f"{c}_{side}") for c in ("doc", "n", "place", "group")]) for side in "ab")
    needed = _needed(F.col("n_a"), F.col("n_b"), least)
    in_reach = (F.col("place_a") <= F.col("n_a") - needed) & (F.col("place_b") <= F.col("n_b") - needed)
    return (left.join(right, "token")
            .where((F.col("doc_a") < F.col("doc_b")) & (F.col("group_a") != F.col("group_b")) & in_reach)
            .select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")).distinct())


def _verified(pairs: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    """The pairs whose full sets reach the similarity, by binary probes of the smaller set into the larger."""
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = (v.values.to_numpy().view(np.uint64) for v in (x, y))
                x, y = (x, y) if len(x) <= len(y) else (y, x)
                shared = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                keep.append(100 * shared >= least * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(keep, pa.bool_())) for c in "ab"],
                                             names=["a", "b"])

    of = [sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab"]
    return pairs.join(of[0], "a").join(of[1], "b").mapInArrow(probe, "a bigint, b bigint")


def jaccard_classes(documents: DataFrame, k: int = 4, least: int = 85) -> DataFrame:
    """The near-duplicate group of each of ``documents(doc_id, text)``.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct runs of ``k`` words; a shorter
    text has one, a text without words none) and ``component_id``, the smallest id that links reach.
    Texts without words link with nothing.  Rows that share a ``doc_id`` are one document with the
    links of all its texts; a null ``doc_id`` gets a null component.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string").alias("text"))
    signatures = stored(_signatures(texts, k, least), "signatures")
    classes = stored(signatures.where("n > 0 and doc_id is not null").groupBy("n", "key_a", "key_b")
                     .agg(F.min("doc_id").alias("doc"), F.min_by(F.struct("low", "bands"), "doc_id").alias("_s"))
                     .select("key_a", "key_b", "n", "doc", "_s.low", "_s.bands"), "classes")

    tokens = classes.select("doc", "n", F.size("low").alias("listed"), F.explode("low").alias("token"))
    lengths = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    shared = stored(tokens.join(lengths, "token"), "lists")
    long = F.sum((F.col("length") > LONG_LIST).cast("int"))
    smallest = F.ceil(least * F.col("n") / 100)
    spare = F.least(F.floor((smallest - F.ceil(least * smallest / 100)) / 2) + 8, smallest - 1)
    skipping = shared.groupBy("doc", "n").agg(long.alias("skipped")).where("skipped > 0")
    crowded = stored(skipping.where(F.col("skipped") > spare).select("doc", "n", "skipped"), "crowded")
    short = (shared.where(F.col("length") <= LONG_LIST).join(skipping, ["doc", "n"], "left")
             .select("token", "doc", "n", F.coalesce("skipped", F.lit(0)).alias("skipped"),
                     (F.col("n") - F.col("listed")).alias("rest")))

    bands = classes.select("doc", "n", F.explode("bands").alias("band"))
    leaders = (bands.groupBy("band").agg(F.min(F.struct("doc", "n")).alias("_first"), F.count(F.lit(1)).alias("_n"))
               .where("_n > 1").select("band", F.col("_first.doc").alias("a"), F.col("_first.n").alias("n_a")))
    stars = (bands.join(leaders, "band").where((F.col("doc") > F.col("a")) & _sizes_fit("n", "n_a", least))
             .select("a", F.col("doc").alias("b")))
    pairs = stored(_meetings(short, least).unionByName(stars).distinct(), "candidates")

    # Stored, so that its size is known: texts only move where the ids are too many to send to them.
    wanted = stored(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).union(crowded.select("doc")).distinct(),
                    "wanted")
    sets = stored(texts.join(wanted, "doc_id", "left_semi").mapInArrow(_full_sets(k), "doc_id bigint, shingles array<bigint>"), "sets")
    copies = signatures.join(classes.select("key_a", "key_b", "n", F.col("doc").alias("a")), ["key_a", "key_b", "n"]) \
        .select("a", F.col("doc_id").alias("b"))
    links = stored(_verified(pairs, sets, least), "verified")
    groups = stored(components(links), "groups")

    crowd = sets.join(crowded.select(F.col("doc").alias("doc_id")).distinct(), "doc_id").withColumnRenamed("doc_id", "doc")
    rest = stored(_still_apart(crowd, groups, least), "rest")
    links = links.unionByName(_verified(rest, sets, least))
    groups = components(links.unionByName(copies))
    return (signatures.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def _full_sets(k: int) -> callable:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                sets = shingle_sets(rows.column("text"), k)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                                                 names=["doc_id", "shingles"])
    return compute

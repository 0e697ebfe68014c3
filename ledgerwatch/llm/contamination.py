"""Benchmark items inside documents: containment search with size-partitioned MinHash sketches.

The containment of an item in a document is the share of the item's distinct word shingles that the
document has.  Items are partitioned by their number of shingles.  Each has a bottom sketch: its
``k`` smallest shingle hashes, where ``k`` is one more than an item of the partition may miss and
still reach the threshold.  An item that reaches it therefore shares at least one sketch hash with
the document, however long that is; plain MinHash signatures of a short item and a long document
would almost never agree.  Candidates are verified by counting all shingles of the item.

An item with fewer words than a shingle is searched for with shingles of its own length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.words import shingle_hashes, shingle_sets, slices, text_bytes, word_hashes

BLOCK_SHINGLES = 1_000_000
"""Item shingles searched for in one pass over the documents: what each task holds in memory (about 30 MB)."""

_ITEM = "item_id bigint, length int, shingles binary, n bigint"
_FOUND = "doc_id bigint, item_id bigint, n_item_shingles bigint, n_shared bigint, containment double"


class ItemIndex:
    """Sketches and full shingle lists of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, np.ndarray]], least: float):
        items = [(i, s) for i, s in items if len(s)]
        self.ids = pa.array([i for i, _ in items], pa.int64())
        self.sizes = np.array([len(s) for _, s in items], np.int64)
        self.need = np.ceil(least * self.sizes - 1e-9).astype(np.int64)
        self.shingles = [s for _, s in items]
        partition = np.frexp(self.sizes)[1]  # sizes from 2**(p-1) to 2**p - 1
        sketches = []
        for p in np.unique(partition).tolist():
            of = np.flatnonzero(partition == p)
            k = int((self.sizes[of] - self.need[of]).max()) + 1
            sketches += [(np.sort(self.shingles[i])[:k], i) for i in of.tolist()]
        hashes = np.concatenate([s for s, _ in sketches]) if sketches else np.zeros(0, np.uint64)
        owners = np.repeat([i for _, i in sketches], [len(s) for s, _ in sketches]).astype(np.int64)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owners = hashes[order], owners[order]
        # A first test by 20 bits of the hash rules out nearly all shingles of a document.
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.hashes >> np.uint64(44)] = True

    def search(self, shingles: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(document, item, shared shingles) for every document and item that reach the threshold."""
        if not len(self.hashes):
            return
        maybe = np.flatnonzero(self.seen[shingles >> np.uint64(44)])
        first = np.searchsorted(self.hashes, shingles[maybe], side="left")
        counts = np.searchsorted(self.hashes, shingles[maybe], side="right") - first
        document = np.repeat(np.searchsorted(bounds, maybe, side="right") - 1, counts)
        at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)
        for pair in np.unique(document * len(self.ids) + self.owners[at]).tolist():
            d, i = divmod(pair, len(self.ids))
            shared = int(np.isin(self.shingles[i], shingles[bounds[d]:bounds[d + 1]]).sum())
            if shared >= self.need[i]:
                yield d, i, shared


def contained_items(documents: DataFrame, items: DataFrame, k: int = 5, least: float = 0.8) -> DataFrame:
    """Items of which a document has at least the share ``least``.

    ``documents(doc_id, text)`` and ``items(item_id, text)``; returns ``doc_id, item_id,
    n_item_shingles, n_shared, containment``.  Texts are compared in words with A-Z as a-z.  An item
    of fewer than ``k`` words is found wherever its words follow each other; one without words nowhere.
    Repeated rows give repeated results.  The items are a query set: they are searched for in blocks
    of bounded size, one pass over the documents each.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                words, bounds = word_hashes(*text_bytes(rows.column("text")))
                lengths = np.clip(np.diff(bounds), 1, k).astype(np.int32)
                for length in np.unique(lengths).tolist():
                    of = pa.array(lengths == length)
                    found = shingle_sets(rows.column("text").filter(of), length)
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("item_id").filter(of), pa.array(np.full(len(found), length, np.int32)),
                         pa.array([s.tobytes() for s in found], pa.binary()),
                         pa.array([len(s) for s in found], pa.int64())], names=["item_id", "length", "shingles", "n"])

    def search(indexes) -> callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in slices(batch, "text"):
                    words = word_hashes(*text_bytes(rows.column("text")))
                    for length, index in indexes.value.items():
                        found = list(index.search(*shingle_hashes(*words, length)))
                        d, i, shared = np.array(found, np.int64).reshape(-1, 3).T
                        n = index.sizes[i]
                        yield pa.RecordBatch.from_arrays(
                            [rows.column("doc_id").take(pa.array(d)), index.ids.take(pa.array(i)), pa.array(n), pa.array(shared),
                             pa.array(shared / n)], names=["doc_id", "item_id", "n_item_shingles", "n_shared", "containment"])
        return run

    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string").alias("text"))
    rows = items.select(F.col("item_id").cast("bigint"), F.col("text").cast("string").alias("text")).mapInArrow(sets, _ITEM)
    found, block, held = None, [], 0

    def passed() -> DataFrame:
        by_length = {length: ItemIndex([(i, s) for i, n, s in block if n == length], least)
                     for length in sorted({n for _, n, _ in block})}
        part = texts.mapInArrow(search(spark.sparkContext.broadcast(by_length)), _FOUND)
        return part if found is None else found.unionByName(part)

    for row in rows.toLocalIterator():
        block.append((row["item_id"], row["length"], np.frombuffer(row["shingles"], np.uint64)))
        held += row["n"]
        if held >= BLOCK_SHINGLES:
            found, block, held = passed(), [], 0
    return passed() if block or found is None else found

"""Removal of long strings that earlier documents have too, by sharded suffix arrays.

Only text that holds shared anchors is sorted.  The anchor of a string of ``length`` bytes is its 16-byte
gram with the smallest hash, so equal strings have equal anchors.  Strings that start side by side and
have the same anchor make up a piece of text.  Pieces are named by hashes: a piece that an earlier
document has too goes as a whole.  Only where an anchor has different pieces, each is fetched once, from
the first document that has it, and goes to the shard of its anchor.  A shard's suffix array, made by
induced sorting, puts equal strings side by side, and common prefixes tell them apart from others.  An
anchor with more pieces than four shards hold has its strings compared by their hashes instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.columns import TEXT, with_computed
from ledgerwatch.llm.suffixes import common_prefixes, suffix_array
from ledgerwatch.llm.words import gram_hashes, mix, slices, span_hashes, text_bytes
from ledgerwatch.session import stored

GRAM = 16
SHARD_BYTES = 1 << 19
"""Text sorted together; one anchor may have four times as much."""
SLICE_BYTES = 1 << 18
"""Text looked at together: small enough for its hashes to stay in a processor's cache."""


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:size - width], values[width - size:]) if width > size else values


class _Places(NamedTuple):
    """Pieces in a run of texts: owning row, first byte, end, hash of the anchor, name of the piece."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    name: np.ndarray


def _places(data: np.ndarray, bounds: np.ndarray, length: int) -> _Places:
    """The pieces: runs of strings that start side by side and have the same anchor, at most ``length`` of them."""
    if len(data) < length:
        return _Places(*[np.zeros(0, np.int64)] * 3, *[np.zeros(0, np.uint64)] * 2)
    anchor = _least_of(gram_hashes(data, GRAM), length - GRAM + 1)
    start = np.append(0, np.flatnonzero(anchor[1:] != anchor[:-1]) + 1)
    # No string crosses from one text into the next: there, runs end early or start late.
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    start = np.unique(np.concatenate([start, edges[edges < len(anchor)], np.maximum(edges - length + 1, 0)]))
    size = np.diff(np.append(start, len(anchor)))
    # Text that repeats itself has long runs.
    parts = -(-size // length)
    inside = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    last = np.repeat(start + size, parts)
    start = np.repeat(start, parts) + inside * length
    end = np.minimum(start + length, last) + length - 1
    owner = np.searchsorted(bounds, start, side="right") - 1
    whole = end <= bounds[owner + 1]
    start, end, owner = start[whole], end[whole], owner[whole]
    hashes = anchor[start]
    return _Places(owner, start, end, hashes, mix(span_hashes(data, start, end) ^ mix(hashes)))


def _in_row(owner: np.ndarray, name: np.ndarray) -> np.ndarray:
    """One key for a piece in a certain row."""
    return mix(name ^ mix(owner.astype(np.uint64) + np.uint64(1)))


def _listed(column: pa.ListArray) -> tuple[np.ndarray, pa.StructArray]:
    """The entries of all rows' lists, with the row of each (a null list is empty)."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(column)), sizes), column.flatten()


def _names(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def _anchor_rows(length: int) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                places = _places(*text_bytes(rows.column("text")), length)
                once = np.unique(_in_row(places.owner, places.name), return_index=True)[1]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(places.owner[once])), pa.array(places.anchor[once].view(np.int64)),
                     pa.array(places.name[once].view(np.int64))], names=["doc_id", "anchor", "name"])
    return run


def _pieces(length: int) -> callable:
    """The text of the ``wanted`` pieces of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                data, bounds = text_bytes(rows.column("text"))
                places = _places(data, bounds, length)
                keys, at = np.unique(_in_row(places.owner, places.name), return_index=True)
                row, wanted = _listed(rows.column("wanted"))
                asked = _in_row(row, _names(wanted.field("name")))
                # Rows that share an id may each have only some of the pieces.
                here = np.isin(asked, keys)
                at = at[np.searchsorted(keys, asked[here])]
                texts = [data[a:b].tobytes() for a, b in zip(places.start[at].tolist(), places.end[at].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(row[here])), pa.array(places.anchor[at].view(np.int64)),
                     pa.array(places.name[at].view(np.int64)), wanted.field("crowded").filter(pa.array(here)),
                     pa.array(texts, pa.binary())], names=["doc_id", "anchor", "name", "crowded", "piece"])
    return run


def _repeats(length: int) -> callable:
    """Per distinct piece: the ranges covered by strings that a document before its first one has as well."""
    def run(table: pa.Table) -> pa.Table:
        first = table.column("doc_id").to_numpy()
        texts = table.column("piece").to_pylist()
        text = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
        bounds = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
        order = suffix_array(text, length)
        piece = np.repeat(np.arange(len(texts)), np.diff(bounds))[order]
        whole = order + length < bounds[piece + 1]
        order, piece = order[whole], piece[whole]
        new = common_prefixes(text, order, length)[order] < length
        new[:1] = True
        runs = np.flatnonzero(new)
        least = np.repeat(np.minimum.reduceat(first[piece], runs), np.diff(np.append(runs, len(order))))
        starts = np.sort(order[least < first[piece]])
        # Strings of different pieces start more than a length apart.
        gaps = np.diff(starts) > length
        a, b = starts[np.append(True, gaps)[:len(starts)]], starts[np.append(gaps, True)[:len(starts)]] + length
        piece = np.searchsorted(bounds, a, side="right") - 1
        return pa.table({"doc_id": first[piece], "name": table.column("name").to_numpy()[piece],
                         "a": (a - bounds[piece]).astype(np.int32), "b": (b - bounds[piece]).astype(np.int32)})
    return run


def _strings(length: int) -> callable:
    """Hash and start of every string of ``length`` bytes in the pieces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("piece").to_pylist()
            data = np.frombuffer(b"".join(texts), np.uint8)
            sizes = np.array([len(t) for t in texts], np.int64)
            runs = np.maximum(sizes - length + 1, 0)
            row = np.repeat(np.arange(len(texts)), runs)
            start = np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs)
            at = start + (np.cumsum(sizes) - sizes)[row]
            yield pa.RecordBatch.from_arrays(
                [pa.array(span_hashes(data, at, at + length).view(np.int64)), batch.column("doc_id").take(pa.array(row)),
                 batch.column("name").take(pa.array(row)), pa.array(start.astype(np.int32))],
                names=["string", "doc_id", "name", "a"])
    return run


def _gone(data: np.ndarray, bounds: np.ndarray, removed: pa.ListArray, length: int) -> np.ndarray:
    """Which bytes go, given the ranges to remove of each row's pieces."""
    row, ranges = _listed(removed)
    if not len(row):
        return np.zeros(len(data), bool)
    places = _places(data, bounds, length)
    keys = _in_row(places.owner, places.name)
    order = np.argsort(keys)
    asked = _in_row(row, _names(ranges.field("name")))
    low, high = (np.searchsorted(keys, asked, side=side, sorter=order) for side in ("left", "right"))
    times = high - low
    which = np.repeat(np.arange(len(asked)), times)
    at = order[np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times) + low[which]]
    a, b = (ranges.field(c).to_numpy(zero_copy_only=False)[which] for c in "ab")
    n = len(data) + 1
    depth = (np.bincount(places.start[at] + a, minlength=n)
             - np.bincount(np.minimum(places.start[at] + b, places.end[at]), minlength=n))
    return np.cumsum(depth)[:-1] > 0


def remove_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """What is left of each of ``documents(doc_id, text)`` without strings that a smaller id has too.

    Texts are UTF-8 bytes.  Every byte goes that is covered by a string of ``length`` bytes which also
    starts in a document with a smaller ``doc_id``; strings are judged on the input.  Returns ``doc_id,
    n_bytes, n_removed, n_spans`` (maximal removed runs), ``kept_sha256`` and ``spans``.  A null text is
    empty.  Rows without an id lose nothing and count for no other; rows of the same id do not affect
    each other.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string").alias("text"))
    found = texts.where("doc_id is not null").mapInArrow(_anchor_rows(length), "doc_id bigint, anchor bigint, name bigint")
    # An anchor that occurs once is in one document; the rest are told apart by their pieces below.
    shared = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("anchor")
    found = stored(found.join(shared, "anchor"), "shared-anchors")
    names = stored(found.groupBy("anchor", "name").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")),
                   "piece-names")

    # A piece can only share strings with other pieces of its anchor.
    several = (names.groupBy("anchor").agg(F.count(F.lit(1)).alias("_n"), F.min("first").alias("_a"), F.max("first").alias("_b"))
               .where("_a < _b").select("anchor", (F.col("_n") > 4 * SHARD_BYTES // (2 * length)).alias("crowded")))
    # A document has at most as many pieces as bytes, so its list stays within the size of its text.
    wanted = (names.join(several, "anchor").groupBy(F.col("first").alias("doc_id"))
              .agg(F.collect_list(F.struct("name", "crowded")).alias("wanted")))
    pieces = stored(texts.join(wanted, "doc_id").mapInArrow(
        _pieces(length), "doc_id bigint, anchor bigint, name bigint, crowded boolean, piece binary"), "pieces")
    size = pieces.agg(F.coalesce(F.sum(F.length("piece")), F.lit(0))).first()[0]
    sorted_out = (pieces.where("not crowded").withColumn("shard", F.pmod("anchor", F.lit(1 + size // SHARD_BYTES)))
                  .groupBy("shard").applyInArrow(_repeats(length), "doc_id bigint, name bigint, a int, b int"))
    strings = pieces.where("crowded").mapInArrow(_strings(length), "string bigint, doc_id bigint, name bigint, a int")
    hashed = (strings.join(strings.groupBy("string").agg(F.min("doc_id").alias("_least")), "string")
              .where("doc_id > _least").select("doc_id", "name", "a", (F.col("a") + length).alias("b")))
    copied = (found.join(names.where("first < last").select("name", "first"), "name").where("doc_id > first")
              .select("doc_id", "name", F.lit(0).alias("a"), F.lit(2 * length).alias("b")))
    # Stored, so that what was shuffled to find the ranges is gone before the texts are shuffled.
    removed = stored(copied.unionByName(sorted_out).unionByName(hashed).groupBy(F.col("doc_id").alias("_doc"))
                     .agg(F.collect_list(F.struct("name", "a", "b")).alias("removed")), "removed-ranges")

    def cut(rows: pa.RecordBatch) -> list[pa.Array]:
        out = []
        for part in slices(rows, TEXT, SLICE_BYTES):
            data, bounds = text_bytes(part.column(TEXT))
            gone = _gone(data, bounds, part.column("removed"), length)
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                text, off = data[a:b], gone[a:b]
                edges = np.flatnonzero(np.diff(np.concatenate([[0], off, [0]]))).reshape(-1, 2).tolist()
                out.append((len(text), int(off.sum()), len(edges), hashlib.sha256(text[~off].tobytes()).hexdigest(), edges))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.list_(pa.int64())))
        return [pa.array(c, k) for c, k in zip(list(zip(*out)) or [()] * 5, kinds)]

    rows = texts.join(removed, F.col("doc_id") == F.col("_doc"), "left")
    return with_computed(rows, ["doc_id"], "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, "
                                           "spans array<array<bigint>>", cut, using=["removed"])

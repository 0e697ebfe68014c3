"""Token files: ids packed at a fixed bit width, in blocks that are found by their token offset.

``write_tokens`` stores two tables in a folder.  ``blocks`` holds runs of whole documents in
ascending id order; its column ``data`` has the ids at the fewest bits that fit the vocabulary, so
id ``k`` of a block lies at bit ``k * width`` and any slice unpacks with numpy alone.  ``offsets``
has one small row a block: the number of ids before it and its first and last document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.encoding import word_encoder
from ledgerwatch.llm.words import slices, text_bytes

BLOCK_IDS = 1 << 16
"""A block ends with the document that brings it to this many ids."""

_BLOCK = "part int, block int, width int, n_ids bigint, doc_id array<bigint>, n_tokens array<bigint>, data binary"
_DOCUMENT = "part int, block int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def bit_width(vocabulary_size: int) -> int:
    """The fewest bits that hold every id below ``vocabulary_size``."""
    return max(1, int(vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids as consecutive ``width``-bit little-endian fields."""
    out = []
    for i in range(0, len(ids), 1 << 16):  # a whole number of bytes whatever the width
        part = ids[i:i + (1 << 16)].astype("<u4").view(np.uint8).reshape(-1, 4)
        out.append(np.packbits(np.unpackbits(part, axis=1, bitorder="little")[:, :width], bitorder="little").tobytes())
    return b"".join(out)


def unpack(data: bytes, width: int, first: int, count: int) -> np.ndarray:
    """Ids ``first .. first + count - 1`` of a packed run, without reading the others."""
    raw = np.frombuffer(data, np.uint8)[first * width // 8:((first + count) * width + 7) // 8]
    raw = np.concatenate([raw, np.zeros(8, np.uint8)])
    bit = np.arange(count, dtype=np.int64) * width + first * width % 8
    window = np.lib.stride_tricks.as_strided(raw.view(np.uint8), (len(raw) - 7, 8), (1, 1))[bit >> 3].copy()
    value = window.view("<u8").ravel() >> (bit & 7).astype(np.uint64)
    return (value & np.uint64((1 << width) - 1)).astype(np.uint32)


def write_tokens(documents: DataFrame, tokenizer_path: str, path: str, end_id: int = 1) -> None:
    """Encode ``documents(doc_id, text)`` and store the ids under ``path``.

    Every document ends with ``end_id``.  A null or empty text has only that id; a null ``doc_id``
    comes first; repeated ids are stored as often as they come.  Other columns are ignored.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        width, part, block = bit_width(encoder.vocabulary_size), TaskContext.get().partitionId(), 0
        docs: list[int | None] = []
        lengths: list[int] = []
        held: list[np.ndarray] = []
        n_held = 0

        def close() -> pa.RecordBatch:
            ids = np.concatenate(held)
            row = {"part": part, "block": block, "width": width, "n_ids": len(ids), "doc_id": docs[:],
                   "n_tokens": lengths[:], "data": pack(ids, width)}
            return pa.RecordBatch.from_pylist([row], schema)

        schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("width", pa.int32()), ("n_ids", pa.int64()),
                            ("doc_id", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())), ("data", pa.binary())])
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, bounds = encoder.encode(*text_bytes(rows.column("text")))
                for doc, a, b in zip(rows.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    docs.append(doc)
                    lengths.append(b - a + 1)
                    held += [ids[a:b], np.array([end_id], np.uint32)]
                    n_held += b - a + 1
                    if n_held >= BLOCK_IDS:
                        yield close()
                        block += 1
                        docs, lengths, held, n_held = [], [], [], 0
        if docs:
            yield close()

    rows = documents.select(F.col("doc_id").cast("bigint"), "text")
    in_order = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    in_order.mapInArrow(blocks, _BLOCK).write.parquet(f"{path}/blocks")
    sizes = (documents.sparkSession.read.parquet(f"{path}/blocks")
             .select("part", "block", "n_ids", F.col("doc_id")[0].alias("first_doc"),
                     F.element_at("doc_id", -1).alias("last_doc")))
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("_n"))
    # One row a partition of the writing job: a few thousand numbers at most.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_part_start"))
    earlier = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    (sizes.join(parts, "part")
     .withColumn("start", F.col("_part_start") + F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))
     .select("part", "block", "start", "n_ids", "first_doc", "last_doc").write.parquet(f"{path}/offsets"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Unpack every block: per document its place in the id stream, its length and the CRC-32 of its ids."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["data"], row["width"], 0, row["n_ids"]).astype("<u4")
                ends = np.cumsum(row["n_tokens"])
                n = len(ends)
                sums = [zlib.crc32(ids[e - k:e].tobytes()) for e, k in zip(ends.tolist(), row["n_tokens"])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * n, pa.int32()), pa.array([row["block"]] * n, pa.int32()),
                     pa.array(row["doc_id"], pa.int64()), pa.array(ends - row["n_tokens"], pa.int64()),
                     pa.array(row["n_tokens"], pa.int64()), pa.array(sums, pa.int64())],
                    names=["part", "block", "doc_id", "start", "n_tokens", "ids_crc32"])

    found = spark.read.parquet(f"{path}/blocks").mapInArrow(documents, _DOCUMENT)
    starts = spark.read.parquet(f"{path}/offsets").select("part", "block", F.col("start").alias("_before"))
    return found.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("_before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def read_ids(spark: SparkSession, path: str, start: int, count: int) -> np.ndarray:
    """The ``count`` ids from position ``start`` of the whole stream, reading only the blocks that hold them."""
    places = (spark.read.parquet(f"{path}/offsets")
              .where((F.col("start") < start + count) & (F.col("start") + F.col("n_ids") > start)))
    rows = (spark.read.parquet(f"{path}/blocks").select("part", "block", "width", "data")
            .join(F.broadcast(places), ["part", "block"]).orderBy("start").collect())
    out = [np.zeros(0, np.uint32)]
    for r in rows:
        first, last = max(start - r["start"], 0), min(start + count - r["start"], r["n_ids"])
        out.append(unpack(r["data"], r["width"], first, last - first))
    return np.concatenate(out)

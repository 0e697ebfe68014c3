"""Even shards: balance, gapless slots and limited movement."""

from __future__ import annotations

import zlib
from collections import Counter

from ledgerwatch.llm.sharding import ring, shard_rows, sharded_documents, with_point

SCHEMA = "doc_id long, text string, shard string, place string, point string"


def _check_even(rows, n_shards):
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots.get(i, [])) for i in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1


def test_documents(spark):
    texts = ["É" * (i % 9) if i % 11 else None for i in range(203)]
    documents = spark.createDataFrame([(i, t, "clash", None, None) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    rows = sharded_documents(documents).collect()
    _check_even(rows, 8)
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == \
        {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}
    assert sharded_documents(documents.limit(0)).count() == 0


def test_hot_and_null_keys_are_split(spark):
    keys = [7] * 400 + [None] * 150 + list(range(100, 250))
    rows = shard_rows(spark.createDataFrame([(k,) for k in keys], "k long"), "k", 7).collect()
    _check_even(rows, 7)
    assert Counter(r["k"] for r in rows) == Counter(keys)


def test_points_are_found_clockwise(spark):
    nodes = ring(spark, 3, 40)
    places = sorted((r["place"], r["point"]) for r in nodes.collect())
    rows = spark.range(3000).selectExpr("xxhash64(id) AS place").unionByName(nodes.select("place"))
    for r in with_point(rows, nodes).collect():
        assert r["point"] == next((n for p, n in places if p >= r["place"]), 0)


def test_one_more_shard_moves_few_rows(spark):
    keys = spark.range(20_000).withColumnRenamed("id", "k")
    before, after = ({r["k"]: r["shard"] for r in shard_rows(keys, "k", n, slack=0.05).collect()} for n in (8, 9))
    assert max(Counter(before.values()).values()) <= 20_000 / 8 * 1.05 + 1
    # A ninth shard needs a ninth of the rows; hashing by remainder would move eight ninths.
    assert sum(before[k] != after[k] for k in before) < 0.2 * len(before)

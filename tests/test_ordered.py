"""The bucketed ordered helpers agree with plain per-key computations on random rows.

Rows are made up for the test: one hot key with most rows, several small
keys, repeated times, and bucket widths small enough that many buckets are
empty or hold a single row.
"""

import random

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators.ordered import dense_index, next_value, previous_value, running_best


def _rows(seed, n=400):
    rnd = random.Random(seed)
    keys = ["HOT"] * 6 + ["a", "b", "c", None]
    return [(rnd.choice(keys), rnd.randint(0, 60), i) for i in range(n)]


@pytest.mark.parametrize("seed,width", [(1, 1), (2, 7), (3, 100)])
def test_next_and_previous(spark, seed, width):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "k string, t long, i long")
    got_next = {r["i"]: r["nx"] for r in next_value(df, ["k"], F.floor(F.col("t") / width), ["t", "i"], "i", "nx").collect()}
    got_prev = {r["i"]: r["pv"] for r in previous_value(df, ["k"], F.floor(F.col("t") / width), ["t", "i"], "i", "pv").collect()}
    by_key = {}
    for k, t, i in rows:
        by_key.setdefault(k, []).append((t, i))
    for k, items in by_key.items():
        items.sort()
        for j, (t, i) in enumerate(items):
            assert got_next[i] == (items[j + 1][1] if j + 1 < len(items) else None)
            assert got_prev[i] == (items[j - 1][1] if j > 0 else None)


@pytest.mark.parametrize("seed,width", [(4, 1), (5, 5), (6, 1000)])
def test_running_best(spark, seed, width):
    rnd = random.Random(seed)
    rows = []
    for i in range(500):
        k = rnd.choice(["HOT"] * 5 + ["x", "y"])
        t = rnd.randint(0, 80)
        if rnd.random() < 0.3:
            rows.append((k, t, 0, i, (rnd.randint(0, 50), i)))   # item with rank field r
        else:
            rows.append((k, t, 1, i, None))                      # probe
    df = spark.createDataFrame(rows, "k string, t long, side int, i long, item struct<r:long, id:long>")
    out = running_best(df, ["k"], F.floor(F.col("t") / width), ["t", "side", "i"], "item", ["r", "id"],
                       F.col("side") == 1, "best")
    got = {r["i"]: (r["best"]["id"] if r["best"] else None) for r in out.collect()}
    for k, t, side, i, _ in rows:
        if side != 1:
            continue
        earlier = [it for (k2, t2, s2, i2, it) in rows if s2 == 0 and k2 == k and (t2, 0, i2) <= (t, 1, i)]
        want = max(earlier)[1] if earlier else None
        assert got[i] == want


def test_dense_index(spark):
    rows = _rows(7, 300)
    df = spark.createDataFrame(rows, "k string, t long, i long").repartition(5)
    got = dense_index(df, ["k"], [F.floor(F.col("t") / 5)], ["t", "i"], "n").collect()
    by_key = {}
    for k, t, i in rows:
        by_key.setdefault(k, []).append((t, i))
    for r in got:
        assert sorted(by_key[r["k"]]).index((r["t"], r["i"])) == r["n"]

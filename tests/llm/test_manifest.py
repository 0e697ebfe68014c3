"""The hash tree against a plain recursion over lists."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm import manifest
from ledgerwatch.llm.manifest import checked_documents, folded, hash_tree

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, leaf string, number int, root string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _climb(nodes, fanout):
    """The last digest left, and for each node the digests (before, after) it on the way up."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, covered = [], []
        for i in range(0, len(nodes), fanout):
            run = nodes[i:i + fanout]
            for j in range(len(run)):
                for leaf in below[i + j]:
                    proofs[leaf].append(("".join(run[:j]), "".join(run[j + 1:])))
            parents.append(_hash(*run))
            covered.append(sum(below[i:i + fanout], []))
        nodes, below = parents, covered
    return nodes[0], proofs


def _tree(rows, fanout):
    """``{name: (subroot, root, proof)}`` of rows ``(group, name, leaf)``."""
    groups = sorted({r[0] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = [sorted((r for r in rows if r[0] == g), key=lambda r: r[1]) for g in groups]
    climbed = [_climb([r[2] for r in m], fanout) for m in members]
    root, above = _climb([top for top, _ in climbed], fanout)
    return {r[1]: (top, root, proof + up)
            for m, (top, proofs), up in zip(members, climbed, above) for r, proof in zip(m, proofs)}


@pytest.mark.parametrize("fanout, block", [(2, 256), (2, 4), (3, 9), (5, 256)])
def test_hash_tree(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(manifest, "BLOCK_NODES", block)
    sizes = {None: 1, "b": 2, "É": 7, "a": 90, "z": 28}
    rows = [(g, f"{g}-{i:03}", _hash(str(g), str(i))) for g, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "grp string, name string, leaf string").repartition(5)
    got = hash_tree(leaves, "grp", ["name"], fanout).withColumn("again", folded(F.col("leaf"), F.col("proof"))).collect()
    assert {r["name"]: (r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) for r in got} == _tree(rows, fanout)
    assert all(r["again"] == r["root"] for r in got)


def test_changed_documents_fail_the_check(spark):
    rows = [(i, "é" * i if i % 4 else None, None if i % 5 == 0 else "s", None if i % 3 == 0 else "en", i if i % 2 else None,
             "clash", 1, None) for i in range(40)]
    documents = spark.createDataFrame(rows + [(None,) * 8, (None,) * 8, rows[3]], SCHEMA)
    arrived = F.struct("doc_id", "source", "lang", "text", (F.col("n_chars") + F.when(F.col("doc_id") % 7 == 0, 1)
                                                            .otherwise(0)).alias("n_chars"))
    got = checked_documents(documents, arrived).collect()
    assert len(got) == len(rows) + 3
    assert {r["doc_id"] for r in got if not r["verified"]} == {7, 21, 35}
    first = next(r for r in got if r["doc_id"] == 1)
    assert first["leaf"] == _hash("1:1", "1:s", "2:en", "1:1", "2:é")
    assert checked_documents(documents.limit(0), arrived).count() == 0
    alone = checked_documents(documents.where("doc_id = 1"), arrived).first()
    assert alone["leaf"] == alone["root"] == alone["folded_root"] and alone["proof_sha256"] == _hash("")

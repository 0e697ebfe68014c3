"""A hash tree over a dataset: one root digest for all rows, and a short proof for each of them.

Every row is a leaf.  The leaves of a group are hashed in runs of ``fanout`` until one digest is left,
and the groups' digests likewise give the root.  A row's proof lists the digests beside it on the way
up, so a copy of the row can be checked against the root without the other rows.

At each level, conditional aggregates spread the children of a parent over ``fanout`` slot columns.
Hashing all slots gives the parent; all slots but a row's own are its siblings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.numbering import numbered
from ledgerwatch.session import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_NODES = 256
"""Nodes folded together in one task: their levels need a single shuffle."""

_NO_STEPS = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts end to end, as lower-case hex text."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or ``-`` when it is null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof."""
    return F.aggregate(proof, leaf, lambda node, s: digest(s["before"], node, s["after"]))


def _fold(nodes: DataFrame, most: int, fanout: int) -> DataFrame:
    """Fold the nodes of each group into one, adding its digest ``top`` and each node's ``proof``.

    ``nodes`` has the columns ``group_no, number, n_nodes, node`` (``number`` counts a group's nodes from
    0, ``n_nodes`` is their count, ``most`` at most) and any others, which stay.
    """
    levels = 1
    while fanout ** (levels + 1) <= BLOCK_NODES:
        levels += 1
    width = fanout ** levels
    rows = (nodes.withColumn("_block", F.floor(F.col("number") / width)).repartition("group_no", "_block")
            .withColumns({"top": F.col("node"), "proof": F.array().cast(_NO_STEPS)}))
    slots = [f"_slot{i}" for i in range(fanout)]
    for level in range(levels):
        if fanout ** level >= most:
            break
        child = F.floor(F.col("number") / fanout ** level)
        rows = rows.withColumns({"_slot": child % fanout, "_parent": F.floor(child / fanout)})
        run = Window.partitionBy("group_no", "_block", "_parent")
        rows = rows.withColumns({s: F.max(F.when(F.col("_slot") == i, F.col("top"))).over(run) for i, s in enumerate(slots)})
        siblings = F.struct(
            F.concat_ws("", *[F.when(F.col("_slot") > i, F.col(s)) for i, s in enumerate(slots)]).alias("before"),
            F.concat_ws("", *[F.when(F.col("_slot") < i, F.col(s)) for i, s in enumerate(slots)]).alias("after"))
        several = F.col("n_nodes") > fanout ** level
        rows = rows.withColumns({"top": F.when(several, F.sha2(F.concat_ws("", *slots), 256)).otherwise(F.col("top")),
                                 "proof": F.when(several, F.array_append("proof", siblings)).otherwise(F.col("proof"))})
    rows = rows.drop("_slot", "_parent", *slots)
    if most <= width:
        return rows.drop("_block")
    rows = stored(rows, "manifest")
    blocks = (rows.groupBy("group_no", F.col("_block").alias("number"))
              .agg(F.max("top").alias("node"), F.max(F.ceil(F.col("n_nodes") / width)).alias("n_nodes")))
    above = _fold(blocks, -(-most // width), fanout).select(
        "group_no", F.col("number").alias("_block"), F.col("top").alias("_top"), F.col("proof").alias("_above"))
    return (rows.join(above, ["group_no", "_block"])
            .withColumns({"top": F.col("_top"), "proof": F.concat("proof", "_above")}).drop("_block", "_top", "_above"))


def hash_tree(leaves: DataFrame, group: str, order: Sequence[str], fanout: int = 2) -> DataFrame:
    """Build the tree over rows with a digest ``leaf``; adds ``subroot``, ``root`` and ``proof`` to them.

    The leaves of a ``group`` are in the given order, and the groups follow each other by name, null
    first.  ``proof`` has one struct a level: the digests ``before`` and ``after`` the row's own, joined.
    Groups should be few (languages, sources); their leaves may be many.
    """
    places = numbered(leaves, [group], [*order, "leaf"], "number")
    # One row a group from here on.
    by_name = Window.orderBy(F.col("_name").asc_nulls_first())
    groups = stored(places.groupBy(F.col(group).alias("_name")).agg(F.count(F.lit(1)).alias("n_nodes"))
                    .withColumn("group_no", F.row_number().over(by_name) - 1), "manifest")
    n_groups, most = groups.agg(F.count(F.lit(1)), F.coalesce(F.max("n_nodes"), F.lit(0))).first()
    nodes = (places.join(groups, F.col(group).eqNullSafe(F.col("_name"))).drop("_name")
             .withColumn("node", F.col("leaf")))
    below = stored(_fold(nodes, most, fanout), "manifest")
    tops = below.groupBy(F.col("group_no").alias("number")).agg(F.max("top").alias("node"))
    above = _fold(tops.withColumns({"group_no": F.lit(0), "n_nodes": F.lit(n_groups)}), n_groups, fanout)
    above = above.select(F.col("number").alias("group_no"), F.col("top").alias("root"), F.col("proof").alias("_above"))
    return (below.join(above, "group_no")
            .withColumns({"subroot": F.col("top"), "proof": F.concat("proof", "_above")})
            .select(*leaves.columns, "subroot", "root", "proof"))


def checked_documents(documents: DataFrame, received: Column, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Build the manifest of ``documents`` and check the rows that arrived elsewhere against it.

    ``received`` is a struct with the same ``fields`` as they arrived; the row is ``verified`` when they
    lead to the root by the proof of the original row.  Nulls count as values of their own, rows
    that share a ``doc_id`` follow each other by digest, and other columns are ignored.
    """
    leaves = documents.select("doc_id", "lang", leaf_digest([F.col(f) for f in fields]).alias("leaf"),
                              leaf_digest([received[f] for f in fields]).alias("received_leaf"))
    tree = hash_tree(leaves, "lang", ["doc_id"])
    return (tree.withColumn("folded_root", folded(F.col("received_leaf"), F.col("proof")))
            .select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))

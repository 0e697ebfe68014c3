"""Connected components of a graph of links, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.session import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link the larger (or else the smaller) neighbours of each node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = both.join(least, "a")
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: rows ``(node, component_id)`` with the smallest node as the id.

    ``links(a, b)`` are undirected; loops, repeats and null ends are ignored.  Nodes without a link
    are not returned.  Each round is written to the shared work directory.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    state = None
    while True:
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        state = found
        links = stored(_star(_star(links, large=True), large=False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component_id")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component_id"))).distinct()

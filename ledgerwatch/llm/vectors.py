"""Near-duplicate embeddings by a subspace pigeonhole join.

Unit vectors with a cosine of at least ``c`` have a squared distance of at most ``2 - 2c``.  A random
rotation spreads that distance evenly; cut into blocks of a few dimensions, at least one block then
stays within its proportional share.  Each block is joined by range on a grid over its first two
dimensions, and the pairs that pass are verified in double precision on the whole vectors.  A pair
counts in the first block that it passes, so links are counted where they are found and never listed.

After the rotation a dimension has a standard deviation of at most about ``size ** -0.5``.  Where the
cells are not clearly narrower than that, nearly every vector is within reach of every other one, in
every block.  The vectors then form a single block and a single cell, which tests each pair only once.

A cell is cut into tiles of bounded size, and each task compares two tiles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.components import components
from ledgerwatch.session import stored

BLOCK_DIMENSIONS = 8
GRID_REACH = 0.4
"""Largest squared distance, times the dimensions, at which the grids of all blocks together test fewer
pairs than there are: about 1.28 times this product of the square of the number of vectors, against a half."""
TILE_BYTES = 8 << 20
"""Size of the vectors of a tile.  Larger tiles mean fewer copies of each vector and more memory per task."""
TESTED = 1 << 20
"""Pairs tested at once, and numbers gathered at once to verify pairs: bounds the memory of temporary arrays."""

_CELL = ["label", "size", "block", "x", "y"]


class Blocks:
    """The rotation of ``size`` dimensions, its blocks and each block's share of the squared distance."""

    def __init__(self, size: int, least: float):
        normal = np.random.default_rng(size).standard_normal((size, size))
        self.rotation = np.linalg.qr(normal)[0]
        self.gridded = (2 - 2 * least) * size < GRID_REACH
        self.width = BLOCK_DIMENSIONS if self.gridded else size
        self.first = np.arange(0, size, self.width)
        dims = np.diff(np.append(self.first, size))
        self.budget = (2 - 2 * least) * dims / size + 1e-9
        self.reach = np.sqrt(self.budget)

    def distances(self, difference: np.ndarray) -> np.ndarray:
        """Squared length of each block of rotated differences."""
        return np.add.reduceat(difference ** 2, self.first, axis=1)


def _unit(column: pa.Array, size: int) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x ** 2).sum(axis=1, keepdims=True))


def _cells(least: float) -> callable:
    """Each vector once per block in its own cell, and as a partner in the cells within reach."""
    def compute(batches):
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == size))
                blocks = Blocks(size, least)
                turned = _unit(rows.column("vector"), size) @ blocks.rotation
                for b, (first, reach) in enumerate(zip(blocks.first.tolist(), blocks.reach.tolist())):
                    at = turned[:, [first, min(first + 1, size - 1)]] / (2 * reach)
                    home = np.floor(at)
                    side = np.where(at - home < 0.5, -1, 1)
                    if not blocks.gridded:
                        home[:] = 0
                    for dx, dy in ((0, 0), (1, 0), (0, 1), (1, 1)) if blocks.gridded else ((0, 0),):
                        n = rows.num_rows
                        yield pa.RecordBatch.from_arrays(
                            [rows.column("label"), rows.column("size"), pa.array(np.full(n, b, np.int32)),
                             pa.array((home[:, 0] + dx * side[:, 0]).astype(np.int32)),
                             pa.array((home[:, 1] + dy * side[:, 1]).astype(np.int32)),
                             pa.array(np.full(n, not (dx or dy))), rows.column("vec"), rows.column("copies"),
                             rows.column("vector")], names=[*_CELL, "home", "vec", "copies", "vector"])
    return compute


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of ``n`` nodes reaches over the links ``a - b``."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _links(least: float) -> callable:
    """Links between the tiles ``low`` and ``high`` of a cell, counted for the vectors at home in the cell."""
    def compute(table: pa.Table) -> pa.Table:
        size, block, low, high = (table.column(c)[0].as_py() for c in ("size", "block", "low", "high"))
        table = table.sort_by("vec").combine_chunks()
        blocks = Blocks(size, least)
        x = _unit(table.column("vector").combine_chunks(), size)
        turned = x @ blocks.rotation
        first = blocks.first[block]
        part = turned[:, first:first + blocks.width]
        length = (part ** 2).sum(axis=1)
        home, tile = table.column("home").to_numpy(), table.column("tile").to_numpy()
        copies, vec = table.column("copies").to_numpy(), table.column("vec").to_numpy()
        counts, root = np.zeros(len(x), np.int64), np.arange(len(x))

        def compare(queries: np.ndarray, partners: np.ndarray) -> None:
            other, least_product = part[partners].T, (length[partners] - blocks.budget[block] - 1e-9) / 2
            step, most = max(1, TESTED // max(1, len(partners))), max(1, TESTED // size)
            for i in range(0, len(queries), step):
                q = queries[i:i + step]
                a, b = np.nonzero(part[q] @ other >= least_product + length[q][:, None] / 2)
                a, b = q[a], partners[b]
                if low == high:  # two vectors at home meet twice here
                    once = (a < b) | ~home[b]
                    a, b = a[once], b[once]
                for j in range(0, len(a), most):
                    link(a[j:j + most], b[j:j + most])

        def link(a: np.ndarray, b: np.ndarray) -> None:
            nonlocal root
            found = (x[a] * x[b]).sum(axis=1) >= least
            a, b = a[found], b[found]
            earliest = np.argmax(blocks.distances(turned[a] - turned[b]) <= blocks.budget, axis=1)
            a, b = a[earliest == block], b[earliest == block]
            if len(a):
                for one, other in ((a, b), (b, a)):
                    np.add.at(counts, one[home[one]], copies[other[home[one]]])
                root = _roots(len(x), root[a], root[b])[root]

        one, two = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
        compare(one[home[one]], two)
        if low != high:
            compare(one[~home[one]], two[home[two]])
        rows = np.flatnonzero((counts > 0) | (root != np.arange(len(x))))
        return pa.table({"vec": vec[rows], "n": counts[rows], "root": vec[root[rows]]})
    return compute


def near_vectors(embeddings: DataFrame, least: float = 0.93) -> DataFrame:
    """Links between ``embeddings(vec_id, embedding, label)`` of equal label with a cosine of ``least`` or more.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id that links reach) and ``kept`` (the row is that smallest one).
    Rows with a null id or label, or a vector that is null, empty, zero or not finite throughout,
    link with nothing, nor do vectors of different lengths.  Equal vectors are compared once.
    """
    rows = embeddings.select(F.col("vec_id").cast("bigint"), F.col("label").cast("string").alias("label"),
                             F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
              & F.exists("vector", lambda v: v != 0))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    classes = stored(rows.where("usable").groupBy("label", "vector")
                     .agg(F.min("vec_id").alias("vec"), F.count(F.lit(1)).alias("copies"))
                     .withColumn("size", F.size("vector")), "vectors")
    # The vectors travel with their cell, so that pairs never need a second join.
    schema = ("label string, size int, block int, x int, y int, home boolean, vec bigint, copies bigint, "
              "vector array<double>")
    cells = classes.select("label", "size", "vec", "copies", "vector").mapInArrow(_cells(least), schema)
    # One row per TILE_BYTES of vectors at most, so the list of crowded cells is small.
    tiles = F.ceil(F.col("_n") * F.col("size") * 8 / TILE_BYTES).cast("int")
    crowded = (cells.groupBy(*_CELL).agg(F.count(F.lit(1)).alias("_n")).withColumn("tiles", tiles)
               .where("tiles > 1").drop("_n"))
    tiles = F.coalesce("tiles", F.lit(1))
    tiled = (cells.join(F.broadcast(crowded), _CELL, "left")
             .withColumn("tile", F.pmod(F.xxhash64("vector"), tiles).cast("int"))
             .withColumn("_with", F.explode(F.sequence(F.lit(0), tiles - 1)))
             .withColumn("low", F.least("tile", "_with")).withColumn("high", F.greatest("tile", "_with")))
    found = stored(tiled.select(*_CELL, "low", "high", "tile", "home", "vec", "copies", "vector")
                   .groupBy(*_CELL, "low", "high")
                   .applyInArrow(_links(least), "vec bigint, n bigint, root bigint"), "vector-links")
    linked = found.groupBy("vec").agg(F.sum("n").alias("n"))
    members = (rows.where("usable").join(classes.select("label", "vector", "vec", "copies"), ["label", "vector"])
               .join(linked, "vec", "left")
               .select("vec_id", "vec", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    members = stored(members.unionByName(rows.where("not usable").select(
        "vec_id", F.lit(None).cast("bigint").alias("vec"), F.lit(0).cast("bigint").alias("n_links"))), "members")
    groups = components(found.select(F.col("vec").alias("a"), F.col("root").alias("b"))
                        .unionByName(members.select(F.col("vec").alias("a"), F.col("vec_id").alias("b"))))
    return (members.join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "vec_id"))
            .select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept")))

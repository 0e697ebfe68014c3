"""Even shards by a consistent-hash ring whose shards have a bounded load.

Every shard owns many points on a ring of hashes.  A row belongs to the next point clockwise from the
hash of its key.  A shard takes no more rows than its capacity; rows that find it full go on
clockwise to the next point whose shard has room.  So the shards are even whatever the keys, and
another number of shards moves few rows.

Points and shards are few, so the overflow is settled on the number of rows per point alone.  Rows then
look up their shard by their point and their place before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.numbering import numbered

POINTS = 128
"""Points of each shard on the ring."""
CELL_BITS = 12
"""The ring is looked up by the upper bits of a place; a cell then holds a point or none."""


def _cell(place: Column) -> Column:
    return F.shiftright(place, 64 - CELL_BITS)


def ring(spark: SparkSession, n_shards: int, points: int = POINTS) -> DataFrame:
    """The points of all shards in ring order, as ``point, place, shard``; a shard's places don't depend on the others."""
    places = spark.range(n_shards * points).select(
        F.xxhash64(F.lit("point"), "id").alias("place"), F.floor(F.col("id") / points).cast("int").alias("shard"))
    return places.withColumn("point", F.row_number().over(Window.orderBy("place", "shard")) - 1)


def with_point(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add to rows with a ``place`` the next ``point`` clockwise."""
    inside = nodes.groupBy(_cell(F.col("place")).alias("_cell")).agg(
        F.array_sort(F.collect_list(F.struct("place", "point"))).alias("_inside"))
    later = Window.orderBy("_cell").rowsBetween(1, Window.unboundedFollowing)
    half = 1 << (CELL_BITS - 1)
    # After the last point of the ring comes the first one.
    cells = (rows.sparkSession.range(-half, half).select(F.col("id").alias("_cell")).join(inside, "_cell", "left")
             .withColumn("_next", F.coalesce(F.first(F.col("_inside")[0]["point"], ignorenulls=True).over(later), F.lit(0))))
    own = F.filter("_inside", lambda p: p["place"] >= F.col("place"))
    # One row a cell, whatever the number of rows or shards.
    return (rows.withColumn("_cell", _cell(F.col("place"))).join(F.broadcast(cells), "_cell")
            .withColumn("point", F.coalesce(F.get(own, F.lit(0))["point"], F.col("_next"))).drop("_cell", "_inside", "_next"))


def bounded_loads(nodes: DataFrame, loads: DataFrame, n_shards: int, slack: float = 0.0) -> DataFrame:
    """Where the rows of each point go: runs ``point, first, n, shard, first_slot``.

    ``loads(point, n)`` counts the rows of each point.  Shards split ``1 + slack`` times all rows as their
    capacity, as evenly as whole rows allow.  A run covers a point's rows ``first .. first + n - 1``, and
    ``first_slot`` counts the rows that the shard holds before them.
    """
    load = nodes.join(loads, "point", "left").na.fill(0, ["n"])
    total = F.ceil(F.sum("n").over(Window.partitionBy()) * (1 + slack))
    room = F.floor(total / n_shards) + F.when(F.col("shard") < total % n_shards, 1).otherwise(0)
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("point")) - F.col("n")
    # A shard's own points fill it first, in ring order.
    load = (load.withColumns({"_room": room, "_before": before})
            .withColumn("own", F.greatest(F.lit(0), F.least("n", F.col("_room") - F.col("_before")))))
    point = F.struct("point", "shard", F.col("own").cast("bigint").alias("own"), (F.col("n") - F.col("own")).alias("left"))
    whole = load.agg(F.array_sort(F.collect_list(point)).alias("ring"),
                     F.sum("own").alias("_used"), F.max("_room").alias("_most"))
    free = (load.groupBy("shard").agg((F.max("_room") - F.sum("own")).cast("bigint").alias("free"))
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("shard", "free"))), lambda s: s["free"]).alias("free")))
    run = "struct<point: int, first: bigint, n: bigint, shard: int>"

    def pass_on(state: Column, p: Column) -> Column:
        """Offer what a point has left to the shards clockwise from it."""
        onward = F.array_distinct(F.transform(F.concat(
            F.filter("ring", lambda q: q["point"] > p["point"]), F.col("ring")), lambda q: q["shard"]))

        def offer(s: Column, shard: Column) -> Column:
            taken = F.least(s["left"], F.get(s["free"], shard))
            moved = F.struct(p["point"], s["first"], taken, shard).cast(run)
            return F.struct(
                F.transform(s["free"], lambda f, i: F.when(i == shard, f - taken).otherwise(f)).alias("free"),
                F.when(taken > 0, F.array_append(s["runs"], moved)).otherwise(s["runs"]).alias("runs"),
                (s["left"] - taken).alias("left"), (s["first"] + taken).alias("first"))

        start = F.struct(state["free"].alias("free"), state["runs"].alias("runs"), p["left"].alias("left"),
                         p["own"].alias("first"))
        return F.aggregate(onward, start, offer, lambda s: F.struct(s["free"].alias("free"), s["runs"].alias("runs")))

    moves = whole.crossJoin(free).select(F.inline(F.aggregate(
        F.filter("ring", lambda p: p["left"] > 0),
        F.struct(F.col("free").alias("free"), F.array().cast(f"array<{run}>").alias("runs")), pass_on,
        lambda s: s["runs"])))
    runs = load.where("own > 0").select("point", F.lit(0).cast("bigint").alias("first"), F.col("own").alias("n"), "shard")
    earlier = Window.partitionBy("shard").orderBy("point", "first").rowsBetween(Window.unboundedPreceding, -1)
    return runs.unionByName(moves).withColumn("first_slot", F.coalesce(F.sum("n").over(earlier), F.lit(0)))


def shard_rows(rows: DataFrame, key: str, n_shards: int, slack: float = 0.0, points: int = POINTS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (a row's place in its shard, from 0 without gaps).

    Without ``slack`` the shards differ by one row at most; with it, fewer rows pass on to other shards.
    Null and repeated keys share a place on the ring and still split where a shard is full.
    """
    nodes = ring(rows.sparkSession, n_shards, points)
    placed = with_point(rows.withColumn("place", F.xxhash64(key)), nodes)
    placed = numbered(placed, ["point"], ["place", key], "_number")
    runs = bounded_loads(nodes, placed.groupBy("point").agg(F.count(F.lit(1)).alias("n")), n_shards, slack)
    # At most one run for each pair of a point and a shard.
    runs = F.broadcast(runs.withColumnRenamed("point", "_point"))
    inside = (F.col("_number") >= F.col("first")) & (F.col("_number") < F.col("first") + F.col("n"))
    return (placed.join(runs, (F.col("point") == F.col("_point")) & inside)
            .withColumn("slot", F.col("first_slot") + F.col("_number") - F.col("first"))
            .select(*rows.columns, "shard", "slot"))


def sharded_documents(documents: DataFrame, n_shards: int = 8) -> DataFrame:
    """The shard of every document, with as many documents in each (one apart at most).

    ``size`` is the length of the text in UTF-8 bytes plus one, so that empty documents count too; a null
    text has the checksum of an empty one.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                            F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(rows, "doc_id", n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

"""Ordered operations per key that stay balanced when one key is hot.

A window partitioned by key alone sends all rows of a key to one task; when
one account holds a third of the log that task is a third of the job.  These
helpers partition by (key, bucket of the ordering column) instead and repair
the bucket borders with a per-(key, bucket) summary, which has at most one
row per bucket and so stays small for every key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    """Join on columns that may be null, treating nulls as equal (a null key is a group too)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in on], *[c for c in right.columns if c not in on])
    cond = None
    for c in on:
        e = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in on])


def next_value(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[str], value: str,
               out: str) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same ``keys`` in ``order``.

    ``bucket`` must be non-decreasing in ``order`` (e.g. a time or offset
    bucket of the first ordering column).  Null for the last row of a key.
    """
    keys = list(keys)
    b = "_bucket"
    rows = df.withColumn(b, bucket)
    within = Window.partitionBy(*keys, b).orderBy(*order)
    rows = rows.withColumn("_next_in", F.lead(value).over(within))
    firsts = rows.groupBy(*keys, b).agg(F.min_by(F.col(value), F.struct(*order)).alias("_first"))
    following = firsts.withColumn("_next_first", F.lead("_first").over(Window.partitionBy(*keys).orderBy(b)))
    rows = _join_null_safe(rows, following.select(*keys, b, "_next_first"), keys + [b], "left")
    return rows.withColumn(out, F.coalesce("_next_in", "_next_first")).drop(b, "_next_in", "_next_first")


def previous_value(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[str], value: str,
                   out: str) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same ``keys`` in ``order`` (numeric columns).

    The mirror image of :func:`next_value`: rows are ordered by the negated
    ordering columns and bucket, so the same border repair applies.
    """
    neg = [f"_neg{i}" for i in range(len(order))]
    rows = df
    for n, o in zip(neg, order):
        rows = rows.withColumn(n, -F.col(o))
    rows = next_value(rows, keys, -bucket, neg, value, out)
    return rows.drop(*neg)


def running_best(events: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[str], item: str,
                 rank_fields: Sequence[str], is_probe: Column, out: str,
                 probe_index: DataFrame | None = None) -> DataFrame:
    """As-of lookup: for each probe row, the best earlier item of its key.

    ``events`` mixes item rows (``item`` a non-null struct) and probe rows
    (``is_probe`` true, ``item`` null).  For each probe row, ``out`` is the item
    with the greatest ``rank_fields`` (fields of the item struct, compared in
    order) among the item rows of the same ``keys`` at or before it in
    ``order``.  Returns the probe rows only.

    The input is shuffled once, by (keys, bucket), and a running window gives
    the best item so far within each bucket.  Each probed bucket also gets
    the best item of all earlier buckets from a small per-(key, bucket)
    summary of the items, joined back to the probe rows.  ``probe_index``
    (the ``keys`` and the ordering time of every probe row, or a superset)
    tells which buckets are probed; pass a cheap source such as the raw
    log's key and timestamp columns, else it is derived from ``events``.
    """
    keys = list(keys)
    b = "_bucket"

    def rank(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.struct(*[F.col(c)[f] for f in rank_fields]))

    rows = events.withColumn(b, bucket).withColumn("_probe", is_probe)
    frame = (Window.partitionBy(*keys, b).orderBy(*[F.col(o) for o in order])
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_in", F.max_by(F.col(item), rank(item)).over(frame))
    items = (events.withColumn(b, bucket).where(~is_probe).groupBy(*keys, b)
             .agg(F.max_by(F.col(item), rank(item)).alias("_last")))
    if probe_index is None:
        probe_index = events.where(is_probe).withColumn(b, bucket)
    else:
        probe_index = probe_index.withColumn(b, bucket)
    probed = (probe_index.select(*keys, b).distinct()
              .withColumn("_last", F.lit(None).cast(items.schema["_last"].dataType)))
    earlier = (Window.partitionBy(*keys).orderBy(F.col(b), F.col("_last").isNull().desc())
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = (items.unionByName(probed)
             .withColumn("_carry", F.max_by(F.col("_last"), rank("_last")).over(earlier))
             .where(F.col("_last").isNull() & F.col("_carry").isNotNull()).select(*keys, b, "_carry"))
    probes = _join_null_safe(rows.where(F.col("_probe")).drop(item), carry, keys + [b], "left")
    best = (F.when(F.col("_in").isNull(), F.col("_carry"))
            .when(F.col("_carry").isNull(), F.col("_in"))
            .when(rank("_in") >= rank("_carry"), F.col("_in"))
            .otherwise(F.col("_carry")))
    return probes.withColumn("_best", best).drop(b, "_probe", "_in", "_carry").withColumnRenamed("_best", out)


def dense_index(df: DataFrame, group: Sequence[str], bucket: Sequence[Column], order: Sequence[str], out: str) -> DataFrame:
    """Number rows 0, 1, 2, ... within each ``group``, by ``bucket`` and then ``order``.

    ``bucket`` cuts a group into parts of bounded size by the data alone, such as ranges of the first
    ordering column.  Rows are numbered inside their bucket and moved up by the sizes of the buckets
    before it, so neither the number of partitions nor a rerun changes a number.
    """
    group, parts = list(group), [f"_bucket{i}" for i in range(len(bucket))]
    rows = df.withColumns(dict(zip(parts, bucket)))
    sizes = rows.groupBy(*group, *parts).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy(*parts).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    inside = Window.partitionBy(*group, *parts).orderBy(*order)
    return (_join_null_safe(rows.withColumn("_place", F.row_number().over(inside) - 1), sizes, [*group, *parts], "inner")
            .withColumn(out, F.col("_before") + F.col("_place")).drop("_place", "_before", *parts))


def sliding_totals(df: DataFrame, keys: Sequence[str], time: str, value: str, window: int) -> DataFrame:
    """Add ``n_in_window`` and ``in_window``: count and sum of ``value`` over a key's rows in the time before each row.

    The window of a row at time ``t`` holds the rows later than ``t - window`` and not later than ``t``
    (``time`` in microseconds), rows at the same time included.  Time is cut into sixtieths of the window.
    Whole parts come from a sum per key and part; only the first and the last part of a window are
    looked at row by row, so a hot key is spread over as many tasks as it has parts.
    """
    parts, keys = 60, list(keys)
    width = window // parts
    if width * parts != window:
        raise ValueError(f"the window must be a multiple of {parts} microseconds")
    bucket = F.floor(F.col(time) / width)
    sums = df.groupBy(*keys, bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_sum"))
    # Rows leave the window one window later: there, a copy of each tells what is still inside.
    leaving = df.select(*keys, (F.col(time) + window).alias(time), F.col(value).alias("_old"))
    rows = (df.unionByName(leaving, allowMissingColumns=True).withColumn("_bucket", bucket)
            .withColumn("_own", F.col("_old").isNull()))
    # Rows after one are those before it in falling order: Spark adds up a frame that only grows, row by row.
    upto = Window.partitionBy(*keys, "_bucket").orderBy(time).rangeBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(*keys, "_bucket").orderBy(F.col(time).desc()).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({
        "_n_near": F.count_if("_own").over(upto) + F.coalesce(F.count_if(~F.col("_own")).over(after), F.lit(0)),
        "_near": F.coalesce(F.sum(F.when(F.col("_own"), F.col(value))).over(upto), F.lit(0.0))
        + F.coalesce(F.sum("_old").over(after), F.lit(0.0))}).where("_own")
    between = Window.partitionBy(*keys).orderBy("_bucket").rangeBetween(1 - parts, -1)
    sums = sums.withColumns({"_n_between": F.coalesce(F.sum("_n").over(between), F.lit(0)),
                             "_between": F.coalesce(F.sum("_sum").over(between), F.lit(0.0))}).drop("_n", "_sum")
    return (_join_null_safe(rows, sums, [*keys, "_bucket"], "inner")
            .withColumns({"n_in_window": F.col("_n_near") + F.col("_n_between"), "in_window": F.col("_near") + F.col("_between")})
            .select(*df.columns, "n_in_window", "in_window"))

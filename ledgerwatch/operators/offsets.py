"""Which records of a log were read, as ranges of offsets.

A log partition without holes needs one range however long it is, so remembering what was read
costs no more as the log grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.schemas import RECORD_ID

RANGES = "topic string, partition int, first bigint, last bigint"
WIDTH = 1 << 16
"""Offsets that one task puts in order."""

_LOG = ["topic", "partition"]


def _bucket() -> Column:
    return F.floor(F.col("offset") / WIDTH)


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges that overlap or follow each other without a hole become one."""
    before = Window.partitionBy(*_LOG).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*_LOG).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    apart = F.coalesce(F.col("first") > F.max("last").over(before) + 1, F.lit(True))
    return (ranges.withColumn("_apart", apart.cast("int")).withColumn("_run", F.sum("_apart").over(upto))
            .groupBy(*_LOG, "_run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_run"))


def offset_ranges(records: DataFrame) -> DataFrame:
    """The ranges of offsets that hold exactly the given records."""
    ids = records.select(*RECORD_ID).distinct().withColumn("_bucket", _bucket())
    place = F.row_number().over(Window.partitionBy(*_LOG, "_bucket").orderBy("offset"))
    runs = (ids.withColumn("_run", F.col("offset") - place).groupBy(*_LOG, "_bucket", "_run")
            .agg(F.min("offset").alias("first"), F.max("offset").alias("last")))
    return merged_ranges(runs.select(*_LOG, "first", "last"))


def outside(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """The records that no range covers."""
    # Only the ranges tell which buckets there are: the records, which may be costly, are computed once.
    buckets = F.sequence(F.floor(F.col("first") / WIDTH), F.floor(F.col("last") / WIDTH))
    # A bucket has one range, and one more for each of its holes.
    covered = (ranges.select(*_LOG, "first", "last", F.explode(buckets).alias("_bucket")).groupBy(*_LOG, "_bucket")
               .agg(F.collect_list(F.struct("first", "last")).alias("_ranges")))
    known = F.exists("_ranges", lambda r: (F.col("offset") >= r["first"]) & (F.col("offset") <= r["last"]))
    return (records.withColumn("_bucket", _bucket()).join(covered, [*_LOG, "_bucket"], "left").where(~F.coalesce(known, F.lit(False)))
            .select(*records.columns))

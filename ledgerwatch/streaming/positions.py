"""What a streaming job has read so far, kept beside its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators.offsets import RANGES, merged_ranges, offset_ranges, outside
from ledgerwatch.schemas import RECORD_ID
from ledgerwatch.sources import sinks
from ledgerwatch.sources.logs import distinct_records


class ReadPositions:
    """The records that batches before ``batch_id`` read, as ranges of offsets in the table ``path``.

    A log may repeat a record at any time; its offset tells that it was read.  A batch that runs again
    after a stop sees the positions from before its first run.
    """

    def __init__(self, spark: SparkSession, path: str, batch_id: int):
        self.spark, self.path, self.batch_id = spark, path, batch_id
        known = sinks.read_versions(spark, path, "batch", RANGES, before=batch_id)
        self.known = known.join(known.agg(F.max("batch").alias("batch")), "batch").drop("batch")

    def unread(self, records: DataFrame) -> DataFrame:
        """The records read for the first time, each once."""
        rows = distinct_records(records)
        return outside(rows, self.known) if self.batch_id else rows

    def advance(self, records: DataFrame) -> None:
        """Note the records of this batch as read; the last step of a batch."""
        ranges = merged_ranges(self.known.unionByName(offset_ranges(records.select(*RECORD_ID))))
        unit = self.spark.range(1).select(F.lit(self.batch_id).alias("batch"))
        sinks.write_version(ranges.withColumn("batch", F.lit(self.batch_id).cast("bigint")), self.path, "batch", unit,
                            sequence=self.batch_id)

"""Reading keyed logs stored as tables of envelope rows.

A log table holds one row per log record with the columns of a log source
(``key, value, topic, partition, offset, timestamp``).  Storage may repeat a
record; (topic, partition, offset) identifies it and copies are equal in every
column, so every reader here removes copies on those three columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.schemas import COMMITS, ENVELOPE, RECORD_ID


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a log table with the declared envelope schema (no inference)."""
    return spark.read.schema(ENVELOPE).parquet(path)


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COMMITS).parquet(path)


def stream_log(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a log stored as Parquet files.

    ``path`` is a folder of Parquet files or a single file, whatever its name.  A file stream source
    takes a plain path for a folder; a pattern may stand for either.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet"):
        folder, name = path.rsplit("/", 1)
        return reader.parquet(f"{folder}/{{{name}}}")
    return reader.parquet(path)


def spread(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Deal out the records of a log kept in few files before CPU-heavy row work (JSON decoding).

    Such a log scans as a few tasks.  A log with at least as many files as the cluster has cores is
    decoded where it is read, so that payloads are not shuffled.
    """
    spark = df.sparkSession
    if len(df.inputFiles()) >= spark.sparkContext.defaultParallelism:
        return df
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *(keys or RECORD_ID))


def as_stream(spark: SparkSession, source, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming envelope DataFrame from a folder path, or ``source`` itself when it already is one
    (for example a Kafka topic from :mod:`ledgerwatch.sources.kafka`)."""
    if isinstance(source, DataFrame):
        return source
    return stream_log(spark, source, max_files_per_trigger)


def distinct_records(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per log record: storage copies share (topic, partition, offset)."""
    return df.dropDuplicates(keys or RECORD_ID)


def distinct_stream_records(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Streaming form of :func:`distinct_records`.

    The ids of all records seen are state and never expire: a watermark would also drop first
    deliveries that are older than it, such as a log partition that is read after another.
    """
    return df.dropDuplicates(keys or RECORD_ID)


def from_start(df: DataFrame, start_offsets: Mapping[int, int] | None) -> DataFrame:
    """Records at or after a start offset per partition (all when none is given)."""
    if not start_offsets:
        return df
    cond: Column | None = None
    for part, start in start_offsets.items():
        c = (F.col("partition") == F.lit(int(part))) & (F.col("offset") >= F.lit(int(start)))
        cond = c if cond is None else cond | c
    unlisted = ~F.col("partition").isin([int(p) for p in start_offsets])
    return df.where(cond | unlisted)


def log_scan(df: DataFrame, start_offsets: Mapping[int, int] | None = None) -> DataFrame:
    """Envelope rows from the start offsets, each record once, fields untouched."""
    return distinct_records(from_start(df.select(*ENVELOPE.fieldNames()), start_offsets))


def log_head(df: DataFrame, n: int = 100, start_offsets: Mapping[int, int] | None = None) -> DataFrame:
    """The next ``n`` records in (timestamp, partition, offset) order.

    The ``n`` record ids are chosen from the narrow columns; payloads are read for them alone.
    """
    place = ["timestamp", "partition", "offset"]
    rows = from_start(df, start_offsets)
    ids = rows.select(*RECORD_ID, "timestamp").distinct().orderBy(*place).limit(n)
    found = rows.join(F.broadcast(ids.select(*RECORD_ID)), RECORD_ID, "left_semi")
    return distinct_records(found).orderBy(*place).select("key", "value", "partition", "offset", "timestamp")

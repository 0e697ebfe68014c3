"""Writers: keyed JSON logs, the alert log, the document store and keyed tables.

Every writer is idempotent for a given batch without deleting earlier output:
batches and keyed tables are written as new versions that readers switch to
once complete, and appends skip record ids already stored, so a replayed
Spark or streaming batch never duplicates rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwatch.schemas import ENVELOPE
from ledgerwatch.session import setting

ALERT_PARTITIONS = 3


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can read (no job runs)."""
    try:
        spark.read.format("binaryFile").load(path)
        return True
    except AnalysisException:
        return False


def key_partition(key: Column, n: int) -> Column:
    """Stable partition of a key in ``0 .. n-1``: the same key always lands in the same one."""
    return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")


def keyed_records(df: DataFrame, key: Column, value: Column, topic: str, n_partitions: int,
                  source: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Envelope-shaped records for a keyed log, remembering the source record ids."""
    src = [F.col(c).alias(f"source_{c}") for c in source]
    return df.select(*src, key.alias("key"), value.alias("value"), F.lit(topic).alias("topic"),
                     key_partition(key, n_partitions).alias("partition"))


COMMITS = "version bigint, sequence bigint"
OPEN_FILES = 40
"""Files that a task writes side by side, such as one a day; with more folders, it sorts the remaining rows."""


def write_version(df: DataFrame, path: str, unit: str, units: DataFrame, partition_by: Sequence[str] = (),
                  sequence: int | None = None) -> None:
    """Store new content for some units of a table (a batch, a bucket, a day), replacing what readers see of them.

    Rows go to files of their own version first.  Then one small file in ``commits`` names the version
    of every unit in ``units``; until it is there, readers keep the versions before.  An interrupted
    write is thus never seen.  Versions follow each other by ``sequence``: one more than the greatest
    committed one, or the number of the streaming batch that writes them.  Clocks play no part.  Older
    versions stay on disk.
    """
    spark, version = df.sparkSession, uuid.uuid4().int >> 65
    if sequence is None:
        sequence = 0
        if _exists(spark, f"{path}/commits"):
            committed = spark.read.schema(COMMITS).parquet(f"{path}/commits")
            sequence = 1 + committed.agg(F.coalesce(F.max("sequence"), F.lit(-1))).first()[0]
    # Without sorting, a task need not hold its rows, payloads included, in memory.
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES)):
        (df.withColumn("version", F.lit(version)).write.mode("append").partitionBy(*partition_by, unit, "version")
         .parquet(f"{path}/data"))
    (units.select(F.col(unit).cast("bigint").alias(unit), F.lit(version).alias("version"),
                  F.lit(sequence).cast("bigint").alias("sequence")).coalesce(1)
     .write.mode("append").parquet(f"{path}/commits"))


def read_versions(spark: SparkSession, path: str, unit: str, schema: str, before: int | None = None) -> DataFrame:
    """The current rows of a table written by :func:`write_version`: the columns of ``schema`` and ``unit``.

    ``before`` gives the table as it was before that sequence number, whatever was written since.
    """
    fields = StructType.fromDDL(f"{schema}, {unit} bigint, version bigint")
    if not _exists(spark, f"{path}/commits"):
        return spark.createDataFrame([], fields).drop("version")
    rows = spark.read.schema(fields).parquet(f"{path}/data")
    commits = spark.read.schema(f"{unit} bigint, {COMMITS}").parquet(f"{path}/commits")
    if before is not None:
        commits = commits.where(F.col("sequence") < before)
    current = commits.groupBy(unit).agg(F.max_by("version", F.struct("sequence", "version")).alias("version"))
    return rows.join(current, [unit, "version"]).drop("version")


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Store one batch; a batch written before is replaced, not repeated.  Read with :func:`read_versions`."""
    unit = df.sparkSession.range(1).select(F.lit(int(batch_id)).alias("batch"))
    write_version(df.withColumn("batch", F.lit(int(batch_id)).cast("bigint")), path, "batch", unit, partition_by)


def update_units(spark: SparkSession, new: DataFrame, path: str, unit: str, schema: str,
                 merge: Callable[[DataFrame], DataFrame], batch_id: int) -> None:
    """Merge the rows of a streaming batch into a stored table, unit by unit.

    ``merge`` turns the stored rows and the ``new`` ones together into the new content.  It starts from the
    table as it was before the batch, so a batch that runs again counts once.  Only the units that
    ``new`` has are read and written.
    """
    new = new.persist()
    try:
        touched = new.select(unit).distinct()
        stored = read_versions(spark, path, unit, schema, before=batch_id).join(touched, unit, "left_semi")
        merged = merge(stored.unionByName(new.select(*stored.columns)))
        write_version(merged.repartition(unit), path, unit, touched, sequence=batch_id)
    finally:
        new.unpersist()


def append_once(spark: SparkSession, df: DataFrame, path: str, ids: Sequence[str]) -> None:
    """Append rows whose ids are not stored yet (so appending the same rows twice adds nothing)."""
    ids = list(ids)
    new = df
    if _exists(spark, path):
        stored = spark.read.parquet(path).select(*ids)
        new = df.join(stored, on=ids, how="left_anti")
    new.write.mode("append").parquet(path)


def append_alerts(spark: SparkSession, alerts: DataFrame, path: str, topic: str = "suspicious_transactions",
                  value: Column | None = None) -> None:
    """Append alerts to the alert log: key unchanged, JSON value, three partitions by key."""
    from ledgerwatch.operators.fraud import alert_payload

    records = keyed_records(alerts, F.col("accountNumber"), value if value is not None else alert_payload(alerts),
                            topic, ALERT_PARTITIONS).withColumn("timestamp", F.current_timestamp())
    append_once(spark, records, path, ["source_partition", "source_offset"])


def write_keyed_log(df: DataFrame, path: str, topic: str, n_partitions: int, key: Column, value: Column,
                    mode: str = "errorifexists", bucket_width: int = 1 << 16) -> None:
    """Publish rows as a keyed JSON log folder with the envelope columns.

    Offsets are dense per log partition and follow the source record ids.  Source offsets are
    numbered in ranges of ``bucket_width``; take wider ranges where they are sparse.
    """
    from ledgerwatch.operators.ordered import dense_index

    recs = keyed_records(df, key, value, topic, n_partitions)
    ranges = [F.col("source_partition"), F.floor(F.col("source_offset") / bucket_width)]
    out = (dense_index(recs, ["partition"], ranges, ["source_offset"], "offset")
           .withColumn("timestamp", F.current_timestamp()))
    out.select(*ENVELOPE.fieldNames(), "source_partition", "source_offset").write.mode(mode).parquet(path)


def merge_latest(spark: SparkSession, changes: DataFrame, path: str, key: str, order: Sequence[str],
                 n_buckets: int = 64) -> None:
    """Merge keyed changes into a table, keeping per key the row with the greatest ``order``.

    The table is cut into hash buckets of the key; a batch reads and rewrites the buckets it touches,
    as new versions (see :func:`write_version`).  Keeping the greatest ``order`` makes the merge
    idempotent and independent of batch order.  Read the table with :func:`read_merged`.
    """
    latest = changes.withColumn("bucket", key_partition(F.col(key), n_buckets).cast("bigint"))
    touched = latest.select("bucket").distinct().checkpoint(eager=True)
    stored = read_merged(spark, path, changes.schema).join(touched, "bucket")
    both = latest.unionByName(stored.select(*latest.columns))
    merged = (both.groupBy("bucket", key).agg(F.max_by(F.struct(*changes.columns), F.struct(*order)).alias("r"))
              .select("bucket", "r.*"))
    write_version(merged.repartition("bucket"), path, "bucket", touched)


def read_merged(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The current rows of a keyed table, with their ``bucket``."""
    return read_versions(spark, path, "bucket", ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema))

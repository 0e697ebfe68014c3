"""Streaming jobs on the transaction and account logs.

* dashboard - the debit/credit share and mean amount, per hour and in total, updated every batch;
* fan-out - independent subscribers, each with its own position store;
* stream dedup - one row per transaction id over the whole stream;
* keyed tables - the account table and the transaction store kept current
  by merging each batch (greatest offset or latest record wins).

Every job takes a checkpoint folder; a restart resumes from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwatch.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, bucket, truncate
from ledgerwatch.operators import metrics as M
from ledgerwatch.operators import records as R
from ledgerwatch.schemas import RECORD_ID
from ledgerwatch.sources import logs as S
from ledgerwatch.sources import sinks
from ledgerwatch.streaming.positions import ReadPositions

HOURS = "hour_start timestamp, transactionType string, n bigint, total_amount double"
RECEIVED = "subscriber string, partition int, offset bigint"
FIRST_DELIVERIES = "transactionId string, partition int, offset bigint, timestamp timestamp, accountNumber string"
ACCOUNT_TABLE = ("accountNumber string, riskScore double, transactionLimit double, deleted boolean, offset bigint, "
                 "partition int, timestamp timestamp")
TRANSACTION_STORE = ("transactionId string, partition int, offset bigint, timestamp timestamp, accountNumber string, "
                     "amount double, transactionType string, unixTime bigint, dateTime string")


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def add_to_dashboard(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Add a batch to the hourly totals, whatever the age of its records; only the days it touches are written."""
    positions = ReadPositions(spark, f"{out_dir}/positions", batch_id)
    valid = R.valid_transactions(R.decode_transactions(batch)).select(*RECORD_ID, "timestamp", "transactionType", "amount")
    new = (positions.unread(valid).groupBy(truncate(F.col("timestamp"), MICROS_PER_HOUR).alias("hour_start"), "transactionType")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total_amount"))
           .withColumn("day", bucket(F.col("hour_start"), MICROS_PER_DAY)))

    def add(both: DataFrame) -> DataFrame:
        return both.groupBy("day", "hour_start", "transactionType").agg(
            F.sum("n").alias("n"), F.sum("total_amount").alias("total_amount"))

    sinks.update_units(spark, new, f"{out_dir}/hours", "day", HOURS, add, batch_id)
    positions.advance(batch)


def start_dashboard(spark: SparkSession, log_path: str, out_dir: str, checkpoint_dir: str,
                    available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep hourly totals by transaction type current.

    Read them with :func:`read_dashboard` or, over all hours, :func:`read_live_metrics`.
    """
    stream = S.as_stream(spark, log_path, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(lambda df, bid: add_to_dashboard(spark, df, bid, out_dir))
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now).start()


def read_dashboard(spark: SparkSession, out_dir: str) -> DataFrame:
    """Totals, means and shares of each transaction type per hour."""
    rows = sinks.read_versions(spark, f"{out_dir}/hours", "day", HOURS)
    hour = Window.partitionBy("hour_start")
    money = F.sum("total_amount").over(hour)
    return rows.select(
        "hour_start", "transactionType", "n", "total_amount", (F.col("total_amount") / F.col("n")).alias("avg_amount"),
        (F.col("n") * 100.0 / F.sum("n").over(hour)).alias("count_share_pct"),
        F.when(money != 0, F.col("total_amount") * 100.0 / money).alias("amount_share_pct"))


def read_live_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    """The debit/credit share and the mean amount over all hours."""
    return M.totals_of(sinks.read_versions(spark, f"{out_dir}/hours", "day", HOURS))


def start_subscriber(spark: SparkSession, log_path: str, name: str, out_dir: str, checkpoint_dir: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None):
    """One subscriber of a log: its own query, its own checkpoint (position store)."""
    def receive(batch: DataFrame, batch_id: int) -> None:
        positions = ReadPositions(spark, f"{out_dir}/positions", batch_id)
        rows = positions.unread(batch.select(*RECORD_ID))
        sinks.write_batch(rows.select(F.lit(name).alias("subscriber"), "partition", "offset"), f"{out_dir}/records", batch_id)
        positions.advance(batch)

    stream = S.as_stream(spark, log_path, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(receive).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start()


def read_received(spark: SparkSession, out_dir: str) -> DataFrame:
    """The records that a subscriber received."""
    return sinks.read_versions(spark, f"{out_dir}/records", "batch", RECEIVED).drop("batch")


def start_stream_dedup(spark: SparkSession, log_path: str, out_dir: str, checkpoint_dir: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None):
    """Drop repeated deliveries of a transaction id from the live stream.

    Seen ids are state for the life of the checkpoint, so a retry is dropped however late it comes.
    """
    stream = S.as_stream(spark, log_path, max_files_per_trigger)
    valid = R.valid_transactions(R.decode_transactions(stream)).where(F.col("transactionId").isNotNull())
    kept = (valid.dropDuplicates(["transactionId"])
            .select("transactionId", "partition", "offset", "timestamp", F.col("key").alias("accountNumber")))
    writer = (kept.writeStream.format("parquet").option("path", out_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    return _trigger(writer, available_now).start()


def sync_accounts_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table_dir: str,
                        quarantine_dir: str, n_buckets: int = 64) -> None:
    """Merge one batch of account changes; quarantine the invalid ones."""
    dec = S.distinct_records(R.decode_accounts(batch, keep_value=True)).persist()
    try:
        sinks.write_batch(R.rejects(dec), quarantine_dir, batch_id)
        changes = R.account_versions_of(dec).select(
            F.col("key").alias("accountNumber"),
            F.when(~F.col("deleted"), F.col("riskScore")).alias("riskScore"),
            F.when(~F.col("deleted"), F.col("transactionLimit")).alias("transactionLimit"),
            "deleted", "offset", "partition", "timestamp")
        sinks.merge_latest(spark, changes, table_dir, "accountNumber", ["offset", "partition"], n_buckets)
    finally:
        dec.unpersist()


def start_account_sync(spark: SparkSession, log_path: str, table_dir: str, quarantine_dir: str,
                       checkpoint_dir: str, available_now: bool = True, max_files_per_trigger: int | None = None,
                       n_buckets: int = 64):
    """Keep the account table current from the changelog stream (upserts and deletes).

    Deleted accounts stay in the table as markers with their offset, so an
    older change arriving later cannot bring them back; readers filter them.
    """
    stream = S.as_stream(spark, log_path, max_files_per_trigger)
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: sync_accounts_batch(spark, df, bid, table_dir, quarantine_dir, n_buckets))
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now).start()


def read_account_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return (sinks.read_merged(spark, table_dir, StructType.fromDDL(ACCOUNT_TABLE)).where(~F.col("deleted"))
            .select("accountNumber", "riskScore", "transactionLimit", "offset", "timestamp"))


STORE_COLUMNS = [c.split()[0] for c in TRANSACTION_STORE.split(", ")]


def upsert_transactions_batch(spark: SparkSession, batch: DataFrame, table_dir: str, n_buckets: int = 64) -> None:
    """Merge one batch into the transaction store: the latest record of each id wins."""
    valid = R.valid_transactions(R.decode_transactions(batch)).where(F.col("transactionId").isNotNull())
    rows = valid.select("transactionId", "partition", "offset", "timestamp", F.col("key").alias("accountNumber"),
                        "amount", "transactionType", "unixTime", "dateTime")
    sinks.merge_latest(spark, rows, table_dir, "transactionId", ["timestamp", "partition", "offset"], n_buckets)


def start_transaction_store(spark: SparkSession, log_path: str, table_dir: str, checkpoint_dir: str,
                            available_now: bool = True, max_files_per_trigger: int | None = None,
                            n_buckets: int = 64):
    """Keep the transaction store current: each batch is merged, the latest record of an id winning.

    ``n_buckets`` sets how finely the store is split; a batch rewrites only
    the buckets it touches, so size it to the store (more for larger ones)."""
    stream = S.as_stream(spark, log_path, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(lambda df, bid: upsert_transactions_batch(spark, df, table_dir, n_buckets))
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now).start()


def read_transaction_store(spark: SparkSession, table_dir: str) -> DataFrame:
    return sinks.read_merged(spark, table_dir, StructType.fromDDL(TRANSACTION_STORE)).select(*STORE_COLUMNS)

"""The continuous screening job: both logs in, an alert log that other services read, and a quarantine.

One query reads both logs.  Each batch adds its account changes to the stored versions, joins its large
transactions to the version in force, and appends the alerts.  Every table is written per
batch from what was stored before it, so a batch that runs again after a stop leaves the same rows with
the same offsets.

The version in force is, among the account's versions timed at or before the transaction, the one with the
greatest offset.  Later changes never revise an alert.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators import fraud, joins
from ledgerwatch.operators import records as R
from ledgerwatch.operators.cases import CASES, GAP_MICROS, merged_cases, single_alerts
from ledgerwatch.operators.offsets import WIDTH
from ledgerwatch.operators.ordered import dense_index
from ledgerwatch.schemas import ENVELOPE, TRANSACTION_COLUMNS
from ledgerwatch.session import stored
from ledgerwatch.sources import logs as S
from ledgerwatch.sources import sinks
from ledgerwatch.streaming.positions import ReadPositions

ALERT_TOPIC = "suspicious_transactions"
VERSIONS = ("key string, partition int, offset bigint, timestamp timestamp, deleted boolean, riskScore double, "
            "transactionLimit double")
REJECTS = "topic string, partition int, offset bigint, key string, value string, reason string"
ALERTS = ("partition int, offset bigint, timestamp timestamp, accountNumber string, transactionId string, amount double, "
          "transactionType string, unixTime bigint, dateTime string, riskScore double, isFraud boolean")
ALERT_LOG = ("source_partition int, source_offset bigint, key string, value string, topic string, partition int, "
             "offset bigint, timestamp timestamp")
CASE_BUCKETS = 64
ADDED_LATER = -1
"""Batch number of alerts that a correction adds."""
HISTORY_BATCH = 0
"""Number of the batch run that a job may go on from."""


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _as_log(alerts: DataFrame, written: DataFrame) -> DataFrame:
    """Alerts as records of the alert log, numbered on from what was ``written`` to each partition."""
    rows = alerts.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "key",
        fraud.passthrough_payload(F.col("value"), F.lit(True), F.col("riskScore")).alias("value"),
        F.lit(ALERT_TOPIC).alias("topic"), sinks.key_partition(F.col("key"), sinks.ALERT_PARTITIONS).alias("partition"),
        "timestamp")
    parts = [F.col("source_partition"), F.floor(F.col("source_offset") / WIDTH)]
    ends = written.where(F.col("topic") == ALERT_TOPIC).select("partition", (F.col("last") + 1).alias("_end"))
    return (dense_index(rows, ["partition"], parts, ["source_offset"], "_number").join(F.broadcast(ends), "partition", "left")
            .withColumn("offset", F.col("_number") + F.coalesce("_end", F.lit(0))).select(*_names(ALERT_LOG)))


def screen_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str, case_gap: int = GAP_MICROS) -> None:
    """Screen one batch of both logs (``side`` tells them apart) and bring every output up to date."""
    positions = ReadPositions(spark, f"{out_dir}/positions", batch_id)
    # Payloads are read before copies are removed: only large amounts and rejects are shuffled.
    wanted = F.col("reason").isNotNull() | (F.col("amount") > fraud.AMOUNT_LIMIT)
    txns = positions.unread(R.decode_transactions(batch.where("side = 'transaction'"), keep_value=True).where(wanted))
    changes = positions.unread(R.decode_accounts(batch.where("side = 'account'"), keep_value=True))
    txns, changes = (d.persist(StorageLevel.MEMORY_AND_DISK) for d in (txns, changes))
    try:
        rejects = [d.where("reason is not null").select(*_names(REJECTS)) for d in (txns, changes)]
        sinks.write_batch(rejects[0].unionByName(rejects[1]), f"{out_dir}/quarantine", batch_id)
        sinks.write_batch(R.account_versions_of(changes).select(*_names(VERSIONS)), f"{out_dir}/versions", batch_id)
        versions = sinks.read_versions(spark, f"{out_dir}/versions", "batch", VERSIONS).where(F.col("batch") <= batch_id)
        large = R.screenable_transactions(txns).drop("topic", "is_object", "reason")
        versions = versions.join(large.select("key").distinct(), "key", "left_semi")
        joined = joins.join_asof(large, versions, precedence="offset")
        alerts = joined.where(fraud.fraud_flag()).withColumn("isFraud", F.lit(True)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            sinks.write_batch(alerts.select(*_names(ALERTS)), f"{out_dir}/alerts", batch_id)
            sinks.write_batch(_as_log(alerts, positions.known), f"{out_dir}/log", batch_id)
            cases = single_alerts(alerts, case_gap).withColumn(
                "bucket", sinks.key_partition(F.col("accountNumber"), CASE_BUCKETS).cast("bigint"))
            sinks.update_units(spark, cases, f"{out_dir}/cases", "bucket", CASES,
                               lambda both: merged_cases(both, case_gap, ["bucket"]), batch_id)
        finally:
            alerts.unpersist()
        # What was read and written becomes known last; until then, the batch runs again from the same state.
        log = sinks.read_versions(spark, f"{out_dir}/log", "batch", ALERT_LOG).where(F.col("batch") == batch_id)
        positions.advance(batch.select(*S.RECORD_ID).unionByName(log.select(*S.RECORD_ID)))
    finally:
        txns.unpersist()
        changes.unpersist()


def _sides(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Records of both logs, told apart by ``side``."""
    rows = [log.select(*ENVELOPE.fieldNames(), F.lit(side).alias("side"))
            for log, side in ((transactions, "transaction"), (accounts, "account"))]
    return rows[0].unionByName(rows[1])


def screen_history(spark: SparkSession, transactions: DataFrame, accounts: DataFrame, out_dir: str,
                   case_gap: int = GAP_MICROS) -> None:
    """Screen stored records in one batch run, before :func:`start_alerting` goes on from its result (``after_history``)."""
    screen_batch(spark, _sides(transactions, accounts), HISTORY_BATCH, out_dir, case_gap)


def start_alerting(spark: SparkSession, transactions, accounts, out_dir: str, checkpoint_dir: str,
                   available_now: bool = True, max_files_per_trigger: int | None = None, case_gap: int = GAP_MICROS,
                   after_history: bool = False):
    """Start the job; ``transactions`` and ``accounts`` are log folders or streams of log records.

    ``after_history`` makes it go on where :func:`screen_history` ended: the accounts are known, and records
    that were screened then are passed over.
    """
    first = HISTORY_BATCH + 1 if after_history else 0
    logs = [S.as_stream(spark, source, max_files_per_trigger) for source in (transactions, accounts)]
    writer = (_sides(*logs).writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, batch_id: screen_batch(spark, df, first + batch_id, out_dir, case_gap)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts as typed rows."""
    return sinks.read_versions(spark, f"{out_dir}/alerts", "batch", ALERTS).select(*_names(ALERTS))


def read_phased_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts of a job that went on from a batch run, with the ``phase`` that raised them: history or live."""
    rows = sinks.read_versions(spark, f"{out_dir}/alerts", "batch", ALERTS)
    return rows.select(*_names(ALERTS), F.when(F.col("batch") == HISTORY_BATCH, "history").otherwise("live").alias("phase"))


def read_alert_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alert log, with the columns of any log and the transaction that each record stems from."""
    return sinks.read_versions(spark, f"{out_dir}/log", "batch", ALERT_LOG).select(*_names(ALERT_LOG))


def read_cases(spark: SparkSession, out_dir: str) -> DataFrame:
    """The review cases as of the last batch."""
    return sinks.read_versions(spark, f"{out_dir}/cases", "bucket", CASES).select(*_names(CASES))


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records of both logs that screening cannot use, unchanged, with a reason."""
    return sinks.read_versions(spark, f"{out_dir}/quarantine", "batch", REJECTS).select(*_names(REJECTS))


def correct_alerts(spark: SparkSession, out_dir: str, joined: DataFrame) -> DataFrame:
    """Bring the stored alerts in line with ``joined``: transactions with the profile that was right for them.

    Returns what was corrected: alerts to ``add``, to ``withdraw`` and to ``rescore``.  All corrections become
    visible at once, so a run that was interrupted can be repeated, and a repeated run finds nothing.
    """
    known = sinks.read_versions(spark, f"{out_dir}/alerts", "batch", ALERTS)
    right = joined.select(*TRANSACTION_COLUMNS, "riskScore", fraud.fraud_flag().alias("isFraud"))
    place = ["partition", "offset"]
    stored_rows = known.select(*place, "batch", F.struct(*[c for c in _names(ALERTS) if c not in place]).alias("old"))
    right_rows = right.select(*place, F.struct(*[c for c in _names(ALERTS) if c not in place]).alias("new"))
    is_alert = F.coalesce(F.col("new.isFraud"), F.lit(False))
    action = (F.when(F.col("old").isNull() & is_alert, "add").when(F.col("old").isNotNull() & ~is_alert, "withdraw")
              .when(F.col("old").isNotNull() & (F.col("old.riskScore") != F.col("new.riskScore")), "rescore"))
    both = stored(stored_rows.join(right_rows, place, "full").withColumn("action", action)
                  .where(F.col("old").isNotNull() | F.col("action").isNotNull())
                  .withColumn("batch", F.coalesce("batch", F.lit(ADDED_LATER).cast("bigint"))), "corrections")
    wrong = both.where("action is not null")
    touched = wrong.select("batch").distinct()
    content = (both.join(touched, "batch", "left_semi").where(~F.col("action").eqNullSafe("withdraw"))
               .select(*place, "batch", F.when(F.col("action").isNull(), F.col("old")).otherwise(F.col("new")).alias("row"))
               .select(*place, "row.*", "batch"))
    sinks.write_version(content, f"{out_dir}/alerts", "batch", touched)
    either = F.coalesce("new", "old")
    return wrong.select(*place, either["timestamp"].alias("timestamp"), either["accountNumber"].alias("accountNumber"),
                        either["amount"].alias("amount"), "action", F.col("old.riskScore").alias("stored_risk"),
                        F.col("new.riskScore").alias("right_risk"))

"""Decoding, validation and quarantine jobs for both logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.time import utc_date
from ledgerwatch.operators import records as R
from ledgerwatch.operators.changelog import version_history
from ledgerwatch.plans import tables as TB
from ledgerwatch.session import fresh_dir
from ledgerwatch.sources import sinks


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction log as typed rows with one explicit schema; unreadable parts are null."""
    return R.decoded_transaction_view(TB.decoded_transactions(spark, tables_dir))


def decode_account_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account changelog as typed versions, tombstones marked ``deleted``."""
    return R.decoded_account_view(TB.decoded_accounts(spark, tables_dir))


def validate_records(spark: SparkSession, tables_dir: str, strict: bool = False,
                     out_dir: str | None = None) -> DataFrame:
    """Quarantine transaction records screening cannot use, one reason each.

    The rejects are written to a quarantine table; ``strict`` fails the job on
    the first reject instead.
    """
    dec = TB.decoded_transactions(spark, tables_dir, keep_value=True)
    if strict:
        dec = R.fail_on_reject(dec)
    path = out_dir or f"{fresh_dir(spark, 'quarantine_transactions')}/rejects"
    sinks.append_once(spark, R.rejects(dec), path, ["partition", "offset"])
    return spark.read.parquet(path)


def validate_account_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine account changes that cannot set a profile (tombstones are not failures)."""
    path = out_dir or f"{fresh_dir(spark, 'quarantine_accounts')}/rejects"
    sinks.append_once(spark, R.rejects(TB.decoded_accounts(spark, tables_dir, keep_value=True)), path,
                      ["partition", "offset"])
    return spark.read.parquet(path)


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined records per log and reason, with their share of the log's distinct records."""
    txn = TB.decoded_transactions(spark, tables_dir).select(F.lit("transaction").alias("topic"), "reason")
    acct = TB.decoded_accounts(spark, tables_dir).select(F.lit("account_info").alias("topic"), "reason")
    both = txn.unionByName(acct)
    counts = both.groupBy("topic").agg(F.count(F.lit(1)).alias("_total"))
    per = both.where(F.col("reason").isNotNull()).groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("n"))
    return (per.join(F.broadcast(counts), on="topic")
            .select("topic", "reason", "n", (F.col("n") * 100.0 / F.col("_total")).alias("share_pct")))


def account_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily changelog activity: profile writes, deletions, rejected changes and accounts touched."""
    dec = TB.decoded_accounts(spark, tables_dir).where(F.col("key").isNotNull())
    return (dec.groupBy(utc_date(F.col("timestamp")).alias("day"))
            .agg(F.count_if(~F.col("deleted") & F.col("reason").isNull()).alias("n_profiles"),
                 F.count_if(F.col("deleted")).alias("n_tombstones"),
                 F.count_if(F.col("reason").isNotNull()).alias("n_invalid"),
                 F.countDistinct("key").alias("n_accounts")))


def account_versions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every account version with its validity interval as a table and return it."""
    path = out_dir or f"{fresh_dir(spark, 'account_versions')}/history"
    (version_history(TB.versions(spark, tables_dir))
     .select("accountNumber", "partition", "offset", "deleted", "riskScore", "transactionLimit", "valid_from",
             "valid_to", "is_current")
     .write.parquet(path))
    return spark.read.parquet(path)


# Reference SQL (DuckDB, over the raw tables) restating what each job returns.
DECODE_RECORDS_SQL = TB.with_decoded("""
SELECT "partition", "offset", "timestamp", key, is_object, transactionId, accountNumber, amount, transactionType,
       unixTime, dateTime FROM dec_txn""")

VALIDATE_RECORDS_SQL = TB.with_decoded("""
SELECT "partition", "offset", key, value, reason FROM dec_txn WHERE reason IS NOT NULL""")

DECODE_ACCOUNT_RECORDS_SQL = TB.with_decoded("""
SELECT "partition", "offset", "timestamp", key, deleted, accountNumber, riskScore, transactionLimit
FROM dec_acct WHERE key IS NOT NULL""")

VALIDATE_ACCOUNT_RECORDS_SQL = TB.with_decoded("""
SELECT "partition", "offset", key, value, reason FROM dec_acct WHERE reason IS NOT NULL""")

QUARANTINE_REPORT_SQL = TB.with_decoded("""
SELECT topic, reason, n, 100.0 * n / total AS share_pct FROM (
  SELECT 'transaction' AS topic, reason, count(*) AS n, (SELECT count(*) FROM dec_txn) AS total
  FROM dec_txn WHERE reason IS NOT NULL GROUP BY reason
  UNION ALL
  SELECT 'account_info', reason, count(*), (SELECT count(*) FROM dec_acct)
  FROM dec_acct WHERE reason IS NOT NULL GROUP BY reason)""")

ACCOUNT_CHANGE_COUNTS_SQL = TB.with_decoded("""
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       count(*) FILTER (WHERE NOT deleted AND reason IS NULL) AS n_profiles,
       count(*) FILTER (WHERE deleted) AS n_tombstones,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_invalid,
       count(DISTINCT key) AS n_accounts
FROM dec_acct WHERE key IS NOT NULL GROUP BY 1""")

ACCOUNT_VERSIONS_SQL = TB.with_decoded("""
SELECT key AS accountNumber, "partition", "offset", deleted, riskScore, transactionLimit, "timestamp" AS valid_from,
       lead("timestamp") OVER w AS valid_to, lead("timestamp") OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY key ORDER BY "timestamp", "offset", "partition")""")


def account_risk_crossings(spark: SparkSession, tables_dir: str, min_risk: float = 0.7) -> DataFrame:
    """Account changes that move an account across the risk threshold (up or down)."""
    from ledgerwatch.operators.changelog import risk_crossings

    return risk_crossings(TB.versions(spark, tables_dir), min_risk)


def late_account_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account changes recorded with a time before the account's previous change in the log."""
    from ledgerwatch.operators.changelog import late_changes

    return late_changes(TB.versions(spark, tables_dir))


ACCOUNT_RISK_CROSSINGS_SQL = TB.with_decoded("""
SELECT accountNumber, "partition", "offset", changed_at, previous_risk, risk,
       CASE WHEN risky THEN 'up' ELSE 'down' END AS direction
FROM (SELECT key AS accountNumber, "partition", "offset", "timestamp" AS changed_at,
             CASE WHEN NOT deleted THEN riskScore END AS risk,
             coalesce(NOT deleted AND riskScore >= 0.7, false) AS risky,
             lag(CASE WHEN NOT deleted THEN riskScore END) OVER w AS previous_risk,
             coalesce(lag(coalesce(NOT deleted AND riskScore >= 0.7, false)) OVER w, false) AS was_risky
      FROM versions WINDOW w AS (PARTITION BY key ORDER BY "timestamp", "offset", "partition"))
WHERE risky <> was_risky""")

LATE_ACCOUNT_CHANGES_SQL = TB.with_decoded("""
SELECT accountNumber, "partition", "offset", "timestamp", previous_offset, previous_timestamp,
       (epoch_us(previous_timestamp) - epoch_us("timestamp")) / 1e6 AS behind_seconds
FROM (SELECT key AS accountNumber, "partition", "offset", "timestamp",
             lag("offset") OVER w AS previous_offset, lag("timestamp") OVER w AS previous_timestamp
      FROM versions WINDOW w AS (PARTITION BY key ORDER BY "offset", "partition"))
WHERE "timestamp" < previous_timestamp""")

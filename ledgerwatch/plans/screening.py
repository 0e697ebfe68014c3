"""Fraud screening jobs over a folder of log tables.

Screening matches each transaction to an account profile on the exact record
key and applies the rule ``riskScore >= 0.7 AND amount > 9000``.  The replay
jobs use the profile in force at the transaction's record time; the quick
jobs use the final profile of each account.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE, utc_date
from ledgerwatch.operators import fraud, joins
from ledgerwatch.operators import records as R
from ledgerwatch.operators.changelog import current_accounts
from ledgerwatch.operators.context import recent_activity
from ledgerwatch.operators.logstats import first_delivery
from ledgerwatch.plans import tables as TB
from ledgerwatch.schemas import TRANSACTION_COLUMNS
from ledgerwatch.session import fresh_dir, stored
from ledgerwatch.sources import sinks

JOINED_COLUMNS = TRANSACTION_COLUMNS + ["riskScore", "transactionLimit", "account_offset"]
ALERT_COLUMNS = TRANSACTION_COLUMNS + ["riskScore", "isFraud"]


def join_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction with the account profile in force at its record time."""
    return joins.join_asof(TB.screenable(spark, tables_dir), TB.versions(spark, tables_dir),
                           probe_index=TB.probe_index(spark, tables_dir)).select(*JOINED_COLUMNS)


def join_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction with its account's final profile, ignoring time."""
    return (joins.join_snapshot(TB.screenable(spark, tables_dir), TB.versions(spark, tables_dir))
            .select(*TRANSACTION_COLUMNS, "riskScore", "transactionLimit"))


def fraud_rule(spark: SparkSession, tables_dir: str, min_risk: float = fraud.MIN_RISK,
               limit: float = fraud.AMOUNT_LIMIT) -> DataFrame:
    """The rule's verdict for every as-of joined transaction."""
    return fraud.apply_rule(join_asof(spark, tables_dir), min_risk, limit).select("partition", "offset", "isFraud")


def enrich_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined transactions with the account's risk score and the fraud flag (no limit)."""
    return fraud.enrich(join_asof(spark, tables_dir))


def _alerts(spark: SparkSession, tables_dir: str, min_risk=fraud.MIN_RISK, limit=fraud.AMOUNT_LIMIT,
            decoded: DataFrame | None = None) -> DataFrame:
    """Alerts under the profile in force.  Only large amounts can alert, so the
    others are dropped before the join: the ordered shuffle carries a tenth
    of the transactions."""
    large = None if isinstance(limit, Column) else F.col("amount") > F.lit(float(limit))
    dec = decoded if decoded is not None else TB.decoded_transactions(spark, tables_dir, only=large)
    txns = fraud.amount_prefilter(R.screenable_transactions(dec), limit)
    joined = joins.join_asof(txns, TB.versions(spark, tables_dir), probe_index=TB.probe_index(spark, tables_dir))
    return fraud.suspicious(fraud.enrich(joined, min_risk, limit))


def suspicious_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched transactions that the rule flags."""
    return _alerts(spark, tables_dir).select(*ALERT_COLUMNS)


def fraud_backfill(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay both logs: quarantine bad payloads, store every alert once, return the alerts.

    Writes ``quarantine/`` (rejected records of both logs with a reason) and
    ``alerts/`` (typed alert rows with the keyed JSON record) under
    ``out_dir``.  Both append only records not stored yet, so a rerun over
    the same input stores each alert once.
    """
    out = out_dir or fresh_dir(spark, "fraud_backfill")
    # The transaction log is decoded once for both outputs, keeping only what they need:
    # rejected rows with their raw values, and amounts that can alert.
    wanted = F.col("reason").isNotNull() | (F.col("amount") > fraud.AMOUNT_LIMIT)
    dec = TB.decoded_transactions(spark, tables_dir, "rejects", wanted).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        txn_rejects = R.rejects(dec).withColumn("topic", F.lit("transaction"))
        acct_rejects = R.rejects(TB.decoded_accounts(spark, tables_dir, keep_value=True)).withColumn(
            "topic", F.lit("account_info"))
        sinks.append_once(spark, txn_rejects.unionByName(acct_rejects), f"{out}/quarantine",
                          ["topic", "partition", "offset"])
        alerts = _alerts(spark, tables_dir, decoded=dec)
        sinks.append_once(spark, alerts.select(*ALERT_COLUMNS, F.col("accountNumber").alias("key"),
                                               fraud.alert_payload(alerts).alias("value")),
                          f"{out}/alerts", ["partition", "offset"])
    finally:
        dec.unpersist()
    return spark.read.parquet(f"{out}/alerts").select(*ALERT_COLUMNS)


def fraud_snapshot_screening(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Screen every transaction against the final account table and store the alerts."""
    out = out_dir or fresh_dir(spark, "fraud_snapshot_screening")
    txns = TB.screenable(spark, tables_dir, F.col("amount") > fraud.AMOUNT_LIMIT)
    alerts = fraud.suspicious(fraud.enrich(joins.join_snapshot(txns, TB.versions(spark, tables_dir))))
    sinks.append_once(spark, alerts.select(*ALERT_COLUMNS, F.col("accountNumber").alias("key"),
                                           fraud.alert_payload(alerts).alias("value")),
                      f"{out}/alerts", ["partition", "offset"])
    return spark.read.parquet(f"{out}/alerts").select(*ALERT_COLUMNS)


def screen_with_account_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule with each account's own limit (9000 when the profile has none)."""
    j = join_asof(spark, tables_dir).withColumn(
        "limit_applied", F.coalesce(F.col("transactionLimit"), F.lit(fraud.AMOUNT_LIMIT)))
    return (j.where(fraud.fraud_flag(limit=F.col("limit_applied")))
            .select("partition", "offset", "timestamp", "accountNumber", "transactionId", "amount", "transactionType",
                    "riskScore", "limit_applied"))


RISK_GRID = (0.5, 0.6, 0.7, 0.8, 0.9)
LIMIT_GRID = (5000.0, 7000.0, 9000.0, 9500.0)


def threshold_sweep(spark: SparkSession, tables_dir: str, risks=RISK_GRID, limits=LIMIT_GRID) -> DataFrame:
    """Alert counts for every (min_risk, limit) pair of a grid, in one pass over the joined rows."""
    j = join_asof(spark, tables_dir)
    pairs = [(float(r), float(lim)) for r in risks for lim in limits]
    aggs = [F.count(F.lit(1)).alias("n_screened")]
    aggs += [F.count_if(fraud.fraud_flag(r, lim)).alias(f"c{i}") for i, (r, lim) in enumerate(pairs)]
    counts = j.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(r).alias("min_risk"), F.lit(lim).alias("limit"), F.col(f"c{i}").alias("n_alerts"))
        for i, (r, lim) in enumerate(pairs)]))
    return (counts.select("n_screened", stack.alias("g")).select("g.*", "n_screened")
            .withColumn("alert_pct", F.when(F.col("n_screened") > 0, F.col("n_alerts") * 100.0 / F.col("n_screened"))
                        .otherwise(F.lit(0.0)))
            .drop("n_screened"))


def alert_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screened transactions, alerts and alert rate per UTC day."""
    j = join_asof(spark, tables_dir)
    return (j.groupBy(utc_date(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_screened"), F.count_if(fraud.fraud_flag()).alias("n_alerts"))
            .withColumn("alert_pct", F.col("n_alerts") * 100.0 / F.col("n_screened")))


def alerts_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert totals per account for case review."""
    a = _alerts(spark, tables_dir)
    return (a.groupBy("accountNumber")
            .agg(F.count(F.lit(1)).alias("n_alerts"), F.count_if(F.col("transactionType") == "DEPOSIT").alias("n_deposit_alerts"),
                 F.sum("amount").alias("total_amount"), F.max("riskScore").alias("max_risk"),
                 F.min("timestamp").alias("first_alert_ts"), F.max("timestamp").alias("last_alert_ts")))


def unmatched_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record screening skipped, with the first reason that applies.

    One as-of lookup runs over all decoded records (unusable ones included,
    which find no usable match by construction), so the log is decoded once.
    """
    dec = TB.decoded_transactions(spark, tables_dir).select("partition", "offset", "key", "amount", "timestamp",
                                                               "reason")
    looked = joins.asof_lookup(dec, TB.versions(spark, tables_dir), probe_index=TB.probe_index(spark, tables_dir))
    why = (F.when(F.col("reason").isNotNull(), "invalid")
           .when(F.col("key").isNull(), "null_key")
           .when(F.col("account").isNull(), "no_account")
           .when(F.col("account.deleted"), "deleted"))
    return (looked.withColumn("why", why).where(F.col("why").isNotNull())
            .select("partition", "offset", "key", "amount", "timestamp", F.col("why").alias("reason")))


def snapshot_asof_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose verdict differs between the final profile and the profile in force."""
    txns = TB.screenable(spark, tables_dir).select("partition", "offset", "key", "amount", "timestamp")
    ver = TB.versions(spark, tables_dir)
    looked = joins.asof_lookup(txns, ver, probe_index=TB.probe_index(spark, tables_dir)).withColumn(
        "asof_risk", F.when(~F.col("account.deleted"), F.col("account.riskScore"))).drop("account")
    both = looked.join(joins.final_profiles(ver).select("key", F.col("riskScore").alias("snapshot_risk")),
                       on="key", how="left")
    snap = fraud.fraud_flag(risk="snapshot_risk")
    asof = fraud.fraud_flag(risk="asof_risk")
    return (both.withColumn("snapshot_flag", snap).withColumn("asof_flag", asof)
            .where(~F.col("snapshot_flag").eqNullSafe(F.col("asof_flag")))
            .select("partition", "offset", F.col("key").alias("accountNumber"), "amount", "snapshot_risk", "asof_risk",
                    "snapshot_flag", "asof_flag"))


def enrich_passthrough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined transactions' original payloads with isFraud and riskScore set, other fields kept."""
    dec = TB.decoded_transactions(spark, tables_dir, keep_value=True)
    j = joins.join_asof(R.screenable_transactions(dec), TB.versions(spark, tables_dir),
                        probe_index=TB.probe_index(spark, tables_dir))
    flag = fraud.fraud_flag()
    return j.select("partition", "offset", "key",
                    fraud.passthrough_payload(F.col("value"), flag, F.col("riskScore")).alias("value"))


def changelog_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current account table."""
    return current_accounts(TB.versions(spark, tables_dir))


def alert_sink(spark: SparkSession, tables_dir: str, sink_dir: str | None = None) -> DataFrame:
    """Append the replay's alerts to a three-partition alert log (appending twice adds nothing)."""
    path = sink_dir or f"{fresh_dir(spark, 'alert_log')}/log"
    alerts = _alerts(spark, tables_dir)
    sinks.append_alerts(spark, alerts, path)
    return spark.read.parquet(path).select("source_partition", "source_offset", "key", "value", "partition")


def split_amount_screening(spark: SparkSession, tables_dir: str, min_risk: float = fraud.MIN_RISK,
                           limit: float = fraud.AMOUNT_LIMIT, window_minutes: int = 60) -> DataFrame:
    """Risky accounts that evade the limit by splitting an amount into several transactions."""
    small = (F.col("amount") > 0) & (F.col("amount") <= limit)
    joined = joins.join_asof(TB.screenable(spark, tables_dir, small), TB.versions(spark, tables_dir),
                             probe_index=TB.probe_index(spark, tables_dir))
    return fraud.split_amounts(joined, min_risk, limit, window_minutes * MICROS_PER_MINUTE)


def rescreen_skipped_transactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Screen transactions again whose key is missing or misspelt; the alerts join the stored ones under ``out_dir``."""
    dec = R.valid_transactions(TB.decoded_transactions(spark, tables_dir))
    ver = TB.versions(spark, tables_dir)
    # Accounts are looked up under the key as it is first: only what finds none is repaired.
    meant = fraud.repaired_key(F.col("key"), F.col("accountNumber"))
    skipped = (joins.asof_lookup(dec, ver, probe_index=TB.probe_index(spark, tables_dir)).where(F.col("account").isNull())
               .drop("account").withColumns({"stored_key": F.col("key"), "key": meant})
               .where(F.col("key").isNotNull() & ~F.col("key").eqNullSafe(F.col("stored_key"))))
    rows = fraud.apply_rule(joins.join_asof(skipped, ver)).withColumn("accountNumber", F.col("key"))
    rows = stored(rows, "rescreened")
    alerts = rows.where("isFraud")
    sinks.append_once(spark, alerts.select(*ALERT_COLUMNS, "key", fraud.alert_payload(alerts).alias("value")),
                      f"{out_dir or fresh_dir(spark, 'rescreened')}/alerts", ["partition", "offset"])
    return rows.select("partition", "offset", "timestamp", F.col("stored_key").alias("key"), "accountNumber", "amount",
                       "riskScore", "isFraud")


def alert_context(spark: SparkSession, tables_dir: str, window_hours: int = 24) -> DataFrame:
    """Each alert with what its account did in the hours before it, so that reviewers need not search the log."""
    txns = TB.screenable(spark, tables_dir, F.col("amount") > fraud.AMOUNT_LIMIT)
    looked = joins.matched(joins.asof_lookup(txns, TB.versions(spark, tables_dir), probe_index=TB.probe_index(spark, tables_dir)))
    alerts = looked.select("partition", "offset", "timestamp", "accountNumber", "transactionId", "amount",
                           F.col("account.riskScore").alias("riskScore"), F.col("account.account_ts").alias("profile_since"))
    alerts = stored(alerts.where(fraud.fraud_flag()), "alerts")
    history = first_delivery(R.valid_transactions(TB.decoded_transactions(spark, tables_dir)))
    # Only accounts with alerts need their history, which is then read several times.
    history = stored(history.select("transactionId", "accountNumber", "timestamp", "amount", "transactionType")
                     .join(alerts.select("accountNumber").distinct(), "accountNumber", "left_semi"), "alert-history")
    return recent_activity(alerts, history, window_hours * MICROS_PER_HOUR).drop("transactionId")


def screen_table_snapshot(txns: DataFrame, account_log: DataFrame, key: str = "accountNumber", seq: str = "seq",
                          min_risk=fraud.MIN_RISK, limit=fraud.AMOUNT_LIMIT) -> DataFrame:
    """Screen a transaction table against the final rows of an account table.

    ``account_log`` has ``key``, ``riskScore``, ``deleted`` and a sequence
    column; each key's row with the greatest ``seq`` is final and a deleted
    final row means no account.
    """
    final = (account_log.groupBy(key).agg(F.max_by(F.struct("riskScore", "deleted"), F.col(seq)).alias("a"))
             .where(~F.col("a.deleted")).select(key, F.col("a.riskScore").alias("riskScore")))
    joined = fraud.amount_prefilter(txns, limit).join(final, on=key)
    return (fraud.apply_rule(joined, min_risk, limit).where(F.col("isFraud"))
            .select("transactionId", key, "amount", "transactionType", "unixTime", "riskScore", "isFraud"))


def screen_table_asof(txns: DataFrame, account_log: DataFrame, key: str = "accountNumber", time_ms: str = "unixTime",
                      seq: str = "seq", min_risk=fraud.MIN_RISK, limit=fraud.AMOUNT_LIMIT) -> DataFrame:
    """Screen a transaction table against the account row in force at each transaction's time.

    The row in force has the greatest ``time_ms`` not above the transaction's,
    the greater ``seq`` on ties; a deleted row in force means no account.
    """
    t = (fraud.amount_prefilter(txns, limit)
         .withColumn("timestamp", F.timestamp_millis(F.col(time_ms)))
         .withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0).cast("bigint"))
         .withColumnRenamed(key, "key"))
    v = account_log.select(F.col(key).alias("key"), F.timestamp_millis(F.col(time_ms)).alias("timestamp"),
                           F.lit(0).alias("partition"), F.col(seq).alias("offset"), "deleted", "riskScore",
                           F.lit(None).cast("double").alias("transactionLimit"))
    joined = joins.with_profile(joins.matched(joins.asof_lookup(t, v)))
    return (fraud.apply_rule(joined, min_risk, limit).where(F.col("isFraud"))
            .select("transactionId", F.col("key").alias(key), "amount", "transactionType", "unixTime", "riskScore",
                    "isFraud"))


def conform_transactions(df: DataFrame, mapping: dict) -> DataFrame:
    """Conform any table into transactions by a column mapping ``{output name: Column}``."""
    return df.select(*[c.alias(name) for name, c in mapping.items()])


# Reference SQL (DuckDB, over the raw tables) restating what each job returns.
_ALERT_SELECT = """
SELECT "partition", "offset", "timestamp", accountNumber, transactionId, amount, transactionType, unixTime, dateTime,
       riskScore, true AS isFraud
FROM joined_asof WHERE riskScore >= 0.7 AND amount > 9000"""

CHANGELOG_LATEST_SQL = TB.with_decoded("""
SELECT key AS accountNumber, f.riskScore AS riskScore, f.transactionLimit AS transactionLimit,
       f."offset" AS "offset", f."timestamp" AS "timestamp"
FROM final_profiles WHERE NOT f.deleted""")

JOIN_ASOF_SQL = TB.with_decoded("SELECT * FROM joined_asof")

JOIN_SNAPSHOT_SQL = TB.with_decoded("""
SELECT t."partition", t."offset", t."timestamp", t.accountNumber, t.transactionId, t.amount, t.transactionType,
       t.unixTime, t.dateTime, f.riskScore AS riskScore, f.transactionLimit AS transactionLimit
FROM screenable t JOIN final_profiles USING (key) WHERE NOT f.deleted""")

FRAUD_RULE_SQL = TB.with_decoded("""
SELECT "partition", "offset", riskScore >= 0.7 AND amount > 9000 AS isFraud FROM joined_asof""")

ENRICH_TRANSACTIONS_SQL = TB.with_decoded("""
SELECT "partition", "offset", "timestamp", accountNumber, transactionId, amount, transactionType, unixTime, dateTime,
       riskScore, riskScore >= 0.7 AND amount > 9000 AS isFraud FROM joined_asof""")

SUSPICIOUS_TRANSACTIONS_SQL = TB.with_decoded(_ALERT_SELECT)
FRAUD_BACKFILL_SQL = SUSPICIOUS_TRANSACTIONS_SQL

FRAUD_SNAPSHOT_SCREENING_SQL = TB.with_decoded("""
SELECT t."partition", t."offset", t."timestamp", t.accountNumber, t.transactionId, t.amount, t.transactionType,
       t.unixTime, t.dateTime, f.riskScore AS riskScore, true AS isFraud
FROM screenable t JOIN final_profiles USING (key)
WHERE NOT f.deleted AND f.riskScore >= 0.7 AND t.amount > 9000""")

SCREEN_WITH_ACCOUNT_LIMITS_SQL = TB.with_decoded("""
SELECT "partition", "offset", "timestamp", accountNumber, transactionId, amount, transactionType, riskScore,
       coalesce(transactionLimit, 9000) AS limit_applied
FROM joined_asof WHERE riskScore >= 0.7 AND amount > coalesce(transactionLimit, 9000)""")

THRESHOLD_SWEEP_SQL = TB.with_decoded("""
SELECT r.min_risk, l."limit", count(j."offset") AS n_alerts,
       CASE WHEN (SELECT count(*) FROM joined_asof) = 0 THEN 0.0
            ELSE 100.0 * count(j."offset") / (SELECT count(*) FROM joined_asof) END AS alert_pct
FROM (SELECT unnest([0.5, 0.6, 0.7, 0.8, 0.9]) AS min_risk) r
CROSS JOIN (SELECT unnest([5000.0, 7000.0, 9000.0, 9500.0]) AS "limit") l
LEFT JOIN joined_asof j ON j.riskScore >= r.min_risk AND j.amount > l."limit"
GROUP BY r.min_risk, l."limit\"""")

ALERT_RATE_DAILY_SQL = TB.with_decoded("""
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS n_screened,
       count(*) FILTER (WHERE riskScore >= 0.7 AND amount > 9000) AS n_alerts,
       100.0 * count(*) FILTER (WHERE riskScore >= 0.7 AND amount > 9000) / count(*) AS alert_pct
FROM joined_asof GROUP BY 1""")

ALERTS_BY_ACCOUNT_SQL = TB.with_decoded("""
SELECT accountNumber, count(*) AS n_alerts, count(*) FILTER (WHERE transactionType = 'DEPOSIT') AS n_deposit_alerts,
       sum(amount) AS total_amount, max(riskScore) AS max_risk, min("timestamp") AS first_alert_ts,
       max("timestamp") AS last_alert_ts
FROM joined_asof WHERE riskScore >= 0.7 AND amount > 9000 GROUP BY accountNumber""")

UNMATCHED_TRANSACTIONS_SQL = TB.with_decoded("""
SELECT d."partition", d."offset", d.key, d.amount, d."timestamp",
       CASE WHEN d.reason IS NOT NULL THEN 'invalid' WHEN d.key IS NULL THEN 'null_key'
            WHEN a.a IS NULL THEN 'no_account' ELSE 'deleted' END AS reason
FROM dec_txn d LEFT JOIN inforce a USING ("partition", "offset")
WHERE d.reason IS NOT NULL OR d.key IS NULL OR a.a IS NULL OR a.a.deleted""")

SNAPSHOT_ASOF_DISAGREEMENTS_SQL = TB.with_decoded("""
SELECT "partition", "offset", accountNumber, amount, snapshot_risk, asof_risk, snapshot_flag, asof_flag FROM (
  SELECT t."partition", t."offset", t.accountNumber, t.amount,
         CASE WHEN NOT f.f.deleted THEN f.f.riskScore END AS snapshot_risk,
         CASE WHEN NOT a.a.deleted THEN a.a.riskScore END AS asof_risk,
         snapshot_risk >= 0.7 AND t.amount > 9000 AS snapshot_flag,
         asof_risk >= 0.7 AND t.amount > 9000 AS asof_flag
  FROM screenable t LEFT JOIN final_profiles f USING (key) LEFT JOIN inforce a USING ("partition", "offset"))
WHERE snapshot_flag IS DISTINCT FROM asof_flag""")

SPLIT_AMOUNT_SCREENING_SQL = TB.with_decoded(""",
small AS (SELECT * FROM joined_asof WHERE riskScore >= 0.7 AND amount > 0 AND amount <= 9000),
candidates AS (
  SELECT * FROM small WHERE transactionId IS NULL UNION ALL
  SELECT * FROM (SELECT DISTINCT ON (accountNumber, transactionId) * FROM small WHERE transactionId IS NOT NULL
                 ORDER BY accountNumber, transactionId, "timestamp", "partition", "offset"))
SELECT c."partition", c."offset", c."timestamp", c.accountNumber, c.transactionId, c.amount, c.riskScore,
       count(*) AS n_in_window, sum(o.amount) AS window_amount
FROM candidates c JOIN candidates o ON o.accountNumber = c.accountNumber
     AND o."timestamp" > c."timestamp" - INTERVAL 60 MINUTES AND o."timestamp" <= c."timestamp"
GROUP BY ALL HAVING sum(o.amount) > 9000""")

RESCREEN_SKIPPED_TRANSACTIONS_SQL = TB.with_decoded(""",
skipped AS (
  SELECT d."partition", d."offset", d."timestamp", d.key, d.amount,
         translate(regexp_replace(coalesce(d.key, d.accountNumber), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'),
                   'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS meant
  FROM dec_txn d LEFT JOIN inforce a USING ("partition", "offset")
  WHERE d.reason IS NULL AND (d.key IS NULL OR a.a IS NULL)),
repaired AS (
  SELECT s."partition", s."offset", arg_max({'deleted': v.deleted, 'riskScore': v.riskScore},
                                            {'ts': v."timestamp", 'o': v."offset", 'p': v."partition"}) AS a
  FROM skipped s JOIN versions v ON v.key = s.meant AND v."timestamp" <= s."timestamp" GROUP BY ALL)
SELECT s."partition", s."offset", s."timestamp", s.key, s.meant AS accountNumber, s.amount, a.riskScore AS riskScore,
       a.riskScore >= 0.7 AND s.amount > 9000 AS isFraud
FROM skipped s JOIN repaired USING ("partition", "offset") WHERE NOT a.deleted""")

ALERT_CONTEXT_SQL = TB.with_decoded(""",
alerts AS (
  SELECT j.*, (SELECT max(v."timestamp") FROM versions v WHERE v.key = j.accountNumber AND v."timestamp" <= j."timestamp")
              AS profile_since
  FROM joined_asof j WHERE riskScore >= 0.7 AND amount > 9000),
history AS (
  SELECT DISTINCT ON (transactionId) * FROM dec_txn WHERE reason IS NULL AND transactionId IS NOT NULL
  ORDER BY transactionId, "timestamp", "partition", "offset")
SELECT a."partition", a."offset", a."timestamp", a.accountNumber, a.amount, a.riskScore, a.profile_since,
       count(h.transactionId) AS n_before,
       coalesce(sum(h.amount) FILTER (WHERE h.transactionType = 'DEPOSIT'), 0) AS deposits_before,
       coalesce(sum(h.amount) FILTER (WHERE h.transactionType = 'WITHDRAWAL'), 0) AS withdrawals_before,
       max(h.amount) AS largest_before, max(h."timestamp") AS last_before
FROM alerts a LEFT JOIN history h
     ON h.key = a.accountNumber AND h."timestamp" < a."timestamp" AND h."timestamp" >= a."timestamp" - INTERVAL 24 HOURS
        AND h.transactionId IS DISTINCT FROM a.transactionId
GROUP BY ALL""")

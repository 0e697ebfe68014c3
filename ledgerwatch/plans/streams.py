"""Streaming jobs run to completion over a tables folder.

Each job reads its log(s) as a stream with an explicit schema, runs with an
``availableNow`` trigger (every record present, then stop) and a checkpoint in
a fresh folder under the work directory, and returns its stored output.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators.fraud import AMOUNT_LIMIT
from ledgerwatch.operators.joins import join_asof
from ledgerwatch.plans import tables as TB
from ledgerwatch.schemas import ACCOUNT_LOG, TRANSACTION_LOG
from ledgerwatch.session import fresh_dir
from ledgerwatch.sources.logs import table_path
from ledgerwatch.streaming import alerting, indexing, jobs, screening


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def transaction_indexing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the transaction log, store every document, set rejects aside; returns the documents."""
    d = fresh_dir(spark, "transaction_indexing")
    _run(indexing.start_indexing(spark, table_path(tables_dir, TRANSACTION_LOG), f"{d}/store", f"{d}/checkpoint"))
    return indexing.read_documents(spark, f"{d}/store")


def _dashboard(spark: SparkSession, tables_dir: str, name: str) -> str:
    d = fresh_dir(spark, name)
    _run(jobs.start_dashboard(spark, table_path(tables_dir, TRANSACTION_LOG), f"{d}/out", f"{d}/checkpoint"))
    return f"{d}/out"


def live_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The debit/credit share and the average amount, kept current while transactions arrive."""
    return jobs.read_live_metrics(spark, _dashboard(spark, tables_dir, "live_metrics"))


def live_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same for every hour, by count and by money; late records correct their own hour."""
    return jobs.read_dashboard(spark, _dashboard(spark, tables_dir, "live_dashboard"))


SUBSCRIBERS = ("indexer", "screener")


def log_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two independent subscribers of the transaction log, each with its own position store."""
    d = fresh_dir(spark, "log_fanout")
    out = None
    for name in SUBSCRIBERS:
        _run(jobs.start_subscriber(spark, table_path(tables_dir, TRANSACTION_LOG), name, f"{d}/{name}/out",
                                   f"{d}/{name}/checkpoint"))
        rows = jobs.read_received(spark, f"{d}/{name}/out")
        out = rows if out is None else out.unionByName(rows)
    return out


def stream_dedup_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = fresh_dir(spark, "stream_dedup")
    _run(jobs.start_stream_dedup(spark, table_path(tables_dir, TRANSACTION_LOG), f"{d}/out", f"{d}/checkpoint"))
    return spark.read.schema(jobs.FIRST_DELIVERIES).parquet(f"{d}/out")


def account_table_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = fresh_dir(spark, "account_table_sync")
    _run(jobs.start_account_sync(spark, table_path(tables_dir, ACCOUNT_LOG), f"{d}/accounts", f"{d}/quarantine",
                                 f"{d}/checkpoint"))
    return jobs.read_account_table(spark, f"{d}/accounts")


def transaction_store_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = fresh_dir(spark, "transaction_store")
    _run(jobs.start_transaction_store(spark, table_path(tables_dir, TRANSACTION_LOG), f"{d}/store",
                                      f"{d}/checkpoint"))
    return jobs.read_transaction_store(spark, f"{d}/store")


def hot_accounts(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Accounts of the transaction log that are split, with their number of groups."""
    from ledgerwatch.sources.logs import distinct_records, read_log

    records = distinct_records(read_log(spark, table_path(tables_dir, TRANSACTION_LOG))
                               .select("topic", "partition", "offset", "key"))
    return screening.account_groups(records, min_share)


def _screen(spark: SparkSession, tables_dir: str, alerts_only: bool, name: str) -> DataFrame:
    d = fresh_dir(spark, name)
    hot = hot_accounts(spark, tables_dir).checkpoint()
    records = TB.transaction_log(spark, tables_dir).count() + TB.account_log(spark, tables_dir).count()
    slots = max(screening.SLOTS, records // screening.SLOT_RECORDS)
    _run(screening.start_screening(spark, table_path(tables_dir, TRANSACTION_LOG), table_path(tables_dir, ACCOUNT_LOG),
                                   f"{d}/out", f"{d}/checkpoint", alerts_only=alerts_only, hot_keys=hot, slots=slots))
    return spark.read.parquet(f"{d}/out")


def join_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream-to-stream join of transactions to the account changelog (joined rows)."""
    return _screen(spark, tables_dir, False, "join_live").select(*[f.name for f in screening.JOINED_SCHEMA.fields])


def run_alerting(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Run the continuous screening job over a folder's logs until nothing new is left; returns its output folder."""
    d = fresh_dir(spark, name)
    _run(alerting.start_alerting(spark, table_path(tables_dir, TRANSACTION_LOG), table_path(tables_dir, ACCOUNT_LOG),
                                 f"{d}/out", f"{d}/checkpoint"))
    return f"{d}/out"


def fraud_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The continuous screening job's alerts."""
    return alerting.read_alerts(spark, run_alerting(spark, tables_dir, "fraud_stream"))


def alert_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log that the continuous screening job appends its alerts to."""
    return alerting.read_alert_log(spark, run_alerting(spark, tables_dir, "alert_log"))


def alert_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review cases that the continuous screening job keeps current: one for a burst of alerts."""
    return alerting.read_cases(spark, run_alerting(spark, tables_dir, "alert_cases"))


def alert_corrections(spark: SparkSession, tables_dir: str, alerts_dir: str | None = None) -> DataFrame:
    """Correct the continuous job's alerts where account changes were logged out of time order.

    ``alerts_dir`` is the output folder of a job that ran; without one, the job runs first.
    """
    out = alerts_dir or run_alerting(spark, tables_dir, "alert_corrections")
    large = TB.screenable(spark, tables_dir, F.col("amount") > AMOUNT_LIMIT)
    joined = join_asof(large, TB.versions(spark, tables_dir), probe_index=TB.probe_index(spark, tables_dir))
    return alerting.correct_alerts(spark, out, joined)


CUTOVER = datetime.datetime(2026, 3, 16, tzinfo=datetime.timezone.utc)


def screening_cutover(spark: SparkSession, tables_dir: str, cutover: datetime.datetime = CUTOVER) -> DataFrame:
    """Screen the history in one batch run, then let the continuous job go on from its stored state.

    A partition of the transaction log is history up to its first record timed at or after ``cutover``.
    """
    d, txns = fresh_dir(spark, "cutover"), TB.transaction_log(spark, tables_dir)
    late = F.col("timestamp") >= F.lit(cutover)
    # One row a partition of the log.
    cuts = txns.groupBy("topic", "partition").agg(F.min(F.when(late, F.col("offset"))).alias("_cut"))
    history = (txns.join(F.broadcast(cuts), ["topic", "partition"])
               .where(F.col("_cut").isNull() | (F.col("offset") < F.col("_cut"))))
    alerting.screen_history(spark, history, TB.account_log(spark, tables_dir).where(~late), f"{d}/out")
    _run(alerting.start_alerting(spark, table_path(tables_dir, TRANSACTION_LOG), table_path(tables_dir, ACCOUNT_LOG),
                                 f"{d}/out", f"{d}/checkpoint", after_history=True))
    return alerting.read_phased_alerts(spark, f"{d}/out")


# Reference SQL (DuckDB, over the raw tables): the version in force for a
# transaction is the greatest-offset version among those timed at or before it.
_INFORCE_BY_OFFSET = """,
inforce_by_offset AS (
  SELECT t."partition", t."offset",
         arg_max({'deleted': v.deleted, 'riskScore': v.riskScore, 'transactionLimit': v.transactionLimit,
                  'account_offset': v."offset"}, {'o': v."offset", 'p': v."partition"}) AS a
  FROM screenable t JOIN versions v ON v.key = t.key AND v."timestamp" <= t."timestamp"
  GROUP BY t."partition", t."offset"),
joined_live AS (
  SELECT t."partition", t."offset", t."timestamp", t.accountNumber, t.transactionId, t.amount, t.transactionType,
         t.unixTime, t.dateTime, a.riskScore AS riskScore, a.transactionLimit AS transactionLimit,
         a.account_offset AS account_offset
  FROM screenable t JOIN inforce_by_offset USING ("partition", "offset") WHERE NOT a.deleted)
"""

JOIN_LIVE_SQL = TB.with_decoded(_INFORCE_BY_OFFSET + "SELECT * FROM joined_live")

FRAUD_STREAM_SQL = TB.with_decoded(_INFORCE_BY_OFFSET + """
SELECT "partition", "offset", "timestamp", accountNumber, transactionId, amount, transactionType, unixTime, dateTime,
       riskScore, true AS isFraud
FROM joined_live WHERE riskScore >= 0.7 AND amount > 9000""")

ACCOUNT_TABLE_SYNC_SQL = TB.with_decoded("""
SELECT key AS accountNumber, f.riskScore AS riskScore, f.transactionLimit AS transactionLimit,
       f."offset" AS "offset", f."timestamp" AS "timestamp"
FROM final_profiles WHERE NOT f.deleted""")

TRANSACTION_STORE_UPSERT_SQL = TB.with_decoded("""
SELECT transactionId, r."partition" AS "partition", r."offset" AS "offset", r."timestamp" AS "timestamp",
       r.key AS accountNumber, r.amount AS amount, r.transactionType AS transactionType, r.unixTime AS unixTime,
       r.dateTime AS dateTime
FROM (SELECT transactionId, arg_max({'partition': "partition", 'offset': "offset", 'timestamp': "timestamp", 'key': key,
                                     'amount': amount, 'transactionType': transactionType, 'unixTime': unixTime,
                                     'dateTime': dateTime}, ("timestamp", "partition", "offset")) AS r
      FROM dec_txn WHERE reason IS NULL AND transactionId IS NOT NULL GROUP BY transactionId)""")

LIVE_METRICS_SQL = TB.with_decoded("""
SELECT count(*) AS n_total, count(*) FILTER (WHERE transactionType = 'WITHDRAWAL') AS n_withdrawal,
       count(*) FILTER (WHERE transactionType = 'DEPOSIT') AS n_deposit,
       100.0 * count(*) FILTER (WHERE transactionType = 'WITHDRAWAL') / count(*) AS debit_pct,
       100.0 * count(*) FILTER (WHERE transactionType = 'DEPOSIT') / count(*) AS credit_pct,
       avg(amount) AS avg_amount
FROM dec_txn WHERE reason IS NULL""")

LOG_FANOUT_SQL = """
SELECT s.subscriber, r."partition", r."offset"
FROM (VALUES ('indexer'), ('screener')) AS s(subscriber)
CROSS JOIN (SELECT DISTINCT "partition", "offset" FROM transaction_records) AS r
"""

TRANSACTION_INDEXING_SQL = TB.with_decoded("""
SELECT "partition", "offset", CAST(timezone('UTC', "timestamp") AS DATE) AS doc_date, "timestamp", key,
       value AS raw, transactionId, accountNumber, amount, transactionType, unixTime, dateTime
FROM dec_txn WHERE is_object""")

FRAUD_INCREMENTAL_SQL = FRAUD_STREAM_SQL

_ALERTS_LIVE = _INFORCE_BY_OFFSET + """,
alerts AS (SELECT * FROM joined_live WHERE riskScore >= 0.7 AND amount > 9000)
"""

ALERT_CASES_SQL = TB.with_decoded(_ALERTS_LIVE + """,
opened AS (SELECT *, coalesce("timestamp" - lag("timestamp") OVER w > INTERVAL 24 HOURS, true) AS opens
           FROM alerts WINDOW w AS (PARTITION BY accountNumber ORDER BY "timestamp")),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY accountNumber ORDER BY "timestamp") AS case_no FROM opened)
SELECT accountNumber, min("timestamp") AS case_start, max("timestamp") AS case_end, count(*) AS n_alerts,
       sum(amount) AS total_amount, max(riskScore) AS max_risk
FROM numbered GROUP BY accountNumber, case_no""")

LIVE_DASHBOARD_SQL = TB.with_decoded("""
SELECT *, total_amount / n AS avg_amount, 100.0 * n / sum(n) OVER (PARTITION BY hour_start) AS count_share_pct,
       100.0 * total_amount / nullif(sum(total_amount) OVER (PARTITION BY hour_start), 0) AS amount_share_pct
FROM (SELECT date_trunc('hour', "timestamp") AS hour_start, transactionType, count(*) AS n, sum(amount) AS total_amount
      FROM dec_txn WHERE reason IS NULL GROUP BY 1, 2)""")

SCREENING_CUTOVER_SQL = TB.with_decoded(_ALERTS_LIVE + """,
cuts AS (SELECT "partition", min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-16 00:00:00+00') AS cut
         FROM transaction_records GROUP BY 1)
SELECT "partition", "offset", "timestamp", accountNumber, transactionId, amount, transactionType, unixTime, dateTime,
       riskScore, true AS isFraud, CASE WHEN cut IS NULL OR "offset" < cut THEN 'history' ELSE 'live' END AS phase
FROM alerts JOIN cuts USING ("partition")""")

ALERT_CORRECTIONS_SQL = TB.with_decoded(_ALERTS_LIVE + """
SELECT t."partition", t."offset", t."timestamp", t.accountNumber, t.amount,
       CASE WHEN s.riskScore IS NULL THEN 'add' WHEN coalesce(r.riskScore, 0) < 0.7 THEN 'withdraw' ELSE 'rescore' END AS action,
       s.riskScore AS stored_risk, r.riskScore AS right_risk
FROM screenable t LEFT JOIN alerts s USING ("partition", "offset") LEFT JOIN joined_asof r USING ("partition", "offset")
WHERE t.amount > 9000 AND (s.riskScore IS NOT NULL OR r.riskScore >= 0.7) AND s.riskScore IS DISTINCT FROM r.riskScore""")

"""Scheduled runs over a range of dates: documents, rejects, quarantine and alerts, stored by date.

A run reads only its own dates of the transaction log and replaces what earlier runs stored for them, so
ranges may be repeated, overlap or come in any order.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.time import MICROS_PER_DAY, bucket, utc_date
from ledgerwatch.operators import fraud, joins
from ledgerwatch.operators import records as R
from ledgerwatch.plans import tables as TB
from ledgerwatch.session import fresh_dir, setting, stored
from ledgerwatch.sources import sinks
from ledgerwatch.sources.logs import distinct_records
from ledgerwatch.streaming.alerting import ALERTS
from ledgerwatch.streaming.indexing import DOCUMENTS, REJECTS

TABLES = {"documents": DOCUMENTS, "rejects": REJECTS, "quarantine": REJECTS, "alerts": ALERTS}


def read_stored(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One of ``TABLES`` over all dates processed so far, with its ``day`` (counted from 1970-01-01)."""
    return sinks.read_versions(spark, f"{out_dir}/{name}", "day", TABLES[name])


def _with_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("day", bucket(F.col("timestamp"), MICROS_PER_DAY))


def _few_files(rows: DataFrame) -> DataFrame:
    """Gather the rows of a day, so that a small table is not stored as one file for each task and day."""
    return rows.hint("rebalance", "day")


def _each_once(log: DataFrame) -> DataFrame:
    """Each record of the log once, before decoding makes it wider.

    Every task gets a range of record times, so that it writes the files of few days; copies have the same time.
    """
    n = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return distinct_records(log.repartitionByRange(n, "timestamp", "offset"), ["timestamp", "offset", "partition", "topic"])


def _unusable(log: DataFrame, documents: DataFrame) -> DataFrame:
    """The records that screening cannot use, decoded: all but the documents with an amount.

    They are found by their ids, so that payloads are read and decoded for them alone.
    """
    place = ["partition", "offset"]
    usable = documents.where("amount is not null").select(*place)
    # The size of a stored table is known: Spark sends a small one to the log instead of shuffling payloads.
    ids = stored(log.select(*place).join(usable, place, "left_anti").distinct(), "unusable-records")
    found = R.decode_transactions(log.join(ids, place, "left_semi"), keep_value=True)
    return distinct_records(found.where("reason is not null"))


def process_date_range(spark: SparkSession, tables_dir: str, from_date: datetime.date | None = None,
                       to_date: datetime.date | None = None, out_dir: str | None = None) -> DataFrame:
    """Process the transaction records of some UTC dates, both ends included; by default the whole log.

    Alerts use the account changes of any earlier time.  Returns one row for each date of the range that has
    records.
    """
    out, log = out_dir or fresh_dir(spark, "date_range"), TB.transaction_log(spark, tables_dir)
    if from_date is None or to_date is None:
        first, last = log.agg(F.min(utc_date(F.col("timestamp"))), F.max(utc_date(F.col("timestamp")))).first()
        from_date, to_date = from_date or first, to_date or last
    epoch, one_day = datetime.date(1970, 1, 1), datetime.timedelta(1)
    if from_date is None:  # an empty log
        from_date, to_date = epoch, epoch - one_day
    first, after = (from_date - epoch).days, (to_date + one_day - epoch).days
    # Plain comparisons with constants, which the scan can use to skip data.
    start, end = (F.timestamp_micros(F.lit(d * MICROS_PER_DAY)) for d in (first, after))
    log = log.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
    days = spark.range(first, after).withColumnRenamed("id", "day")

    def store(name: str, rows: DataFrame) -> DataFrame:
        """Replace a table's rows of these dates; returns them as stored.  What was shuffled for them is removed."""
        columns = [c.split()[0] for c in TABLES[name].split(", ")]
        with setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
            sinks.write_version(rows.select(*columns, "day"), f"{out}/{name}", "day", days)
        return read_stored(spark, out, name).where((F.col("day") >= first) & (F.col("day") < after))

    # Each step reads what the one before has stored, typed and by column, so that payloads are shuffled only once.
    decoded = _with_day(R.decode_transactions(_each_once(log), keep_value=True))
    documents = store("documents", decoded.where("is_object").withColumns(
        {"doc_date": utc_date(F.col("timestamp")), "raw": F.col("value")}))
    quarantine = store("quarantine", _few_files(_with_day(_unusable(log, documents))))
    store("rejects", _few_files(quarantine.where(F.col("reason").isin("null_value", "malformed_json"))))
    # A document with an amount has no reason against it.
    usable = documents.drop("raw", "doc_date").where("amount is not null").withColumn("reason", F.lit(None).cast("string"))
    large = fraud.amount_prefilter(R.screenable_transactions(usable)).drop("reason")
    versions = TB.versions(spark, tables_dir).where(F.col("timestamp") < end)
    versions = stored(versions.drop("topic", "accountNumber", "reason"), "account-versions")  # the join reads them twice
    alerts = joins.join_asof(large, versions).where(fraud.fraud_flag()).withColumn("isFraud", F.lit(True))
    store("alerts", _few_files(alerts))
    counts = [read_stored(spark, out, name).join(F.broadcast(days), "day", "left_semi").select(
        "day", F.lit(name).alias("kind"), F.col("amount") if name == "alerts" else F.lit(0.0).alias("amount"))
        for name in TABLES]
    rows = counts[0].unionByName(counts[1]).unionByName(counts[2]).unionByName(counts[3])

    def n(*kinds: str) -> F.Column:
        return F.count_if(F.col("kind").isin(*kinds))

    return (rows.groupBy("day").agg(
        n("documents", "rejects").alias("n_records"), n("documents").alias("n_documents"), n("rejects").alias("n_rejects"),
        n("quarantine").alias("n_quarantined"), n("alerts").alias("n_alerts"),
        F.sum(F.when(F.col("kind") == "alerts", F.col("amount")).otherwise(0.0)).alias("alert_amount"))
        .withColumn("day", F.date_from_unix_date(F.col("day").cast("int"))))


PROCESS_DATE_RANGE_SQL = TB.with_decoded("""
SELECT CAST(d."timestamp" AS DATE) AS day, count(*) AS n_records, count(*) FILTER (WHERE d.is_object) AS n_documents,
       count(*) FILTER (WHERE NOT d.is_object) AS n_rejects, count(d.reason) AS n_quarantined, count(j.amount) AS n_alerts,
       coalesce(sum(j.amount), 0) AS alert_amount
FROM dec_txn d LEFT JOIN (SELECT * FROM joined_asof WHERE riskScore >= 0.7 AND amount > 9000) j USING ("partition", "offset")
GROUP BY 1""")

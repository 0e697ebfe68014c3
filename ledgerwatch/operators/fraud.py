"""The fraud rule and the enrichment of joined transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions import json as J
from ledgerwatch.functions.time import MICROS_PER_HOUR
from ledgerwatch.operators.ordered import sliding_totals
from ledgerwatch.schemas import TRANSACTION_COLUMNS
from ledgerwatch.session import stored

# Default thresholds of the screening rule: an alert when the account's risk
# score is at least 0.7 and the amount is above 9000.
MIN_RISK = 0.7
AMOUNT_LIMIT = 9000.0


def _as_column(x) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def fraud_flag(min_risk=MIN_RISK, limit=AMOUNT_LIMIT, risk: str = "riskScore", amount: str = "amount") -> Column:
    """``risk >= min_risk AND amount > limit`` on unrounded doubles.

    ``limit`` may be a number or a Column (for per-account limits).  The
    transaction type plays no part.  Amount and risk are finite after decoding.
    """
    return (F.col(risk) >= _as_column(min_risk)) & (F.col(amount) > _as_column(limit))


def apply_rule(joined: DataFrame, min_risk=MIN_RISK, limit=AMOUNT_LIMIT) -> DataFrame:
    """Add ``isFraud`` to joined transactions."""
    return joined.withColumn("isFraud", fraud_flag(min_risk, limit))


def enrich(joined: DataFrame, min_risk=MIN_RISK, limit=AMOUNT_LIMIT) -> DataFrame:
    """Transaction columns plus the account's ``riskScore`` and ``isFraud``; no limit carried."""
    return apply_rule(joined, min_risk, limit).select(*TRANSACTION_COLUMNS, "riskScore", "isFraud")


def suspicious(enriched: DataFrame) -> DataFrame:
    """Only flagged transactions."""
    return enriched.where(F.col("isFraud"))


def amount_prefilter(txns: DataFrame, limit=AMOUNT_LIMIT) -> DataFrame:
    """Drop transactions that cannot alert before joining (safe only when only alerts are wanted)."""
    if isinstance(limit, Column):
        return txns
    return txns.where(F.col("amount") > F.lit(float(limit)))


def passthrough_payload(value: Column, is_fraud: Column, risk: Column) -> Column:
    """The original JSON object with ``isFraud`` and ``riskScore`` set.

    Every other field is kept as parsed, nested objects and arrays included;
    a repeated name keeps its last value.
    """
    entries = J.last_wins(F.map_entries(J.parse_map(value)))
    kept = F.filter(entries, lambda e: ~e["key"].isin("isFraud", "riskScore"))
    added = F.array(
        F.struct(F.lit("isFraud").alias("key"), is_fraud.cast("variant").alias("value")),
        F.struct(F.lit("riskScore").alias("key"), risk.cast("variant").alias("value")),
    )
    return F.to_json(F.map_from_entries(F.concat(kept, added)))


def alert_payload(alerts: DataFrame) -> Column:
    """JSON value of an alert record: the transaction fields, riskScore and isFraud."""
    return F.to_json(F.struct("transactionId", "accountNumber", "amount", "transactionType", "unixTime",
                              "dateTime", "riskScore", "isFraud"))


def split_amounts(joined: DataFrame, min_risk: float = MIN_RISK, limit: float = AMOUNT_LIMIT,
                  window: int = MICROS_PER_HOUR) -> DataFrame:
    """Joined transactions that stay within the limit one by one and exceed it together.

    A row stays when its account's amounts of at most ``limit`` in the ``window`` microseconds up to it add up
    to more.  Of retried deliveries only the first counts; rows without an id all count.
    """
    rows = (joined.where((F.col("riskScore") >= min_risk) & (F.col("amount") > 0) & (F.col("amount") <= limit))
            .select("partition", "offset", "timestamp", "accountNumber", "transactionId", "amount", "riskScore"))
    rows = stored(rows, "small-amounts")  # used several times below; the join must not run for each
    place = F.struct("timestamp", "partition", "offset")
    once = (rows.where("transactionId is not null").groupBy("accountNumber", "transactionId")
            .agg(F.min_by(F.struct(*rows.columns), place).alias("r")).select("r.*"))
    rows = once.unionByName(rows.where("transactionId is null")).withColumn("_us", F.unix_micros("timestamp"))
    return (sliding_totals(rows, ["accountNumber"], "_us", "amount", window).where(F.col("in_window") > limit)
            .drop("_us").withColumnRenamed("in_window", "window_amount"))


def repaired_key(key: Column, payload_account: Column) -> Column:
    """The account a transaction was meant for: its key, else the payload's account number, without white space at
    the ends and with the letters a to z in upper case."""
    text = F.regexp_replace(F.coalesce(key, payload_account), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    return F.translate(text, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")

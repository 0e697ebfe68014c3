"""Decoding and validating the JSON payloads of the two logs.

All functions here are row-wise (no shuffle), so they run the same on batch
and streaming DataFrames and may be applied before removing storage copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions import json as J
from ledgerwatch.schemas import ACCOUNT_FIELDS, TRANSACTION_FIELDS

# Reasons a transaction record cannot be screened, in the order they are tested.
TRANSACTION_REASONS = ("null_value", "malformed_json", "missing_amount", "bad_amount")
# Reasons an account change cannot set a profile, in the order they are tested.
ACCOUNT_REASONS = ("malformed_json", "missing_risk", "bad_risk")


def decode_transactions(log: DataFrame, keep_value: bool | str = False) -> DataFrame:
    """Typed transaction rows with the envelope ids and a rejection ``reason``.

    Columns: topic, partition, offset, timestamp, key, is_object, the six
    payload fields, and ``reason`` (null for a usable record).  String fields
    are kept only when they are JSON strings; ``amount`` accepts a JSON number
    or a plain decimal string; ``unixTime`` a JSON integer or a string of digits.
    ``keep_value`` keeps the raw value: ``True`` for every row, ``"rejects"``
    only on rejected rows (enough for a quarantine, and small).
    """
    # Parse once, then test the shape once, then read fields: separate
    # projections keep the parse from being repeated inside every field.
    staged = J.with_object_check(log, TRANSACTION_FIELDS).withColumn("_amount", J.as_number(F.col("_f.amount")))
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(~F.col("_obj"), "malformed_json")
        .when(J.is_missing(F.col("_f.amount")), "missing_amount")
        .when(F.col("_amount").isNull(), "bad_amount")
    )
    cols = [
        "topic", "partition", "offset", "timestamp", "key",
        F.col("_obj").alias("is_object"),
        J.as_string(F.col("_f.transactionId")).alias("transactionId"),
        J.as_string(F.col("_f.accountNumber")).alias("accountNumber"),
        F.col("_amount").alias("amount"),
        J.as_string(F.col("_f.transactionType")).alias("transactionType"),
        J.as_integer(F.col("_f.unixTime")).alias("unixTime"),
        J.as_string(F.col("_f.dateTime")).alias("dateTime"),
        reason.alias("reason"),
    ]
    if keep_value == "rejects":
        cols.append(F.when(reason.isNotNull(), F.col("value")).alias("value"))
    elif keep_value:
        cols.append("value")
    return J.decoded(staged, cols)


def decode_accounts(log: DataFrame, keep_value: bool = False) -> DataFrame:
    """Typed account changes: ``deleted`` marks a tombstone (null value).

    ``reason`` is null for a tombstone or a usable profile, else the first of
    malformed_json, missing_risk, bad_risk.  Payload columns are null for
    tombstones and for values that are not JSON objects.
    """
    staged = J.with_object_check(log, ACCOUNT_FIELDS).withColumn("_risk", J.as_number(F.col("_f.riskScore")))
    reason = (
        F.when(F.col("value").isNull(), F.lit(None))
        .when(~F.col("_obj"), "malformed_json")
        .when(J.is_missing(F.col("_f.riskScore")), "missing_risk")
        .when(F.col("_risk").isNull(), "bad_risk")
    )
    cols = [
        "topic", "partition", "offset", "timestamp", "key",
        F.col("value").isNull().alias("deleted"),
        J.as_string(F.col("_f.accountNumber")).alias("accountNumber"),
        F.col("_risk").alias("riskScore"),
        J.as_number(F.col("_f.transactionLimit")).alias("transactionLimit"),
        reason.alias("reason"),
    ]
    if keep_value:
        cols.append("value")
    return J.decoded(staged, cols)


def decoded_transaction_view(decoded: DataFrame) -> DataFrame:
    """The columns of a decoded transaction log as published to users."""
    return decoded.select("partition", "offset", "timestamp", "key", "is_object", "transactionId", "accountNumber",
                          "amount", "transactionType", "unixTime", "dateTime")


def decoded_account_view(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("key").isNotNull()).select(
        "partition", "offset", "timestamp", "key", "deleted", "accountNumber", "riskScore", "transactionLimit")


def valid_transactions(decoded: DataFrame) -> DataFrame:
    """Records with a usable amount, whatever their key."""
    return decoded.where(F.col("reason").isNull())


def screenable_transactions(decoded: DataFrame) -> DataFrame:
    """Transactions that screening joins: usable amount and a non-null key.

    ``accountNumber`` becomes the record key, which is what screening matches on.
    """
    return decoded.where(F.col("reason").isNull() & F.col("key").isNotNull()).withColumn("accountNumber", F.col("key"))


def account_versions_of(decoded: DataFrame) -> DataFrame:
    """Changes that set or delete a profile: tombstones and valid profiles with a key."""
    return decoded.where(F.col("key").isNotNull() & (F.col("deleted") | F.col("reason").isNull()))


def rejects(decoded: DataFrame) -> DataFrame:
    """Quarantine rows: the record's key and value unchanged, with one reason."""
    return decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "key", "value", "reason")


def fail_on_reject(decoded: DataFrame) -> DataFrame:
    """Strict mode: the job fails at the first record that would be quarantined."""
    return decoded.withColumn(
        "reason",
        F.when(F.col("reason").isNotNull(),
               F.raise_error(F.concat(F.lit("rejected record "), F.col("partition").cast("string"), F.lit(":"),
                                      F.col("offset").cast("string"), F.lit(" "), F.col("reason")))),
    )

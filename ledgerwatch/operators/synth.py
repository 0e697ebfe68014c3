"""Seeded mock transactions for load tests.

Every random draw is a hash of (seed, field, row number), so the same
parameters give the same rows whatever the partitioning, and a replay of a
lost task recomputes the same values.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.time import millis_as_utc_text
from ledgerwatch.operators.ordered import dense_index

TWO_POW_52 = float(2**52)


def uniform(seed: int, field: str, n: Column) -> Column:
    """A uniform double in [0, 1) drawn from 52 bits of md5(seed:field:n)."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), n.cast("string")))
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("double") / TWO_POW_52


def hashed_uuid(seed: int, n: Column) -> Column:
    """A lower-case 8-4-4-4-12 hexadecimal id from md5(seed:id:n)."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("id"), n.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def _epoch_ms(text: str) -> int:
    return int(datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc).timestamp() * 1000)


def synthetic_transactions(spark: SparkSession, accounts: DataFrame, n: int, seed: int, start: str, end: str,
                           num_partitions: int | None = None) -> DataFrame:
    """``n`` transactions over ``accounts`` (a column ``accountNumber``).

    The account of row ``seq`` is the one at position ``floor(u * A)`` in key
    order; positions come from a distributed dense numbering and rows find
    their account with an equi-join on the position (uniform, so unskewed).
    """
    start_ms, end_ms = _epoch_ms(start), _epoch_ms(end)
    numbered = dense_index(accounts.select("accountNumber").distinct(), [], [F.pmod(F.xxhash64("accountNumber"), F.lit(4096))],
                           ["accountNumber"], "_idx")
    n_accounts = accounts.select("accountNumber").distinct().agg(F.count(F.lit(1)).alias("_a"))
    seq = F.col("id")
    rows = (spark.range(0, n, numPartitions=num_partitions) if num_partitions else spark.range(0, n))
    rows = (rows.crossJoin(F.broadcast(n_accounts))
            .select(seq.alias("seq"),
                    hashed_uuid(seed, seq).alias("transactionId"),
                    F.floor(uniform(seed, "account", seq) * F.col("_a")).alias("_idx"),
                    (uniform(seed, "amount", seq) * 10000.0).alias("amount"),
                    F.when(uniform(seed, "type", seq) < 0.5, "DEPOSIT").otherwise("WITHDRAWAL").alias("transactionType"),
                    (F.lit(start_ms) + F.floor(uniform(seed, "time", seq) * (end_ms - start_ms))).cast("bigint")
                    .alias("unixTime")))
    return (rows.join(numbered, on="_idx")
            .select("seq", "transactionId", "accountNumber", "amount", "transactionType", "unixTime",
                    millis_as_utc_text(F.col("unixTime")).alias("dateTime")))


def synthetic_profiles(accounts: DataFrame, seed: int) -> DataFrame:
    """A new seeded profile for every account (a column ``accountNumber``).

    riskScore is uniform on [0.50, 1.00] and transactionLimit on
    [5000.00, 10000.00], both rounded to two decimals; the draws hash
    (seed, field, account), so a rerun republishes the same profiles.
    """
    acct = F.col("accountNumber")
    return accounts.select(
        acct,
        F.round(F.lit(0.5) + uniform(seed, "risk", acct) * 0.5, 2).alias("riskScore"),
        F.round(F.lit(5000.0) + uniform(seed, "limit", acct) * 5000.0, 2).alias("transactionLimit"),
    )

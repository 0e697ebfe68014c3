"""Joining transactions to account profiles.

* :func:`join_snapshot` - against the final profile of each account, ignoring time.
* :func:`asof_lookup` / :func:`join_asof` - against the profile in force at
  each transaction's record time.

Both match on the record key exactly.  The snapshot join is a plain equi-join;
adaptive execution turns it into a broadcast join when the measured account
table is small and splits a hot key's partition when it is not.  The as-of
join runs as ordered windows per (account, hour) so that a hot account is
spread over many tasks (see :mod:`ledgerwatch.operators.ordered`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.time import MICROS_PER_HOUR, bucket
from ledgerwatch.operators.changelog import latest_versions
from ledgerwatch.operators.ordered import running_best

# Which version is in force for a transaction at time t:
#   "time"   - the latest record timestamp not after t, the greater offset on ties
#   "offset" - among versions timed not after t, the greatest offset (a late
#              update with an old time still applies; an older offset never
#              overrides a newer one)
PRECEDENCE = ("time", "offset")


def _account_struct(versions: DataFrame) -> Column:
    return F.struct(
        F.col("offset").alias("account_offset"),
        F.col("partition").alias("account_partition"),
        F.col("timestamp").alias("account_ts"),
        F.col("deleted"),
        F.col("riskScore"),
        F.col("transactionLimit"),
    )


def _rank_fields(precedence: str) -> list[str]:
    if precedence == "time":
        return ["account_ts", "account_offset", "account_partition"]
    if precedence == "offset":
        return ["account_offset", "account_partition"]
    raise ValueError(f"precedence must be one of {PRECEDENCE}")


def asof_lookup(txns: DataFrame, versions: DataFrame, precedence: str = "time",
                bucket_micros: int = MICROS_PER_HOUR, key: str = "key",
                probe_index: DataFrame | None = None) -> DataFrame:
    """Each transaction with ``account``: the version in force at its timestamp, or null.

    ``txns`` needs ``key``, ``timestamp``, ``partition`` and ``offset``;
    ``versions`` needs key, timestamp, partition, offset, deleted, riskScore and
    transactionLimit.  A version with the same timestamp as the transaction
    applies to it.  Tombstones are returned (``account.deleted``) so callers can
    tell a deleted account from an unknown one.  ``probe_index`` optionally
    gives ``key`` and ``timestamp`` of the transactions (or a superset) from a
    cheaper source than ``txns``, e.g. the raw log without its payloads.
    """
    acct_type = versions.select(_account_struct(versions).alias("account")).schema["account"].dataType
    t = (txns.withColumn("_side", F.lit(1)).withColumn("_vpart", F.col("partition")).withColumn("_seq", F.col("offset"))
         .withColumn("account", F.lit(None).cast(acct_type)))
    v = versions.select(F.col(key), "timestamp", F.lit(0).alias("_side"), F.col("partition").alias("_vpart"),
                        F.col("offset").alias("_seq"), _account_struct(versions).alias("account"))
    events = t.unionByName(v, allowMissingColumns=True)
    out = running_best(events, [key], bucket(F.col("timestamp"), bucket_micros),
                       ["timestamp", "_side", "_vpart", "_seq"], "account", _rank_fields(precedence),
                       F.col("_side") == 1, "account",
                       probe_index.select(key, "timestamp") if probe_index is not None else None)
    return out.drop("_side", "_vpart", "_seq")


def matched(looked_up: DataFrame) -> DataFrame:
    """Rows whose version in force is a profile (not missing, not a tombstone)."""
    return looked_up.where(F.col("account").isNotNull() & ~F.col("account.deleted"))


def with_profile(looked_up: DataFrame) -> DataFrame:
    return looked_up.select("*", F.col("account.riskScore").alias("riskScore"),
                            F.col("account.transactionLimit").alias("transactionLimit"),
                            F.col("account.account_offset").alias("account_offset")).drop("account")


def join_asof(txns: DataFrame, versions: DataFrame, precedence: str = "time",
              bucket_micros: int = MICROS_PER_HOUR, probe_index: DataFrame | None = None) -> DataFrame:
    """Inner as-of join: transactions with the profile in force at their time."""
    return with_profile(matched(asof_lookup(txns, versions, precedence, bucket_micros, probe_index=probe_index)))


def final_profiles(versions: DataFrame, key: str = "key") -> DataFrame:
    """Final profile of each key (greatest offset); keys whose final version is a tombstone are absent."""
    return (latest_versions(versions, key).where(~F.col("deleted"))
            .select(F.col(key), "riskScore", "transactionLimit", F.col("offset").alias("account_offset")))


def join_snapshot(txns: DataFrame, versions: DataFrame, key: str = "key", how: str = "inner") -> DataFrame:
    """Join transactions to the final profile of their key, whatever the times."""
    return txns.join(final_profiles(versions, key), on=key, how=how)

"""Continuous screening: both logs as streams, account versions per key as state.

The two decoded streams are unioned and grouped by a hash of the record key, so
that one call serves the many accounts of a slot.  For each slot and
micro-batch, a pandas function joins every transaction to the version in
force at its record time: among the key's versions timed at or before it, the
one with the greatest offset (so a late update with an old time still
applies, and an older offset never overrides a newer one).  Candidates are
the versions kept in state plus the batch's own changes, so the answer does
not depend on how the input is cut into batches.  A later change never
revises an emitted row; a transaction with no account, or a deleted one, is
dropped.

State holds, per key, only versions that a transaction can still take: one is
dropped when another of an equal or earlier time has a greater offset.  Nothing
expires by time, so records may be read in any order of their times.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerwatch.operators import fraud
from ledgerwatch.operators import records as R
from ledgerwatch.sources import logs as S

# Record times cross into Python as epoch microseconds: plain integers need no
# per-group time zone handling on the pandas side.
EVENT_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("ts_us", T.LongType()),
    T.StructField("side", T.IntegerType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("riskScore", T.DoubleType()),
    T.StructField("transactionLimit", T.DoubleType()),
    T.StructField("transactionId", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("transactionType", T.StringType()),
    T.StructField("unixTime", T.LongType()),
    T.StructField("dateTime", T.StringType()),
])

JOINED_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("accountNumber", T.StringType()),
    T.StructField("transactionId", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("transactionType", T.StringType()),
    T.StructField("unixTime", T.LongType()),
    T.StructField("dateTime", T.StringType()),
    T.StructField("riskScore", T.DoubleType()),
    T.StructField("transactionLimit", T.DoubleType()),
    T.StructField("account_offset", T.LongType()),
])

STATE_OUTPUT_SCHEMA = T.StructType(
    [T.StructField("ts_us", T.LongType()) if f.name == "timestamp" else f for f in JOINED_SCHEMA.fields])

# Versions kept for the accounts of a slot, as parallel arrays (NaN for a missing score or limit).
STATE_SCHEMA = T.StructType([
    T.StructField("v_key", T.ArrayType(T.StringType())),
    T.StructField("v_offset", T.ArrayType(T.LongType())),
    T.StructField("v_partition", T.ArrayType(T.LongType())),
    T.StructField("v_ts", T.ArrayType(T.LongType())),
    T.StructField("v_deleted", T.ArrayType(T.BooleanType())),
    T.StructField("v_risk", T.ArrayType(T.DoubleType())),
    T.StructField("v_limit", T.ArrayType(T.DoubleType())),
])

ACCOUNT_SIDE, TRANSACTION_SIDE = 0, 1

GROUP_RECORDS = 50_000
"""Transactions of an account that one group should hold at most: a group is loaded whole."""
HOT_GROUPS = 8
"""Groups at least for an account with a notable share of the log, so that several cores work on it."""
SLOTS = 256
"""Slots that accounts are dealt to by default."""
SLOT_RECORDS = 10_000
"""Records that a slot should hold on average: enough to be worth a call, few enough to be loaded whole."""

# The state function is shipped to Python workers by value, so executors need
# only pandas and numpy, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def account_events(decoded_accounts: DataFrame) -> DataFrame:
    v = R.account_versions_of(decoded_accounts)
    return v.select(
        "key", F.unix_micros("timestamp").alias("ts_us"), F.lit(ACCOUNT_SIDE).alias("side"), "partition", "offset", "deleted",
        F.when(~F.col("deleted"), F.col("riskScore")).alias("riskScore"),
        F.when(~F.col("deleted"), F.col("transactionLimit")).alias("transactionLimit"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA.fields[8:]])


def transaction_events(decoded_transactions: DataFrame) -> DataFrame:
    t = R.screenable_transactions(decoded_transactions)
    return t.select(
        "key", F.unix_micros("timestamp").alias("ts_us"), F.lit(TRANSACTION_SIDE).alias("side"), "partition", "offset",
        F.lit(None).cast("boolean").alias("deleted"), F.lit(None).cast("double").alias("riskScore"),
        F.lit(None).cast("double").alias("transactionLimit"),
        "transactionId", "amount", "transactionType", "unixTime", "dateTime")


def make_join_function():
    """The state function: it joins the transactions of all accounts in a slot at once."""

    def join_slot_batch(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        chunks = list(pdfs)
        pdf = chunks[0] if len(chunks) == 1 else pd.concat(chunks, ignore_index=True)
        is_v = pdf["side"].to_numpy() == ACCOUNT_SIDE
        new = pdf[is_v]
        known = state.get if state.exists else [[]] * len(STATE_SCHEMA.fields)
        c_key, c_off, c_part, c_ts, c_del, c_risk, c_lim = (
            np.concatenate([np.asarray(old, dtype=kind), new[name].to_numpy(dtype=kind)]) for old, (name, kind) in zip(known, (
                ("key", object), ("offset", "int64"), ("partition", "int64"), ("ts_us", "int64"), ("deleted", bool),
                ("riskScore", "float64"), ("transactionLimit", "float64"))))
        n_c = len(c_off)
        if not n_c:
            return
        txns = pdf[~is_v]
        # Accounts and times as small numbers, so that one number orders by account and then time.
        account = pd.factorize(np.concatenate([c_key, txns["key"].to_numpy()]))[0].astype("int64")
        times, moment = np.unique(np.concatenate([c_ts, txns["ts_us"].to_numpy(dtype="int64")]), return_inverse=True)
        place = account * len(times) + moment
        # Rank versions by (offset, partition); walk each account's in time order keeping the best rank.
        by_rank = np.lexsort((c_part, c_off))
        rank = np.empty(n_c, dtype="int64")
        rank[by_rank] = np.arange(n_c)
        in_time = np.lexsort((rank, place[:n_c]))
        # Ranks of an account are above those of the accounts before it.
        ranked = rank[in_time] + account[in_time] * n_c
        best_so_far = np.maximum.accumulate(ranked)
        pos = np.searchsorted(place[in_time], place[n_c:], side="right") - 1
        found = (pos >= 0) & (account[in_time[pos]] == account[n_c:])
        cand = by_rank[best_so_far[pos] % n_c]
        ok = found & ~c_del[cand]
        if ok.any():
            c = cand[ok]
            lim = c_lim[c]
            out = txns.loc[ok, ["partition", "offset", "ts_us", "key", "transactionId", "amount", "transactionType", "unixTime",
                                "dateTime"]].rename(columns={"key": "accountNumber"})
            yield out.assign(riskScore=c_risk[c], transactionLimit=np.where(np.isnan(lim), None, lim), account_offset=c_off[c])
        # A version can only be taken while no version of an equal or earlier time has a greater rank.
        keep = in_time[ranked == best_so_far]
        state.update(tuple(c[keep].tolist() for c in (c_key, c_off, c_part, c_ts, c_del, c_risk, c_lim)))

    return join_slot_batch


def account_groups(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Accounts to split, as ``(key, groups)``, from the log's distinct ``records(key)``.

    An account gets one group per ``GROUP_RECORDS`` of its records, and one with at least
    ``min_share`` of the log ``HOT_GROUPS`` at least.  Accounts that need one group are left out.
    """
    counts = records.where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_total"))
    groups = F.greatest(F.ceil(F.col("n") / GROUP_RECORDS),
                        F.when(F.col("n") >= min_share * F.col("_total"), HOT_GROUPS).otherwise(1))
    return (counts.crossJoin(F.broadcast(total)).select("key", groups.cast("int").alias("groups"))
            .where("groups > 1"))


def salted(t_ev: DataFrame, a_ev: DataFrame, hot_keys: DataFrame | None) -> DataFrame:
    """Union both event streams with a ``salt`` that splits hot accounts.

    A hot account's transactions are spread over its ``groups`` by a hash
    of their record id, and each of its account changes is copied to every
    group, so every group holds the same account state and joins its share
    of the transactions.  Other accounts keep salt 0.  ``hot_keys`` (columns
    ``key`` and ``groups``, see :func:`account_groups`) has few rows for the
    size of the log, so it is broadcast.  State is kept by (account, salt),
    so the list must stay the same for the life of a checkpoint.
    """
    if hot_keys is None:
        return t_ev.withColumn("salt", F.lit(0)).unionByName(a_ev.withColumn("salt", F.lit(0)))
    hot = F.broadcast(hot_keys.groupBy("key").agg(F.max("groups").alias("_groups")))
    groups = F.coalesce("_groups", F.lit(1))
    t = (t_ev.join(hot, on="key", how="left")
         .withColumn("salt", F.pmod(F.xxhash64("partition", "offset"), groups).cast("int")).drop("_groups"))
    a = (a_ev.join(hot, on="key", how="left")
         .withColumn("salt", F.explode(F.sequence(F.lit(0), groups - 1))).drop("_groups"))
    return t.unionByName(a)


def live_join(txn_stream: DataFrame, account_stream: DataFrame, prefilter_limit=None,
              hot_keys: DataFrame | None = None, slots: int = SLOTS) -> DataFrame:
    """Stateful join of the transaction stream to the account changelog stream.

    Both inputs are raw envelope streams; they are decoded, storage copies
    removed, unioned and grouped by
    ``slots`` hashes of the record key (and a salt for the accounts in ``hot_keys``,
    see :func:`salted`).  ``prefilter_limit`` drops transactions at or below an
    amount before the state step (only when alerts alone are wanted).
    """
    txns = R.decode_transactions(S.distinct_stream_records(txn_stream))
    accts = R.decode_accounts(S.distinct_stream_records(account_stream))
    t_ev = transaction_events(txns)
    if prefilter_limit is not None:
        t_ev = fraud.amount_prefilter(t_ev, prefilter_limit)
    events = salted(t_ev, account_events(accts), hot_keys)
    events = events.withColumn("slot", F.pmod(F.xxhash64("key", "salt"), F.lit(slots)))
    joined = events.groupBy("slot").applyInPandasWithState(
        make_join_function(), STATE_OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return joined.select(*[F.timestamp_micros("ts_us").alias("timestamp") if f.name == "timestamp" else F.col(f.name)
                           for f in JOINED_SCHEMA.fields])


def alerts_of(joined: DataFrame, min_risk=fraud.MIN_RISK, limit=fraud.AMOUNT_LIMIT) -> DataFrame:
    """Flagged rows with the keyed JSON alert record."""
    flagged = fraud.suspicious(fraud.enrich(joined, min_risk, limit))
    return flagged.withColumn("key", F.col("accountNumber")).withColumn("value", fraud.alert_payload(flagged))


def start_screening(spark: SparkSession, txn_path: str, account_path: str, alerts_dir: str, checkpoint_dir: str,
                    available_now: bool = True, max_files_per_trigger: int | None = None,
                    alerts_only: bool = True, hot_keys: DataFrame | None = None, slots: int = SLOTS):
    """Start the continuous screening job writing alerts (or all joined rows) to a Parquet sink.

    The file sink and the checkpoint together make the output exactly once:
    a restart neither loses nor repeats rows.  ``slots`` must stay the same for
    the life of a checkpoint; take one for every ``SLOT_RECORDS`` of the largest batch.
    """
    txn = S.as_stream(spark, txn_path, max_files_per_trigger)
    acct = S.as_stream(spark, account_path, max_files_per_trigger)
    joined = live_join(txn, acct, fraud.AMOUNT_LIMIT if alerts_only else None, hot_keys, slots)
    out = alerts_of(joined) if alerts_only else joined
    writer = (out.writeStream.format("parquet").option("path", alerts_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()

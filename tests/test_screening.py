"""Time semantics of screening on a hand-built sequence of account changes and transactions.

The sequence (times in seconds) exercises: a transaction before any account,
the strict amount test and inclusive risk test, a later downgrade, a tie
between an update and a transaction, a tombstone and a re-creation, an
unknown account and a null key.  Joined rows are expected at t = 3, 4, 6, 7,
8 and 12, alerts at t = 4, 7 and 12.
"""

import datetime as dt
import json
import os

import pytest

from ledgerwatch.operators import joins, records as R
from ledgerwatch.schemas import ENVELOPE
from ledgerwatch.streaming import screening as S

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)

# (t, side, key, riskScore or amount); side "acct" rows with None are tombstones.
SEQUENCE = [
    (1, "txn", "A", 9500.0),
    (2, "acct", "A", 0.70),
    (3, "txn", "A", 9000.0),
    (4, "txn", "A", 9000.004),
    (5, "acct", "A", 0.69),
    (6, "txn", "A", 9999.0),
    (7, "acct", "A", 0.95),
    (7, "txn", "A", 9001.0),
    (8, "txn", "A", 8000.0),
    (9, "acct", "A", None),
    (10, "txn", "A", 9500.0),
    (11, "acct", "A", 1.00),
    (12, "txn", "A", 9500.0),
    (13, "txn", "B", 9500.0),
    (14, "txn", None, 9500.0),
]
JOINED_AT = [3, 4, 6, 7, 8, 12]
ALERTS_AT = [4, 7, 12]


def _logs():
    txns, accts = [], []
    for t, side, key, x in SEQUENCE:
        ts = T0 + dt.timedelta(seconds=t)
        if side == "txn":
            payload = {"transactionId": f"t{t}", "accountNumber": key or "A", "amount": x,
                       "transactionType": "DEPOSIT", "unixTime": int(ts.timestamp() * 1000),
                       "dateTime": ts.strftime("%Y-%m-%d %H:%M:%S")}
            txns.append((key, json.dumps(payload), "transaction", 0, len(txns), ts))
        else:
            value = None if x is None else json.dumps({"accountNumber": key, "riskScore": x,
                                                        "transactionLimit": 5000.0})
            accts.append((key, value, "account_info", 0, len(accts), ts))
    return txns, accts


@pytest.fixture(scope="module")
def frames(spark):
    txns, accts = _logs()
    return spark.createDataFrame(txns, ENVELOPE), spark.createDataFrame(accts, ENVELOPE)


def _seconds(rows):
    return sorted(int((r["timestamp"] - T0).total_seconds()) for r in rows)


@pytest.mark.parametrize("bucket_micros", [1_000_000, 3_000_000, 3_600_000_000])
def test_asof_golden(spark, frames, bucket_micros):
    t, a = frames
    txns = R.screenable_transactions(R.decode_transactions(t))
    versions = R.account_versions_of(R.decode_accounts(a))
    joined = joins.join_asof(txns, versions, bucket_micros=bucket_micros).collect()
    assert _seconds(joined) == JOINED_AT
    alerts = [r for r in joined if r["riskScore"] >= 0.7 and r["amount"] > 9000]
    assert _seconds(alerts) == ALERTS_AT


def test_snapshot_sees_only_final_profile(spark, frames):
    t, a = frames
    txns = R.screenable_transactions(R.decode_transactions(t))
    versions = R.account_versions_of(R.decode_accounts(a))
    rows = joins.join_snapshot(txns, versions).collect()
    assert _seconds(rows) == [1, 3, 4, 6, 7, 8, 10, 12]
    assert {r["riskScore"] for r in rows} == {1.0}


def _write(spark, rows, folder, mode="overwrite"):
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode(mode).parquet(folder)


def _split(rows, cut):
    early = [r for r in rows if (r[5] - T0).total_seconds() <= cut]
    late = [r for r in rows if (r[5] - T0).total_seconds() > cut]
    return early, late


def _run(spark, tdir, adir, out, ck, alerts_only, max_files=None):
    q = S.start_screening(spark, tdir, adir, out, ck, alerts_only=alerts_only, max_files_per_trigger=max_files)
    q.awaitTermination()
    assert q.exception() is None


@pytest.mark.parametrize("cut", [0, 5, 7, 10, 20])
def test_live_join_over_batches_and_restart(spark, scratch, cut):
    txns, accts = _logs()
    tdir, adir = os.path.join(scratch, "txn"), os.path.join(scratch, "acct")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    (t_early, t_late), (a_early, a_late) = _split(txns, cut), _split(accts, cut)
    # First run sees the early files only; the second run, after a restart, also the rest.
    _write(spark, t_early, tdir)
    _write(spark, a_early, adir)
    _run(spark, tdir, adir, out, ck, False)
    if t_late:
        _write(spark, t_late, tdir, "append")
    if a_late:
        _write(spark, a_late, adir, "append")
    _run(spark, tdir, adir, out, ck, False)
    rows = spark.read.parquet(out).collect()
    assert _seconds(rows) == JOINED_AT


def test_live_join_one_file_per_batch(spark, scratch):
    txns, accts = _logs()
    tdir, adir = os.path.join(scratch, "txn"), os.path.join(scratch, "acct")
    for cut_lo, cut_hi in ((0, 4), (4, 9), (9, 20)):
        _write(spark, [r for r in txns if cut_lo < (r[5] - T0).total_seconds() <= cut_hi], tdir, "append")
        _write(spark, [r for r in accts if cut_lo < (r[5] - T0).total_seconds() <= cut_hi], adir, "append")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _run(spark, tdir, adir, out, ck, False, max_files=1)
    assert _seconds(spark.read.parquet(out).collect()) == JOINED_AT


def test_fraud_stream_alerts(spark, scratch):
    txns, accts = _logs()
    tdir, adir = os.path.join(scratch, "txn"), os.path.join(scratch, "acct")
    _write(spark, txns, tdir)
    _write(spark, accts, adir)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _run(spark, tdir, adir, out, ck, True)
    rows = spark.read.parquet(out).collect()
    assert _seconds(rows) == ALERTS_AT
    assert all(r["isFraud"] for r in rows)
    assert json.loads(rows[0]["value"])["isFraud"] is True


def test_groups_of_a_hot_account_stay_small(spark, scratch):
    from ledgerwatch.plans import streams

    values = {"topic": "'transaction_records'", "partition": "0", "offset": "id", "key": "if(id % 10 = 0, string(id), 'hot')",
              "value": "'{}'", "timestamp": "timestamp_seconds(id)"}
    log = spark.range(600_000).selectExpr(*[f"cast({values.get(f.name, 'null')} as {f.dataType.simpleString()}) as {f.name}"
                                            for f in ENVELOPE.fields])
    log.write.parquet(os.path.join(scratch, "transaction_records.parquet"))
    events = log.select("key", "partition", "offset")
    groups = S.salted(events, events.limit(0), streams.hot_accounts(spark, scratch)).groupBy("key", "salt").count()
    assert groups.agg({"count": "max"}).first()[0] <= 1.05 * 50_000
    assert groups.agg({"count": "sum"}).first()[0] == 600_000


@pytest.mark.parametrize("group_records", [50_000, 20])
def test_stream_equals_offset_precedence_batch(spark, small_dir, monkeypatch, group_records):
    """Over one batch, the streaming join gives each transaction the greatest-offset
    version timed at or before it: the batch as-of join with offset precedence."""
    from ledgerwatch.plans import streams
    from ledgerwatch.plans import tables as TB

    monkeypatch.setattr(S, "GROUP_RECORDS", group_records)
    live = streams.join_live(spark, small_dir)
    batch = joins.join_asof(TB.screenable(spark, small_dir), TB.versions(spark, small_dir), precedence="offset")
    cols = ["partition", "offset", "riskScore", "account_offset"]
    a = sorted(tuple(r) for r in live.select(*cols).collect())
    b = sorted(tuple(r) for r in batch.select(*cols).collect())
    assert a == b

"""The continuous screening job over batches, stops and repeated records, and the pieces it is made of."""

from __future__ import annotations

import datetime
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import offsets
from ledgerwatch.operators.cases import CASES, merged_cases, single_alerts
from ledgerwatch.operators.ordered import sliding_totals
from ledgerwatch.operators.records import decode_transactions
from ledgerwatch.plans import quality, scheduled, screening, streams
from ledgerwatch.plans import tables as TB
from ledgerwatch.sources import sinks
from ledgerwatch.sources.logs import log_scan
from ledgerwatch.streaming import alerting
from tests.sqlcheck import assert_same

HOUR = 3_600_000_000


def _rows(df, columns=None):
    return sorted(map(str, df.select(*(columns or df.columns)).collect()))


def test_alert_log_over_batches_and_a_stop(spark, scratch, odd_dir, monkeypatch):
    txn, acct = os.path.join(scratch, "txn"), os.path.join(scratch, "acct")
    log = TB.transaction_log(spark, odd_dir)
    for part in (log.where("offset % 2 = 0"), log.where("offset % 2 = 1"), log.where("offset % 5 = 0")):  # the last repeats records
        part.coalesce(1).write.mode("append").parquet(txn)
    TB.account_log(spark, odd_dir).coalesce(1).write.parquet(acct)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    real, seen = sinks.update_units, {}

    def stop_once(spark, new, path, unit, schema, merge, batch_id):
        if batch_id == 1 and not seen:
            seen["log"] = _rows(alerting.read_alert_log(spark, out))
            raise RuntimeError("stopped in the middle of a batch")
        return real(spark, new, path, unit, schema, merge, batch_id)

    monkeypatch.setattr(sinks, "update_units", stop_once)
    with pytest.raises(Exception, match="stopped in the middle"):
        alerting.start_alerting(spark, txn, acct, out, ck, max_files_per_trigger=1).awaitTermination()
    alerting.start_alerting(spark, txn, acct, out, ck, max_files_per_trigger=1).awaitTermination()

    records = alerting.read_alert_log(spark, out)
    assert set(seen["log"]) <= set(_rows(records))  # what was readable before the stop keeps its place
    assert_same(alerting.read_alerts(spark, out), streams.FRAUD_STREAM_SQL, odd_dir)
    assert_same(alerting.read_cases(spark, out), streams.ALERT_CASES_SQL, odd_dir)
    rows, places, partition_of = records.collect(), {}, {}
    for r in rows:
        places.setdefault(r["partition"], []).append(r["offset"])
        assert partition_of.setdefault(r["key"], r["partition"]) == r["partition"]
    assert set(places) <= {0, 1, 2} and all(sorted(p) == list(range(len(p))) for p in places.values())
    assert log_scan(records.drop("source_partition", "source_offset"), {p: 5 for p in range(3)}).count() == \
        sum(max(len(p) - 5, 0) for p in places.values())
    alerts = {(r["partition"], r["offset"]): r for r in alerting.read_alerts(spark, out).collect()}
    for r in rows:
        value, alert = json.loads(r["value"]), alerts[r["source_partition"], r["source_offset"]]
        assert value["isFraud"] is True and value["riskScore"] == alert["riskScore"] and r["timestamp"] == alert["timestamp"]

    both = [q(spark, odd_dir).withColumn("topic", F.lit(t)) for q, t in
            ((quality.validate_records, "transaction"), (quality.validate_account_records, "account_info"))]
    names = ["topic", "partition", "offset", "key", "value", "reason"]
    assert _rows(alerting.read_quarantine(spark, out), names) == _rows(both[0].unionByName(both[1]), names)


def test_offset_ranges(spark, monkeypatch):
    monkeypatch.setattr(offsets, "WIDTH", 8)
    r = random.Random(2)
    ids = [("t", p, o) for p in range(3) for o in r.sample(range(60), 40)] + [("u", 0, o) for o in range(50)]
    df = spark.createDataFrame(ids * 2, "topic string, partition int, offset bigint")
    ranges = offsets.offset_ranges(df)
    found = [(x["topic"], x["partition"], o) for x in ranges.collect() for o in range(x["first"], x["last"] + 1)]
    assert sorted(found) == sorted(set(ids))
    assert ranges.where("topic = 'u'").count() == 1  # one range without holes, however long the log
    every = spark.createDataFrame([(t, p, o) for t in "tuv" for p in range(3) for o in range(70)], df.schema)
    left = {tuple(x) for x in offsets.outside(every, ranges).collect()}
    assert left == {tuple(x) for x in every.collect()} - set(ids)


def test_cases_in_any_order_of_arrival(spark, scratch):
    r = random.Random(3)
    start = datetime.datetime(2026, 3, 2)
    alerts = [(k, start + datetime.timedelta(hours=r.choice([0, 1, 5, 24, 25, 49, 70, 71, 200]) + 24 * r.randrange(9)), 1.0 * i, 0.7)
              for i, k in enumerate("aaaaaaaaaaaaaaabbbbccd")]
    alerts += alerts[:2]
    df = spark.createDataFrame(alerts, "accountNumber string, timestamp timestamp, amount double, riskScore double")
    want = {}
    for key, t, amount, _ in sorted(alerts):
        cases = want.setdefault(key, [])
        if not cases or t - cases[-1][1] > datetime.timedelta(hours=24):
            cases.append([t, t, 0, 0.0])
        cases[-1] = [cases[-1][0], t, cases[-1][2] + 1, cases[-1][3] + amount]
    want = sorted((k, *c) for k, cases in want.items() for c in cases)
    for name in ("one", "two"):
        path = os.path.join(scratch, name)
        for batch in range(3):
            for _ in range(2):  # every batch runs twice
                part = df.where(F.pmod(F.xxhash64("amount", F.lit(name)), F.lit(3)) == batch)
                sinks.update_units(spark, single_alerts(part).withColumn("bucket", F.lit(0).cast("bigint")), path, "bucket", CASES,
                                   lambda both: merged_cases(both, keep=["bucket"]), batch)
        got = sinks.read_versions(spark, path, "bucket", CASES).collect()
        assert sorted((c["accountNumber"], c["case_start"], c["case_end"], c["n_alerts"], c["total_amount"]) for c in got) == want


def test_corrected_alerts_equal_the_replay(spark, odd_dir):
    out = streams.run_alerting(spark, odd_dir, "corrected")
    assert streams.alert_corrections(spark, odd_dir, out).count() > 0
    assert_same(alerting.read_alerts(spark, out), screening.FRAUD_BACKFILL_SQL, odd_dir)
    assert streams.alert_corrections(spark, odd_dir, out).count() == 0


def test_sliding_totals(spark):
    r = random.Random(4)
    rows = [("hot" if i % 3 else f"k{i % 5}", r.choice([0, 1, HOUR - 1, HOUR, HOUR + 1, r.randrange(4 * HOUR)]), float(r.randrange(9)))
            for i in range(400)] + [(None, 5, 1.0), (None, 6, 2.0)]
    df = spark.createDataFrame(rows, "k string, us bigint, v double")
    want = []
    for k, t, v in rows:
        near = [w for j, u, w in rows if j == k and t - HOUR < u <= t]
        want.append((str(k), t, v, len(near), sum(near)))
    got = [(str(x["k"]), x["us"], x["v"], x["n_in_window"], x["in_window"])
           for x in sliding_totals(df, ["k"], "us", "v", HOUR).collect()]
    assert sorted(got) == sorted(want)


def test_date_ranges_in_any_order(spark, scratch, odd_dir):
    def day(n):
        return datetime.date(2026, 3, n)

    whole, parts = os.path.join(scratch, "whole"), os.path.join(scratch, "parts")
    every = _rows(scheduled.process_date_range(spark, odd_dir, out_dir=whole))
    scheduled.process_date_range(spark, odd_dir, day(14), None, parts)
    scheduled.process_date_range(spark, odd_dir, day(10), day(20), parts)
    last = scheduled.process_date_range(spark, odd_dir, None, day(13), parts)
    assert set(_rows(last, ["day", "n_records", "n_documents", "n_rejects", "n_quarantined", "n_alerts"])) <= \
        set(_rows(scheduled.process_date_range(spark, odd_dir, out_dir=whole),
                  ["day", "n_records", "n_documents", "n_rejects", "n_quarantined", "n_alerts"]))
    assert every
    for name in scheduled.TABLES:
        assert _rows(scheduled.read_stored(spark, whole, name)) == _rows(scheduled.read_stored(spark, parts, name))


def test_a_range_is_stored_once_in_few_files(spark, scratch):
    """Records made up for this test: 20 days of 40, some of them unusable, each in the log twice."""
    start = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    values = {0: None, 1: '{"amount": 9500', 2: '{"amount": "much"}', 3: '{"note": 1}', 4: '{"amount": 9500}'}
    log = [("A", values.get(i % 40, '{"amount": 5}'), "transaction", i % 3, i, start + datetime.timedelta(days=i // 40, minutes=i % 40))
           for i in range(800)]
    accounts = [("A", '{"riskScore": 0.9}', "account_info", 0, 0, start)]
    envelope = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
    spark.createDataFrame(log + log, envelope).repartition(8).write.parquet(os.path.join(scratch, "transaction_records.parquet"))
    spark.createDataFrame(accounts, envelope).write.parquet(os.path.join(scratch, "account_records.parquet"))
    out = os.path.join(scratch, "out")
    days = scheduled.process_date_range(spark, scratch, out_dir=out).orderBy("day").collect()
    assert [tuple(d) for d in days] == [
        (start.date() + datetime.timedelta(days=n), 40, 38, 2, 4, 1, 9500.0) for n in range(20)]
    reasons = scheduled.read_stored(spark, out, "quarantine").groupBy("offset").agg(F.first("reason")).collect()
    assert {(o % 40, r) for o, r in reasons} == {(0, "null_value"), (1, "malformed_json"), (2, "bad_amount"), (3, "missing_amount")}
    for name in scheduled.TABLES:
        files = spark.read.parquet(os.path.join(out, name, "data")).inputFiles()
        assert len(files) <= 20 + 8, name  # a file for each day, and one more where a task begins within a day
    later = start.date() + datetime.timedelta(days=50)
    assert scheduled.process_date_range(spark, scratch, later, later, out).count() == 0
    assert scheduled.read_stored(spark, out, "documents").count() == 760


def test_later_writes_win_and_interrupted_ones_are_unseen(spark, scratch):
    path, schema = os.path.join(scratch, "t"), "k string, v bigint"
    unit = spark.range(1).withColumnRenamed("id", "u")

    def rows(v):
        return spark.createDataFrame([("a", v)], schema).withColumn("u", F.lit(0).cast("bigint"))

    for v in range(4):
        sinks.write_version(rows(v), path, "u", unit)
        assert [r["v"] for r in sinks.read_versions(spark, path, "u", schema).collect()] == [v]
    with pytest.raises(Exception):
        sinks.write_version(rows(9), path, "u", unit.select(F.raise_error(F.lit("stopped")).alias("u")))
    assert [r["v"] for r in sinks.read_versions(spark, path, "u", schema).collect()] == [3]


def test_a_value_cannot_imitate_the_end_mark(spark):
    values = ['{"amount": 5},{"_end":1}] x', '{"amount": 5},{"_end":"1"}]', '{"amount": 5}', '{"amount": 5} {"amount": 6}']
    log = spark.createDataFrame([("k", v, "transaction", 0, i, None) for i, v in enumerate(values)],
                                "key string, value string, topic string, partition int, offset bigint, timestamp timestamp")
    assert [r["is_object"] for r in decode_transactions(log).orderBy("offset").collect()] == [False, False, True, False]

"""Streaming jobs equal their batch forms; sinks are idempotent; approximate answers meet their bounds."""

import json
import os
import time

import pytest
from pyspark.sql import functions as F

from ledgerwatch import session
from ledgerwatch.operators import offsets
from ledgerwatch.plans import  quality, screening, streams
from ledgerwatch.plans import tables as TB
from ledgerwatch.sources import sinks
from ledgerwatch.streaming import jobs
from ledgerwatch.streaming import screening as live


def _rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_streams_read_a_log_kept_as_a_folder_of_any_name(spark, scratch, odd_dir):
    for name in ("transaction_records", "account_records"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    kept = streams.stream_dedup_transactions(spark, scratch)
    assert _rows(kept, ["transactionId"]) == _rows(streams.stream_dedup_transactions(spark, odd_dir), ["transactionId"]) != []


def test_split_amounts_join_the_logs_once(spark, odd_dir):
    found = screening.split_amount_screening(spark, odd_dir)
    assert not [f for f in found.inputFiles() if "_records.parquet" in f]


def test_alert_context_decodes_the_logs_once(spark, odd_dir):
    found = screening.alert_context(spark, odd_dir)
    assert not [f for f in found.inputFiles() if "_records.parquet" in f]


def test_rows_are_stored_by_day_without_a_sort(spark, scratch):
    """A sort would hold the documents of a whole task in memory."""
    rows = spark.range(100).selectExpr("id", "id % 3 AS day")
    sinks.write_version(rows, f"{scratch}/t", "day", rows.select("day").distinct())
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    stored = [p for p in plans if f"{scratch}/t/data" in p]
    assert stored and not [p for p in stored if "Sort" in p]
    assert sinks.read_versions(spark, f"{scratch}/t", "day", "id bigint").count() == 100


def test_stored_tables_leave_no_shuffled_rows_on_disk(spark):
    def shuffled() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {str(files.apply(i)) for i in range(files.size()) if "/shuffle_" in str(files.apply(i))}

    before = shuffled()
    assert session.stored(spark.range(1000).repartition(4, "id"), "stored-test").count() == 1000
    # Removal goes on behind the write; counting shuffles a single row a task itself.
    until = time.monotonic() + 20
    while (left := [f for f in shuffled() - before if os.path.exists(f) and os.path.getsize(f) > 1000]) and time.monotonic() < until:
        time.sleep(0.1)
    assert not left


def test_one_call_of_the_live_join_serves_many_accounts(spark, scratch, odd_dir):
    logs_of = [f"{odd_dir}/{name}.parquet" for name in ("transaction_records", "account_records")]
    query = live.start_screening(spark, *logs_of, f"{scratch}/out", f"{scratch}/ck", alerts_only=False, slots=4)
    query.awaitTermination()
    groups = [o["numRowsTotal"] for p in query.recentProgress for o in p["stateOperators"] if "dedupe" not in o["operatorName"].lower()]
    assert groups and 0 < max(groups) <= 4
    columns = ["partition", "offset", "riskScore", "account_offset"]
    assert _rows(spark.read.parquet(f"{scratch}/out"), columns) == _rows(streams.join_live(spark, odd_dir), columns) != []


def test_records_are_computed_once_to_find_the_unread(spark, odd_dir):
    log = TB.transaction_log(spark, odd_dir)
    read = offsets.offset_ranges(log.where("offset % 100 < 90")).checkpoint()
    unread = offsets.outside(log, read)
    assert unread._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    assert _rows(unread, ["partition", "offset"]) == _rows(log.where("offset % 100 >= 90"), ["partition", "offset"]) != []


def test_live_join_reads_logs_kept_as_folders(spark, scratch, odd_dir):
    for name in ("transaction_records", "account_records"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    columns = ["partition", "offset", "riskScore", "account_offset"]
    assert _rows(streams.join_live(spark, scratch), columns) == _rows(streams.join_live(spark, odd_dir), columns) != []


def test_merge_after_a_batch_without_rows(spark, scratch):
    path, schema = os.path.join(scratch, "empty-first"), "k string, v long, o long"
    for rows in ([], [("a", 1, 1), ("b", 2, 1)], [("a", 3, 2)]):
        sinks.merge_latest(spark, spark.createDataFrame(rows, schema), path, "k", ["o"], 4)
    got = sinks.read_merged(spark, path, spark.createDataFrame([], schema).schema)
    assert {(r["k"], r["v"]) for r in got.collect()} == {("a", 3), ("b", 2)}


def test_account_table_sync_equals_latest(spark, odd_dir):
    got = streams.account_table_sync(spark, odd_dir)
    want = screening.changelog_latest(spark, odd_dir)
    assert _rows(got) == _rows(want.select(*got.columns))


def test_fanout_each_subscriber_reads_all(spark, odd_dir):
    got = streams.log_fanout(spark, odd_dir)
    distinct = TB.transaction_log(spark, odd_dir).select("partition", "offset").distinct().count()
    per = {r["subscriber"]: r["count"] for r in got.groupBy("subscriber").count().collect()}
    assert per == {"indexer": distinct, "screener": distinct}


def test_alert_sink_appends_once(spark, scratch, small_dir):
    path = os.path.join(scratch, "alerts")
    first = screening.alert_sink(spark, small_dir, path).count()
    again = screening.alert_sink(spark, small_dir, path)
    assert again.count() == first == screening.fraud_backfill(spark, small_dir).count()
    parts = again.groupBy("key").agg(F.countDistinct("partition").alias("n")).where("n > 1").count()
    assert parts == 0
    assert set(r["partition"] for r in again.collect()) <= {0, 1, 2}
    v = json.loads(again.first()["value"])
    assert v["isFraud"] is True and v["riskScore"] >= 0.7 and v["amount"] > 9000


def test_enrich_passthrough_keeps_fields(spark, odd_dir):
    got = {(r["partition"], r["offset"]): r for r in screening.enrich_passthrough(spark, odd_dir).collect()}
    joined = {(r["partition"], r["offset"]): r for r in screening.join_asof(spark, odd_dir).collect()}
    raw = {(r["partition"], r["offset"]): r["value"] for r in TB.transaction_log(spark, odd_dir).collect()}
    assert set(got) == set(joined)
    for k, r in got.items():
        v, src, j = json.loads(r["value"]), json.loads(raw[k]), joined[k]
        assert v["riskScore"] == j["riskScore"]
        assert v["isFraud"] == (j["riskScore"] >= 0.7 and j["amount"] > 9000)
        for name, val in src.items():
            if name not in ("isFraud", "riskScore"):
                assert v[name] == val


def test_strict_validation_fails(spark, odd_dir):
    with pytest.raises(Exception):
        quality.validate_records(spark, odd_dir, strict=True).count()


def test_streaming_jobs_take_a_stream(spark, scratch, odd_dir):
    from ledgerwatch.sources.kafka import starting_offsets
    from ledgerwatch.sources.logs import stream_log

    assert starting_offsets("transaction", {0: 5, 3: 9}) == '{"transaction": {"0": 5, "3": 9}}'
    assert starting_offsets("transaction", None) == "earliest"
    src = stream_log(spark, os.path.join(odd_dir, "transaction_records.parquet"))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    q = jobs.start_subscriber(spark, src, "indexer", out, ck)
    q.awaitTermination()
    assert jobs.read_received(spark, out).count() == TB.transaction_log(spark, odd_dir).select("partition", "offset").distinct().count()


def test_backfill_quarantine_and_rerun(spark, scratch, odd_dir):
    out = os.path.join(scratch, "backfill")
    first = screening.fraud_backfill(spark, odd_dir, out).count()
    again = screening.fraud_backfill(spark, odd_dir, out).count()
    assert first == again == screening.suspicious_transactions(spark, odd_dir).count()
    q = spark.read.parquet(os.path.join(out, "quarantine"))
    want = _rows(quality.validate_records(spark, odd_dir).withColumn("topic", F.lit("transaction"))
                 .unionByName(quality.validate_account_records(spark, odd_dir).withColumn("topic", F.lit("account_info"))),
                 ["topic", "partition", "offset", "key", "value", "reason"])
    assert _rows(q, ["topic", "partition", "offset", "key", "value", "reason"]) == want

"""Payload decoding and validation against a row-at-a-time oracle."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerwatch.functions.json import as_integer, with_object_check
from ledgerwatch.functions.time import utc_text

from ledgerwatch.operators import records as R
from ledgerwatch.plans import tables as TB
from tests import oracle

# Payloads made up for the test: well-formed, malformed and borderline values.
CASES = [
    ('{"amount": 9500.5}', None, 9500.5),
    ('{"amount": 9500}', None, 9500.0),
    ('{"amount": "9500.5"}', None, 9500.5),
    ('{"amount": null}', "missing_amount", None),
    ('{"transactionId": "x"}', "missing_amount", None),
    ('{"amount": "abc"}', "bad_amount", None),
    ('{"amount": true}', "bad_amount", None),
    ('{"amount": "NaN"}', "bad_amount", None),
    ('{"amount": "Infinity"}', "bad_amount", None),
    ('{"amount": "12,50"}', "bad_amount", None),
    ('{"amount": ""}', "bad_amount", None),
    ('{"amount": NaN}', "malformed_json", None),
    ('{bad', "malformed_json", None),
    ('{}}', "malformed_json", None),
    ('[1]', "malformed_json", None),
    ('', "malformed_json", None),
    ('null', "malformed_json", None),
    ('plain text', "malformed_json", None),
    ("{'amount': 5}", "malformed_json", None),
    ('{"amount": 1, "amount": "x"}', "bad_amount", None),
    ('{"amount": "x", "amount": 7}', None, 7.0),
    ('{"Amount": 7}', "missing_amount", None),
    ('{"amount": 9000.004, "memo": "braces {[ inside \\" a string"}', None, 9000.004),
    (None, "null_value", None),
]


def test_transaction_cases(spark):
    df = spark.createDataFrame(
        [("k", v, "transaction", 0, i, None) for i, (v, _, _) in enumerate(CASES)],
        "key string, value string, topic string, partition int, offset bigint, timestamp timestamp")
    got = {r["offset"]: (r["reason"], r["amount"]) for r in R.decode_transactions(df).collect()}
    for i, (v, reason, amount) in enumerate(CASES):
        assert got[i] == (reason, amount), v
        assert oracle.transaction_reason(v) == reason, v


@pytest.mark.parametrize("table,decode,reason_of", [
    ("transaction_records", R.decode_transactions, oracle.transaction_reason),
    ("account_records", R.decode_accounts, oracle.account_reason),
])
def test_odd_tables_match_oracle(spark, odd_dir, table, decode, reason_of):
    log = spark.read.parquet(os.path.join(odd_dir, f"{table}.parquet"))
    rows = decode(log, keep_value=True).select("partition", "offset", "reason", "value").collect()
    bad = [(r["value"], r["reason"], reason_of(r["value"])) for r in rows if r["reason"] != reason_of(r["value"])]
    assert not bad[:5]


def test_decoded_fields_match_oracle(spark, odd_dir):
    log = spark.read.parquet(os.path.join(odd_dir, "transaction_records.parquet"))
    rows = R.decode_transactions(log, keep_value=True).collect()
    for r in rows:
        o = oracle.load_object(r["value"])
        assert r["is_object"] == (o is not None)
        o = o or {}
        assert r["transactionId"] == oracle.string(o.get("transactionId"))
        assert r["accountNumber"] == oracle.string(o.get("accountNumber"))
        assert r["transactionType"] == oracle.string(o.get("transactionType"))
        assert r["dateTime"] == oracle.string(o.get("dateTime"))
        assert r["unixTime"] == oracle.integer(o.get("unixTime"))
        assert r["amount"] == oracle.number(o.get("amount"))


def test_distinct_records_removes_copies(spark, odd_dir):
    dec = TB.decoded_transactions(spark, odd_dir)
    n = dec.count()
    raw = spark.read.parquet(os.path.join(odd_dir, "transaction_records.parquet"))
    assert n == raw.select("topic", "partition", "offset").distinct().count()
    assert dec.where(F.col("offset").isNull()).count() == 0


def test_exactly_one_json_object(spark):
    """Values made up for the test: what may stand before and after the one object."""
    good = ['{"amount": 5}', '\t{"amount": 5}\n', '{"amount": 5, "channel": {"a": 1, "a": 2}}', "{}", '{"memo": "]}{["}']
    bad = [None, "", "null", "[1]", '{"amount": 5}{"b": 1}', '{"amount": 5} x {}', '{"a": 1}, {"a": 2}', '{"amount": 5', "text"]
    df = spark.createDataFrame([(v, v in good) for v in good + bad], "value string, expected boolean")
    wrong = with_object_check(df, ["amount"]).where("_obj <> expected").collect()
    assert not wrong


def test_integers_and_null_times(spark):
    df = spark.createDataFrame([('{"unixTime": 1772409600000.0}',), ('{"unixTime": 1772409600000}',)], "value string")
    got = with_object_check(df, ["unixTime"]).select(as_integer(F.col("_f.unixTime")).alias("n")).collect()
    assert [r["n"] for r in got] == [None, 1772409600000]
    assert spark.range(1).select(utc_text(F.lit(None).cast("timestamp"))).first()[0] is None

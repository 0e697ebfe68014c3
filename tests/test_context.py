"""Totals of an account's recent transactions before each alert."""

import random
from datetime import datetime, timedelta, timezone

from ledgerwatch.operators.context import recent_activity

START = datetime(2024, 3, 1, tzinfo=timezone.utc)


def test_recent_activity_equals_brute_force(spark):
    """One account has most rows; times repeat, alerts sit on window borders, some are retries of a counted row."""
    r = random.Random(5)
    window = 240
    history = [(r.choice("AAAAAB"), START + timedelta(microseconds=r.randrange(1500)), f"t{i}", float(r.randrange(1, 9)),
                r.choice(["DEPOSIT", "WITHDRAWAL", "deposit", None])) for i in range(500)]
    history.append((None, START, "keyless", 5.0, "DEPOSIT"))
    alerts = []
    for i in range(200):
        account, at, tid, _, _ = r.choice(history[:500])
        late = r.choice([0, 1, 5, window, window + 1, 700])
        alerts.append((0, i, account, at + timedelta(microseconds=late), r.choice([tid, tid, None])))
    alerts.append((0, 999, "C", START, None))
    want = {}
    for _, offset, account, at, tid in alerts:
        seen = [h for h in history if h[0] == account and timedelta(0) < at - h[1] <= timedelta(microseconds=window)
                and (tid is None or h[2] != tid)]
        want[offset] = (len(seen), sum(h[3] for h in seen if h[4] == "DEPOSIT"), sum(h[3] for h in seen if h[4] == "WITHDRAWAL"),
                        max((h[3] for h in seen), default=None), max((h[1] for h in seen), default=None))
    rows = spark.createDataFrame(history, "accountNumber string, timestamp timestamp, transactionId string, amount double, "
                                          "transactionType string")
    asked = spark.createDataFrame(alerts, "partition int, offset bigint, accountNumber string, timestamp timestamp, transactionId string")
    got = {x["offset"]: (x["n_before"], x["deposits_before"], x["withdrawals_before"], x["largest_before"],
                         x["last_before"] and x["last_before"].astimezone(timezone.utc))
           for x in recent_activity(asked, rows, window).collect()}
    assert got == want
    assert recent_activity(asked, rows.limit(0), window).where("n_before = 0 AND last_before IS NULL").count() == len(alerts)

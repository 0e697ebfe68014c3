"""What an account did in the time before each of its alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PARTS = 24
# What is added up over an account's rows.
_SUMS = {
    "n_before": "1",
    "_n_in": "CAST(_type = 'DEPOSIT' AS INT)",
    "_n_out": "CAST(_type = 'WITHDRAWAL' AS INT)",
    "deposits_before": "CASE WHEN _type = 'DEPOSIT' THEN _amount END",
    "withdrawals_before": "CASE WHEN _type = 'WITHDRAWAL' THEN _amount END",
}


def _top(values: Column) -> Column:
    """The two greatest of an array (nulls last)."""
    return F.slice(F.sort_array(values, asc=False), 1, 2)


def recent_activity(alerts: DataFrame, history: DataFrame, window: int) -> DataFrame:
    """Alerts with totals of their account's ``history`` in the ``window`` microseconds before them.

    ``alerts`` are told apart by ``partition, offset``; both need ``accountNumber, timestamp, transactionId``.
    ``history(amount, transactionType)`` has one row per transaction.  Rows from ``timestamp - window`` on and
    before the alert count, except the alert's own transaction.  Adds ``n_before, deposits_before,
    withdrawals_before`` (0 without any), ``largest_before`` and ``last_before`` (null without any).

    Time is cut into parts of a window: only its first and last part are looked at row by row, in running
    totals, and those between come from one summary per account and part.  So a hot account is spread over
    as many tasks as it has parts.  The two greatest values are kept, since one may be the alert's own.
    """
    width = window // _PARTS
    if width * _PARTS != window:
        raise ValueError(f"the window must be a multiple of {_PARTS} microseconds")
    us = F.unix_micros("timestamp")
    rows = (history.where("accountNumber IS NOT NULL")
            .select("accountNumber", us.alias("_us"), F.lit(0).alias("_side"), F.col("amount").alias("_amount"),
                    F.col("transactionType").alias("_type")))
    ends = alerts.select("accountNumber", us.alias("_us"), F.lit(1).alias("_side"), "partition", "offset")
    starts = ends.withColumns({"_us": F.col("_us") - window, "_side": F.lit(-1)})
    events = (rows.unionByName(ends, allowMissingColumns=True).unionByName(starts, allowMissingColumns=True)
              .withColumns({"_part": F.floor(F.col("_us") / width), "_at": F.when(F.col("_side") == 0, F.col("_us"))}))
    part = Window.partitionBy("accountNumber", "_part")
    # Rows before an alert come first in time; rows from the start of its window on come first backwards.
    orders = {1: part.orderBy("_us", F.col("_side").desc()), -1: part.orderBy(F.col("_us").desc(), F.col("_side").desc())}
    is_row = F.col("_side") == 0
    found = None
    for side, order in orders.items():
        upto, before = (order.rowsBetween(Window.unboundedPreceding, last) for last in (0, -1))
        # The second greatest of the first rows is the greatest of what each row or all before it fall short of.
        one = events.where(F.col("_side").isin(0, side)).withColumns(
            {f"{c}_2": F.when(is_row & F.max(c).over(before).isNotNull(), F.least(F.col(c), F.max(c).over(before)))
             for c in ("_amount", "_at")})
        if side == 1:
            totals = one.groupBy("accountNumber", "_part").agg(
                *[F.sum(F.when(is_row, F.expr(v))).alias(c) for c, v in _SUMS.items()],
                *[F.array(F.max(c), F.max(f"{c}_2")).alias(f"{c}s") for c in ("_amount", "_at")])
        one = one.withColumns({**{c: F.sum(F.when(is_row, F.expr(v))).over(upto) for c, v in _SUMS.items()},
                               **{f"{c}s": F.array(F.max(c).over(upto), F.max(f"{c}_2").over(upto)) for c in ("_amount", "_at")}})
        one = one.where(~is_row).select("accountNumber", "_part", "partition", "offset", *_SUMS, "_amounts", "_ats")
        found = one if found is None else found.unionByName(one)
        if side == 1:
            probed = one.select("accountNumber", "_part", "partition", "offset")
    between = Window.partitionBy("accountNumber").orderBy("_part").rangeBetween(1 - _PARTS, -1)
    totals = totals.withColumns({**{c: F.sum(c).over(between) for c in _SUMS},
                                 **{c: _top(F.flatten(F.collect_list(c).over(between))) for c in ("_amounts", "_ats")}})
    found = found.unionByName(probed.join(totals, ["accountNumber", "_part"]))
    found = found.groupBy("partition", "offset").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _SUMS],
        *[_top(F.flatten(F.collect_list(c))).alias(c) for c in ("_amounts", "_ats")])

    own = history.select("transactionId", F.struct("accountNumber", us.alias("us"), "amount", "transactionType").alias("_own"))
    rows = alerts.join(own, "transactionId", "left").join(found, ["partition", "offset"])
    counts = ((F.col("_own.accountNumber") == F.col("accountNumber")) & (F.col("_own.us") < us) & (F.col("_own.us") >= us - window))
    rows = rows.withColumn("_own", F.when(counts, F.col("_own")))

    def less(total: str, n: str, kind: str) -> Column:
        mine = F.col("_own.transactionType").eqNullSafe(kind)
        left = F.col(n) - mine.cast("int")
        return F.when(left == 0, 0.0).when(mine, F.col(total) - F.col("_own.amount")).otherwise(F.col(total))

    def greatest(values: str, own_value: str) -> Column:
        return F.when(F.get(values, F.lit(0)) == F.col(own_value), F.get(values, F.lit(1))).otherwise(F.get(values, F.lit(0)))

    return rows.select(*alerts.columns, (F.col("n_before") - F.col("_own").isNotNull().cast("int")).alias("n_before"),
                       less("deposits_before", "_n_in", "DEPOSIT").alias("deposits_before"),
                       less("withdrawals_before", "_n_out", "WITHDRAWAL").alias("withdrawals_before"),
                       greatest("_amounts", "_own.amount").alias("largest_before"),
                       F.timestamp_micros(greatest("_ats", "_own.us")).alias("last_before"))

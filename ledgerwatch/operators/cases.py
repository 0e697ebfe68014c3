"""Review cases: alerts of an account that follow each other within a gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.time import MICROS_PER_DAY, bucket

CASES = ("accountNumber string, case_start timestamp, case_end timestamp, n_alerts bigint, total_amount double, "
         "max_risk double")
GAP_MICROS = MICROS_PER_DAY


def _totals() -> list:
    return [F.min("case_start").alias("case_start"), F.max("case_end").alias("case_end"), F.sum("n_alerts").alias("n_alerts"),
            F.sum("total_amount").alias("total_amount"), F.max("max_risk").alias("max_risk")]


def single_alerts(alerts: DataFrame, gap: int = GAP_MICROS) -> DataFrame:
    """Alerts as small cases: those of an account in one period of ``gap`` microseconds always belong together.

    A hot account so comes down to one row a period before its alerts are put in order.
    """
    rows = alerts.select("accountNumber", F.col("timestamp").alias("case_start"), F.col("timestamp").alias("case_end"),
                         F.lit(1).cast("bigint").alias("n_alerts"), F.col("amount").alias("total_amount"),
                         F.col("riskScore").alias("max_risk"))
    return rows.groupBy("accountNumber", bucket(F.col("case_start"), gap).alias("_period")).agg(*_totals()).drop("_period")


def merged_cases(cases: DataFrame, gap: int = GAP_MICROS, keep: Sequence[str] = ()) -> DataFrame:
    """Join an account's cases that are no more than ``gap`` microseconds apart.  ``keep`` are columns fixed by the account."""
    key = ["accountNumber", *keep]
    order = Window.partitionBy(*key).orderBy("case_start", "case_end")
    before = F.max("case_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.unix_micros("case_start") - F.unix_micros(before) > gap, F.lit(True)).cast("int")
    rows = cases.withColumn("_apart", apart)
    return (rows.withColumn("_case", F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy(*key, "_case").agg(*_totals()).drop("_case"))

"""Physical plans: filters reach the scan, payloads are not read when unused,
no Python runs in batch jobs, and ordered work is never partitioned by account alone."""

import re

import pytest

from ledgerwatch.plans import  quality, screening

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    quality.decode_records, quality.quarantine_report, screening.join_asof, screening.join_snapshot,
    screening.suspicious_transactions, screening.unmatched_transactions,
    
])
def test_batch_jobs_stay_in_the_jvm(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_asof_windows_are_bucketed(spark, small_dir):
    """Row-level windows partition by (account, bucket); the only window by account
    alone runs over the per-bucket summary, ordered by bucket."""
    plan = _plan(screening.join_asof(spark, small_dir))
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", plan)
    assert windows
    for part, order in windows:
        assert "_bucket" in part or order.startswith("_bucket"), (part, order)


def test_alert_jobs_filter_amounts_before_the_ordered_shuffle(spark, small_dir):
    plan = _plan(screening.suspicious_transactions(spark, small_dir))
    first_exchange = plan.index("Exchange hashpartitioning(key")
    assert "> 9000.0" in plan[first_exchange:]

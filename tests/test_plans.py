"""Plan shape: mining stays in the JVM, and scans read only the columns they need."""

from __future__ import annotations

from chronoset.plans import log_mining, shared_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mining_has_no_python_evaluation(spark, small_dir):
    for df in [log_mining.event_support(spark, small_dir), log_mining.pair_support(spark, small_dir, 0.1),
               shared_tables.order_brand_patterns(spark, small_dir)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_log_scan_is_pruned(spark, small_dir):
    plan = _plan(log_mining.event_support(spark, small_dir))
    scans = [line for line in plan.splitlines() if "interval_log" in line and "ReadSchema" in line]
    assert scans and all("origin" not in s and "arrived_at" not in s and "t_start" not in s for s in scans)

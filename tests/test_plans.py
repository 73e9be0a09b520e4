"""Shape of the flagship plan: what a large run depends on."""

from __future__ import annotations

from tests.conftest import table_dir
from walletyield import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_shape(spark, data_root):
    plan = _plan(jobs.daily_interest(spark, table_dir(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert plan.count("Exchange hashpartitioning") <= 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(jobs.daily_interest(spark, table_dir(data_root, "sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "wallet_transactions" in line]
    assert scan and all("source_file" not in line and "currency" not in line for line in scan)


def test_top_n_is_not_a_global_sort(spark, data_root):
    plan = _plan(jobs.ordered_statement(spark, table_dir(data_root, "sf0.001")))
    assert "TakeOrderedAndProject" in plan

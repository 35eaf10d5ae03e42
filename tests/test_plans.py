"""Physical plans: no Python in any plan, validation without a row shuffle,
and scans pruned to the columns a query reads."""

import os

import pytest

from rowgate.plans import catalog


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["annotate_bets", "validation_report", "customer_features", "valid_bet_order", "csv_lines_ingest",
     "rule_failures_by_day", "approx_stake_quantiles"],
)
def test_no_python_in_plans(spark, small, name):
    plan = _plan(getattr(catalog, name)(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_annotation_joins_repeated_keys_by_broadcast(spark, small):
    plan = _plan(catalog.annotate_bets(spark, small))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "Window" not in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(catalog.customers_input(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan" in line or "ReadSchema" in line]
    assert any("ReadSchema: struct<customer_id:string>" in line for line in scan), scan

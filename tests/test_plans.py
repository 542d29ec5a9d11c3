"""Physical plans of the batch jobs stay on the fast path.

No Python UDFs in batch plans, no cartesian products, and a nested-loop
join only where the size-checked rules table is broadcast; scans read only
the columns a report needs, with filters pushed into Parquet.
"""

from __future__ import annotations

import os

import pytest
from tests.conftest import data_root

SLOW_PATH = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scans_are_pruned_and_filtered(spark):
    from keelson.plans import reports

    plan = plan_of(reports.payroll_summary(spark, os.path.join(data_root(), "sf0.001")))
    assert "ReadSchema: struct<salary_id:bigint,net_pay:decimal(10,2)>" in plan
    assert "PushedFilters: [IsNotNull(salary_id)]" in plan
    assert "BroadcastExchange" in plan

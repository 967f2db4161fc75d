"""Plan shape: the flows shuffle their data once and run no Python in the batch path."""

from __future__ import annotations

import math
import re

from tillflow.operators import scan
from tillflow.plans import retail_queries as Q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _data_exchanges(plan: str, key: str) -> int:
    return len(re.findall(rf"Exchange hashpartitioning\({key}#\d+, \d+\)", plan))


def test_training_flow_shuffles_once_by_customer(spark, sf_small):
    plan = _plan(Q.training_features_from_tables(spark, sf_small))
    assert _data_exchanges(plan, "CustomerID") == 1
    assert "hashpartitioning(topic_partition" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_live_flow_shuffles_once_by_customer(spark, sf_small):
    plan = _plan(Q.live_features_from_tables(spark, sf_small))
    assert _data_exchanges(plan, "CustomerID") == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_more_lines_make_more_tasks_not_larger_ones(spark, sf_small, monkeypatch):
    monkeypatch.setattr(scan.spread_rows, "__defaults__", (100,))
    tasks = {t: math.ceil(Q.read_table(spark, sf_small, t).count() / 100) for t in ("invoice_lines", "live_events")}
    assert Q.training_flow(spark, sf_small).messages.rdd.getNumPartitions() == tasks["invoice_lines"]
    assert Q.live_flow(spark, sf_small).messages.rdd.getNumPartitions() == tasks["live_events"]
    plan = _plan(Q.feature_asof_join_from_tables(spark, sf_small))
    # Events are dealt like the feature rows, which are not shuffled again.
    assert set(re.findall(r"hashpartitioning\(CustomerID#\d+, (\d+)\)", plan)) == {str(tasks["invoice_lines"])}
    assert _data_exchanges(plan, "CustomerID") == 2


def test_scan_prunes_columns_and_pushes_filters(spark, sf_small):
    df = Q.drop_missing_keys_from_tables(spark, sf_small).select("CustomerID")
    plan = df._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters: ["):]
    assert "IsNotNull(Description)" in pushed and "Not(EqualTo(Description,null))" in pushed
    assert "ReadSchema: struct<Description:string,CustomerID:string>" in plan
    lines = Q.quantity_ledger_from_tables(spark, sf_small)
    scan = [ln for ln in _plan(lines).splitlines() if "FileScan parquet" in ln and "invoice_lines" in ln]
    assert scan and all("src_file" not in ln for ln in scan)

"""Plan shape: no Python UDFs and no cartesian products in any query."""

from __future__ import annotations

import inspect
import re

import pytest

from cartonflow.operators import shipments
from cartonflow.plans import catalog

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")

NAMES = sorted(
    n for n, f in inspect.getmembers(catalog, inspect.isfunction)
    if f.__module__ == catalog.__name__ and list(inspect.signature(f).parameters)[:2] == ["spark", "base"]
)


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_python_or_cartesian_nodes(spark, sf0001, name):
    df = getattr(catalog, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [f for f in FORBIDDEN if f in plan]
    assert not found, f"{name}: {found}"


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = catalog.shipment_totals(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    # carton_lines has seven columns; the totals need four of them.
    assert "struct<lpn_detail_id:bigint,lpn_id:bigint,item_id:bigint,size_value:decimal(9,2)>" in plan
    assert "cntry_of_orgn" not in plan


@pytest.mark.parametrize("name", ["shipment_totals", "declared_value", "carton_weight_model"])
def test_no_hash_table_holds_every_line(spark, sf0001, name):
    plan = getattr(catalog, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"HashAggregate\(keys=\[([^\]]*)", plan)
    assert keys and not [k for k in keys if "lpn_detail_id#" in k or "item_id#" in k], keys


def test_copied_lines_count_once(spark):
    # Made-up lines: one with a copy, one without a size and with two copies, and one pack twice in a carton.
    rows = [(1, 10, 7, 2), (1, 10, 7, 2), (2, 10, 7, None), (2, 10, 7, None), (2, 10, 7, None), (3, 10, 7, 2), (4, 11, 8, 5)]
    lines = spark.createDataFrame(rows, "lpn_detail_id long, lpn_id long, item_id long, size_value int")
    found = shipments.distinct_lines(lines)
    assert found.columns == lines.columns
    assert sorted(map(tuple, found.collect())) == [(1, 10, 7, 2), (2, 10, 7, None), (3, 10, 7, 2), (4, 11, 8, 5)]


def test_key_filter_reaches_the_scan(spark, sf0001):
    df = catalog.warehouse_scan(spark, sf0001, keys=["8054022886"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("EqualTo(tc_lpn_id,8054022886)" in p or "In(tc_lpn_id" in p for p in pushed), pushed

"""Plan shape: what runs where, checked on the physical plans."""

from __future__ import annotations

import os

import pytest

from entitymerge.plans.registry import JOBS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_golden_records_stays_in_the_jvm(spark, folder):
    plan = _plan(JOBS["golden_records"](spark, folder))
    for node in ("ArrowEvalPython", "BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_source_overlap_scans_each_source_once(spark, folder):
    plan = _plan(JOBS["source_overlap"](spark, folder))
    assert plan.count("FileScan parquet") == 3


def test_filters_and_columns_reach_the_scan(spark, folder):
    plan = _plan(JOBS["companies"](spark, folder))
    assert "PushedFilters: [IsNotNull(name)]" in plan
    assert "PushedFilters: [IsNotNull(legal_name)]" in plan
    assert "text" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_linkage_compares_no_rows_without_a_key(spark, folder):
    plan = _plan(JOBS["link_candidates"](spark, folder))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan

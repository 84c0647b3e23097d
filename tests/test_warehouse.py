"""The star schema: keys that last, and facts that give the merged records back."""

from __future__ import annotations

import os

from entitymerge.plans import jobs
from entitymerge.sinks.warehouse import DIMENSIONS, load_warehouse, read_dimension, read_warehouse
from tests.helpers import rows_of

COLUMNS = "domain string, region_name string, country_name string, city string, address string, phone string, company_name string, category string"


def members(spark, folder):
    """Values by key of each dimension; fails if a key or a member stands twice."""
    found = {}
    for name in DIMENSIONS:
        rows = [tuple(r) for r in read_dimension(spark, folder, name).collect()]
        found[name] = {r[0]: r[1:] for r in rows}
        assert len(found[name]) == len(rows) == len(set(found[name].values())) and None not in found[name]
    return found


def test_second_load_keeps_keys(spark, scratch_dir):
    # Made-up records with nulls, empty values and a repeated row.
    first = spark.createDataFrame([("a", "r", "X", "c", "1", "2", "A", "k"), (None, "", "X", None, None, None, "A", None), (None, None, "X", None, "", "", "A", "")], COLUMNS)
    second = spark.createDataFrame([("b", "r", "X", "c", "1", "2", "B", "k"), ("b", "r", "X", "c", "1", "2", "B", "k"), (None, "", "X", None, None, "3", "A", None)], COLUMNS)
    load_warehouse(first.where("false"), scratch_dir)
    assert read_warehouse(spark, scratch_dir).count() == 0
    load_warehouse(first, scratch_dir)
    before = members(spark, scratch_dir)
    assert rows_of(read_warehouse(spark, scratch_dir).select(*first.columns)) == rows_of(first)
    load_warehouse(second, scratch_dir)
    after = members(spark, scratch_dir)
    assert all(before[d].items() <= after[d].items() for d in DIMENSIONS) and len(after["company"]) == len(before["company"]) + 1
    loaded = rows_of(read_warehouse(spark, scratch_dir))
    load_warehouse(second, scratch_dir)
    assert members(spark, scratch_dir) == after and rows_of(read_warehouse(spark, scratch_dir)) == loaded


def test_warehouse_gives_merged_records_back(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    got = jobs.warehouse_load(spark, data_dir, scratch_dir)
    want = jobs.incremental_golden_records(spark, data_dir)
    assert rows_of(got.drop(*[f"{d}_key" for d in DIMENSIONS])) == rows_of(want.select(*got.columns[:8]))
    members(spark, scratch_dir)

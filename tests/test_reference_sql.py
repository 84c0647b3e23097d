"""Every job with reference SQL returns exactly the rows DuckDB computes."""

from __future__ import annotations

import os

import pytest

from entitymerge.oracle import REFERENCE_SQL
from entitymerge.plans.registry import JOBS
from tests.helpers import assert_same_rows, duckdb_over

CASES = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} missing")
    df = JOBS[name](spark, data_dir)
    assert_same_rows(df, duckdb_over(data_dir), REFERENCE_SQL[name])

"""The command line lists every job and runs one."""

from __future__ import annotations

import os

from entitymerge.__main__ import main
from entitymerge.plans.registry import JOBS


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in JOBS)


def test_run_writes_a_result(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "regions")
    assert main(["run", "regions", "--data", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == JOBS["regions"](spark, os.path.join(data_root, "sf0.001")).count()

"""Single files are written from compressed columns, not from one shuffle of all rows."""

from __future__ import annotations

import glob

import pytest

from entitymerge.sinks import writers
from tests.helpers import rows_of


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_single_file_without_a_shuffle_into_one_task(spark, scratch_dir, monkeypatch, fmt):
    rows = [(f"v{i % 7}", None if i % 5 else "", i) for i in range(500)] * 2
    table = spark.createDataFrame(rows, "a string, b string, n long").repartition(4)
    staged, stage = [], writers._staged
    monkeypatch.setattr(writers, "_staged", lambda df: staged.append(stage(df)) or staged[-1])
    writers.write_table(table, f"{scratch_dir}/out", fmt, single_file=True)
    assert len(glob.glob(f"{scratch_dir}/out/part-*")) == 1
    assert "Exchange" not in staged[0]._jdf.queryExecution().toString()
    assert rows_of(writers.read_written(spark, f"{scratch_dir}/out", fmt, table.schema)) == rows_of(table)


@pytest.mark.parametrize("value, whole", [("a, b", False), ("two\nlines", True), ('say "x"', False), ('"\r"', True), ("", False)])
def test_files_without_line_breaks_are_read_in_parts(spark, scratch_dir, value, whole):
    table = spark.createDataFrame([(value, "1"), (None, " 2 ")], "a string, b string")
    writers.write_table(table, f"{scratch_dir}/out", "csv", single_file=True)
    assert writers._has_line_breaks(spark, f"{scratch_dir}/out") == whole
    assert rows_of(writers.read_written(spark, f"{scratch_dir}/out", "csv", table.schema)) == rows_of(table)

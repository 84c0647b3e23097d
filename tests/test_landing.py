"""Landed files, writers and the merge job: Python reference parser and round trips."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import os

import pytest

from entitymerge.operators.merge import golden_records
from entitymerge.plans import merge_job
from entitymerge.plans.registry import JOBS
from entitymerge.sinks.writers import read_written, write_table
from entitymerge.sources.schemas import SOURCES
from tests.helpers import rows_of


def parse_line(line: str, d: str):
    """Reference splitter; returns (fields, well_formed)."""
    fields, i, n, ok = [], 0, len(line), True
    while True:
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                c = line[j]
                if c == "\\" and j + 1 < n:
                    buf.append('"' if line[j + 1] == '"' else c + line[j + 1])
                    j += 2
                elif c == '"' and j + 1 < n and line[j + 1] == '"':
                    buf.append('"')
                    j += 2
                elif c == '"':
                    closed = True
                    j += 1
                    break
                else:
                    buf.append(c)
                    j += 1
            if not closed or (j < n and line[j] != d):
                return None, False
            value = "".join(buf)
            fields.append(value if value != "" else None)
            i = j
        else:
            j = line.find(d, i)
            j = n if j < 0 else j
            value = line[i:j]
            fields.append(value if value != "" else None)
            i = j
        if i >= n:
            return fields, ok
        i += 1
        if i == n:
            fields.append(None)
            return fields, ok


FILES = {"google_dataset.csv": ",", "facebook_dataset.csv": ",", "website_dataset.csv": ";"}


def _raw(con):
    return con.execute("SELECT file_name, line_no, line FROM raw_lines ORDER BY file_name, line_no").fetchall()


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_writers_round_trip_odd_values(spark, scratch_dir):
    # Made-up values covering NULL, '', spaces, quotes, delimiters and line breaks.
    rows = [("a", None, "k"), ("", " x ", "k"), ('q"u', "l1\nl2", "p"), ("c,d", "e", None), (None, "", None), ("  ", '""', "k"),
            (None, None, "p")]
    df = spark.createDataFrame(rows, "a string, b string, part string")
    for fmt in ("csv", "parquet"):
        out = os.path.join(scratch_dir, f"single-{fmt}")
        write_table(df, out, fmt, single_file=True)
        data_files = [p for p in glob.glob(os.path.join(out, "part-*"))]
        assert len(data_files) == 1
        assert rows_of(read_written(spark, out, fmt, df.schema)) == rows_of(df)
        out_p = os.path.join(scratch_dir, f"parts-{fmt}")
        write_table(df, out_p, fmt, partition_by=["part"])
        assert rows_of(read_written(spark, out_p, fmt, df.schema, ["part"])) == rows_of(df)
    with pytest.raises(ValueError):
        write_table(df, os.path.join(scratch_dir, "x"), "json")


def test_merge_job_outputs_and_rerun(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "odd")
    out = os.path.join(scratch_dir, "merge")
    golden = merge_job.merge_job(spark, folder, out)
    want = rows_of(JOBS["golden_records"](spark, folder))
    assert rows_of(golden) == want
    written = read_written(spark, os.path.join(out, "golden_records"), "csv", golden.schema)
    assert rows_of(written) == want
    domains = read_written(spark, os.path.join(out, "domains"), "csv", JOBS["domains"](spark, folder).schema)
    assert rows_of(domains) == rows_of(JOBS["domains"](spark, folder))
    for report in ("source_overlap", "reconciliation", "name_recheck"):
        assert len(glob.glob(os.path.join(out, "reports", report, "part-*"))) == 1
    def lines():
        return sorted(line for p in glob.glob(os.path.join(out, "golden_records", "part-*")) for line in open(p).read().splitlines()
                      if not line.startswith("domain,"))

    before = lines()
    merge_job.merge_job(spark, folder, out)
    assert lines() == before


def test_merge_files_with_both_quote_styles(spark, scratch_dir):
    folder, out = os.path.join(scratch_dir, "files"), os.path.join(scratch_dir, "merged")
    os.makedirs(folder)
    # Made-up rows; quotes in fields are escaped by a backslash or doubled.
    given = {"domain": "a.example", "root_domain": "a.example", "country_code": "gb", "country_name": "UK", "main_country": "UK", "city": "York", "main_city": "York"}
    own = {"listing": {"name": r'"The \"Old\" Inn, York"', "phone": "12"}, "social": {"address": '"1 ""High"" St, York"'}, "website": {"s_category": "pub"}}
    for spec in SOURCES:
        values = given | own[spec.name]
        with open(os.path.join(folder, spec.file_name), "w", encoding="utf-8") as fh:
            fh.write(spec.delimiter.join(spec.columns) + "\n" + spec.delimiter.join(values.get(c, "") for c in spec.columns) + "\n")
    golden = merge_job.merge_files(spark, folder, out)
    assert [tuple(r) for r in golden.collect()] == [
        ("a.example", "", "UK", "York", '1 "High" St, York', "12", 'The "Old" Inn, York', "pub")]
    assert {"domains", "golden_records", "reports"} <= set(os.listdir(out))


def test_read_source_files_binds_by_header(spark, scratch_dir):
    from entitymerge.sources.formats import read_delimited, read_source_files

    folder = os.path.join(scratch_dir, "incoming")
    os.makedirs(folder)
    # Made-up rows, written with each source's delimiter and a shuffled header order.
    for spec in SOURCES:
        cols = list(reversed(spec.columns)) + ["extra"]
        values = [f"{c} 1" for c in cols]
        values[0] = f"{cols[0]}{spec.delimiter}with delimiter"
        line = spec.delimiter.join(f'"{v}"' for v in values)
        with open(os.path.join(folder, spec.file_name), "w", encoding="utf-8") as fh:
            fh.write(spec.delimiter.join(cols) + "\n" + line + "\n")
    for spec, df in zip(SOURCES, read_source_files(spark, folder)):
        assert df.columns == list(spec.columns)
        row = df.first()
        last = spec.columns[-1]
        assert row[last] == f"{last}{spec.delimiter}with delimiter"
        assert all(row[c] == f"{c} 1" for c in spec.columns if c != last)
    raw = read_delimited(spark, os.path.join(folder, "google_dataset.csv"), header=False)
    assert raw.columns[:2] == ["_c0", "_c1"] and raw.count() == 2

"""Streaming jobs: restart safety and agreement with batch answers."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from entitymerge.streaming import changes as sc
from tests.helpers import duckdb_over, rows_of, sql_rows


def _land_in_batches(spark, data_dir, landing_dir, batches=4):
    """Split the feed into arrival-ordered files named 000.parquet, 001.parquet, ..."""
    feed = spark.read.parquet(os.path.join(data_dir, "record_changes.parquet"))
    ranked = feed.withColumn("__b", F.ntile(batches).over(Window.orderBy("arrived_at", "change_id")))
    os.makedirs(landing_dir)
    for b in range(1, batches + 1):
        tmp = landing_dir + f"-part{b}"
        ranked.where(F.col("__b") == b).drop("__b").coalesce(1).write.parquet(tmp)
        (part,) = glob.glob(os.path.join(tmp, "part-*.parquet"))
        os.link(part, os.path.join(landing_dir, f"{b:03d}.parquet"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restart_gives_same_results_as_one_run(spark, data_root, scratch_dir, folder):
    data_dir = os.path.join(data_root, folder)
    con = duckdb_over(data_dir)
    landing_dir = os.path.join(scratch_dir, "feed")
    _land_in_batches(spark, data_dir, landing_dir)
    files = sorted(p for p in os.listdir(landing_dir) if p.endswith(".parquet"))
    assert len(files) >= 2

    # First run sees only half of the files; the second run resumes from the checkpoint.
    staged = os.path.join(scratch_dir, "staged")
    os.makedirs(staged)
    half = len(files) // 2
    for name in files[:half]:
        os.link(os.path.join(landing_dir, name), os.path.join(staged, name))
    out = {k: os.path.join(scratch_dir, k) for k in ("dedup", "late", "counts", "records", "golden", "ck1", "ck2", "ck3", "ck4", "ck5")}

    def run_all():
        stream = sc.change_stream(spark, staged, max_files_per_trigger=1)
        sc.run_dedup(spark, stream, out["dedup"], out["ck1"])
        sc.run_late_quarantine(spark, sc.change_stream(spark, staged, max_files_per_trigger=1), out["late"], out["ck2"])
        counts = sc.run_change_counts(spark, sc.change_stream(spark, staged, max_files_per_trigger=1), out["counts"], out["ck3"])
        records = sc.run_latest_records(spark, sc.change_stream(spark, staged, max_files_per_trigger=1), out["records"], out["ck4"])
        return counts, records, sc.run_golden_upsert(spark, sc.change_stream(spark, staged, max_files_per_trigger=1), out["golden"], out["ck5"])

    run_all()
    for name in files[half:]:
        os.link(os.path.join(landing_dir, name), os.path.join(staged, name))
    counts, records, golden = run_all()

    dedup = spark.read.schema(sc.CHANGE_SCHEMA).parquet(out["dedup"])
    assert rows_of(dedup) == sql_rows(con, sc.STREAM_DEDUP_CHANGES_SQL)
    late = spark.read.parquet(out["late"])
    assert rows_of(late.select(*[f.name for f in sc.CHANGE_SCHEMA.fields], "lag_seconds")) == sql_rows(con, sc.STREAM_LATE_CHANGES_SQL)
    assert rows_of(records) == sql_rows(con, sc.STREAM_LATEST_RECORDS_SQL)
    assert rows_of(golden) == sql_rows(con, sc.STREAM_GOLDEN_UPSERT_SQL)
    if folder == "sf0.001":
        # Only this feed's rows are in arrival order, so no on-time change falls behind the watermark.
        assert rows_of(counts) == sql_rows(con, sc.STREAM_CHANGE_COUNTS_SQL)
        # Closed windows were written once each: no window appears twice in the sink.
        closed = spark.read.schema(sc.COUNT_SCHEMA).parquet(out["counts"])
        assert closed.count() == closed.select("window_start", "source", "op").distinct().count()


@pytest.mark.parametrize("job", [sc.stream_dedup_changes, sc.stream_latest_records, sc.stream_golden_upsert])
def test_feed_may_be_a_folder(spark, data_root, scratch_dir, job):
    data_dir = os.path.join(data_root, "sf0.001")
    spark.read.parquet(os.path.join(data_dir, "record_changes.parquet")).repartition(3).write.parquet(
        os.path.join(scratch_dir, "record_changes.parquet"))
    assert rows_of(job(spark, scratch_dir)) == rows_of(job(spark, data_dir)) != {}

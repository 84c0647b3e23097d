"""The whole batch job: read, link, merge, report, write.

The merged rows are computed once and written as a Parquet work table; the
golden records, the reconciliation and the name re-check all read that
table instead of re-running the linkage joins.  Each output folder is
replaced by an atomic, committed overwrite, so re-running after a failure
yields the same folders.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from entitymerge.operators import dimensions, linkage, merge, quality
from entitymerge.session import new_work_dir, table_path
from entitymerge.sinks.writers import write_table
from entitymerge.sources import delimited
from entitymerge.sources.formats import read_source_files
from entitymerge.sources.schemas import SOURCES, read_sources, read_table


@dataclass
class MergeOutputs:
    """Where the job wrote its tables, and the merged records."""

    golden: DataFrame
    domains_path: str
    golden_path: str
    reports_path: str


def run_merge(
    spark: SparkSession,
    listing: DataFrame,
    social: DataFrame,
    website: DataFrame,
    output_dir: str,
    *,
    work_dir: str | None = None,
    single_file: bool = False,
) -> MergeOutputs:
    """Run the merge and write ``domains`` and ``golden_records`` as CSV.

    The tables are written by all tasks in parallel; ``single_file=True``
    funnels each into one file for hand-over (one writer task, so only for
    outputs that fit one machine comfortably).  The one-row reports
    ``source_overlap``, ``reconciliation`` and ``name_recheck`` are written
    under ``reports/``; they never fail the run.
    """
    work_dir = work_dir or new_work_dir(spark, "merge")
    merged_path = os.path.join(work_dir, "merged_counts")
    write_table(merge.merged_counts(listing, social, website), merged_path, "parquet")
    merged = spark.read.parquet(merged_path)
    golden = merged.select(*merge.GOLDEN_COLUMNS)

    domains_path = os.path.join(output_dir, "domains")
    golden_path = os.path.join(output_dir, "golden_records")
    reports_path = os.path.join(output_dir, "reports")
    write_table(linkage.domains(listing, social, website), domains_path, "csv", single_file=single_file)
    write_table(golden, golden_path, "csv", single_file=single_file)

    companies = dimensions.companies(listing, social, website)
    reports = {
        "source_overlap": quality.source_overlap(listing, social, website),
        "reconciliation": quality.reconciliation(companies, golden),
        "name_recheck": quality.name_recheck(companies, merged, weight="n"),
    }
    for name, df in reports.items():
        write_table(df, os.path.join(reports_path, name), "csv", single_file=True)
    return MergeOutputs(golden, domains_path, golden_path, reports_path)


def merge_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the batch job over a data folder; return the merged records."""
    output_dir = output_dir or new_work_dir(spark, "merge-output")
    return run_merge(spark, *read_sources(spark, data_dir), output_dir).golden


def merge_landed_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the batch job over the landed source files; return the merged records."""
    raw_lines = read_table(spark, data_dir, "raw_lines")
    for spec in SOURCES:
        delimited.check_headers(raw_lines, spec)
    records = delimited.load_sources(raw_lines)
    parsed = new_work_dir(spark, "parsed-sources")
    for spec in SOURCES:
        write_table(delimited.records_to_source(records, spec), table_path(parsed, spec.name), "parquet")
    return merge_job(spark, parsed, output_dir)


def merge_files(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Run the batch job over the three delimited source files in a folder; return the merged records."""
    return run_merge(spark, *read_source_files(spark, folder), output_dir).golden

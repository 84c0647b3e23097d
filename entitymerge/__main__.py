"""Command line: run one job over a data folder and show or save its result.

    python -m entitymerge list
    python -m entitymerge run golden_records --data /path/to/tables [--out /path/out --format parquet]
    python -m entitymerge merge-files --files /path/to/csv/files --out /path/out
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from entitymerge.plans.merge_job import merge_files
from entitymerge.plans.registry import JOBS
from entitymerge.session import apply_recommended_conf
from entitymerge.sinks.writers import write_table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="entitymerge")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data", required=True, help="folder holding the Parquet tables")
    run.add_argument("--out", help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    files = sub.add_parser("merge-files", help="merge the three delimited source files of a folder")
    files.add_argument("--files", required=True, help="folder holding the source files")
    files.add_argument("--out", required=True, help="folder for domains, golden_records and reports")
    for command in (run, files):
        command.add_argument("--checkpoints", help="shared folder for checkpoints and work tables")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    spark = SparkSession.builder.appName(f"entitymerge-{args.command}").getOrCreate()
    apply_recommended_conf(spark)
    if args.checkpoints:
        spark.sparkContext.setCheckpointDir(args.checkpoints)
    if args.command == "merge-files":
        merge_files(spark, args.files, args.out)
        return 0
    df = JOBS[args.job](spark, args.data)
    if args.out:
        write_table(df, args.out, args.format)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

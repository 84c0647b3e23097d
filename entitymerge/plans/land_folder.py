"""Land every delivered file as a table of its own, whatever its path, name or columns.

Delivered lines come as one table for all files.  They are first dealt out by
file in a single job, with a large file spread over tasks.  The header of a
file then gives its columns, and its lines are parsed and written as the
file's own table.  Tables are written side by side, each by a distributed job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import quote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entitymerge.session import new_work_dir
from entitymerge.sinks.writers import stamp_ingestion, write_table
from entitymerge.sources.delimited import parse_fields
from entitymerge.sources.schemas import read_table

STAMPS = ("version", "ingestion_date")
#: Tables written at the same time.
TABLES_AT_ONCE = 4


@dataclass(frozen=True)
class FileFormat:
    """How to read the files whose path ends in ``suffix``."""

    suffix: str
    delimiter: str = ","
    header: bool = True


#: The deliveries that differ from comma-separated files with a header.
DELIVERIES = (FileFormat("website_dataset.csv", delimiter=";"), FileFormat("test.csv", header=False))


def table_folder(output_dir: str, file_name: str) -> str:
    """Folder of a file's table; files of equal name in different folders stay apart."""
    return f"{output_dir.rstrip('/')}/{quote(file_name, safe='')}"


def _columns(fields: list[str | None], header: bool) -> list[str]:
    """Names for the fields of line 1: those that it gives, or else their places.

    A name that is missing or repeated gives way to its field's place.
    """
    names: list[str] = []
    for place, name in enumerate(fields):
        taken = {n.lower() for n in names}
        names.append(name if header and name and name.lower() not in taken else f"_c{place}")
    return names


def land_folder(
    lines: DataFrame, output_dir: str, formats: Sequence[FileFormat] = (), *, version: str = "0", ingestion_date: dt.date | str | None = None,
) -> DataFrame:
    """Write each distinct ``file_name`` of ``lines`` as a stamped Parquet table under ``output_dir``.

    ``lines`` has ``file_name``, ``line_no`` (from 1) and ``line``.  The first
    of ``formats`` whose suffix fits applies; other files are comma-separated with
    a header.  Blank lines and repeats of the header yield no row, short
    lines are filled up with null, and fields beyond line 1 are dropped.  A
    table replaces the file's earlier one.  It is partitioned by ``version`` and
    ``ingestion_date``; one without rows is a single file that keeps its columns.

    Returns one row per file: ``file_name``, ``table_name`` (the file's name up
    to its first dot), ``column_names`` without the stamps, and ``records``.
    """
    spark = lines.sparkSession
    work = new_work_dir(spark, "delivered-lines")
    lines.select("line_no", "line", F.sha1("file_name").alias("file")).hint("rebalance", "file").write.partitionBy("file").parquet(work)
    # One row per file: each becomes a table, so the list is as short as the list of tables.
    files = lines.groupBy("file_name").agg(F.sha1("file_name").alias("file"), F.min_by("line", "line_no").alias("first"))

    def land(file: Row) -> Row:
        rule = next((r for r in formats if file.file_name.endswith(r.suffix)), FileFormat(""))
        rows = spark.read.schema("line_no long, line string").parquet(f"{work}/file={file.file}").where("line != ''")
        line_1 = spark.range(1).select(parse_fields(F.lit(file.first), rule.delimiter)).first()[0]
        if rule.header:
            rows = rows.where(F.col("line") != file.first)
        names = _columns(line_1, rule.header)
        fields = parse_fields(F.col("line"), rule.delimiter)
        table = rows.select(fields.alias("_fields")).select(
            *[F.try_element_at("_fields", F.lit(k + 1)).alias(n) for k, n in enumerate(names) if n.lower() not in STAMPS])
        stamped = stamp_ingestion(table, version, ingestion_date)
        folder = table_folder(output_dir, file.file_name)
        write_table(stamped, folder, "parquet", partition_by=list(STAMPS))
        records = spark.read.schema(stamped.schema).parquet(folder).count()  # from the files' footers
        if not records:
            write_table(stamped, folder, "parquet")
        stem = file.file_name.rsplit("/", 1)[-1].split(".", 1)[0]
        return Row(file_name=file.file_name, table_name=stem, column_names=table.columns, records=records)

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        landed = list(pool.map(inheritable_thread_target(spark)(land), files.toLocalIterator()))
    return spark.createDataFrame(landed, "file_name string, table_name string, column_names array<string>, records long")


def read_landed(spark: SparkSession, output_dir: str, file_name: str) -> DataFrame:
    """The table of one landed file, all columns as strings but for the date of ingestion."""
    folder = table_folder(output_dir, file_name)
    # Spark would guess the types of the partition columns.
    kinds = {"ingestion_date": T.DateType()}
    schema = T.StructType([T.StructField(c, kinds.get(c, T.StringType())) for c in spark.read.parquet(folder).columns])
    return spark.read.schema(schema).parquet(folder)


def land_deliveries(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Land every delivered file as its own stamped table and list the tables."""
    return land_folder(read_table(spark, data_dir, "raw_lines"), output_dir or new_work_dir(spark, "landed-files"), DELIVERIES)

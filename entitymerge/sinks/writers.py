"""Writing result tables as delimited text or Parquet, and reading them back.

Delimited output uses a header line, ``,`` as delimiter, doubled quotes as
escape and never trims spaces.  NULL is written as an empty field and ''
as ``""``, and :func:`read_written` reads them back apart, so a written table
round-trips exactly.

``single_file`` writes exactly one data file.  That funnels all rows through
one writer task (from compressed columns written in parallel first); use it
only for outputs meant to be handed over as one file.  Otherwise each task
writes its own files in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entitymerge.session import new_work_dir

FORMATS = ("csv", "parquet")
# Read-side NULL marker that never occurs in data: only empty unquoted
# fields become NULL, while a quoted empty field stays ''.
_NULL_SENTINEL = "\u0000"


def _csv_writer(df: DataFrame):
    return (
        df.write.option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
    )


def _staged(df: DataFrame) -> DataFrame:
    """The rows of ``df``, read back from compressed columns that all tasks wrote.

    Each task puts similar rows next to each other, so that the one task that writes
    a single file reads a small part of what a shuffle would send it.
    """
    path = f"{new_work_dir(df.sparkSession, 'single-file')}/rows"
    order = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    rows = df.sortWithinPartitions(*order) if order else df
    rows.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    *,
    partition_by: list[str] | None = None,
    single_file: bool = False,
    overwrite: str = "static",
) -> None:
    """Write ``df`` to ``path``, replacing earlier output.

    ``overwrite='static'`` replaces the whole folder; ``'dynamic'`` replaces
    only the partitions present in ``df`` (partitioned writes only).  An
    unknown format is an error.  Spark stores NULL and '' partition values
    in the same default partition, which reads back as NULL.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown output format {fmt!r}; expected one of {FORMATS}")
    if overwrite not in ("static", "dynamic"):
        raise ValueError(f"unknown overwrite mode {overwrite!r}")
    if single_file and partition_by:
        raise ValueError("single_file and partition_by exclude each other")
    if single_file:
        df = _staged(df).coalesce(1)
    if partition_by:  # else each task writes a file for every partition value it holds
        df = df.hint("rebalance", *partition_by)
    writer = _csv_writer(df) if fmt == "csv" else df.write
    writer = writer.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", overwrite)
    if fmt == "csv":
        writer.csv(path)
    else:
        writer.parquet(path)


def _has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a value of delimited output goes over several lines, which then have an odd number of quotes.

    Only without such values can several tasks share a file.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.option("recursiveFileLookup", True).text(path).where(quotes % 2 == 1).isEmpty()


def read_written(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema: T.StructType,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Read a table written by :func:`write_table` back with its schema.

    Partition columns are read as strings; the result has ``schema``'s
    column order.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}")
    parts = set(partition_by or [])
    file_schema = T.StructType([f for f in schema.fields if f.name not in parts])
    full_schema = T.StructType(list(file_schema.fields) + [T.StructField(p, T.StringType(), True) for p in (partition_by or [])])
    if fmt == "csv":
        reader = (
            spark.read.option("header", True)
            .option("sep", ",")
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", _has_line_breaks(spark, path))
            .option("nullValue", _NULL_SENTINEL)
            .option("emptyValue", "")
            .option("encoding", "UTF-8")
        )
        df = reader.schema(full_schema).csv(path)
    else:
        df = spark.read.schema(full_schema).parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def stamp_ingestion(df: DataFrame, version: str = "0", ingestion_date: dt.date | str | None = None) -> DataFrame:
    """Add ``version`` (string) and ``ingestion_date`` (date), replacing existing ones.

    The date defaults to the current date in the session time zone.
    """
    date_col = F.current_date() if ingestion_date is None else F.lit(ingestion_date).cast("date")
    base = df.drop("version", "ingestion_date")
    return base.select(*base.columns, F.lit(version).cast("string").alias("version"), date_col.alias("ingestion_date"))

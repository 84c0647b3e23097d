"""Readers for source files that do not arrive as UTF-8 delimited text.

Every reader returns the source bound to its declared all-string schema
(:func:`~entitymerge.sources.schemas.bind_schema`), so the rest of the
pipeline sees the same shape whatever the file format was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitymerge.functions.text import blank_to_null
from entitymerge.sources.delimited import parse_fields
from entitymerge.sources.schemas import SOURCES, SourceSpec, bind_schema


def _lines(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """Filled lines of text files; the character set must have ASCII as single bytes."""
    lines = spark.read.text(path)
    if encoding.upper() != "UTF-8":
        lines = lines.select(F.decode(F.col("value").cast("binary"), encoding).alias("value"))
    return lines.where(F.length("value") > 0)


def read_parquet_source(spark: SparkSession, path: str, spec: SourceSpec) -> DataFrame:
    """A source delivered as Parquet; columns are bound by name and cast to string."""
    return bind_schema(spark.read.parquet(path), spec)


def read_delimited_source(spark: SparkSession, path: str, spec: SourceSpec, *, delimiter: str | None = None,
                          encoding: str = "UTF-8") -> DataFrame:
    """A headered delimited source in a given character set (e.g. ISO-8859-1).

    Spark accepts UTF-8 and ISO-8859-1 by default; other Java character sets
    such as windows-1252 need the session setting
    ``spark.sql.legacy.javaCharsets=true``.
    """
    return bind_schema(read_delimited(spark, path, delimiter or spec.delimiter, encoding=encoding), spec)


def read_fixed_width_source(spark: SparkSession, path: str, spec: SourceSpec, widths: dict[str, int],
                            *, encoding: str = "UTF-8") -> DataFrame:
    """A source in fixed-width text: each column at its width, in declared order.

    Fields are right-padded with spaces; the padding is removed and an
    all-space field is NULL.  Columns without a width are NULL.
    """
    cols, pos = [], 1
    for c in spec.columns:
        w = widths.get(c)
        if w:
            cols.append(blank_to_null(F.rtrim(F.substring("value", pos, w))).alias(c))
            pos += w
        else:
            cols.append(F.lit(None).cast("string").alias(c))
    return _lines(spark, path, encoding).select(*cols)


def read_delimited(spark: SparkSession, path: str, delimiter: str = ",", *, header: bool = True,
                   encoding: str = "UTF-8") -> DataFrame:
    """Any delimited file as all-string columns.

    With a header the columns take its names; without one they are named
    ``_c0``, ``_c1``, ...  Types are never inferred.  Inside quoted fields
    both ``\\"`` and ``""`` stand for a quote.  Blank lines and repeated
    headers give no row; short lines are padded with NULL.
    """
    names = spark.read.option("header", header).option("sep", delimiter).option("encoding", encoding).csv(path).columns
    rows = _lines(spark, path, encoding).select(parse_fields(F.col("value"), delimiter).alias("fields"))
    if header:
        rows = rows.where(F.col("fields") != F.array(*map(F.lit, names)))
    return rows.select(*[F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(names)])


def read_source_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """listing, social and website from ``<folder>/<file stem>.csv``, each with its own delimiter."""
    listing, social, website = (
        read_delimited_source(spark, f"{folder.rstrip('/')}/{spec.file_name}", spec) for spec in SOURCES)
    return listing, social, website

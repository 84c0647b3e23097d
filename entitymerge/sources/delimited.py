"""Parsing landed delimited files that arrive as one row per physical line.

Landed files are kept as a table of ``(file_name, line_no, line)``.  Each line
is split natively with Java regular expressions, so parsing stays inside the
JVM and runs in parallel over all lines of all files:

* fields are separated by the file's delimiter outside double quotes;
* a field wrapped in double quotes may hold the delimiter, and inside it both
  ``\\"`` and ``""`` stand for one quote;
* an empty field or ``""`` is NULL; surrounding spaces are kept.

Line 1 of a headered file names its columns.  Records bind fields to header
names by position; short lines are padded with NULL and extra fields dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitymerge.operators.joins import skew_join
from entitymerge.sources.schemas import SOURCES, MissingColumnError, SourceSpec

# A quoted field: opening quote, any run of ordinary characters, escaped
# characters or doubled quotes, closing quote.  Possessive quantifiers keep
# the Java regex engine from deep backtracking on long fields.
_QUOTED = r'"(?:[^"\\]++|\\.|"")*+"'


def _field_pattern(delimiter: str) -> str:
    d = "\\" + delimiter
    # Each field starts at the line start or right after a delimiter; the
    # look-behind lets empty fields match without swallowing delimiters.
    return rf"(?<=^|{d})({_QUOTED}|[^{d}]*)"


def _line_pattern(delimiter: str) -> str:
    d = "\\" + delimiter
    field = rf"(?:{_QUOTED}|(?:[^{d}\"][^{d}]*)?)"
    return rf"^{field}(?:{d}{field})*$"


def raw_fields(line: Column, delimiter: str) -> Column:
    """The raw (still quoted) fields of a line, as an array of strings."""
    return F.regexp_extract_all(line, F.lit(_field_pattern(delimiter)), 1)


def parse_fields(line: Column, delimiter: str) -> Column:
    """Parsed field values of a line: unquoted, NULL for empty fields."""
    def clean(f: Column) -> Column:
        quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
        inner = F.regexp_replace(F.regexp_extract(f, r'(?s)^"(.*)"$', 1), r'\\"|""', '"')
        value = F.when(quoted, inner).otherwise(f)
        return F.when(value == F.lit(""), F.lit(None).cast("string")).otherwise(value)

    return F.transform(raw_fields(line, delimiter), clean)


def well_formed(line: Column, delimiter: str) -> Column:
    """True when every field that opens with a quote is properly closed."""
    return line.rlike(_line_pattern(delimiter))


def _spec_for(file_name: Column) -> Column:
    """Delimiter for a landed file, chosen by its name."""
    out = F.lit(None).cast("string")
    for spec in SOURCES:
        out = F.when(file_name.endswith(spec.file_name), F.lit(spec.delimiter)).otherwise(out)
    return out


def _headered(raw_lines: DataFrame) -> DataFrame:
    cond = None
    for spec in SOURCES:
        c = F.col("file_name").endswith(spec.file_name)
        cond = c if cond is None else cond | c
    return raw_lines.where(cond)


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields`` and ``well_formed`` using each file's own delimiter."""
    fields = None
    ok = None
    for d in sorted({s.delimiter for s in SOURCES}):
        is_d = F.col("__delim") == F.lit(d)
        f = F.when(is_d, parse_fields(F.col("line"), d))
        w = F.when(is_d, well_formed(F.col("line"), d))
        fields = f if fields is None else F.coalesce(fields, f)
        ok = w if ok is None else F.coalesce(ok, w)
    return lines.withColumn("fields", fields).withColumn("well_formed", ok)


def _lines_with_header(raw_lines: DataFrame) -> DataFrame:
    """Lines after line 1 of each headered file, with the header attached.

    The header table has one row per file.  One file may hold a large share
    of all lines, so the join salts hot file names (see
    :func:`~entitymerge.operators.joins.skew_join`).
    """
    lines = _headered(raw_lines).withColumn("__delim", _spec_for(F.col("file_name")))
    lines = _with_fields(lines)
    headers = lines.where(F.col("line_no") == 1).select(
        F.col("file_name").alias("__hfile"), F.col("line").alias("header_line"), F.col("fields").alias("header"))
    body = lines.where(F.col("line_no") > 1)
    return skew_join(body, headers, ["file_name"], ["__hfile"], "inner").drop("__hfile")


def load_sources(raw_lines: DataFrame) -> DataFrame:
    """Records of the landed source files: (file_name, line_no, record map).

    Blank lines and repeated header lines yield no record.  A short line maps
    the missing names to NULL; fields beyond the header are dropped.
    """
    body = _lines_with_header(raw_lines)
    keep = (F.col("line") != F.lit("")) & (F.col("line") != F.col("header_line"))
    n = F.size("header")
    values = F.transform(F.sequence(F.lit(1), n), lambda i: F.try_element_at(F.col("fields"), i))
    return body.where(keep).select(
        "file_name", "line_no", F.map_from_arrays(F.col("header"), values).alias("record"))


def quarantine_bad_lines(raw_lines: DataFrame) -> DataFrame:
    """Lines that do not fit their file's header, with the first failing reason.

    Reasons, in order: 'blank', 'header', 'unbalanced_quote', 'short', 'long'.
    """
    body = _lines_with_header(raw_lines)
    nf, nh = F.size("fields"), F.size("header")
    reason = (
        F.when(F.col("line") == F.lit(""), F.lit("blank"))
        .when(F.col("line") == F.col("header_line"), F.lit("header"))
        .when(~F.col("well_formed"), F.lit("unbalanced_quote"))
        .when(nf < nh, F.lit("short"))
        .when(nf > nh, F.lit("long"))
    )
    return body.select("file_name", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def check_headers(raw_lines: DataFrame, spec: SourceSpec) -> None:
    """Raise an error if the header of one of the source's files lacks a declared column."""
    missing = F.array_except(F.array(*map(F.lit, spec.columns)), parse_fields(F.col("line"), spec.delimiter))
    headers = raw_lines.where((F.col("line_no") == 1) & F.col("file_name").endswith(spec.file_name))
    bad = headers.select("file_name", missing.alias("missing")).where(F.size("missing") > 0).first()
    if bad:
        raise MissingColumnError(f"{bad['file_name']}: missing declared columns {bad['missing']}")


def records_to_source(records: DataFrame, spec: SourceSpec) -> DataFrame:
    """Project parsed records of one source's files onto its declared columns."""
    return records.where(F.col("file_name").endswith(spec.file_name)).select(
        *[F.col("record").getItem(c).alias(c) for c in spec.columns])


def headerless_rows(raw_lines: DataFrame, file_suffix: str, width: int, delimiter: str = ",") -> DataFrame:
    """Rows of headerless files as positional columns ``_c0 .. _c{width-1}``."""
    lines = raw_lines.where(F.col("file_name").endswith(file_suffix))
    fields = parse_fields(F.col("line"), delimiter)
    return lines.select(*[F.try_element_at(fields, F.lit(i + 1)).alias(f"_c{i}") for i in range(width)])

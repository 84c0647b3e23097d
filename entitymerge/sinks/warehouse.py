"""Loading merged records into a star schema whose keys never change.

Three dimension tables hold the distinct companies, locations and categories,
each with a key.  A load adds the members that a dimension lacks and leaves
all others as they are, so reports and tables that hold keys stay valid.  The
fact table is replaced by each load.

A load that fails half-way can simply run again: members that it had already
added are known by then.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entitymerge.sinks.writers import write_table

#: The columns whose values tell the members of each dimension apart; NULL equals NULL, and '' is a value.
DIMENSIONS = {
    "company": ("domain", "company_name"),
    "location": ("country_name", "region_name", "city"),
    "category": ("category",),
}
MEASURES = ("address", "phone")


def _same(columns: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])


def _schema(name: str) -> T.StructType:
    return T.StructType([T.StructField(f"{name}_key", T.LongType()), *[T.StructField(c, T.StringType()) for c in DIMENSIONS[name]]])


def read_dimension(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The members of a dimension with their keys."""
    return spark.read.schema(_schema(name)).parquet(f"{folder}/{name}")


def _add_members(records: DataFrame, folder: str, name: str) -> None:
    """Append the members that the dimension lacks, with keys above all known ones."""
    columns, key = DIMENSIONS[name], f"{name}_key"
    known = read_dimension(records.sparkSession, folder, name)
    last = known.agg(F.max(key)).first()[0]
    renamed = known.select(*[F.col(c).alias(f"_{c}") for c in columns])
    new = records.select(*columns).distinct().join(renamed, _same(columns), "left_anti")
    # Unique over all tasks without bringing the members into one order.
    keyed = new.select((F.monotonically_increasing_id() + F.lit(0 if last is None else last + 1)).alias(key), *columns)
    keyed.write.mode("append").parquet(f"{folder}/{name}")


def load_warehouse(records: DataFrame, folder: str) -> None:
    """Load merged ``records`` into the star schema in ``folder``, which is created by the first load."""
    spark = records.sparkSession
    facts = records
    # Companies are the most members; joined last, their facts already hold keys in place of the other values.
    for name, columns in reversed(DIMENSIONS.items()):
        # An empty append creates the table for the first load and changes nothing later.
        spark.createDataFrame([], _schema(name)).write.mode("append").parquet(f"{folder}/{name}")
        _add_members(records, folder, name)
        members = read_dimension(spark, folder, name).select(f"{name}_key", *[F.col(c).alias(f"_{c}") for c in columns])
        facts = facts.join(members, _same(columns)).drop(*[f"_{c}" for c in columns])
    write_table(facts.select(*MEASURES, *[f"{name}_key" for name in DIMENSIONS]), f"{folder}/facts")


def read_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The facts with the values of their members."""
    facts = spark.read.parquet(f"{folder}/facts")
    for name in DIMENSIONS:
        facts = facts.join(read_dimension(spark, folder, name), f"{name}_key")
    return facts.select(
        "domain", "region_name", "country_name", "city", "address", "phone", "company_name", "category", *[f"{name}_key" for name in DIMENSIONS])

"""Every version of each merged record, from a change feed that arrives out of order.

A merged record belongs to one (domain, country_name, city).  At any time it
is what the latest change of each source makes of it, so its history is a
sweep over the times at which changes were observed: carry the latest change
of each source forward, merge them at every time, and start a version
wherever the merged values differ from those just before.

One location can hold a large share of all changes.  The sweep is therefore
cut at fixed spans of time.  Each span is swept by itself, starting from what
the spans before it leave behind, and the spans of a location are few however
many changes it has.

:func:`update_history` keeps a written history right when changes arrive late:
it sweeps the locations of the new changes afresh and leaves all others alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entitymerge.functions.resolve import first_non_empty
from entitymerge.functions.text import blank_to_null

KEY = ("domain", "country_name", "city")
TAGS = ("GG", "FB", "WB")
#: Columns whose change starts a new version.
VALUES = ("company_name", "phone", "category", "address", "region_name", "sources")
#: Span of time that one task sweeps for one location.
SPAN = "day"

HISTORY_SCHEMA = T.StructType([
    *(T.StructField(c, T.StringType()) for c in (*KEY, *VALUES[:-1])),
    T.StructField("sources", T.ArrayType(T.StringType())),
    T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()),
])


def _merged(prefix: str) -> Column:
    """The merged values that the latest change of each source gives; without a live source all are empty."""
    def live(tag: str, field: str) -> Column:
        change = F.col(f"{prefix}{tag}")
        return F.when(change["op"] == "upsert", change[field])

    def first(field: str, *tags: str) -> Column:
        return blank_to_null(first_non_empty(*[live(t, field) for t in tags])).alias("company_name" if field == "name" else field)

    sources = F.array_sort(F.array_compact(F.array(*[F.when(F.col(f"{prefix}{t}")["op"] == "upsert", t) for t in TAGS])))
    return F.struct(
        first("name", *TAGS), first("phone", *TAGS), first("category", *TAGS), first("address", "GG", "FB"), first("region_name", "FB", "GG"),
        sources.alias("sources"))


def _same(left: str, right: str, columns: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns])


def versions(changes: DataFrame) -> DataFrame:
    """All versions of the merged records that ``changes`` make, with ``valid_from`` and ``valid_to``.

    Changes count from ``observed_at`` on, in whatever order they arrived;
    those of one time apply together, and of one source's the larger
    ``change_id`` wins.  Copies of a change do no harm.  ``valid_to`` is null
    for the version that still holds.  Changes without a time are left out.
    """
    change = F.struct("observed_at", "change_id", "op", "name", "address", "phone", "category", "region_name")
    span = F.date_trunc(SPAN, "observed_at").alias("_span")
    times = changes.where("observed_at IS NOT NULL").groupBy(*KEY, span, "observed_at").agg(
        *[F.max(F.when(F.col("source") == t, change)).alias(t) for t in TAGS])
    spans = times.groupBy(*KEY, "_span").agg(*[F.max(t).alias(t) for t in TAGS])
    earlier = Window.partitionBy(*KEY).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    before = spans.select(*KEY, "_span", *[F.max(t).over(earlier).alias(f"_before_{t}") for t in TAGS])
    same_span = _same("t", "b", (*KEY, "_span"))
    rows = times.alias("t").join(before.alias("b"), same_span).select("t.*", *[f"_before_{t}" for t in TAGS])

    within = Window.partitionBy(*KEY, "_span").orderBy("observed_at")
    latest = [F.greatest(f"_before_{t}", F.max(t).over(within)).alias(f"_now_{t}") for t in TAGS]
    swept = rows.select(*KEY, "_span", "observed_at", *[f"_before_{t}" for t in TAGS], *latest)
    swept = swept.select(*KEY, "_span", "observed_at", _merged("_now_").alias("now"), _merged("_before_").alias("before"))
    previous = F.when(F.row_number().over(within) == 1, F.col("before")).otherwise(F.lag("now").over(within))
    starts = swept.withColumn("_previous", previous).where(~F.col("now").eqNullSafe(F.col("_previous"))).select(
        *KEY, "_span", "observed_at", "now")

    # A version ends where the next one starts, in its own span or a later one.
    first = starts.groupBy(*KEY, "_span").agg(F.min("observed_at").alias("_first"))
    later = first.select(*KEY, "_span", F.lead("_first").over(Window.partitionBy(*KEY).orderBy("_span")).alias("_later"))
    ended = starts.alias("t").join(later.alias("b"), same_span).select("t.*", "_later").withColumn(
        "valid_to", F.coalesce(F.lead("observed_at").over(within), "_later"))
    return ended.where(F.size("now.sources") > 0).select(*KEY, "now.*", F.col("observed_at").alias("valid_from"), "valid_to")


def update_history(spark: SparkSession, changes: DataFrame, path: str) -> None:
    """Take new changes into the history table under ``path``, correcting versions already written.

    The feed is kept next to the history.  The locations of the new changes
    are swept again over all their changes, and their versions are appended
    with the next batch number; :func:`read_history` returns the newest batch
    of each location.  A run that fails and is repeated adds the same changes
    once more, which alters nothing.
    """
    feed, table = f"{path}/changes", f"{path}/versions"
    changes.write.mode("append").parquet(feed)
    spark.createDataFrame([], _STORED).write.mode("append").parquet(table)
    number = (spark.read.schema(_STORED).parquet(table).agg(F.max("batch")).first()[0] or 0) + 1
    touched = changes.select(*KEY).distinct()
    every = spark.read.schema(changes.schema).parquet(feed)
    fresh = versions(every.alias("t").join(touched.alias("b"), _same("t", "b", KEY), "left_semi"))
    # A location that a late change leaves without any version needs a row too, to replace its old ones.
    marks = touched.select(*[F.col(f.name) if f.name in KEY else F.lit(None).cast(f.dataType).alias(f.name) for f in HISTORY_SCHEMA])
    fresh.select(*HISTORY_SCHEMA.names).unionByName(marks).withColumn("batch", F.lit(number).cast("long")).write.mode("append").parquet(table)


_STORED = T.StructType([*HISTORY_SCHEMA.fields, T.StructField("batch", T.LongType())])


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history table that :func:`update_history` keeps under ``path``."""
    rows = spark.read.schema(_STORED).parquet(f"{path}/versions")
    newest = rows.where("valid_from IS NULL").groupBy(*KEY).agg(F.max("batch").alias("batch"))
    current = rows.where("valid_from IS NOT NULL").alias("t").join(newest.alias("b"), _same("t", "b", (*KEY, "batch")), "left_semi")
    return current.select(*HISTORY_SCHEMA.names)

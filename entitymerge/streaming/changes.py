"""Streaming jobs over the change feed of source records.

The feed is read with the file source, so new files landing in the feed
folder become new micro-batches; every query checkpoints its progress and
writes through exactly-once sinks (the file sink, or a :class:`KeyedTable`
whose per-batch folders are replaced on replay), so a restart after a stop
neither loses nor doubles a change.

Redelivered copies of a change share its ``change_id`` and are identical.
Deduplication keeps one state entry per change id; pass ``dedup_horizon``
(for example ``"7 days"``) to bound that state when the feed's disorder is
known, at the cost of treating copies older than the horizon as new.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entitymerge.functions.resolve import first_non_empty
from entitymerge.functions.text import blank_to_null
from entitymerge.operators.changes import KEY, winning_changes
from entitymerge.session import new_work_dir

CHANGE_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType(), True),
    T.StructField("source", T.StringType(), True),
    T.StructField("op", T.StringType(), True),
    T.StructField("domain", T.StringType(), True),
    T.StructField("country_code", T.StringType(), True),
    T.StructField("country_name", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("region_name", T.StringType(), True),
    T.StructField("address", T.StringType(), True),
    T.StructField("phone", T.StringType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("observed_at", T.TimestampType(), True),
    T.StructField("arrived_at", T.TimestampType(), True),
])

LATE_MICROS = 86_400_000_000

RECORD_SCHEMA = T.StructType([
    T.StructField("source", T.StringType(), True),
    T.StructField("domain", T.StringType(), True),
    T.StructField("country_code", T.StringType(), True),
    T.StructField("country_name", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("region_name", T.StringType(), True),
    T.StructField("address", T.StringType(), True),
    T.StructField("phone", T.StringType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("observed_at", T.TimestampType(), True),
    T.StructField("change_id", T.LongType(), True),
])

GOLDEN_KEY = ["domain", "country_name", "city"]
GOLDEN_SCHEMA = T.StructType([
    T.StructField("domain", T.StringType(), True),
    T.StructField("country_name", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("company_name", T.StringType(), True),
    T.StructField("address", T.StringType(), True),
    T.StructField("phone", T.StringType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("region_name", T.StringType(), True),
    T.StructField("sources", T.ArrayType(T.StringType()), True),
])


def change_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream change files from ``folder`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def dedup_changes(changes: DataFrame, dedup_horizon: str | None = None) -> DataFrame:
    """One row per change id (copies are identical, so any copy will do)."""
    if dedup_horizon:
        return changes.withWatermark("arrived_at", dedup_horizon).dropDuplicates(["change_id", "arrived_at"])
    return changes.dropDuplicates(["change_id"])


def lag_micros() -> F.Column:
    return F.unix_micros("arrived_at") - F.unix_micros("observed_at")


def late_changes(changes: DataFrame) -> DataFrame:
    """Changes arriving more than a day after they were observed, with their lag."""
    return changes.where(lag_micros() > LATE_MICROS).withColumn(
        "lag_seconds", F.floor(lag_micros() / F.lit(1_000_000)).cast("bigint"))


def on_time_changes(changes: DataFrame) -> DataFrame:
    return changes.where(lag_micros() <= LATE_MICROS)


def _run(query, trigger_once: bool = True):
    q = query.trigger(availableNow=True).start() if trigger_once else query.start()
    q.awaitTermination()
    return q


def _locations(spark: SparkSession, name: str, output_dir: str | None, checkpoint_dir: str | None) -> tuple[str, str]:
    base = new_work_dir(spark, name)
    return output_dir or os.path.join(base, "output"), checkpoint_dir or os.path.join(base, "checkpoint")


def run_dedup(spark: SparkSession, changes: DataFrame, output_dir: str, checkpoint_dir: str,
              dedup_horizon: str | None = None) -> DataFrame:
    """Append each change once to a Parquet table; return the table."""
    out = dedup_changes(changes, dedup_horizon)
    _run(out.writeStream.format("parquet").option("path", output_dir).option("checkpointLocation", checkpoint_dir)
         .outputMode("append"))
    return spark.read.schema(CHANGE_SCHEMA).parquet(output_dir)


def run_late_quarantine(spark: SparkSession, changes: DataFrame, output_dir: str, checkpoint_dir: str,
                        dedup_horizon: str | None = None) -> DataFrame:
    """Write late changes (more than a day behind) to a quarantine table; return it."""
    out = late_changes(dedup_changes(changes, dedup_horizon))
    _run(out.writeStream.format("parquet").option("path", output_dir).option("checkpointLocation", checkpoint_dir)
         .outputMode("append"))
    schema = T.StructType(list(CHANGE_SCHEMA.fields) + [T.StructField("lag_seconds", T.LongType(), True)])
    return spark.read.schema(schema).parquet(output_dir)


COUNT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType(), True),
    T.StructField("window_end", T.TimestampType(), True),
    T.StructField("source", T.StringType(), True),
    T.StructField("op", T.StringType(), True),
    T.StructField("changes", T.LongType(), True),
])


def run_change_counts(spark: SparkSession, changes: DataFrame, output_dir: str, checkpoint_dir: str,
                      allowed_disorder_hours: int = 1) -> DataFrame:
    """Hourly on-time change counts per source and operation.

    On-time changes are at most a day behind, so the event-time watermark is
    a day plus ``allowed_disorder_hours``.  The query runs in append mode:
    a window is written to ``output_dir`` exactly once, when the watermark
    has passed it and it can no longer change.  Windows still open when a
    bounded run ends live only in the query's state; they are read from the
    checkpoint with the state data source, so the returned table holds every
    window (closed ones from the sink, open ones from state).
    """
    delay = f"{24 + allowed_disorder_hours} hours"
    deduped = on_time_changes(changes).withWatermark("observed_at", delay).dropDuplicates(["change_id", "observed_at"])
    counts = deduped.groupBy(F.window("observed_at", "1 hour"), "source", "op").agg(
        F.count(F.lit(1)).alias("changes"))
    rows = counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         "source", "op", "changes")
    _run(rows.writeStream.format("parquet").option("path", output_dir).option("checkpointLocation", checkpoint_dir)
         .outputMode("append"))
    closed = spark.read.schema(COUNT_SCHEMA).parquet(output_dir)
    return closed.unionByName(open_windows(spark, checkpoint_dir))


def open_windows(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Window counts still held in the aggregation state of a change-count query."""
    operators = spark.read.format("state-metadata").load(checkpoint_dir)
    agg = operators.where(F.col("operatorName") == "stateStoreSave").select("operatorId").first()
    if agg is None:
        return spark.createDataFrame([], COUNT_SCHEMA)
    state = spark.read.format("statestore").option("operatorId", agg[0]).load(checkpoint_dir)
    return state.select(
        F.col("key.window.start").alias("window_start"), F.col("key.window.end").alias("window_end"),
        F.col("key.source").alias("source"), F.col("key.op").alias("op"), F.col("value.count").cast("bigint").alias("changes"))


def latest_per_source(changes: DataFrame) -> DataFrame:
    """Merged record of each (domain, country_name, city) from the latest change of each source.

    A streaming aggregation whose state is one change for each source and
    location.  ``deleted`` marks locations that no source has any more.
    """
    tags = ("GG", "FB", "WB")
    change = F.struct("observed_at", "change_id", "op", "name", "address", "phone", "category", "region_name")
    latest = changes.groupBy(*GOLDEN_KEY).agg(*[F.max(F.when(F.col("source") == s, change)).alias(s) for s in tags])
    fields = ("name", "address", "phone", "category", "region_name")
    live = latest.select(*GOLDEN_KEY, *[F.when(F.col(s)["op"] == "upsert", F.col(s)[c]).alias(f"{s}_{c}") for s in tags for c in fields],
                         F.array_sort(F.array_compact(F.array(*[F.when(F.col(s)["op"] == "upsert", s) for s in tags]))).alias("sources"))
    return live.select(
        *GOLDEN_KEY,
        blank_to_null(first_non_empty("GG_name", "FB_name", "WB_name")).alias("company_name"),
        blank_to_null(first_non_empty("GG_address", "FB_address")).alias("address"),
        blank_to_null(first_non_empty("GG_phone", "FB_phone", "WB_phone")).alias("phone"),
        blank_to_null(first_non_empty("GG_category", "FB_category", "WB_category")).alias("category"),
        blank_to_null(first_non_empty("FB_region_name", "GG_region_name")).alias("region_name"),
        "sources", (F.size("sources") == 0).alias("deleted"),
    )


def _run_updates(spark: SparkSession, rows: DataFrame, key: list[str], schema: T.StructType, output_dir: str, checkpoint_dir: str) -> DataFrame:
    """Append every changed row with its batch number; return the newest row of each key that is not deleted.

    A batch that runs again after a failure appends the same rows again,
    which does not change the newest row.
    """
    stored = T.StructType([*schema.fields, T.StructField("deleted", T.BooleanType()), T.StructField("batch", T.LongType())])
    spark.createDataFrame([], stored).write.mode("append").parquet(output_dir)

    def store(batch: DataFrame, number: int) -> None:
        batch.select(*schema.names, "deleted", F.lit(number).cast("long").alias("batch")).write.mode("append").parquet(output_dir)

    _run(rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(store))
    rest = [c for c in stored.names if c not in key]
    newest = spark.read.schema(stored).parquet(output_dir).groupBy(*key).agg(F.max_by(F.struct(*rest), "batch").alias("row"))
    return newest.select(*key, "row.*").where("NOT deleted").select(*schema.names)


def run_latest_records(spark: SparkSession, changes: DataFrame, output_dir: str, checkpoint_dir: str) -> DataFrame:
    """Maintain the current source records; return them."""
    winners = winning_changes(changes).withColumn("deleted", F.col("op") == "delete")
    return _run_updates(spark, winners, list(KEY), RECORD_SCHEMA, output_dir, checkpoint_dir)


def run_golden_upsert(spark: SparkSession, changes: DataFrame, output_dir: str, checkpoint_dir: str) -> DataFrame:
    """Maintain the merged records; return them."""
    return _run_updates(spark, latest_per_source(changes), GOLDEN_KEY, GOLDEN_SCHEMA, output_dir, checkpoint_dir)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    # As a pattern the path may be one file or a folder of files.
    return change_stream(spark, os.path.join(data_dir, "record_changes.parque[t]"))


def stream_dedup_changes(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         checkpoint_dir: str | None = None) -> DataFrame:
    """Each change of the feed exactly once."""
    out, ck = _locations(spark, "dedup-changes", output_dir, checkpoint_dir)
    return run_dedup(spark, _feed(spark, data_dir), out, ck)


def stream_late_changes(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                        checkpoint_dir: str | None = None) -> DataFrame:
    """Quarantine of changes arriving over a day late."""
    out, ck = _locations(spark, "late-changes", output_dir, checkpoint_dir)
    return run_late_quarantine(spark, _feed(spark, data_dir), out, ck)


def stream_change_counts(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         checkpoint_dir: str | None = None) -> DataFrame:
    """Hourly on-time change counts."""
    out, ck = _locations(spark, "change-counts", output_dir, checkpoint_dir)
    return run_change_counts(spark, _feed(spark, data_dir), out, ck)


def stream_latest_records(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          checkpoint_dir: str | None = None) -> DataFrame:
    """Current state of every source record."""
    out, ck = _locations(spark, "latest-records", output_dir, checkpoint_dir)
    return run_latest_records(spark, _feed(spark, data_dir), out, ck)


def stream_golden_upsert(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         checkpoint_dir: str | None = None) -> DataFrame:
    """Merged records kept up to date from the feed."""
    out, ck = _locations(spark, "golden-upsert", output_dir, checkpoint_dir)
    return run_golden_upsert(spark, _feed(spark, data_dir), out, ck)


# Reference SQL (DuckDB) of the final results, over view record_changes.
STREAM_DEDUP_CHANGES_SQL = "SELECT DISTINCT * FROM record_changes"

STREAM_LATE_CHANGES_SQL = """
SELECT DISTINCT *, CAST(floor((epoch_us(arrived_at) - epoch_us(observed_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM record_changes WHERE epoch_us(arrived_at) - epoch_us(observed_at) > 86400000000
"""

STREAM_CHANGE_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, observed_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, observed_at) + INTERVAL 1 HOUR AS window_end,
       source, op, count(DISTINCT change_id) AS changes
FROM record_changes WHERE epoch_us(arrived_at) - epoch_us(observed_at) <= 86400000000
GROUP BY ALL
"""

STREAM_LATEST_RECORDS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY source, domain, country_name, city
                                        ORDER BY observed_at DESC, change_id DESC) AS rn
           FROM (SELECT DISTINCT * FROM record_changes))
SELECT source, domain, country_code, country_name, city, name, region_name, address, phone, category, observed_at, change_id
FROM r WHERE rn = 1 AND op = 'upsert'
"""

_FIRST = "nullif(CASE {cases} ELSE NULL END, '')"


def _first_sql(cols):
    cases = " ".join(f"WHEN {c} IS NOT NULL AND {c} <> '' THEN {c}" for c in cols)
    return _FIRST.format(cases=cases)


STREAM_GOLDEN_UPSERT_SQL = "WITH live AS (" + STREAM_LATEST_RECORDS_SQL + """),
p AS (SELECT domain, country_name, city,
        max(name) FILTER (WHERE source = 'GG') AS gn, max(name) FILTER (WHERE source = 'FB') AS fn,
        max(name) FILTER (WHERE source = 'WB') AS wn,
        max(address) FILTER (WHERE source = 'GG') AS ga, max(address) FILTER (WHERE source = 'FB') AS fa,
        max(phone) FILTER (WHERE source = 'GG') AS gp, max(phone) FILTER (WHERE source = 'FB') AS fp,
        max(phone) FILTER (WHERE source = 'WB') AS wp,
        max(category) FILTER (WHERE source = 'GG') AS gc, max(category) FILTER (WHERE source = 'FB') AS fc,
        max(category) FILTER (WHERE source = 'WB') AS wc,
        max(region_name) FILTER (WHERE source = 'GG') AS gr, max(region_name) FILTER (WHERE source = 'FB') AS fr,
        list_sort(list(DISTINCT source)) AS sources
      FROM live GROUP BY ALL)
SELECT domain, country_name, city, """ + _first_sql(["gn", "fn", "wn"]) + " AS company_name, " + _first_sql(["ga", "fa"]) + \
    " AS address, " + _first_sql(["gp", "fp", "wp"]) + " AS phone, " + _first_sql(["gc", "fc", "wc"]) + " AS category, " + \
    _first_sql(["fr", "gr"]) + " AS region_name, sources FROM p"

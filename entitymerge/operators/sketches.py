"""Distinct and heavy domains, and arrival lags.

Domains are counted exactly: both counts combine inside each task before
anything is shuffled, and small countries leave no room for an estimate.  Lag
quantiles use ``percentile_approx`` with a rank error of ``1 / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitymerge.functions.text import normalize_domain


def approx_distinct_domains(listing: DataFrame, social: DataFrame, website: DataFrame) -> DataFrame:
    """Distinct normalised domains per country across the three sources."""
    pairs = (
        listing.select(normalize_domain("domain").alias("domain"), "country_name")
        .unionByName(social.select(normalize_domain("domain").alias("domain"), "country_name"))
        .unionByName(website.select(normalize_domain("root_domain").alias("domain"), F.col("main_country").alias("country_name")))
        .where(F.col("domain").isNotNull())
    )
    return pairs.distinct().groupBy("country_name").agg(F.count(F.lit(1)).cast("double").alias("est_domains"))


def approx_top_domains(listing: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Listing domains that hold at least ``min_share`` of all rows, with their counts."""
    total = max(listing.count(), 1)  # from Parquet metadata, without a data pass
    counts = listing.where(F.col("domain").isNotNull()).groupBy("domain").agg(F.count(F.lit(1)).cast("double").alias("est_rows"))
    return counts.where(F.col("est_rows") >= min_share * total).select("domain", "est_rows", (F.col("est_rows") / total).alias("share"))


def arrival_lag_quantiles(changes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per source: change count and estimated median, 95th, 99th percentile lag (seconds)."""
    unique = changes.dropDuplicates(["change_id"])
    lag = ((F.unix_micros("arrived_at") - F.unix_micros("observed_at")) / F.lit(1_000_000.0)).alias("lag")
    per = unique.select("source", lag).groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy).alias("q"),
    )
    return per.select("source", "n", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p95", "p99"))])

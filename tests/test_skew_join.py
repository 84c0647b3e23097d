"""Salted joins return exactly the rows of the plain join."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from entitymerge.operators import linkage
from entitymerge.operators.joins import skew_join
from entitymerge.sources.schemas import LISTING, SOCIAL, WEBSITE


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.fixture
def salted(spark):
    spark.conf.set("entitymerge.skew.hotKeyRows", "3")
    yield
    spark.conf.unset("entitymerge.skew.hotKeyRows")


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_salted_join_equals_plain_join(spark, salted, how):
    # Made-up keys: 'hot' is heavy on the left, 'warm' on the right, plus NULL keys.
    left = [("hot", i) for i in range(40)] + [("warm", 1), ("cold", 2), *[("even", i) for i in range(6)], *[("left only", i) for i in range(9)], (None, 3), ("lonely", 4)] + [("hot", 0)] * 3
    right = [("hot", f"r{i}") for i in range(5)] + [("warm", f"w{i}") for i in range(30)] + [("cold", "c"), (None, "n"), ("other", "o"), *[("even", f"e{i}") for i in range(6)]]
    ldf = spark.createDataFrame(left, "lk string, lv int")
    rdf = spark.createDataFrame(right, "rk string, rv string")
    got = skew_join(ldf, rdf, ["lk"], ["rk"], how)
    want = ldf.join(rdf, F.col("lk") == F.col("rk"), how)
    assert _rows(got) == _rows(want)


def test_rejects_shared_column_names(spark):
    df = spark.createDataFrame([(1,)], "k int")
    with pytest.raises(ValueError):
        skew_join(df, df, ["k"], ["k"])


def rows_by_task(df):
    return sorted((r["count"] for r in df.groupBy(F.spark_partition_id().alias("task")).count().collect()), reverse=True)


def one_location(spark, spec, n, equal):
    """Made-up rows of one source for a single link key, all equal or each with its own name."""
    values = {spec.domain: "a.example", spec.country_name: "X", spec.city: "Y", "country_code": "x"}
    columns = [F.lit(values.get(c)).cast("string").alias(c) for c in spec.columns if c != spec.company_name]
    name = F.lit("Same") if equal else F.concat(F.lit("Name "), F.col("id"))
    return spark.range(n).select(*columns, name.alias(spec.company_name)).select(*spec.columns)


@pytest.mark.parametrize("sizes, equal", [((900, 900, 0), True), ((70, 70, 70), False), ((350, 350, 3), True)])
def test_no_task_makes_all_rows_of_a_hot_key(spark, sizes, equal):
    tables = [one_location(spark, spec, n, equal) for spec, n in zip((LISTING, SOCIAL, WEBSITE), sizes)]
    before = {k: spark.conf.get(k, None) for k in ("entitymerge.skew.hotKeyRows", "spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("entitymerge.skew.hotKeyRows", "10000")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        made = rows_by_task(linkage.link_candidates(*tables))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
    total = sizes[0] * sizes[1] * max(1, sizes[2])
    assert sum(made) == total and made[0] < total / 2

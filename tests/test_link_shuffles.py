"""How often linking shuffles the columns of its sources."""

from pyspark.sql import functions as F

from entitymerge.operators.linkage import GOLDEN_INPUT_COLUMNS, link_wide
from entitymerge.operators.merge import golden_records, merged_counts
from entitymerge.sources.schemas import LISTING, SOCIAL, SOURCES, WEBSITE
from tests.helpers import rows_of


def test_rows_are_collapsed_once_however_often_keys_are_counted(spark):
    """Counting keys for the joins must not shuffle all columns of a source a second time."""
    sources = [spark.range(9).select(*[F.concat(F.lit(c), F.col("id")).alias(c) for c in spec.columns]) for spec in (LISTING, SOCIAL, WEBSITE)]
    wide = link_wide(*sources, columns=GOLDEN_INPUT_COLUMNS, dedup=True)
    plan = wide._jdf.queryExecution().optimizedPlan().toString()
    for column in ("g_address", "f_address", "w_s_category"):
        assert sum("Aggregate [" in line and column in line.split("], [")[0] for line in plan.splitlines()) == 1, column


def places(spark, rows=60):
    """Made-up sources whose rows share few places, with copies, missing values and missing keys."""
    def value(spec, column, number):
        cycles = {spec.domain: 4, spec.country_name: 2, spec.city: 3, spec.country_code: 2}
        seed = F.pmod(F.xxhash64(F.lit(f"{spec.name} {column}"), F.col("id") % (rows - 9)), F.lit(1000))
        kind = {spec.domain: "d", spec.country_name: "n", spec.city: "c", spec.country_code: "k"}.get(column, "v")
        return F.when(seed % 7 == number, None).when((seed % 5 == 0) & F.lit(kind == "v"), "").otherwise(F.concat(F.lit(kind), seed % cycles.get(column, 3))).alias(column)

    return [spark.range(rows).select(*[value(spec, c, 0) for c in spec.columns]) for spec in SOURCES]


def test_joined_rows_are_not_shuffled_again(spark):
    """Merging shuffles the sources; the more and wider rows that they link to stay where they are."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = golden_records(*places(spark))
        merged.collect()
        plan = merged._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    above, joins = [], 0
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        above = [(d, text) for d, text in above if d < depth] + [(depth, line)]
        if "Join" in line and "Outer" in line:
            joins += 1
            assert not any("Exchange hashpartitioning" in text for _, text in above), line
    assert joins


def test_crowded_places_merge_alike(spark):
    sources = places(spark)
    want = rows_of(merged_counts(*sources))
    try:
        for limit in (1, 40, 1000):
            spark.conf.set("entitymerge.skew.hotKeyRows", str(limit))
            assert rows_of(merged_counts(*sources)) == want, limit
    finally:
        spark.conf.unset("entitymerge.skew.hotKeyRows")

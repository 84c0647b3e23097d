"""Data-quality reports of the merge, returned as DataFrames.

Set differences between sources are computed in one grouped pass: the
tagged company tuples are grouped once (NULLs compare equal in a GROUP BY,
which is exactly the distinct, NULL-safe semantics wanted) and every
difference count is a conditional count over the groups.  This replaces six
separate EXCEPT plans, each of which would shuffle both inputs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitymerge.functions.similarity import similarity, token_sort
from entitymerge.operators.dimensions import COMPANIES_SQL, COMPANY_COLUMNS, companies
from entitymerge.operators.joins import skew_join
from entitymerge.operators.merge import GOLDEN_RECORDS_SQL, LINKED_SQL

TAGS = (("gg", "GG"), ("fb", "FB"), ("wb", "WB"))
# Ordered source pairs (x, y) for "x minus y" differences.
DIFFERENCE_PAIRS = (("gg", "fb"), ("fb", "gg"), ("gg", "wb"), ("wb", "gg"), ("fb", "wb"), ("wb", "fb"))


def _tuple_membership(listing: DataFrame, social: DataFrame, website: DataFrame) -> DataFrame:
    """One row per distinct company tuple with per-source row counts."""
    tagged = companies(listing, social, website, tagged=True)
    return tagged.groupBy(*COMPANY_COLUMNS).agg(
        *[F.count(F.when(F.col("source") == tag, 1)).alias(f"n_{short}") for short, tag in TAGS]
    )


def source_overlap(listing: DataFrame, social: DataFrame, website: DataFrame) -> DataFrame:
    """One row: company rows per source and tuples one source has and another lacks."""
    m = _tuple_membership(listing, social, website)
    aggs = [F.sum(f"n_{s}").alias(f"{s}_companies") for s, _ in TAGS]
    aggs += [F.count(F.when((F.col(f"n_{x}") > 0) & (F.col(f"n_{y}") == 0), 1)).alias(f"{x}_minus_{y}") for x, y in DIFFERENCE_PAIRS]
    out = m.agg(*aggs)
    return out.select(
        *[F.coalesce(F.col(f"{s}_companies"), F.lit(0)).cast("bigint").alias(f"{s}_companies") for s, _ in TAGS],
        *[F.col(f"{x}_minus_{y}").cast("bigint") for x, y in DIFFERENCE_PAIRS],
        (F.coalesce(F.col("gg_companies"), F.lit(0)) + F.coalesce(F.col("fb_companies"), F.lit(0))
         + F.coalesce(F.col("wb_companies"), F.lit(0))).cast("bigint").alias("all_companies"),
    )


def source_differences(listing: DataFrame, social: DataFrame, website: DataFrame) -> DataFrame:
    """The company tuples behind each difference count, tagged 'x_minus_y'."""
    m = _tuple_membership(listing, social, website)
    labels = F.array(*[
        F.when((F.col(f"n_{x}") > 0) & (F.col(f"n_{y}") == 0), F.lit(f"{x}_minus_{y}")) for x, y in DIFFERENCE_PAIRS
    ])
    return (
        m.select(F.explode(F.filter(labels, lambda v: v.isNotNull())).alias("difference"), *COMPANY_COLUMNS)
    )


def reconciliation(companies_df: DataFrame, golden_df: DataFrame) -> DataFrame:
    """Counts of input company tuples missing from the merge and vice versa.

    Tuples are (domain, country_name, city, lower(name)); ``cnt1`` counts input
    tuples absent from the merged records, ``cnt2`` the reverse.
    """
    a = companies_df.select("domain", "country_name", "city", F.lower("name").alias("lname"), F.lit(1).alias("in_a"), F.lit(0).alias("in_b"))
    b = golden_df.select("domain", "country_name", "city", F.lower("company_name").alias("lname"), F.lit(0).alias("in_a"), F.lit(1).alias("in_b"))
    g = a.unionByName(b).groupBy("domain", "country_name", "city", "lname").agg(F.max("in_a").alias("a"), F.max("in_b").alias("b"))
    return g.agg(
        F.count(F.when((F.col("a") == 1) & (F.col("b") == 0), 1)).cast("bigint").alias("cnt1"),
        F.count(F.when((F.col("b") == 1) & (F.col("a") == 0), 1)).cast("bigint").alias("cnt2"),
    )


def displaced_companies(tagged_companies: DataFrame, golden_df: DataFrame) -> DataFrame:
    """Input companies whose name the merge dropped, with the names that it kept at their place.

    ``tagged_companies`` are company rows with their ``source``.  One row per
    tuple that :func:`reconciliation` counts in ``cnt1``: its ``sources``,
    the ``kept_names`` of merged records of the same domain, country and city,
    and the ``best_score`` of the name with any of them.  A name is only
    dropped where sources were linked, so these three are never NULL.
    """
    place = ["domain", "country_name", "city"]
    given = tagged_companies.select(*place, F.lower("name").alias("name"), "source")
    merged = golden_df.select(*place, F.lower("company_name").alias("name"), F.lit(None).cast("string").alias("source"))
    dropped = given.unionByName(merged).groupBy(*place, "name").agg(
        F.array_sort(F.collect_set("source")).alias("sources"), F.max(F.col("source").isNull()).alias("returned")).where("NOT returned").drop("returned")
    kept = golden_df.select(*[F.col(c).alias(f"kept_{c}") for c in place], F.col("company_name").alias("kept_name")).distinct()
    pairs = skew_join(dropped, kept, place, [f"kept_{c}" for c in place])
    return pairs.withColumn("score", similarity("name", "kept_name")).groupBy(*place, "name", "sources").agg(
        F.array_sort(F.collect_set("kept_name")).alias("kept_names"), F.max("score").alias("best_score"))


def name_recheck(companies_df: DataFrame, merged_rows: DataFrame, weight: str | None = None) -> DataFrame:
    """Company rows whose name does not come back, by score, in the merge.

    ``merged_rows`` are the merged records before deduplication.  Each company
    row is left-joined to them on domain, exact name and city (NULL never
    matches) and scored against the matched name; rows scoring 25 or less are
    counted.  A matched name equals the company name, so its score is 100
    unless the name has no letter or digit (then 0); an unmatched row scores
    0.  The merged side is first reduced to one count per join key, which
    keeps the join free of fan-out however often a record repeats.
    ``weight`` names a column giving how many merged rows each input row
    stands for (see :func:`~entitymerge.operators.merge.merged_counts`).
    """
    w = F.col(weight) if weight else F.lit(1)
    matches = (
        merged_rows.where(F.col("domain").isNotNull() & F.col("company_name").isNotNull() & F.col("city").isNotNull())
        .groupBy("domain", "company_name", "city")
        .agg(F.sum(w).alias("k"))
        .withColumnRenamed("domain", "m_domain")
        .withColumnRenamed("city", "m_city")
    )
    cond = (
        (F.col("domain") == F.col("m_domain")) & (F.col("name") == F.col("company_name")) & (F.col("city") == F.col("m_city"))
    )
    joined = companies_df.join(matches, cond, "left")
    low = F.when(F.col("k").isNull(), F.lit(1)).when(token_sort("name") == F.lit(""), F.col("k")).otherwise(F.lit(0))
    return joined.agg(F.coalesce(F.sum(low), F.lit(0)).cast("bigint").alias("low_score_rows"))


# Reference SQL (DuckDB) over views listing, social and website.
_COMPANY_TUPLES = """
  gg AS (SELECT domain, country_name, city, name FROM listing WHERE name IS NOT NULL),
  fb AS (SELECT domain, country_name, city, name FROM social WHERE name IS NOT NULL),
  wb AS (SELECT root_domain AS domain, main_country AS country_name, main_city AS city, legal_name AS name
         FROM website WHERE legal_name IS NOT NULL)
"""

SOURCE_OVERLAP_SQL = "WITH " + _COMPANY_TUPLES + """
SELECT (SELECT count(*) FROM gg) AS gg_companies, (SELECT count(*) FROM fb) AS fb_companies,
       (SELECT count(*) FROM wb) AS wb_companies,
       (SELECT count(*) FROM (SELECT * FROM gg EXCEPT SELECT * FROM fb)) AS gg_minus_fb,
       (SELECT count(*) FROM (SELECT * FROM fb EXCEPT SELECT * FROM gg)) AS fb_minus_gg,
       (SELECT count(*) FROM (SELECT * FROM gg EXCEPT SELECT * FROM wb)) AS gg_minus_wb,
       (SELECT count(*) FROM (SELECT * FROM wb EXCEPT SELECT * FROM gg)) AS wb_minus_gg,
       (SELECT count(*) FROM (SELECT * FROM fb EXCEPT SELECT * FROM wb)) AS fb_minus_wb,
       (SELECT count(*) FROM (SELECT * FROM wb EXCEPT SELECT * FROM fb)) AS wb_minus_fb,
       (SELECT count(*) FROM gg) + (SELECT count(*) FROM fb) + (SELECT count(*) FROM wb) AS all_companies
"""

SOURCE_DIFFERENCES_SQL = "WITH " + _COMPANY_TUPLES + """
SELECT 'gg_minus_fb' AS difference, * FROM (SELECT * FROM gg EXCEPT SELECT * FROM fb)
UNION ALL SELECT 'fb_minus_gg', * FROM (SELECT * FROM fb EXCEPT SELECT * FROM gg)
UNION ALL SELECT 'gg_minus_wb', * FROM (SELECT * FROM gg EXCEPT SELECT * FROM wb)
UNION ALL SELECT 'wb_minus_gg', * FROM (SELECT * FROM wb EXCEPT SELECT * FROM gg)
UNION ALL SELECT 'fb_minus_wb', * FROM (SELECT * FROM fb EXCEPT SELECT * FROM wb)
UNION ALL SELECT 'wb_minus_fb', * FROM (SELECT * FROM wb EXCEPT SELECT * FROM fb)
"""

RECONCILIATION_SQL = (
    "WITH a AS (SELECT DISTINCT domain, country_name, city, lower(name) AS n FROM (" + COMPANIES_SQL + ")), "
    "b AS (SELECT DISTINCT domain, country_name, city, lower(company_name) AS n FROM (" + GOLDEN_RECORDS_SQL + ")) "
    "SELECT (SELECT count(*) FROM (SELECT * FROM a EXCEPT SELECT * FROM b)) AS cnt1, "
    "(SELECT count(*) FROM (SELECT * FROM b EXCEPT SELECT * FROM a)) AS cnt2"
)

NAME_RECHECK_SQL = (
    "WITH c AS (" + COMPANIES_SQL + "), "
    "a AS (SELECT domain, COALESCE(gg_name, fb_name, wb_name) AS company_name, "
    "COALESCE(gg_city, fb_city, wb_city) AS city FROM (" + LINKED_SQL + ")) "
    "SELECT count(*) AS low_score_rows FROM c LEFT JOIN a "
    "ON a.domain = c.domain AND a.company_name = c.name AND a.city = c.city "
    "WHERE a.domain IS NULL OR regexp_replace(c.name, '[^\\p{L}\\p{Nd}_]', '', 'g') = ''"
)

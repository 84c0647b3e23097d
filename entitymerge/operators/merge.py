"""Merging linked candidates into company records.

The merged ("golden") record takes each field from the preferred source:

* domain, country name, city and company name: first non-NULL of listing,
  social, website;
* region name: first non-empty of social, listing, else '';
* address: first non-empty of listing, social, else '';
* phone and category: first non-empty of listing, social, else website's
  value unchanged (so NULL stays NULL).

"Empty" means NULL or ''.  This is what the score-banded pick rule yields on
every scored candidate (a non-empty first value always survives; an empty one
scores 0 and yields the second), so the merged table needs no scoring and
stays entirely inside built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitymerge.functions.resolve import first_non_empty, is_empty, pick
from entitymerge.functions.similarity import similarity
from entitymerge.functions.text import normalize_domain, normalize_key
from entitymerge.operators.linkage import split_crowded, weighted_candidates, weighted_candidates_by_place

GOLDEN_COLUMNS = ("domain", "region_name", "country_name", "city", "address", "phone", "company_name", "category")

# Seven agreement scores, listing always on the left: (name, left, right).
SCORE_PAIRS = (
    ("gg_fb_address_ratio", "gg_address", "fb_address"),
    ("gg_fb_region_ratio", "gg_region_name", "fb_region_name"),
    ("gg_wb_region_ratio", "gg_region_name", "wb_main_region"),
    ("gg_fb_category_ratio", "gg_category", "fb_categories"),
    ("gg_wb_category_ratio", "gg_category", "wb_category"),
    ("gg_fb_phone_ratio", "gg_phone", "fb_phone"),
    ("gg_wb_phone_ratio", "gg_phone", "wb_phone"),
)


def golden_projection() -> list[Column]:
    """Field-survival expressions over candidate columns."""
    return [
        F.col("domain"),
        first_non_empty("fb_region_name", "gg_region_name", default=F.lit("")).alias("region_name"),
        F.coalesce("gg_country_name", "fb_country_name", "wb_main_country").alias("country_name"),
        F.coalesce("gg_city", "fb_city", "wb_city").alias("city"),
        first_non_empty("gg_address", "fb_address", default=F.lit("")).alias("address"),
        first_non_empty("gg_phone", "fb_phone", default="wb_phone").alias("phone"),
        F.coalesce("gg_name", "fb_name", "wb_name").alias("company_name"),
        first_non_empty("gg_category", "fb_categories", default="wb_category").alias("category"),
    ]


def merge_candidates(candidates: DataFrame) -> DataFrame:
    """One merged row per candidate row, before deduplication."""
    return candidates.select(*golden_projection())


def merged_counts(listing: DataFrame, social: DataFrame, website: DataFrame) -> DataFrame:
    """Distinct merged records with ``n``, the number of candidate rows behind each."""
    def counted(candidates: DataFrame) -> DataFrame:
        return candidates.select(*golden_projection(), "weight").groupBy(*GOLDEN_COLUMNS).agg(F.sum("weight").cast("bigint").alias("n"))

    # A merged record has the place of its candidates, so none comes from both parts.
    few, many = split_crowded(listing, social, website)
    return counted(weighted_candidates_by_place(*few)).unionByName(counted(weighted_candidates(*many)))


def golden_records(listing: DataFrame, social: DataFrame, website: DataFrame) -> DataFrame:
    """The distinct merged company records."""
    return merged_counts(listing, social, website).select(*GOLDEN_COLUMNS)


def field_scores(candidates: DataFrame) -> DataFrame:
    """Candidates plus the seven agreement scores (NULL read as '')."""
    return candidates.select(
        *candidates.columns,
        *[similarity(a, b).alias(name) for name, a, b in SCORE_PAIRS],
    )


def resolve_conflicts(scored: DataFrame) -> DataFrame:
    """Apply the score-banded pick rule to every scored candidate row."""
    empty = F.lit("")
    return scored.select(
        F.col("domain"),
        pick(F.coalesce("fb_region_name", empty), F.coalesce("gg_region_name", empty), "gg_fb_region_ratio").alias("region_name"),
        F.coalesce("gg_country_name", "fb_country_name", "wb_main_country").alias("country_name"),
        F.coalesce("gg_city", "fb_city", "wb_city").alias("city"),
        pick(F.coalesce("gg_address", empty), F.coalesce("fb_address", empty), "gg_fb_address_ratio").alias("address"),
        pick(
            pick(F.coalesce("gg_phone", empty), F.coalesce("fb_phone", empty), "gg_fb_phone_ratio"),
            "wb_phone",
            "gg_wb_phone_ratio",
        ).alias("phone"),
        F.coalesce("gg_name", "fb_name", "wb_name").alias("company_name"),
        pick(
            pick(F.coalesce("gg_category", empty), F.coalesce("fb_categories", empty), "gg_fb_category_ratio"),
            "wb_category",
            "gg_wb_category_ratio",
        ).alias("category"),
    )


def category_list(candidates: DataFrame) -> DataFrame:
    """All three sources' category labels per candidate, joined with '/'."""
    return candidates.select(
        "domain",
        "country_name",
        "city",
        F.coalesce("gg_name", "fb_name", "wb_name").alias("company_name"),
        F.concat_ws("/", "gg_category", "fb_categories", "wb_category").alias("category_list"),
    )


def match_class_counts(candidates_with_presence: DataFrame) -> DataFrame:
    """Candidate rows per combination of taking-part sources (G, F, W order)."""
    cls = F.concat(
        F.when(F.col("g_present"), F.lit("G")).otherwise(F.lit("")),
        F.when(F.col("f_present"), F.lit("F")).otherwise(F.lit("")),
        F.when(F.col("w_present"), F.lit("W")).otherwise(F.lit("")),
    )
    return candidates_with_presence.groupBy(cls.alias("match_class")).agg(F.count(F.lit(1)).alias("candidates"))


def conflict_rates(candidates: DataFrame) -> DataFrame:
    """Per score column: candidates where both values are present, and how many disagree.

    Each distinct pair of values is scored once; its repeats only add to the counts.
    """
    cells = F.array(*[F.struct(F.lit(name).alias("field"), F.col(a).alias("a"), F.col(b).alias("b")) for name, a, b in SCORE_PAIRS])
    values = candidates.select(F.inline(cells)).where(~is_empty("a") & ~is_empty("b")).groupBy("field", "a", "b").agg(
        F.count(F.lit(1)).alias("n"))
    aggs = []
    scored = values.withColumn("score", similarity("a", "b"))
    for name, _, _ in SCORE_PAIRS:
        own = F.col("field") == name
        aggs.append(F.coalesce(F.sum(F.when(own, F.col("n"))), F.lit(0)).alias(f"{name}__c"))
        aggs.append(F.coalesce(F.sum(F.when(own & (F.col("score") < 100), F.col("n"))), F.lit(0)).alias(f"{name}__d"))
    wide = scored.agg(*aggs)
    stack = ", ".join(f"'{name}', `{name}__c`, `{name}__d`" for name, _, _ in SCORE_PAIRS)
    long = wide.selectExpr(f"stack({len(SCORE_PAIRS)}, {stack}) AS (field, compared, disagreeing)")
    return long.select(
        "field",
        F.col("compared").cast("bigint"),
        F.col("disagreeing").cast("bigint"),
        F.when(F.col("compared") > 0, F.col("disagreeing") / F.col("compared")).cast("double").alias("share"),
    )


REVIEW_PAIRS = (
    ("address", "gg_address", "fb_address", "gg_fb_address_ratio"),
    ("region", "gg_region_name", "fb_region_name", "gg_fb_region_ratio"),
    ("category", "gg_category", "fb_categories", "gg_fb_category_ratio"),
    ("category_wb", "gg_category", "wb_category", "gg_wb_category_ratio"),
    ("phone", "gg_phone", "fb_phone", "gg_fb_phone_ratio"),
    ("phone_wb", "gg_phone", "wb_phone", "gg_wb_phone_ratio"),
)


def conflict_review(scored: DataFrame) -> DataFrame:
    """Linked fields whose two values are both present but score below 50."""
    entries = F.array(*[
        F.struct(F.lit(field).alias("field"), F.col(a).alias("gg_value"), F.col(b).alias("other_value"), F.col(r).alias("score"))
        for field, a, b, r in REVIEW_PAIRS
    ])
    exploded = scored.select("domain", "country_name", "city", F.explode(entries).alias("e"))
    e = F.col("e")
    return exploded.where(
        ~is_empty(e["gg_value"]) & ~is_empty(e["other_value"]) & (e["score"] < 50)
    ).select("domain", "country_name", "city", e["field"].alias("field"), e["gg_value"].alias("gg_value"),
             e["other_value"].alias("other_value"), e["score"].alias("score"))


def strict_scores(strict_wide: DataFrame) -> DataFrame:
    """Region-strict linkage with the seven agreement scores side by side."""
    g, f, w = (lambda c: F.col("g_" + c)), (lambda c: F.col("f_" + c)), (lambda c: F.col("w_" + c))
    base = strict_wide.select(
        F.coalesce(g("domain"), f("domain"), w("root_domain")).alias("domain"),
        F.coalesce(g("country_code"), f("country_code")).alias("country_code"),
        f("address").alias("fb_address"),
        g("address").alias("gg_address"),
        f("region_name").alias("fb_region_name"),
        f("country_code").alias("fb_country_code"),
        f("country_name").alias("fb_country_name"),
        f("city").alias("fb_city"),
        f("region_code").alias("fb_region_code"),
        g("region_name").alias("gg_region_name"),
        g("country_code").alias("gg_country_code"),
        g("country_name").alias("gg_country_name"),
        g("city").alias("gg_city"),
        w("main_region").alias("wb_main_region"),
        w("main_country").alias("wb_main_country"),
        w("main_city").alias("wb_city"),
        f("categories").alias("fb_categories"),
        g("category").alias("gg_category"),
        w("s_category").alias("wb_category"),
        f("name").alias("fb_name"),
        g("name").alias("gg_name"),
        w("legal_name").alias("wb_name"),
        f("phone").alias("fb_phone"),
        g("phone").alias("gg_phone"),
        w("phone").alias("wb_phone"),
    )
    scores = {name: similarity(a, b).alias(name) for name, a, b in SCORE_PAIRS}
    order = [
        "domain", "country_code", "fb_address", "gg_address", "gg_fb_address_ratio", "fb_region_name",
        "fb_country_code", "fb_country_name", "fb_city", "fb_region_code", "gg_region_name",
        "gg_country_code", "gg_country_name", "gg_city", "gg_fb_region_ratio", "gg_wb_region_ratio",
        "wb_main_region", "wb_main_country", "wb_city", "fb_categories", "gg_category", "wb_category",
        "gg_fb_category_ratio", "gg_wb_category_ratio", "fb_name", "gg_name", "wb_name", "fb_phone",
        "gg_phone", "wb_phone", "gg_fb_phone_ratio", "gg_wb_phone_ratio",
    ]
    return base.select(*[scores.get(c, F.col(c)) for c in order])


def strict_golden_records(strict_wide: DataFrame) -> DataFrame:
    """Merged rows of the region-strict linkage, one per linked row, no category."""
    g, f, w = (lambda c: F.col("g_" + c)), (lambda c: F.col("f_" + c)), (lambda c: F.col("w_" + c))
    return strict_wide.select(
        F.coalesce(g("domain"), f("domain"), w("root_domain")).alias("domain"),
        first_non_empty(f("region_name"), g("region_name"), default=F.lit("")).alias("region_name"),
        F.coalesce(g("country_name"), f("country_name"), w("main_country")).alias("country_name"),
        F.coalesce(g("city"), f("city"), w("main_city")).alias("city"),
        first_non_empty(g("address"), f("address"), default=F.lit("")).alias("address"),
        first_non_empty(g("phone"), f("phone"), default=w("phone")).alias("phone"),
        F.coalesce(g("name"), f("name"), w("legal_name")).alias("company_name"),
    )


# Reference SQL reads linked rows from a table, so that it checks the merge rules alone.
LINKED_SQL = "SELECT * FROM linked_candidates"

# Reference SQL (DuckDB) for the merged records over views listing, social
# and website.
GOLDEN_RECORDS_SQL = "WITH c AS (" + LINKED_SQL + """)
SELECT DISTINCT domain,
  CASE WHEN fb_region_name IS NOT NULL AND fb_region_name <> '' THEN fb_region_name
       WHEN gg_region_name IS NOT NULL AND gg_region_name <> '' THEN gg_region_name ELSE '' END AS region_name,
  COALESCE(gg_country_name, fb_country_name, wb_main_country) AS country_name,
  COALESCE(gg_city, fb_city, wb_city) AS city,
  CASE WHEN gg_address IS NOT NULL AND gg_address <> '' THEN gg_address
       WHEN fb_address IS NOT NULL AND fb_address <> '' THEN fb_address ELSE '' END AS address,
  CASE WHEN gg_phone IS NOT NULL AND gg_phone <> '' THEN gg_phone
       WHEN fb_phone IS NOT NULL AND fb_phone <> '' THEN fb_phone ELSE wb_phone END AS phone,
  COALESCE(gg_name, fb_name, wb_name) AS company_name,
  CASE WHEN gg_category IS NOT NULL AND gg_category <> '' THEN gg_category
       WHEN fb_categories IS NOT NULL AND fb_categories <> '' THEN fb_categories ELSE wb_category END AS category
FROM c
"""

_MERGED_ROW_SQL = """
  domain,
  CASE WHEN fb_region_name IS NOT NULL AND fb_region_name <> '' THEN fb_region_name
       WHEN gg_region_name IS NOT NULL AND gg_region_name <> '' THEN gg_region_name ELSE '' END AS region_name,
  COALESCE(gg_country_name, fb_country_name, wb_main_country) AS country_name,
  COALESCE(gg_city, fb_city, wb_city) AS city,
  CASE WHEN gg_address IS NOT NULL AND gg_address <> '' THEN gg_address
       WHEN fb_address IS NOT NULL AND fb_address <> '' THEN fb_address ELSE '' END AS address,
  CASE WHEN gg_phone IS NOT NULL AND gg_phone <> '' THEN gg_phone
       WHEN fb_phone IS NOT NULL AND fb_phone <> '' THEN fb_phone ELSE wb_phone END AS phone,
  COALESCE(gg_name, fb_name, wb_name) AS company_name,
  CASE WHEN gg_category IS NOT NULL AND gg_category <> '' THEN gg_category
       WHEN fb_categories IS NOT NULL AND fb_categories <> '' THEN fb_categories ELSE wb_category END AS category
"""

# The pick rule reproduces the first-non-empty rules row by row.
RESOLVE_CONFLICTS_SQL = "WITH c AS (" + LINKED_SQL + ") SELECT " + _MERGED_ROW_SQL + " FROM c"

CATEGORY_LIST_SQL = (
    "WITH c AS (" + LINKED_SQL + ") SELECT domain, country_name, city, "
    "COALESCE(gg_name, fb_name, wb_name) AS company_name, concat_ws('/', gg_category, fb_categories, wb_category) AS category_list FROM c"
)

MATCH_CLASS_COUNTS_SQL = (
    "WITH c AS (" + LINKED_SQL + ") SELECT "
    "(CASE WHEN g_present THEN 'G' ELSE '' END) || (CASE WHEN f_present THEN 'F' ELSE '' END) || "
    "(CASE WHEN w_present THEN 'W' ELSE '' END) AS match_class, count(*) AS candidates FROM c GROUP BY 1"
)

STRICT_GOLDEN_RECORDS_SQL = "WITH s AS (" + "SELECT * FROM strict_links" + """)
SELECT COALESCE(domain, f_domain, w_root_domain) AS domain,
  CASE WHEN f_region_name IS NOT NULL AND f_region_name <> '' THEN f_region_name
       WHEN region_name IS NOT NULL AND region_name <> '' THEN region_name ELSE '' END AS region_name,
  COALESCE(country_name, f_country_name, w_main_country) AS country_name,
  COALESCE(city, f_city, w_main_city) AS city,
  CASE WHEN address IS NOT NULL AND address <> '' THEN address
       WHEN f_address IS NOT NULL AND f_address <> '' THEN f_address ELSE '' END AS address,
  CASE WHEN phone IS NOT NULL AND phone <> '' THEN phone
       WHEN f_phone IS NOT NULL AND f_phone <> '' THEN f_phone ELSE w_phone END AS phone,
  COALESCE(name, f_name, w_legal_name) AS company_name
FROM s
"""

_FILLED = "(CASE WHEN {c} IS NOT NULL AND {c} <> '' THEN 1 ELSE 0 END)"


def _fullness_sql(cols):
    return " + ".join(_FILLED.format(c=c) for c in cols)


COMPLETENESS_MERGE_SQL = (
    "WITH c AS (" + LINKED_SQL + "), f AS (SELECT *, "
    "CASE WHEN g_present THEN " + _fullness_sql(["gg_name", "gg_address", "gg_phone", "gg_category", "gg_region_name", "gg_city"]) + " ELSE -1 END AS gf, "
    "CASE WHEN f_present THEN " + _fullness_sql(["fb_name", "fb_address", "fb_phone", "fb_categories", "fb_region_name", "fb_city"]) + " ELSE -1 END AS ff, "
    "CASE WHEN w_present THEN " + _fullness_sql(["wb_name", "wb_phone", "wb_category", "wb_main_region", "wb_city"]) + " ELSE -1 END AS wf FROM c), "
    "s AS (SELECT *, CASE WHEN gf >= ff AND gf >= wf THEN 'GG' WHEN ff >= wf THEN 'FB' ELSE 'WB' END AS chosen_source FROM f) "
    "SELECT domain, country_name, chosen_source, "
    "CASE chosen_source WHEN 'GG' THEN gg_name WHEN 'FB' THEN fb_name ELSE wb_name END AS company_name, "
    "CASE chosen_source WHEN 'GG' THEN gg_address WHEN 'FB' THEN fb_address ELSE NULL END AS address, "
    "CASE chosen_source WHEN 'GG' THEN gg_phone WHEN 'FB' THEN fb_phone ELSE wb_phone END AS phone, "
    "CASE chosen_source WHEN 'GG' THEN gg_category WHEN 'FB' THEN fb_categories ELSE wb_category END AS category, "
    "CASE chosen_source WHEN 'GG' THEN gg_region_name WHEN 'FB' THEN fb_region_name ELSE wb_main_region END AS region_name, "
    "CASE chosen_source WHEN 'GG' THEN gg_city WHEN 'FB' THEN fb_city ELSE wb_city END AS city, "
    "CAST(greatest(gf, ff, wf) AS INTEGER) AS fullness FROM s"
)


def _source_of(*pairs, default=None):
    """Tag of the first non-empty column among (tag, column) pairs."""
    out = F.lit(default).cast("string")
    for tag, c in reversed(pairs):
        out = F.when(~is_empty(c), F.lit(tag)).otherwise(out)
    return out


def field_provenance(candidates: DataFrame) -> DataFrame:
    """Merged records with the source that supplied each resolved field.

    One distinct row per merged record and choice of sources: ``*_source``
    is 'GG', 'FB' or 'WB', or NULL when no source had a value (the field
    then holds '' or NULL as the merge rules say).
    """
    return candidates.select(
        *golden_projection(),
        _source_of(("FB", "fb_region_name"), ("GG", "gg_region_name")).alias("region_source"),
        _source_of(("GG", "gg_address"), ("FB", "fb_address")).alias("address_source"),
        _source_of(("GG", "gg_phone"), ("FB", "fb_phone"), ("WB", "wb_phone")).alias("phone_source"),
        F.when(F.col("gg_name").isNotNull(), F.lit("GG")).when(F.col("fb_name").isNotNull(), F.lit("FB"))
        .when(F.col("wb_name").isNotNull(), F.lit("WB")).alias("name_source"),
        _source_of(("GG", "gg_category"), ("FB", "fb_categories"), ("WB", "wb_category")).alias("category_source"),
    ).distinct()


def _first_tag_sql(pairs):
    cases = " ".join(f"WHEN {c} IS NOT NULL AND {c} <> '' THEN '{t}'" for t, c in pairs)
    return f"CASE {cases} ELSE NULL END"


FIELD_PROVENANCE_SQL = (
    "WITH c AS (" + LINKED_SQL + ") SELECT DISTINCT " + _MERGED_ROW_SQL + ", "
    + _first_tag_sql([("FB", "fb_region_name"), ("GG", "gg_region_name")]) + " AS region_source, "
    + _first_tag_sql([("GG", "gg_address"), ("FB", "fb_address")]) + " AS address_source, "
    + _first_tag_sql([("GG", "gg_phone"), ("FB", "fb_phone"), ("WB", "wb_phone")]) + " AS phone_source, "
    + "CASE WHEN gg_name IS NOT NULL THEN 'GG' WHEN fb_name IS NOT NULL THEN 'FB' WHEN wb_name IS NOT NULL THEN 'WB' END AS name_source, "
    + _first_tag_sql([("GG", "gg_category"), ("FB", "fb_categories"), ("WB", "wb_category")]) + " AS category_source FROM c"
)


def normalize_link_keys(listing: DataFrame, social: DataFrame, website: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The sources with their link keys normalised, all other values raw.

    Domains become normalised domains; cities, country names and country
    codes are trimmed and Unicode lower-cased, with '' as NULL.  Case, spaces
    and URL dressing then no longer stop records from linking.
    """
    def norm(df: DataFrame, domain: str, keys: list[str]) -> DataFrame:
        exprs = {domain: normalize_domain(domain), **{k: normalize_key(k) for k in keys}}
        return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])

    return (
        norm(listing, "domain", ["city", "country_name", "country_code"]),
        norm(social, "domain", ["city", "country_name", "country_code"]),
        norm(website, "root_domain", ["main_city", "main_country"]),
    )


def normalized_golden_records(listing: DataFrame, social: DataFrame, website: DataFrame) -> DataFrame:
    """Merged records after normalising the link keys of every source."""
    return golden_records(*normalize_link_keys(listing, social, website))

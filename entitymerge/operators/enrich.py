"""Enrichment: filling missing codes, canonical labels and favoured values.

Lookups are built with two-level aggregations (count per value pair, then
pick per key with ``min_by`` over a (-count, value) ordering), so no key
ever collects its rows into a list.  They are joined without hints; Spark
broadcasts them only when its size check allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitymerge.functions.resolve import is_empty
from entitymerge.functions.similarity import similarity
from entitymerge.functions.text import normalize_domain, phone_digits
from entitymerge.operators.joins import skew_join


def _most_frequent(rows: DataFrame, key: list[str], value: str, out: str) -> DataFrame:
    """Per key, the value with most rows; ties to the smallest value."""
    counted = rows.groupBy(*key, value).agg(F.count(F.lit(1)).alias("__n"))
    return counted.groupBy(*key).agg(
        F.min_by(F.col(value), F.struct((-F.col("__n")).alias("neg"), F.col(value).alias("v"))).alias(out)
    )


def fill_country_codes(listing: DataFrame, social: DataFrame, website: DataFrame) -> DataFrame:
    """Website rows plus the country code most often paired with their country name."""
    cols = ["country_code", "country_name"]
    pairs = listing.select(*cols).unionByName(social.select(*cols)).where(
        F.col("country_code").isNotNull() & F.col("country_name").isNotNull())
    lookup = _most_frequent(pairs, ["country_name"], "country_code", "__code")
    joined = website.join(lookup, website["main_country"] == lookup["country_name"], "left")
    return joined.select(*[website[c] for c in website.columns], F.col("__code").alias("country_code"))


def fill_region_codes(listing: DataFrame, social: DataFrame, website: DataFrame) -> DataFrame:
    """Website rows plus the region code most often paired with their (country, region)."""
    cols = ["region_code", "region_name", "country_name"]
    pairs = listing.select(*cols).unionByName(social.select(*cols)).where(
        F.col("region_code").isNotNull() & F.col("region_name").isNotNull() & F.col("country_name").isNotNull())
    lookup = _most_frequent(pairs, ["country_name", "region_name"], "region_code", "__code")
    cond = (website["main_country"] == lookup["country_name"]) & (website["main_region"] == lookup["region_name"])
    joined = website.join(lookup, cond, "left")
    return joined.select(*[website[c] for c in website.columns], F.col("__code").alias("region_code"))


def frequent_address(listing: DataFrame, social: DataFrame) -> DataFrame:
    """Per company location, the address string reported most often."""
    cols = ["domain", "country_name", "city", "address"]
    rows = listing.select(*cols).unionByName(social.select(*cols)).where(
        F.col("domain").isNotNull() & F.col("country_name").isNotNull() & F.col("city").isNotNull()
        & F.col("address").isNotNull() & (F.col("address") != ""))
    counted = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    best = F.min_by(F.struct(F.col("address").alias("a"), F.col("n").alias("n")),
                    F.struct((-F.col("n")).alias("neg"), F.col("address").alias("v")))
    per = counted.groupBy("domain", "country_name", "city").agg(best.alias("best"), F.count(F.lit(1)).alias("variants"))
    return per.select("domain", "country_name", "city", F.col("best.a").alias("address"),
                      F.col("best.n").cast("bigint").alias("occurrences"), F.col("variants").cast("bigint"))


def alias_lookup(alias_map: DataFrame, kind: str) -> DataFrame:
    """(alias, canonical) for one kind; an alias with several canonicals takes the smallest."""
    return alias_map.where(F.col("kind") == kind).groupBy("alias").agg(F.min("canonical").alias("canonical"))


def alias_canonicalize(golden: DataFrame, alias_map: DataFrame) -> DataFrame:
    """Merged records with canonical category and country from the alias table."""
    cat = alias_lookup(alias_map, "category").select(F.col("alias").alias("__cat_alias"), F.col("canonical").alias("canonical_category"))
    cty = alias_lookup(alias_map, "country_name").select(F.col("alias").alias("__cty_alias"), F.col("canonical").alias("canonical_country"))
    label = F.when(F.col("category").contains("|"), F.substring_index(F.col("category"), "|", 1)).otherwise(F.col("category"))
    g = golden.withColumn("__label", label)
    out = g.join(cat, F.col("__label") == F.col("__cat_alias"), "left").join(cty, F.col("country_name") == F.col("__cty_alias"), "left")
    return out.select(*golden.columns, "canonical_category", "canonical_country")


def category_rollup(canonical: DataFrame) -> DataFrame:
    """Merged records per canonical country and category ('unknown' for no match)."""
    return canonical.groupBy(
        F.coalesce("canonical_country", F.lit("unknown")).alias("canonical_country"),
        F.coalesce("canonical_category", F.lit("unknown")).alias("canonical_category"),
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count(F.when(~is_empty("phone"), 1)).cast("bigint").alias("with_phone"),
    )


def phone_links(listing: DataFrame, social: DataFrame, min_digits: int = 7) -> DataFrame:
    """Listing and social rows sharing phone digits but not a normalised domain."""
    g = listing.select(
        phone_digits("phone").alias("g_digits"), F.col("domain").alias("gg_domain"),
        normalize_domain("domain").alias("g_norm"), F.col("name").alias("gg_name"), F.col("city").alias("gg_city"),
    ).where(F.length("g_digits") >= min_digits)
    f = social.select(
        phone_digits("phone").alias("f_digits"), F.col("domain").alias("fb_domain"),
        normalize_domain("domain").alias("f_norm"), F.col("name").alias("fb_name"), F.col("city").alias("fb_city"),
    ).where(F.length("f_digits") >= min_digits)
    pairs = skew_join(g, f, ["g_digits"], ["f_digits"], "inner")
    differ = F.col("g_norm").isNull() | F.col("f_norm").isNull() | (F.col("g_norm") != F.col("f_norm"))
    return pairs.where(differ).select(
        F.col("g_digits").alias("digits"), "gg_domain", "fb_domain", "gg_name", "fb_name", "gg_city", "fb_city")


def category_crosswalk(candidates: DataFrame) -> DataFrame:
    """How often each listing category co-occurs with social and website labels."""
    fb_labels = F.array_distinct(F.filter(F.transform(F.split(F.coalesce("fb_categories", F.lit("")), r"\|"), lambda x: F.trim(x)),
                                          lambda x: x != ""))
    fb = F.transform(fb_labels, lambda x: F.struct(F.lit("FB").alias("other_source"), x.alias("other_label")))
    wb = F.when(F.col("wb_category").isNotNull(),
                F.array(F.struct(F.lit("WB").alias("other_source"), F.col("wb_category").alias("other_label")))).otherwise(
        F.array().cast("array<struct<other_source:string,other_label:string>>"))
    rows = candidates.where(F.col("gg_category").isNotNull()).select("gg_category", F.inline(F.concat(fb, wb)))
    return rows.groupBy("gg_category", "other_source", "other_label").agg(F.count(F.lit(1)).cast("bigint").alias("candidates"))


NAME_PAIRS = (("gg_fb", "gg_name", "fb_name"), ("gg_wb", "gg_name", "wb_name"), ("fb_wb", "fb_name", "wb_name"))


def cross_source_name_agreement(candidates: DataFrame) -> DataFrame:
    """How often linked sources spell the company name identically, by case, fuzzily, or not."""
    names = F.array(*[F.struct(F.lit(pair).alias("pair"), F.col(a).alias("a"), F.col(b).alias("b")) for pair, a, b in NAME_PAIRS])
    rows = candidates.select(F.inline(names)).where("a IS NOT NULL AND b IS NOT NULL")
    # Score each distinct name pair once; repeats only add to the counts.
    counted = rows.groupBy("pair", "a", "b").agg(F.count(F.lit(1)).alias("n"))
    exact = F.col("a") == F.col("b")
    casefold = ~exact & (F.lower(F.trim("a")) == F.lower(F.trim("b")))
    scored = counted.withColumn("score", similarity("a", "b"))
    fuzzy = ~exact & ~casefold & (F.col("score") >= 90)
    return scored.groupBy("pair").agg(
        F.sum("n").cast("bigint").alias("compared"),
        F.sum(F.when(exact, F.col("n")).otherwise(0)).cast("bigint").alias("exact"),
        F.sum(F.when(casefold, F.col("n")).otherwise(0)).cast("bigint").alias("casefold"),
        F.sum(F.when(fuzzy, F.col("n")).otherwise(0)).cast("bigint").alias("fuzzy"),
        F.sum(F.when(~exact & ~casefold & ~fuzzy, F.col("n")).otherwise(0)).cast("bigint").alias("differ"),
    )


def completeness_merge(wide_candidates: DataFrame) -> DataFrame:
    """Per candidate, every field from the single most complete source record.

    Expects candidate columns plus ``g_present``, ``f_present``, ``w_present``.
    """
    def filled(*cols):
        return sum((F.when(~is_empty(c), 1).otherwise(0) for c in cols), F.lit(0))

    g_full = F.when(F.col("g_present"), filled("gg_name", "gg_address", "gg_phone", "gg_category", "gg_region_name", "gg_city"))
    f_full = F.when(F.col("f_present"), filled("fb_name", "fb_address", "fb_phone", "fb_categories", "fb_region_name", "fb_city"))
    w_full = F.when(F.col("w_present"), filled("wb_name", "wb_phone", "wb_category", "wb_main_region", "wb_city"))
    t = wide_candidates.select("*", g_full.alias("__g"), f_full.alias("__f"), w_full.alias("__w"))
    g, f, w = F.coalesce("__g", F.lit(-1)), F.coalesce("__f", F.lit(-1)), F.coalesce("__w", F.lit(-1))
    chosen = F.when((g >= f) & (g >= w), F.lit("GG")).when(f >= w, F.lit("FB")).otherwise(F.lit("WB"))
    t = t.withColumn("chosen_source", chosen)

    def field(gc, fc, wc):
        return (F.when(F.col("chosen_source") == "GG", F.col(gc))
                .when(F.col("chosen_source") == "FB", F.col(fc))
                .otherwise(F.col(wc) if wc else F.lit(None).cast("string")))

    return t.select(
        "domain", "country_name", "chosen_source",
        field("gg_name", "fb_name", "wb_name").alias("company_name"),
        field("gg_address", "fb_address", None).alias("address"),
        field("gg_phone", "fb_phone", "wb_phone").alias("phone"),
        field("gg_category", "fb_categories", "wb_category").alias("category"),
        field("gg_region_name", "fb_region_name", "wb_main_region").alias("region_name"),
        field("gg_city", "fb_city", "wb_city").alias("city"),
        F.greatest(g, f, w).cast("int").alias("fullness"),
    )


ALL_VALUE_FIELDS = (
    ("names", ("gg_name", "fb_name", "wb_name")),
    ("addresses", ("gg_address", "fb_address")),
    ("phones", ("gg_phone", "fb_phone", "wb_phone")),
    ("categories", ("gg_category", "fb_categories", "wb_category")),
)


def all_values_merge(candidates: DataFrame) -> DataFrame:
    """Every distinct non-empty value per field for each linked company location.

    Values are exploded to (location, field, value) and deduplicated before
    they are gathered, so a location's lists hold each value once and the
    gathering never sees repeated candidate rows.  Empty values become NULL,
    which keeps a location without any value and is in no list.
    """
    key = ["domain", "country_name", "city"]
    cells = F.array(*[
        F.struct(F.lit(name).alias("field"), F.when(~is_empty(c), F.col(c)).alias("value")) for name, cols in ALL_VALUE_FIELDS for c in cols])
    return candidates.select(*key, F.inline(cells)).distinct().groupBy(*key).agg(
        *[F.array_sort(F.collect_list(F.when(F.col("field") == name, F.col("value")))).alias(name) for name, _ in ALL_VALUE_FIELDS])


# Reference SQL (DuckDB) over views listing, social, website and alias_map.
FILL_COUNTRY_CODES_SQL = """
WITH p AS (SELECT country_code, country_name FROM listing UNION ALL SELECT country_code, country_name FROM social),
c AS (SELECT country_name, country_code, count(*) AS n FROM p
      WHERE country_code IS NOT NULL AND country_name IS NOT NULL GROUP BY ALL),
l AS (SELECT country_name, arg_min(country_code, (-n, country_code)) AS code FROM c GROUP BY country_name)
SELECT w.*, l.code AS country_code FROM website w LEFT JOIN l ON w.main_country = l.country_name
"""

FILL_REGION_CODES_SQL = """
WITH p AS (SELECT region_code, region_name, country_name FROM listing
           UNION ALL SELECT region_code, region_name, country_name FROM social),
c AS (SELECT country_name, region_name, region_code, count(*) AS n FROM p
      WHERE region_code IS NOT NULL AND region_name IS NOT NULL AND country_name IS NOT NULL GROUP BY ALL),
l AS (SELECT country_name, region_name, arg_min(region_code, (-n, region_code)) AS code FROM c GROUP BY ALL)
SELECT w.*, l.code AS region_code FROM website w
LEFT JOIN l ON w.main_country = l.country_name AND w.main_region = l.region_name
"""

FREQUENT_ADDRESS_SQL = """
WITH r AS (SELECT domain, country_name, city, address FROM listing UNION ALL SELECT domain, country_name, city, address FROM social),
c AS (SELECT domain, country_name, city, address, count(*) AS n FROM r
      WHERE domain IS NOT NULL AND country_name IS NOT NULL AND city IS NOT NULL AND address IS NOT NULL AND address <> ''
      GROUP BY ALL)
SELECT domain, country_name, city, arg_min(address, (-n, address)) AS address, max(n) AS occurrences, count(*) AS variants
FROM c GROUP BY domain, country_name, city
"""

PHONE_LINKS_SQL = """
WITH g AS (SELECT nullif(regexp_replace(regexp_replace(phone, '(?is)ext.*$', ''), '[^0-9]', '', 'g'), '') AS digits,
                  domain, nullif(rtrim(regexp_replace(regexp_replace(lower(trim(domain)), '^https?://', ''), '^www\\.', ''), '/'), '') AS nd,
                  name, city FROM listing),
f AS (SELECT nullif(regexp_replace(regexp_replace(phone, '(?is)ext.*$', ''), '[^0-9]', '', 'g'), '') AS digits,
             domain, nullif(rtrim(regexp_replace(regexp_replace(lower(trim(domain)), '^https?://', ''), '^www\\.', ''), '/'), '') AS nd,
             name, city FROM social)
SELECT g.digits, g.domain AS gg_domain, f.domain AS fb_domain, g.name AS gg_name, f.name AS fb_name, g.city AS gg_city, f.city AS fb_city
FROM g JOIN f ON g.digits = f.digits
WHERE length(g.digits) >= 7 AND (g.nd IS NULL OR f.nd IS NULL OR g.nd <> f.nd)
"""


def alias_canonicalize_sql(golden_sql: str) -> str:
    """Reference SQL for the canonical labels over a merged-records query."""
    return ("WITH g AS (" + golden_sql + """),
cat AS (SELECT alias, min(canonical) AS canonical FROM alias_map WHERE kind = 'category' GROUP BY alias),
cty AS (SELECT alias, min(canonical) AS canonical FROM alias_map WHERE kind = 'country_name' GROUP BY alias)
SELECT g.*, cat.canonical AS canonical_category, cty.canonical AS canonical_country
FROM g LEFT JOIN cat ON cat.alias = CASE WHEN contains(g.category, '|') THEN split_part(g.category, '|', 1) ELSE g.category END
LEFT JOIN cty ON cty.alias = g.country_name
""")


def category_rollup_sql(golden_sql: str) -> str:
    """Reference SQL for the canonical rollup over a merged-records query."""
    return ("WITH a AS (" + alias_canonicalize_sql(golden_sql) + """)
SELECT coalesce(canonical_country, 'unknown') AS canonical_country, coalesce(canonical_category, 'unknown') AS canonical_category,
       count(*) AS records, count(*) FILTER (WHERE phone IS NOT NULL AND phone <> '') AS with_phone
FROM a GROUP BY ALL
""")


def category_crosswalk_sql(candidates_sql: str) -> str:
    """Reference SQL for the category crosswalk over a candidate query."""
    return ("WITH c AS (SELECT row_number() OVER () AS rid, * FROM (" + candidates_sql + """) WHERE gg_category IS NOT NULL),
l AS (SELECT DISTINCT rid, gg_category, 'FB' AS other_source, trim(x) AS other_label
      FROM (SELECT rid, gg_category, unnest(string_split(fb_categories, '|')) AS x FROM c) WHERE trim(x) <> ''
      UNION ALL SELECT rid, gg_category, 'WB', wb_category FROM c WHERE wb_category IS NOT NULL)
SELECT gg_category, other_source, other_label, count(*) AS candidates FROM l GROUP BY ALL
""")


def all_values_merge_sql(candidates_sql: str) -> str:
    """Reference SQL for the all-values merge over a candidate query."""
    def arr(cols):
        vals = " UNION ALL ".join(f"SELECT domain, country_name, city, {c} AS v FROM c" for c in cols)
        return vals
    parts = {
        "names": arr(["gg_name", "fb_name", "wb_name"]),
        "addresses": arr(["gg_address", "fb_address"]),
        "phones": arr(["gg_phone", "fb_phone", "wb_phone"]),
        "categories": arr(["gg_category", "fb_categories", "wb_category"]),
    }
    ctes = ", ".join(
        f"{k} AS (SELECT domain, country_name, city, list_sort(list(DISTINCT v)) AS vals FROM ({v}) WHERE v IS NOT NULL AND v <> '' GROUP BY ALL)"
        for k, v in parts.items())
    joins = " ".join(
        f"LEFT JOIN {k} ON {k}.domain IS NOT DISTINCT FROM k.domain AND {k}.country_name IS NOT DISTINCT FROM k.country_name "
        f"AND {k}.city IS NOT DISTINCT FROM k.city" for k in parts)
    sel = ", ".join(f"coalesce({k}.vals, []::VARCHAR[]) AS {k}" for k in parts)
    return (f"WITH c AS ({candidates_sql}), k AS (SELECT DISTINCT domain, country_name, city FROM c), {ctes} "
            f"SELECT k.domain, k.country_name, k.city, {sel} FROM k {joins}")

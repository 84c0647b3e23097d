"""Profiles of the raw sources: completeness, repeats, coverage and skew.

All reports aggregate with map-side combining before any shuffle, so a hot
value (the shared platform domain, a NULL, a block of repeated rows) is
reduced inside each task and never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entitymerge.functions.resolve import is_empty
from entitymerge.functions.text import has_extension, normalize_domain, normalize_key, phone_digits
from entitymerge.sources.schemas import LISTING, SOCIAL, WEBSITE, SourceSpec

_SOURCES = ((LISTING, 0), (SOCIAL, 1), (WEBSITE, 2))


def _unpivot(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """(source, column_name, value) for every cell of a source."""
    cells = F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).alias("v")) for c in spec.columns])
    return df.select(F.lit(spec.tag).alias("source"), F.inline(cells)).withColumnRenamed("k", "column_name").withColumnRenamed("v", "value")


def null_profile(listing: DataFrame, social: DataFrame, website: DataFrame) -> DataFrame:
    """Per (source, column): rows, NULLs, '' values, blank and padded values, distinct values."""
    cells = _unpivot(listing, LISTING).unionByName(_unpivot(social, SOCIAL)).unionByName(_unpivot(website, WEBSITE))
    v = F.col("value")
    kind = (
        F.when(v.isNull(), "nulls").when(v == "", "empties").when(v.rlike(r"^\s+$"), "blanks")
        .when(v.rlike(r"^\s|\s$"), "padded").otherwise("present")
    )
    # Values can be long texts, so they are told apart by their hashes.
    per_value = cells.groupBy("source", "column_name", kind.alias("kind"), F.sha2("value", 256).alias("hash")).agg(F.count(F.lit(1)).alias("n"))
    out = per_value.groupBy("source", "column_name").agg(
        F.sum("n").alias("total_rows"),
        *[F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(k) for k in ("nulls", "empties", "blanks", "padded")],
        F.count("hash").alias("distinct_values"),
    )
    return out.select("source", "column_name", *[F.col(c).cast("bigint") for c in
                                                   ("total_rows", "nulls", "empties", "blanks", "padded", "distinct_values")])


def _row_hash(spec: SourceSpec):
    """SHA-256 of the row's values joined by U+001F, NULL written as U+0000."""
    parts = [F.coalesce(F.col(c), F.lit("\u0000")) for c in spec.columns]
    return F.sha2(F.concat_ws("\u001f", *parts), 256)


def duplicate_rows(listing: DataFrame, social: DataFrame, website: DataFrame) -> DataFrame:
    """Rows delivered more than once, identical in every column, per source.

    Rows are grouped by their SHA-256 row hash (which encodes every column,
    NULLs included) rather than by the columns themselves, so the shuffle
    carries a 64-character key instead of whole rows with long free text.
    """
    outs = []
    for df, spec in ((listing, LISTING), (social, SOCIAL), (website, WEBSITE)):
        hashed = df.select(_row_hash(spec).alias("row_hash"), F.col(spec.domain).alias("domain"),
                           F.col(spec.company_name).alias("name"), F.col(spec.city).alias("city"))
        groups = hashed.groupBy("row_hash", "domain", "name", "city").agg(F.count(F.lit(1)).alias("copies"))
        outs.append(groups.where(F.col("copies") > 1).select(
            F.lit(spec.tag).alias("source"), "row_hash", "domain", "name", "city", F.col("copies").cast("bigint")))
    return outs[0].unionByName(outs[1]).unionByName(outs[2])


def common_fields(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """A source's rows as (source, domain, name, country_name, city, phone)."""
    return df.select(
        F.lit(spec.tag).alias("source"), F.col(spec.domain).alias("domain"), F.col(spec.company_name).alias("name"),
        F.col(spec.country_name).alias("country_name"), F.col(spec.city).alias("city"), F.col(spec.phone).alias("phone"),
    )


def _stack(listing: DataFrame, social: DataFrame, website: DataFrame) -> DataFrame:
    return common_fields(listing, LISTING).unionByName(common_fields(social, SOCIAL)).unionByName(common_fields(website, WEBSITE))


def source_coverage(listing: DataFrame, social: DataFrame, website: DataFrame) -> DataFrame:
    """Per (source, country): rows, distinct domains, rows with a phone, named rows."""
    rows = _stack(listing, social, website)
    return rows.groupBy("source", "country_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.countDistinct("domain").cast("bigint").alias("domains"),
        F.count(F.when(~is_empty("phone"), 1)).cast("bigint").alias("with_phone"),
        F.count("name").cast("bigint").alias("named"),
    )


def top_domains(listing: DataFrame, social: DataFrame, website: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` domains with most rows per source, with their share of the source.

    The per-source ranking uses a rank filter that Spark turns into a group
    limit applied before the shuffle, so each task sends at most ``k`` rows
    per source instead of every distinct domain.
    """
    rows = _stack(listing, social, website).select("source", "domain")
    totals = rows.groupBy("source").agg(F.count(F.lit(1)).alias("total"))
    counts = rows.where(F.col("domain").isNotNull()).groupBy("source", "domain").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("source").orderBy(F.col("rows").desc(), F.col("domain").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    # One row per source: three rows at most.
    return ranked.join(F.broadcast(totals), "source").select(
        "source", F.col("rank").cast("int"), "domain", F.col("rows").cast("bigint"),
        (F.col("rows") / F.col("total")).cast("double").alias("share"),
    )


def golden_completeness(golden: DataFrame) -> DataFrame:
    """Merged records by how many of address, phone, category, region are filled."""
    filled = sum((F.when(~is_empty(c), 1).otherwise(0) for c in ("address", "phone", "category", "region_name")), F.lit(0))
    return golden.groupBy(filled.cast("int").alias("filled_fields")).agg(F.count(F.lit(1)).cast("bigint").alias("records"))


def multi_location_domains(listing: DataFrame) -> DataFrame:
    """Listing domains seen at two or more distinct (country, city) locations."""
    rows = listing.where(F.col("domain").isNotNull() & F.col("country_name").isNotNull() & F.col("city").isNotNull())
    per = rows.groupBy("domain").agg(
        F.countDistinct("country_name", "city").cast("bigint").alias("locations"),
        F.countDistinct("country_name").cast("bigint").alias("countries"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.countDistinct("name").cast("bigint").alias("names"),
    )
    return per.where(F.col("locations") >= 2)


def domain_normalize(listing: DataFrame, social: DataFrame, website: DataFrame) -> DataFrame:
    """Raw domain spellings per source with their normalised domain and row count."""
    raw = _stack(listing, social, website).where(F.col("domain").isNotNull())
    counted = raw.groupBy("source", F.col("domain").alias("raw_domain")).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return counted.select("source", "raw_domain", normalize_domain("raw_domain").alias("norm_domain"), "rows")


def _phone_values(listing: DataFrame, social: DataFrame, website: DataFrame) -> DataFrame:
    return (
        listing.select(F.col("phone").alias("raw_phone"))
        .unionByName(listing.select(F.col("raw_phone")))
        .unionByName(social.select(F.col("phone").alias("raw_phone")))
        .unionByName(website.select(F.col("phone").alias("raw_phone")))
        .where(F.col("raw_phone").isNotNull())
    )


def phone_normalize(listing: DataFrame, social: DataFrame, website: DataFrame) -> DataFrame:
    """Distinct raw phone spellings with their bare digits and use count."""
    counted = _phone_values(listing, social, website).groupBy("raw_phone").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return counted.select(
        "raw_phone", phone_digits("raw_phone").alias("digits"),
        has_extension("raw_phone").alias("has_extension"), "rows",
    )


def _domain_phone_pairs(listing: DataFrame, social: DataFrame, website: DataFrame) -> DataFrame:
    return _stack(listing, social, website).select(
        "source", normalize_domain("domain").alias("domain"), phone_digits("phone").alias("digits"),
    ).where(F.col("domain").isNotNull() & F.col("digits").isNotNull())


def shared_phones(listing: DataFrame, social: DataFrame, website: DataFrame) -> DataFrame:
    """Phone digit strings used under two or more normalised domains."""
    pairs = _domain_phone_pairs(listing, social, website).distinct()
    per = pairs.groupBy("digits").agg(
        F.countDistinct("domain").cast("bigint").alias("domains"),
        F.array_sort(F.collect_set("source")).alias("sources"),
    )
    return per.where(F.col("domains") >= 2)


def country_name_variants(listing: DataFrame, social: DataFrame) -> DataFrame:
    """Country codes written with two or more different country names."""
    cols = ["country_code", "country_name"]
    rows = listing.select(*cols).unionByName(social.select(*cols)).where(
        F.col("country_code").isNotNull() & F.col("country_name").isNotNull())
    per_name = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    per_code = per_name.groupBy("country_code").agg(
        F.array_sort(F.collect_list("country_name")).alias("variants"),
        F.sum("n").cast("bigint").alias("rows"),
        F.min_by("country_name", F.struct((-F.col("n")).alias("neg"), F.col("country_name").alias("name"))).alias("top_name"),
    )
    return per_code.where(F.size("variants") >= 2)


def domain_country_conflicts(listing: DataFrame, social: DataFrame, website: DataFrame) -> DataFrame:
    """Normalised domains placed in two or more countries by the sources."""
    pairs = _stack(listing, social, website).select(
        normalize_domain("domain").alias("domain"), "country_name",
    ).where(F.col("domain").isNotNull() & F.col("country_name").isNotNull())
    per_pair = pairs.groupBy("domain", "country_name").agg(F.count(F.lit(1)).alias("n"))
    per_domain = per_pair.groupBy("domain").agg(
        F.array_sort(F.collect_list("country_name")).alias("countries"),
        F.sum("n").cast("bigint").alias("rows"),
    )
    return per_domain.where(F.size("countries") >= 2)


def _all_present(cols: list[str]):
    return F.expr(" AND ".join(f"{c} IS NOT NULL" for c in cols))


def candidate_fanout(listing: DataFrame, social: DataFrame, website: DataFrame, min_candidates: int = 100) -> DataFrame:
    """Listing keys whose repeated rows multiply into many link candidates.

    Each side is first counted per key (map-side combined), so the join is
    between unique keys and never fans out.
    """
    key = ["domain", "country_code", "country_name", "city"]
    g = listing.where(_all_present(key)).groupBy(*key).agg(F.count(F.lit(1)).alias("g_rows"))
    f = social.where(_all_present(key)).groupBy(*key).agg(F.count(F.lit(1)).alias("f_rows"))
    w = (
        website.where(_all_present(["root_domain", "main_country", "main_city"]))
        .groupBy(F.col("root_domain").alias("domain"), F.col("main_country").alias("country_name"), F.col("main_city").alias("city"))
        .agg(F.count(F.lit(1)).alias("w_rows"))
    )
    out = g.join(f, key, "left").join(w, ["domain", "country_name", "city"], "left")
    f_rows = F.coalesce(F.col("f_rows"), F.lit(0))
    w_rows = F.coalesce(F.col("w_rows"), F.lit(0))
    cand = F.col("g_rows") * F.greatest(f_rows, F.lit(1)) * F.greatest(w_rows, F.lit(1))
    return out.select(
        *key, F.col("g_rows").cast("bigint"), f_rows.cast("bigint").alias("f_rows"), w_rows.cast("bigint").alias("w_rows"),
        cand.cast("bigint").alias("candidates"),
    ).where(F.col("candidates") >= min_candidates)


# Reference SQL (DuckDB) over views listing, social, website.
_STACK_SQL = """
  SELECT 'GG' AS source, domain, name, country_name, city, phone FROM listing
  UNION ALL SELECT 'FB', domain, name, country_name, city, phone FROM social
  UNION ALL SELECT 'WB', root_domain, legal_name, main_country, main_city, phone FROM website
"""

_NORM_DOMAIN_SQL = (
    "nullif(rtrim(regexp_replace(regexp_replace(lower(trim({c})), '^https?://', ''), '^www\\.', ''), '/'), '')"
)
_DIGITS_SQL = "nullif(regexp_replace(regexp_replace({c}, '(?is)ext.*$', ''), '[^0-9]', '', 'g'), '')"

NULL_PROFILE_SQL = """
WITH cells AS (
  SELECT 'GG' AS source, column_name, value FROM listing UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'FB', column_name, value FROM social UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'WB', column_name, value FROM website UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
SELECT source, column_name, count(*) AS total_rows,
  count(*) FILTER (WHERE value IS NULL) AS nulls,
  count(*) FILTER (WHERE value = '') AS empties,
  count(*) FILTER (WHERE value <> '' AND regexp_full_match(value, '\\s+')) AS blanks,
  count(*) FILTER (WHERE value <> '' AND NOT regexp_full_match(value, '\\s+') AND regexp_matches(value, '^\\s|\\s$')) AS padded,
  count(DISTINCT value) AS distinct_values
FROM cells GROUP BY source, column_name
"""

SOURCE_COVERAGE_SQL = "WITH s AS (" + _STACK_SQL + """)
SELECT source, country_name, count(*) AS rows, count(DISTINCT domain) AS domains,
  count(*) FILTER (WHERE phone IS NOT NULL AND phone <> '') AS with_phone, count(name) AS named
FROM s GROUP BY source, country_name
"""

TOP_DOMAINS_SQL = "WITH s AS (" + _STACK_SQL + """),
t AS (SELECT source, count(*) AS total FROM s GROUP BY source),
c AS (SELECT source, domain, count(*) AS rows FROM s WHERE domain IS NOT NULL GROUP BY source, domain),
r AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY rows DESC, domain ASC) AS rank FROM c)
SELECT r.source, CAST(rank AS INTEGER) AS rank, domain, rows, rows / total AS share
FROM r JOIN t USING (source) WHERE rank <= 20
"""

MULTI_LOCATION_DOMAINS_SQL = """
SELECT domain, count(DISTINCT (country_name, city)) AS locations, count(DISTINCT country_name) AS countries,
       count(*) AS rows, count(DISTINCT name) AS names
FROM listing WHERE domain IS NOT NULL AND country_name IS NOT NULL AND city IS NOT NULL
GROUP BY domain HAVING count(DISTINCT (country_name, city)) >= 2
"""

DOMAIN_NORMALIZE_SQL = "WITH s AS (" + _STACK_SQL + ")\nSELECT source, domain AS raw_domain, " + _NORM_DOMAIN_SQL.format(c="domain") + """ AS norm_domain,
  count(*) AS rows FROM s WHERE domain IS NOT NULL GROUP BY source, domain
"""

PHONE_NORMALIZE_SQL = """
WITH p AS (SELECT phone AS raw_phone FROM listing UNION ALL SELECT raw_phone FROM listing
           UNION ALL SELECT phone FROM social UNION ALL SELECT phone FROM website)
SELECT raw_phone, """ + _DIGITS_SQL.format(c="raw_phone") + """ AS digits,
  contains(lower(raw_phone), 'ext') AS has_extension, count(*) AS rows
FROM p WHERE raw_phone IS NOT NULL GROUP BY raw_phone
"""

SHARED_PHONES_SQL = "WITH s AS (" + _STACK_SQL + "), p AS (SELECT source, " + _NORM_DOMAIN_SQL.format(c="domain") + " AS domain, " + _DIGITS_SQL.format(c="phone") + """ AS digits FROM s)
SELECT digits, count(DISTINCT domain) AS domains, list_sort(list(DISTINCT source)) AS sources
FROM p WHERE domain IS NOT NULL AND digits IS NOT NULL GROUP BY digits HAVING count(DISTINCT domain) >= 2
"""

COUNTRY_NAME_VARIANTS_SQL = """
WITH r AS (SELECT country_code, country_name FROM listing UNION ALL SELECT country_code, country_name FROM social),
n AS (SELECT country_code, country_name, count(*) AS c FROM r
      WHERE country_code IS NOT NULL AND country_name IS NOT NULL GROUP BY ALL)
SELECT country_code, list_sort(list(country_name)) AS variants, sum(c) AS rows,
       arg_min(country_name, (-c, country_name)) AS top_name
FROM n GROUP BY country_code HAVING count(*) >= 2
"""

DOMAIN_COUNTRY_CONFLICTS_SQL = "WITH s AS (" + _STACK_SQL + "), p AS (SELECT " + _NORM_DOMAIN_SQL.format(c="domain") + """ AS domain, country_name FROM s)
SELECT domain, list_sort(list(DISTINCT country_name)) AS countries, count(*) AS rows
FROM p WHERE domain IS NOT NULL AND country_name IS NOT NULL GROUP BY domain
HAVING count(DISTINCT country_name) >= 2
"""

CANDIDATE_FANOUT_SQL = """
WITH g AS (SELECT domain, country_code, country_name, city, count(*) AS g_rows FROM listing
           WHERE domain IS NOT NULL AND country_code IS NOT NULL AND country_name IS NOT NULL AND city IS NOT NULL GROUP BY ALL),
f AS (SELECT domain, country_code, country_name, city, count(*) AS f_rows FROM social GROUP BY ALL),
w AS (SELECT root_domain, main_country, main_city, count(*) AS w_rows FROM website GROUP BY ALL)
SELECT g.domain, g.country_code, g.country_name, g.city, g_rows, coalesce(f_rows, 0) AS f_rows, coalesce(w_rows, 0) AS w_rows,
       g_rows * greatest(coalesce(f_rows, 0), 1) * greatest(coalesce(w_rows, 0), 1) AS candidates
FROM g LEFT JOIN f ON f.domain = g.domain AND f.country_code = g.country_code AND f.country_name = g.country_name AND f.city = g.city
LEFT JOIN w ON w.root_domain = g.domain AND w.main_country = g.country_name AND w.main_city = g.city
WHERE g_rows * greatest(coalesce(f_rows, 0), 1) * greatest(coalesce(w_rows, 0), 1) >= 100
"""

DUPLICATE_ROWS_SQL = """
SELECT 'GG' AS source, sha256(concat_ws(chr(31), coalesce(address, chr(0)), coalesce(category, chr(0)), coalesce(city, chr(0)),
   coalesce(country_code, chr(0)), coalesce(country_name, chr(0)), coalesce(name, chr(0)), coalesce(phone, chr(0)),
   coalesce(phone_country_code, chr(0)), coalesce(raw_address, chr(0)), coalesce(raw_phone, chr(0)), coalesce(region_code, chr(0)),
   coalesce(region_name, chr(0)), coalesce(text, chr(0)), coalesce(zip_code, chr(0)), coalesce(domain, chr(0)))) AS row_hash,
   domain, name, city, count(*) AS copies
FROM listing GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'FB', sha256(concat_ws(chr(31), coalesce(domain, chr(0)), coalesce(address, chr(0)), coalesce(categories, chr(0)),
   coalesce(city, chr(0)), coalesce(country_code, chr(0)), coalesce(country_name, chr(0)), coalesce(description, chr(0)),
   coalesce(email, chr(0)), coalesce(link, chr(0)), coalesce(name, chr(0)), coalesce(page_type, chr(0)), coalesce(phone, chr(0)),
   coalesce(phone_country_code, chr(0)), coalesce(region_code, chr(0)), coalesce(region_name, chr(0)), coalesce(zip_code, chr(0)))),
   domain, name, city, count(*)
FROM social GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'WB', sha256(concat_ws(chr(31), coalesce(root_domain, chr(0)), coalesce(domain_suffix, chr(0)), coalesce(language, chr(0)),
   coalesce(legal_name, chr(0)), coalesce(main_city, chr(0)), coalesce(main_country, chr(0)), coalesce(main_region, chr(0)),
   coalesce(phone, chr(0)), coalesce(site_name, chr(0)), coalesce(tld, chr(0)), coalesce(s_category, chr(0)))),
   root_domain, legal_name, main_city, count(*)
FROM website GROUP BY ALL HAVING count(*) > 1
"""


def golden_completeness_sql(golden_sql: str) -> str:
    """Reference SQL for the completeness distribution over a merged-records query."""
    filled = " + ".join(
        f"(CASE WHEN {c} IS NOT NULL AND {c} <> '' THEN 1 ELSE 0 END)" for c in ("address", "phone", "category", "region_name"))
    return f"WITH g AS ({golden_sql}) SELECT CAST({filled} AS INTEGER) AS filled_fields, count(*) AS records FROM g GROUP BY 1"


def link_key_coverage(listing: DataFrame, social: DataFrame, website: DataFrame) -> DataFrame:
    """Per source: rows whose link key (domain, country, city) is complete, and why the others are not.

    Only rows with all three parts can ever link; the missing_* counts say
    which part is absent (a row may miss several).
    """
    rows = _stack(listing, social, website)
    complete = F.col("domain").isNotNull() & F.col("country_name").isNotNull() & F.col("city").isNotNull()
    return rows.groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(complete, 1)).cast("bigint").alias("linkable"),
        F.count(F.when(F.col("domain").isNull(), 1)).cast("bigint").alias("missing_domain"),
        F.count(F.when(F.col("country_name").isNull(), 1)).cast("bigint").alias("missing_country"),
        F.count(F.when(F.col("city").isNull(), 1)).cast("bigint").alias("missing_city"),
    )


def city_name_variants(listing: DataFrame, social: DataFrame, website: DataFrame) -> DataFrame:
    """Spellings of one city that stop records from linking.

    Cities are compared within a country after trimming and Unicode
    lower-casing; every (country, normalised city) written in two or more
    exact spellings is reported with the sorted spellings and the row count.
    """
    rows = _stack(listing, social, website).where(F.col("country_name").isNotNull() & F.col("city").isNotNull())
    spelled = rows.groupBy("country_name", normalize_key("city").alias("city_key"), "city").agg(F.count(F.lit(1)).alias("n"))
    per = spelled.where(F.col("city_key").isNotNull()).groupBy("country_name", "city_key").agg(
        F.array_sort(F.collect_list("city")).alias("spellings"), F.sum("n").cast("bigint").alias("rows"))
    return per.where(F.size("spellings") >= 2)


LINK_KEY_COVERAGE_SQL = "WITH s AS (" + _STACK_SQL + """)
SELECT source, count(*) AS rows,
  count(*) FILTER (WHERE domain IS NOT NULL AND country_name IS NOT NULL AND city IS NOT NULL) AS linkable,
  count(*) FILTER (WHERE domain IS NULL) AS missing_domain,
  count(*) FILTER (WHERE country_name IS NULL) AS missing_country,
  count(*) FILTER (WHERE city IS NULL) AS missing_city
FROM s GROUP BY source
"""

CITY_NAME_VARIANTS_SQL = "WITH s AS (" + _STACK_SQL + """),
k AS (SELECT country_name, nullif(lower(trim(city)), '') AS city_key, city FROM s
      WHERE country_name IS NOT NULL AND city IS NOT NULL)
SELECT country_name, city_key, list_sort(list(DISTINCT city)) AS spellings, count(*) AS rows
FROM k WHERE city_key IS NOT NULL GROUP BY country_name, city_key HAVING count(DISTINCT city) >= 2
"""

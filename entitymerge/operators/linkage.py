"""Linking the three sources on exact domain and location.

Records are linked by exact keys only: case, spaces and accents count and
NULL never matches.  Repeated keys multiply rows, which is the point of the
candidate table (every combination is a merge candidate) and also its main
scaling risk; all joins go through :func:`~entitymerge.operators.joins.skew_join`.

Internally each source is carried with prefixed column names (``g_`` for
listing, ``f_`` for social, ``w_`` for website) plus a ``*_present`` flag that
records whether a row of that source took part in a joined row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitymerge.operators.joins import hot_key_rows, rows_after_join, skew_join
from entitymerge.sources.schemas import LISTING, SOCIAL, SOURCES, WEBSITE, SourceSpec

PREFIX = {"listing": "g_", "social": "f_", "website": "w_"}

# Columns a linked candidate row exposes, in output order.
CANDIDATE_COLUMNS = (
    "domain", "country_name", "country_code", "city", "fb_address", "gg_address",
    "fb_region_name", "fb_country_code", "fb_country_name", "fb_city", "gg_region_name",
    "gg_country_code", "gg_country_name", "gg_city", "wb_main_region", "wb_main_country",
    "wb_city", "fb_categories", "gg_category", "wb_category", "fb_name", "fb_phone",
    "region_code", "zip_code", "gg_name", "gg_phone", "phone_country_code", "wb_name",
    "wb_phone",
)


#: Copies of one source row that a task repeats at most for each row that it joins.
PIECE_COPIES = 100


def prefixed(df: DataFrame, spec: SourceSpec, columns: list[str] | None = None, dedup: bool = False, pieces: bool = False) -> DataFrame:
    """Rename a source's columns with its prefix and add its presence flag.

    ``columns`` limits the projection; ``dedup`` keeps one copy of repeated
    projected rows, which is valid whenever the consumer's output is
    distinct and removes the fan-out that copies would cause in the joins.
    With ``pieces``, a row of many copies becomes several rows that share them,
    so that consumers who repeat rows can do so in several tasks.
    """
    p = PREFIX[spec.name]
    cols = columns if columns is not None else list(spec.columns)
    out = df.select(*[F.col(c).alias(p + c) for c in cols])
    if dedup:
        # Keep one row per distinct projection with its number of copies, so
        # consumers can still weigh rows by how often they occurred.
        out = out.groupBy(*out.columns).agg(F.count(F.lit(1)).alias(p + "copies"))
    if pieces:
        last = F.floor((F.col(p + "copies") - 1) / PIECE_COPIES)
        out = out.withColumn(p + "piece", F.explode(F.sequence(F.lit(0).cast("long"), last))).withColumn(
            p + "copies", F.least(F.lit(PIECE_COPIES), F.col(p + "copies") - F.col(p + "piece") * PIECE_COPIES))
    return out.withColumn(p + "present", F.lit(True))


def _g(c: str) -> str:
    return "g_" + c


def _f(c: str) -> str:
    return "f_" + c


def _w(c: str) -> str:
    return "w_" + c


def link_wide(
    listing: DataFrame,
    social: DataFrame,
    website: DataFrame,
    *,
    columns: dict[str, list[str]] | None = None,
    dedup: bool = False,
    pieces: bool = False,
    name_filter: bool = True,
) -> DataFrame:
    """Full linkage of listing, social and website in prefixed form.

    listing full-outer-joins social on equal domain, country code, country
    name and city; the result full-outer-joins website on listing's domain,
    country name and city (so a social-only row never meets website).  Rows
    are kept when at least one source names the company.
    """
    cols = columns or {}
    g, f, w = (
        prefixed(df, spec, cols.get(spec.name), dedup or pieces, pieces) for df, spec in ((listing, LISTING), (social, SOCIAL), (website, WEBSITE)))
    # Keys are counted over the rows as they came: that spares collapsing all columns once more, and repeats only deal a key over more tasks.
    n_g, n_f, n_w = (prefixed(df, spec, cols.get(spec.name)) for df, spec in ((listing, LISTING), (social, SOCIAL), (website, WEBSITE)))
    first = [[p + c for c in ("domain", "country_code", "country_name", "city")] for p in ("g_", "f_")]
    second = [_g("domain"), _g("country_name"), _g("city")]
    gf = skew_join(g, f, *first, "full", left_keys_from=n_g, right_keys_from=n_f)
    gfw = skew_join(
        gf, w, second, [_w("root_domain"), _w("main_country"), _w("main_city")], "full",
        left_keys_from=rows_after_join(n_g, first[0], n_f, first[1], second), right_keys_from=n_w)
    if name_filter:
        gfw = gfw.where(F.col(_g("name")).isNotNull() | F.col(_f("name")).isNotNull() | F.col(_w("legal_name")).isNotNull())
    return gfw


def candidate_projection() -> list[Column]:
    """Expressions turning a prefixed linkage into candidate columns."""
    return [
        F.coalesce(F.col(_g("domain")), F.col(_f("domain")), F.col(_w("root_domain"))).alias("domain"),
        F.coalesce(F.col(_g("country_name")), F.col(_f("country_name")), F.col(_w("main_country"))).alias("country_name"),
        F.coalesce(F.col(_g("country_code")), F.col(_f("country_code"))).alias("country_code"),
        F.coalesce(F.col(_g("city")), F.col(_f("city")), F.col(_w("main_city"))).alias("city"),
        F.col(_f("address")).alias("fb_address"),
        F.col(_g("address")).alias("gg_address"),
        F.col(_f("region_name")).alias("fb_region_name"),
        F.col(_f("country_code")).alias("fb_country_code"),
        F.col(_f("country_name")).alias("fb_country_name"),
        F.col(_f("city")).alias("fb_city"),
        F.col(_g("region_name")).alias("gg_region_name"),
        F.col(_g("country_code")).alias("gg_country_code"),
        F.col(_g("country_name")).alias("gg_country_name"),
        F.col(_g("city")).alias("gg_city"),
        F.col(_w("main_region")).alias("wb_main_region"),
        F.col(_w("main_country")).alias("wb_main_country"),
        F.col(_w("main_city")).alias("wb_city"),
        F.col(_f("categories")).alias("fb_categories"),
        F.col(_g("category")).alias("gg_category"),
        F.col(_w("s_category")).alias("wb_category"),
        F.col(_f("name")).alias("fb_name"),
        F.col(_f("phone")).alias("fb_phone"),
        F.col(_f("region_code")).alias("region_code"),
        F.col(_f("zip_code")).alias("zip_code"),
        F.col(_g("name")).alias("gg_name"),
        F.col(_g("phone")).alias("gg_phone"),
        F.col(_g("phone_country_code")).alias("phone_country_code"),
        F.col(_w("legal_name")).alias("wb_name"),
        F.col(_w("phone")).alias("wb_phone"),
    ]


def link_candidates(listing: DataFrame, social: DataFrame, website: DataFrame, *, with_presence: bool = False) -> DataFrame:
    """Side-by-side candidate rows, one per joined combination, repeats kept."""
    # Equal rows meet once and are repeated afterwards.
    wide = link_wide(listing, social, website, columns=CANDIDATE_INPUT_COLUMNS, pieces=True)
    extra = []
    if with_presence:
        extra = [
            F.coalesce(F.col("g_present"), F.lit(False)).alias("g_present"),
            F.coalesce(F.col("f_present"), F.lit(False)).alias("f_present"),
            F.coalesce(F.col("w_present"), F.lit(False)).alias("w_present"),
        ]
    rows = wide.select(*candidate_projection(), *extra, _weight().alias("_weight"))
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_weight")))).drop("_weight", "_copy")


def _weight() -> Column:
    """How many rows of the plain joins a row of collapsed sources stands for."""
    return F.coalesce(F.col("g_copies"), F.lit(1)) * F.coalesce(F.col("f_copies"), F.lit(1)) * F.coalesce(F.col("w_copies"), F.lit(1))


# Columns that candidates show of each source.
CANDIDATE_INPUT_COLUMNS = {
    "listing": ["domain", "address", "category", "city", "country_code", "country_name", "name", "phone", "phone_country_code", "region_name"],
    "social": ["domain", "address", "categories", "city", "country_code", "country_name", "name", "phone", "region_code", "region_name", "zip_code"],
    "website": ["root_domain", "legal_name", "main_city", "main_country", "main_region", "phone", "s_category"],
}

# Columns the merged-record rules read from each source.
GOLDEN_INPUT_COLUMNS = {
    "listing": ["domain", "country_code", "country_name", "city", "name", "region_name", "address", "phone", "category"],
    "social": ["domain", "country_code", "country_name", "city", "name", "region_name", "address", "phone", "categories"],
    "website": ["root_domain", "main_country", "main_city", "legal_name", "phone", "s_category"],
}


def weighted_candidates(listing: DataFrame, social: DataFrame, website: DataFrame) -> DataFrame:
    """Candidates over the merge columns, each with the number of rows it stands for.

    Repeated input rows are collapsed before the joins and carried as copy
    counts; a joined row stands for the product of its inputs' counts
    (``weight``).  The join therefore never multiplies copies, however many
    there are, while counts stay exact.
    """
    return _as_candidates(link_wide(listing, social, website, columns=GOLDEN_INPUT_COLUMNS, dedup=True))


def _as_candidates(wide: DataFrame) -> DataFrame:
    """Candidate columns and weight of linked rows; columns that they lack are NULL."""
    columns = [PREFIX[spec.name] + c for spec in SOURCES for c in spec.columns]
    copies = [p + "copies" for p in PREFIX.values()]
    known = set(wide.columns)
    wide = wide.select(
        *[F.col(c) if c in known else F.lit(None).cast("string").alias(c) for c in columns],
        *[F.col(c) if c in known else F.lit(None).cast("long").alias(c) for c in copies])
    return wide.select(*candidate_projection(), _weight().alias("weight"))


def _place(spec: SourceSpec, prefix: str = "") -> list[str]:
    """Columns that are equal in all linked rows, whichever sources they come from."""
    return [prefix + c for c in (spec.domain, spec.country_name, spec.city)]


def split_crowded(listing: DataFrame, social: DataFrame, website: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
    """The sources without and with the rows of crowded places.

    A place (domain, country name and city) is crowded if its rows could link
    to more rows than one task should make.  Places are counted by their
    hashes; where two share one, they are only taken for crowded sooner.
    """
    sources = list(zip(SOURCES, (listing, social, website)))
    keys = [df.select(F.xxhash64(*_place(spec)).alias("place"), *[F.lit(int(spec is s)).alias(s.name) for s in SOURCES]) for spec, df in sources]
    counts = reduce(DataFrame.unionByName, keys).groupBy("place").agg(*[F.sum(s.name).cast("double").alias(s.name) for s in SOURCES])
    links = reduce(lambda a, b: a * b, [F.greatest(F.col(s.name), F.lit(1.0)) for s in SOURCES])
    # Each of them has hundreds of rows, so there are few.
    crowded = F.broadcast(counts.where(links >= hot_key_rows(listing.sparkSession)).select("place"))
    few, many = ([df.join(crowded, F.xxhash64(*_place(spec)) == F.col("place"), how) for spec, df in sources] for how in ("left_anti", "left_semi"))
    return few, many


def weighted_candidates_by_place(listing: DataFrame, social: DataFrame, website: DataFrame) -> DataFrame:
    """The rows of :func:`weighted_candidates`, for sources without crowded places.

    Only source rows are shuffled, by place: once for the links and once to find
    rows without any.  All joins keep to that order, and so does a grouping of the result by columns that include its place.
    Domain, country name and city are given once, by the first source that has them.
    """
    def gathered(df: DataFrame, spec: SourceSpec) -> DataFrame:
        p = PREFIX[spec.name]
        rows = df.select(*[F.col(c).alias(p + c) for c in GOLDEN_INPUT_COLUMNS[spec.name]]).repartition(*_place(spec, p))
        return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias(p + "copies"))

    def split(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
        complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        return df.where(complete), df.where(~complete)

    def met(left: list[str], right: list[str]) -> Column:
        return reduce(lambda a, b: a & b, [F.col(a) == F.col(b) for a, b in zip(left, right)])

    def same_code(left: str, right: str) -> Column:
        # Not written as an equality, which would become a key of the join and ask for a shuffle of its own.
        return F.col(left).between(F.col(right), F.col(right))

    at_g, at_f, at_w = (_place(spec, PREFIX[spec.name]) for spec in SOURCES)
    seen = [f"seen_{c}" for c in _place(LISTING)]
    places = listing.select(*[F.col(c).alias(s) for c, s in zip(_place(LISTING), seen)], F.col("country_code").alias("seen_code")).repartition(*seen).distinct()
    linkable_f, loose_f = (gathered(part, SOCIAL) for part in split(social, [*_place(SOCIAL), "country_code"]))
    linkable_w, loose_w = (gathered(part, WEBSITE) for part in split(website, _place(WEBSITE)))
    parts = [
        gathered(listing, LISTING).join(linkable_f, met(at_g, at_f) & same_code(_f("country_code"), _g("country_code")), "left").join(
            linkable_w, met(at_g, at_w), "left").drop(*at_f, *at_w),
        linkable_f.join(places, met(at_f, seen) & same_code(_f("country_code"), "seen_code"), "left").where(F.col(seen[0]).isNull()),
        linkable_w.join(places, met(at_w, seen), "left").where(F.col(seen[0]).isNull()),
        loose_f,
        loose_w,
    ]
    found = reduce(DataFrame.unionByName, [_as_candidates(part) for part in parts])
    return found.where(F.col("gg_name").isNotNull() | F.col("fb_name").isNotNull() | F.col("wb_name").isNotNull())


def domains(listing: DataFrame, social: DataFrame, website: DataFrame) -> DataFrame:
    """Domain cross-reference driven by the listing source.

    Every listing row is left-joined to social rows with equal domain and
    country code, then to website rows whose root domain and country equal
    the social row's.  The distinct nine-column rows are returned; merged
    values prefer social, then listing, then website.
    """
    g = prefixed(listing, LISTING, ["domain", "country_code", "country_name", "city"], dedup=True)
    f = prefixed(social, SOCIAL, ["domain", "country_code", "country_name", "city"], dedup=True)
    w = prefixed(website, WEBSITE, ["root_domain", "main_country", "main_city"], dedup=True)
    gf = skew_join(g, f, [_g("domain"), _g("country_code")], [_f("domain"), _f("country_code")], "left")
    gfw = skew_join(gf, w, [_f("domain"), _f("country_name")], [_w("root_domain"), _w("main_country")], "left",
                    left_keys_from=f)
    return gfw.select(
        F.col(_f("domain")).alias("fb_domain"),
        F.col(_f("country_code")).alias("fb_country_code"),
        F.col(_g("domain")).alias("gg_domain"),
        F.col(_g("country_code")).alias("gg_country_code"),
        F.col(_w("root_domain")).alias("wb_root_domain"),
        F.coalesce(F.col(_f("domain")), F.col(_g("domain")), F.col(_w("root_domain"))).alias("domain"),
        F.coalesce(F.col(_f("country_code")), F.col(_g("country_code"))).alias("country_code"),
        F.coalesce(F.col(_f("country_name")), F.col(_g("country_name")), F.col(_w("main_country"))).alias("country"),
        F.coalesce(F.col(_f("city")), F.col(_g("city")), F.col(_w("main_city"))).alias("city"),
    ).distinct()


def strict_link(listing: DataFrame, social: DataFrame, website: DataFrame) -> DataFrame:
    """Region-strict linkage: every listing row, left-joined, in prefixed form.

    Social rows must share domain, region code, country code and city;
    website rows root domain, region, country and city with the listing row.
    """
    g = prefixed(listing, LISTING)
    f = prefixed(social, SOCIAL)
    w = prefixed(website, WEBSITE)
    gf = skew_join(
        g, f,
        [_g("domain"), _g("region_code"), _g("country_code"), _g("city")],
        [_f("domain"), _f("region_code"), _f("country_code"), _f("city")],
        "left",
    )
    return skew_join(
        gf, w,
        [_g("domain"), _g("region_name"), _g("country_name"), _g("city")],
        [_w("root_domain"), _w("main_region"), _w("main_country"), _w("main_city")],
        "left",
        left_keys_from=rows_after_join(
            g, [_g("domain"), _g("region_code"), _g("country_code"), _g("city")],
            f, [_f("domain"), _f("region_code"), _f("country_code"), _f("city")],
            [_g("domain"), _g("region_name"), _g("country_name"), _g("city")]),
    )

"""Random small sources: merge results equal the SQL answer under any partitioning.

The generated rows are made up for the test; values come from tiny pools so
keys repeat, collide, go missing (NULL) or are empty ('').
"""

from __future__ import annotations

import collections

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from entitymerge.operators import linkage, merge
from entitymerge.oracle import REFERENCE_SQL
from tests.links import add_links
from entitymerge.sources.schemas import LISTING, SOCIAL, WEBSITE

POOLS = {
    "domain": ["a.example", "b.example", "A.example", ""],
    "country_code": ["ca", "us"],
    "country_name": ["canada", "us"],
    "city": ["x", "y", "x "],
    "name": ["Acme", "ACME", "", "Bolt Co"],
    "address": ["1 St", "", "2 Ave"],
    "phone": ["+1555", "", "1555"],
    "category": ["Cafe", "", "Shop|Cafe"],
    "region_name": ["north", ""],
    "region_code": ["n1"],
}
ALIASES = {
    "categories": "category", "root_domain": "domain", "main_country": "country_name", "main_city": "city",
    "legal_name": "name", "main_region": "region_name", "s_category": "category",
}


def _value(col):
    pool = POOLS.get(ALIASES.get(col, col))
    if pool is None:
        return st.just(None)
    return st.one_of(st.none(), st.sampled_from(pool))


def _rows(spec, max_size):
    row = st.tuples(*[_value(c) for c in spec.columns])
    return st.lists(row, max_size=max_size).flatmap(lambda rs: st.just(rs + rs[:2]))


def _bag(rows):
    return collections.Counter(tuple(r) for r in rows)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(g=_rows(LISTING, 6), f=_rows(SOCIAL, 5), w=_rows(WEBSITE, 5), parts=st.sampled_from([1, 3, 7]), salted=st.booleans())
def test_merge_matches_sql_on_random_sources(spark, g, f, w, parts, salted):
    spark.conf.set("entitymerge.skew.hotKeyRows", "2" if salted else "1000000")
    try:
        _check(spark, g, f, w, parts)
    finally:
        spark.conf.unset("entitymerge.skew.hotKeyRows")


def _check(spark, g, f, w, parts):
    frames = [spark.createDataFrame(rows, spec.schema).repartition(parts) for rows, spec in ((g, LISTING), (f, SOCIAL), (w, WEBSITE))]
    con = duckdb.connect()
    for rows, spec in ((g, LISTING), (f, SOCIAL), (w, WEBSITE)):
        cols = ", ".join(f"{c} VARCHAR" for c in spec.columns)
        con.execute(f"CREATE TABLE {spec.name} ({cols})")
        if rows:
            con.executemany(f"INSERT INTO {spec.name} VALUES ({', '.join('?' for _ in spec.columns)})", rows)
    checks = {
        "golden_records": merge.golden_records(*frames),
    }
    add_links(con)
    linked = con.execute(f"SELECT {', '.join(linkage.CANDIDATE_COLUMNS)} FROM linked_candidates").fetchall()
    assert _bag(linkage.link_candidates(*frames).collect()) == _bag(linked)
    for name, df in checks.items():
        assert _bag(df.collect()) == _bag(con.execute(REFERENCE_SQL[name]).fetchall()), name
    single = [df.repartition(1) for df in frames]
    assert _bag(merge.golden_records(*single).collect()) == _bag(checks["golden_records"].collect())

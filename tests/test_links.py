"""Links and dimension tables against plain Python over the same rows."""

from __future__ import annotations

import collections
import os

import pytest

from entitymerge.operators.linkage import CANDIDATE_COLUMNS
from entitymerge.plans.registry import JOBS
from tests.helpers import duckdb_over, rows_of
from tests.links import link, match, sources, values


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_links_and_domains(spark, folder):
    listing, social, website = sources(duckdb_over(folder))
    want = collections.Counter(tuple(r[c] for c in CANDIDATE_COLUMNS) for r in link(listing, social, website))
    assert rows_of(JOBS["link_candidates"](spark, folder)) == want
    pairs, _ = match(listing, social, values("domain", "country_code"), values("domain", "country_code"))
    triples, _ = match(pairs, website, lambda p: values("domain", "country_name")(p[1]), values("root_domain", "main_country"))

    def pick(*found):
        return next((v for v in found if v is not None), None)

    rows = set()
    for (g, f), w in triples:
        f, w = f or {}, w or {}
        rows.add((f.get("domain"), f.get("country_code"), g["domain"], g["country_code"], w.get("root_domain"),
                  pick(f.get("domain"), g["domain"], w.get("root_domain")), pick(f.get("country_code"), g["country_code"]),
                  pick(f.get("country_name"), g["country_name"], w.get("main_country")), pick(f.get("city"), g["city"], w.get("main_city"))))
    assert rows_of(JOBS["domains"](spark, folder)) == collections.Counter(rows)


def test_dimensions(spark, folder):
    listing, social, website = sources(duckdb_over(folder))
    regions = {values("region_code", "region_name")(r) for r in listing + social}
    assert rows_of(JOBS["regions"](spark, folder)) == collections.Counter(r for r in regions if None not in r)
    countries = {values("country_code", "country_name", "city")(r) for r in listing + social} | {
        (None, r["main_country"], r["main_city"]) for r in website}
    assert rows_of(JOBS["countries"](spark, folder)) == collections.Counter(countries)
    tags = collections.defaultdict(list)
    place = ("region_code", "region_name", "country_code", "country_name", "city", "address", "name")
    for tag, rows, category in (("FB", social, "categories"), ("GG", listing, "category")):
        for r in rows:
            if r["address"] is not None and r["name"] is not None:
                tags[values(*place, category)(r)].append(tag)
    for r in website:
        if r["legal_name"] is not None:
            tags[(None, r["main_region"], None, r["main_country"], r["main_city"], None, r["legal_name"], r["s_category"])].append("WB")
    assert rows_of(JOBS["address_provenance"](spark, folder)) == collections.Counter((*k, "-".join(v)) for k, v in tags.items())

"""A hand-built example covering the merge rules' corner cases.

The rows are made up for the test: six invented businesses whose expected
merged records were worked out by hand from the field-priority rules.
"""

from __future__ import annotations

import collections

import pytest

from entitymerge.operators import linkage, merge
from entitymerge.sources.schemas import LISTING, SOCIAL, WEBSITE

E = ""  # the empty string, as opposed to None (NULL)

G_ROWS = [
    dict(domain="acme.example", name="Acme Tools", country_code="ca", country_name="canada", city="toronto", region_code="on",
         region_name="ontario", address="1 King St", phone="+14165550101", category="Hardware"),
    dict(domain="acme.example", name="Acme Tools", country_code="ca", country_name="canada", city="toronto", region_code="on",
         region_name="ontario", address="1 King St", phone="+14165550101", category="Hardware"),
    dict(domain="bolt.example", name="Bolt Cafe", country_code="us", country_name="united states", city="austin", region_code="tx",
         region_name="texas"),
    dict(domain="cove.example", name="Cove Spa", country_code="fr", country_name="france", phone="+33155550104", category="Spa"),
    dict(domain="dune.example", country_code="de", country_name="germany", city="berlin", region_code="be", region_name="berlin",
         address="5 Ring Str"),
    dict(domain="fern.example", country_code="nz", country_name="new zealand", city="nelson"),
]
F_ROWS = [
    dict(domain="acme.example", name="ACME TOOLS", country_code="ca", country_name="canada", city="toronto", region_code="on",
         region_name="ontario province", address="1 King Street", phone="+14165550199", categories="Tools|Retail"),
    dict(domain="bolt.example", name="Bolt Coffee", country_code="us", country_name="united states", city="austin", region_code="tx",
         address="2 Oak Ave", categories="Cafe"),
    dict(domain="cove.example", name="Cove Spa", country_code="fr", country_name="france", address="4 Rue Bleue"),
    dict(domain="echo.example", name="Echo Books", country_code="gb", country_name="united kingdom", city="leeds", region_code="eng",
         region_name="england", categories="Books"),
]
W_ROWS = [
    dict(root_domain="acme.example", legal_name="Acme Tools Inc", main_country="canada", main_city="toronto", main_region="ontario",
         phone="14165550101", s_category="Wholesale"),
    dict(root_domain="bolt.example", main_country="united states", main_city="austin", main_region="texas", phone="15125550102",
         s_category="Restaurants"),
    dict(root_domain="cove.example", main_country="france", main_city="nice"),
    dict(root_domain="echo.example", legal_name="Echo Books Ltd", main_country="united kingdom", main_city="leeds",
         main_region="england", s_category="Publishing"),
    dict(root_domain="fern.example", legal_name="Fern Ltd", main_country="new zealand", main_city="nelson", main_region="tasman",
         phone="6435550106", s_category="Florists"),
]

GOLDEN = [
    ("acme.example", "ontario province", "canada", "toronto", "1 King St", "+14165550101", "Acme Tools", "Hardware"),
    ("bolt.example", "texas", "united states", "austin", "2 Oak Ave", "15125550102", "Bolt Cafe", "Cafe"),
    ("cove.example", E, "france", None, E, "+33155550104", "Cove Spa", "Spa"),
    ("cove.example", E, "france", None, "4 Rue Bleue", None, "Cove Spa", None),
    ("echo.example", "england", "united kingdom", "leeds", E, None, "Echo Books", "Books"),
    ("echo.example", E, "united kingdom", "leeds", E, None, "Echo Books Ltd", "Publishing"),
    ("fern.example", E, "new zealand", "nelson", E, "6435550106", "Fern Ltd", "Florists"),
]

DOMAINS = [
    ("acme.example", "ca", "acme.example", "ca", "acme.example", "acme.example", "ca", "canada", "toronto"),
    ("bolt.example", "us", "bolt.example", "us", "bolt.example", "bolt.example", "us", "united states", "austin"),
    ("cove.example", "fr", "cove.example", "fr", "cove.example", "cove.example", "fr", "france", "nice"),
    (None, None, "dune.example", "de", None, "dune.example", "de", "germany", "berlin"),
    (None, None, "fern.example", "nz", None, "fern.example", "nz", "new zealand", "nelson"),
]


@pytest.fixture
def sources(spark):
    def frame(rows, spec):
        return spark.createDataFrame([tuple(r.get(c) for c in spec.columns) for r in rows], spec.schema)
    return frame(G_ROWS, LISTING), frame(F_ROWS, SOCIAL), frame(W_ROWS, WEBSITE)


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_golden_records(sources):
    assert _bag(merge.golden_records(*sources)) == collections.Counter(GOLDEN)


def test_domains(sources):
    assert _bag(linkage.domains(*sources)) == collections.Counter(DOMAINS)


def test_scored_pick_equals_first_non_empty(sources):
    cands = linkage.link_candidates(*sources)
    picked = _bag(merge.resolve_conflicts(merge.field_scores(cands)))
    assert picked == _bag(merge.merge_candidates(cands))

"""Jobs that carry similarity scores, checked against a Python brute force."""

from __future__ import annotations

import collections
import os

import pytest

from entitymerge.operators.linkage import CANDIDATE_COLUMNS
from entitymerge.operators.merge import REVIEW_PAIRS, SCORE_PAIRS
from entitymerge.plans.registry import JOBS
from tests.helpers import duckdb_over, rows_of
from tests.test_similarity import score_brute

LINKS = f"SELECT {', '.join(CANDIDATE_COLUMNS)} FROM linked_candidates"
FOLDERS = ["sf0.001", "odd"]


def _dicts(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


def _scored_candidates(con):
    rows = _dicts(con, LINKS)
    for r in rows:
        for name, a, b in SCORE_PAIRS:
            r[name] = score_brute(r[a], r[b])
    return rows


def test_field_scores(spark, folder):
    con = duckdb_over(folder)
    want = collections.Counter(tuple(r.values()) for r in _scored_candidates(con))
    assert rows_of(JOBS["field_scores"](spark, folder)) == want


def test_conflict_rates_and_review(spark, folder):
    rows = _scored_candidates(duckdb_over(folder))
    rates = {}
    for name, a, b in SCORE_PAIRS:
        both = [r for r in rows if r[a] not in (None, "") and r[b] not in (None, "")]
        bad = [r for r in both if r[name] < 100]
        rates[name] = (len(both), len(bad), (len(bad) / len(both)) if both else None)
    got = {r.field: (r.compared, r.disagreeing, r.share) for r in JOBS["conflict_rates"](spark, folder).collect()}
    assert got.keys() == rates.keys()
    for k, v in rates.items():
        assert got[k][:2] == v[:2]
        assert (got[k][2] is None and v[2] is None) or abs(got[k][2] - v[2]) < 1e-12
    review = collections.Counter()
    for r in rows:
        for field, a, b, s in REVIEW_PAIRS:
            if r[a] not in (None, "") and r[b] not in (None, "") and r[s] < 50:
                review[(r["domain"], r["country_name"], r["city"], field, r[a], r[b], r[s])] += 1
    assert rows_of(JOBS["conflict_review"](spark, folder)) == review


def test_strict_link_scores(spark, folder):
    con = duckdb_over(folder)
    want = collections.Counter()
    for r in _dicts(con, "SELECT * FROM strict_links"):
        sc = {
            "gg_fb_address_ratio": score_brute(r["address"], r["f_address"]),
            "gg_fb_region_ratio": score_brute(r["region_name"], r["f_region_name"]),
            "gg_wb_region_ratio": score_brute(r["region_name"], r["w_main_region"]),
            "gg_fb_category_ratio": score_brute(r["category"], r["f_categories"]),
            "gg_wb_category_ratio": score_brute(r["category"], r["w_s_category"]),
            "gg_fb_phone_ratio": score_brute(r["phone"], r["f_phone"]),
            "gg_wb_phone_ratio": score_brute(r["phone"], r["w_phone"]),
        }
        domain = r["domain"] if r["domain"] is not None else (r["f_domain"] if r["f_domain"] is not None else r["w_root_domain"])
        cc = r["country_code"] if r["country_code"] is not None else r["f_country_code"]
        want[(domain, cc, r["f_address"], r["address"], sc["gg_fb_address_ratio"], r["f_region_name"], r["f_country_code"],
              r["f_country_name"], r["f_city"], r["f_region_code"], r["region_name"], r["country_code"], r["country_name"],
              r["city"], sc["gg_fb_region_ratio"], sc["gg_wb_region_ratio"], r["w_main_region"], r["w_main_country"],
              r["w_main_city"], r["f_categories"], r["category"], r["w_s_category"], sc["gg_fb_category_ratio"],
              sc["gg_wb_category_ratio"], r["f_name"], r["name"], r["w_legal_name"], r["f_phone"], r["phone"], r["w_phone"],
              sc["gg_fb_phone_ratio"], sc["gg_wb_phone_ratio"])] += 1
    assert rows_of(JOBS["strict_link_scores"](spark, folder)) == want


def test_similarity_scores_and_sql_functions(spark, folder):
    con = duckdb_over(folder)
    pairs = _dicts(con, "SELECT * FROM pair_labels")
    fields = ("name", "city", "address", "phone", "category")
    want = collections.Counter(
        tuple([p["pair_id"]] + [score_brute(p[f"left_{f}"], p[f"right_{f}"]) for f in fields]) for p in pairs)
    assert rows_of(JOBS["similarity_scores"](spark, folder)) == want

    def pick(s1, s2, r):
        s1 = s1 or ""
        if r == 100 or 1 <= r <= 49:
            return s1
        return s1 if s1 != "" else s2

    want_sql = collections.Counter()
    for p in pairs:
        s = score_brute(p["left_name"], p["right_name"])
        lower = p["left_name"].lower() if p["left_name"] is not None else None
        want_sql[(p["pair_id"], lower, s, pick(p["left_name"], p["right_name"], s))] += 1
    assert rows_of(JOBS["sql_functions"](spark, folder)) == want_sql


def test_cross_source_name_agreement(spark, folder):
    rows = _dicts(duckdb_over(folder), LINKS)
    want = {}
    for pair, a, b in (("gg_fb", "gg_name", "fb_name"), ("gg_wb", "gg_name", "wb_name"), ("fb_wb", "fb_name", "wb_name")):
        c = e = cf = fz = d = 0
        for r in rows:
            x, y = r[a], r[b]
            if x is None or y is None:
                continue
            c += 1
            if x == y:
                e += 1
            elif x.strip(" ").lower() == y.strip(" ").lower():
                cf += 1
            elif score_brute(x, y) >= 90:
                fz += 1
            else:
                d += 1
        want[pair] = (c, e, cf, fz, d)
    got = {r.pair: (r.compared, r.exact, r.casefold, r.fuzzy, r.differ) for r in JOBS["cross_source_name_agreement"](spark, folder).collect()}
    assert got == want

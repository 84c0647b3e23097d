"""Learned matching, components, sketches and duplicate pairs against exact answers."""

from __future__ import annotations

import collections
import os

import pytest

from entitymerge.functions.similarity import score_normalized
from entitymerge.plans.registry import JOBS
from tests.helpers import duckdb_over
from tests.test_similarity import normalize

ND = "nullif(rtrim(regexp_replace(regexp_replace(lower(trim({c})), '^https?://', ''), '^www\\.', ''), '/'), '')"
DG = "nullif(regexp_replace(regexp_replace({c}, '(?is)ext.*$', ''), '[^0-9]', '', 'g'), '')"


def _auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    wins = sum((1.0 if a > b else 0.5 if a == b else 0.0) for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_learned_match_held_out_quality(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = JOBS["learned_match_train"](spark, folder).collect()
    assert all(r.pair_id % 5 == 0 for r in rows)
    labels = [r.is_same for r in rows]
    scores = [r.p_same for r in rows]
    assert all(0.0 <= s <= 1.0 for s in scores)
    assert _auc(labels, scores) >= 0.92
    assert sum((s >= 0.5) == (y == 1) for y, s in zip(labels, scores)) / len(rows) >= 0.88


def test_entity_components_match_union_find(spark, data_root):
    folder = os.path.join(data_root, "odd")
    con = duckdb_over(folder)
    q = " UNION ".join(
        f"SELECT {ND.format(c=d)} AS d, {DG.format(c=p)} AS p FROM {t}"
        for t, d, p in [("listing", "domain", "phone"), ("listing", "domain", "raw_phone"), ("social", "domain", "phone"),
                        ("website", "root_domain", "phone")])
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d, p in con.execute(q).fetchall():
        if d and p:
            a, b = find(("d", d)), find(("p", p))
            if a != b:
                parent[a] = b
    groups = collections.defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    want = {}
    for members in groups.values():
        doms = sorted(n[1] for n in members if n[0] == "d")
        phones = sum(1 for n in members if n[0] == "p")
        for d in doms:
            want[d] = (doms[0], len(doms), phones)
    got = {r.domain: (r.component, r.domains, r.phones) for r in JOBS["entity_components"](spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketches_within_bounds(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    con = duckdb_over(data_dir)
    exact = dict(con.execute(
        "SELECT country_name, count(DISTINCT d) FROM ("
        f"SELECT {ND.format(c='domain')} AS d, country_name FROM listing UNION ALL "
        f"SELECT {ND.format(c='domain')}, country_name FROM social UNION ALL "
        f"SELECT {ND.format(c='root_domain')}, main_country FROM website) WHERE d IS NOT NULL GROUP BY 1").fetchall())
    est = {r.country_name: r.est_domains for r in JOBS["approx_distinct_domains"](spark, data_dir).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())

    n = con.execute("SELECT count(*) FROM listing").fetchone()[0]
    counts = dict(con.execute("SELECT domain, count(*) FROM listing WHERE domain IS NOT NULL GROUP BY 1").fetchall())
    top = {r.domain: (r.est_rows, r.share) for r in JOBS["approx_top_domains"](spark, data_dir).collect()}
    assert {d for d, c in counts.items() if c >= 0.01 * n} <= set(top)
    assert all(counts[d] >= 0.005 * n for d in top)
    assert all(abs(e - counts[d]) <= 0.02 * counts[d] and abs(s - e / n) < 1e-12 for d, (e, s) in top.items())

    lags = collections.defaultdict(list)
    for src, lag in con.execute(
            "SELECT source, epoch_us(arrived_at) - epoch_us(observed_at) FROM (SELECT DISTINCT * FROM record_changes)").fetchall():
        lags[src].append(lag / 1e6)
    for r in JOBS["arrival_lag_quantiles"](spark, data_dir).collect():
        values = sorted(lags[r.source])
        assert r.n == len(values)
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo = max(1, int((q - 0.01) * len(values)))
            hi = min(len(values), -int(-(q + 0.01) * len(values)))
            assert values[lo - 1] <= got <= values[hi - 1]


def test_similar_name_pairs_match_all_pairs(spark, data_root):
    folder = os.path.join(data_root, "odd")
    golden = JOBS["golden_records"](spark, folder).select("domain", "country_name", "city", "company_name").distinct().collect()
    by_city = collections.defaultdict(list)
    for r in golden:
        if None not in (r.domain, r.country_name, r.city, r.company_name):
            by_city[(r.country_name, r.city)].append(r)
    want = set()
    for (country, city), recs in by_city.items():
        for a in recs:
            for b in recs:
                if a.domain < b.domain:
                    s = score_normalized(normalize(a.company_name), normalize(b.company_name))
                    if s >= 90:
                        want.add((country, city, a.domain, a.company_name, b.domain, b.company_name, s))
    got = [tuple(r) for r in JOBS["similar_name_pairs"](spark, folder).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_learned_match_apply_accepts_clear_matches(spark, data_root):
    from pyspark.sql import functions as F

    from entitymerge.functions.text import phone_digits
    from entitymerge.operators import linkage, matching
    from entitymerge.sources.schemas import read_sources

    folder = os.path.join(data_root, "sf0.01")
    out = JOBS["learned_match_apply"](spark, folder)
    assert out.columns == ["domain", "country_name", "city", "gg_name", "fb_name", "p_same"]
    wide = linkage.link_wide(*read_sources(spark, folder))
    model = matching.train_matcher(spark.read.parquet(os.path.join(folder, "pair_labels.parquet")))
    scored = matching.predict_same(model, matching.candidates_as_pairs(wide))
    clear = scored.where(
        (F.lower(F.trim("left_name")) == F.lower(F.trim("right_name"))) & (F.trim("left_name") != "")
        & (phone_digits("left_phone") == phone_digits("right_phone")))
    p = [r.p_same for r in clear.select("p_same").collect()]
    assert p and sum(x >= 0.5 for x in p) / len(p) >= 0.95
    assert out.count() == scored.count()


def test_heavy_domains_are_counted_exactly(spark, data_root):
    from entitymerge.operators.sketches import approx_top_domains

    folder = os.path.join(data_root, "sf0.001")
    counts = dict(duckdb_over(folder).execute("SELECT domain, count(*) FROM listing WHERE domain IS NOT NULL GROUP BY 1").fetchall())
    got = approx_top_domains(spark.read.parquet(os.path.join(folder, "listing.parquet")), min_share=0.0)
    assert {r.domain: r.est_rows for r in got.collect()} == counts

"""The company master, the history of merged records and the landing of whole folders, against plain Python versions."""

from __future__ import annotations

import collections
import datetime as dt
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from entitymerge.operators import graph, history, master
from entitymerge.plans import jobs, land_folder
from entitymerge.sources.schemas import read_table


def plain_identifiers(r):
    name = " ".join(sorted(re.sub(r"[^\w]|[̀-ͯ]", " ", r.name or "").lower().split()))
    domain = re.sub(r"/+$", "", re.sub(r"^www\.", "", re.sub(r"^https?://", "", (r.domain or "").strip(" ").lower())))
    phone = re.sub(r"[^0-9]", "", re.sub(r"(?is)ext.*$", "", r.phone or ""))
    return name or None, domain or None, phone or None


def plain_companies(rows):
    """Companies by joining rows one after another."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    kept = []
    for r in rows:
        ids = plain_identifiers(r)
        nodes = [(i, j, ids[i], ids[j]) for i in range(3) for j in range(i) if ids[i] and ids[j]]
        for n in nodes[1:]:
            parent[find(n)] = find(nodes[0])
        if nodes:
            kept.append((nodes[0], ids, r.source))
    found = collections.defaultdict(lambda: ([set(), set(), set()], set(), [0]))
    for node, ids, source in kept:
        values, sources, n = found[find(node)]
        for v, x in zip(values, ids):
            v.update({x} - {None})
        sources.add(source)
        n[0] += 1
    return collections.Counter((*(tuple(sorted(v)) for v in values), tuple(sorted(s)), n[0]) for values, s, n in found.values())


def test_companies_join_over_long_chains(spark):
    # Made up: each record shares name and domain with the one before, phone and name with the one after.
    rows = [("GG", f"d{k // 2}.example", "x", "y", "One  Firm" if k % 2 else "firm, ONE", str((k + 1) // 2 + 100)) for k in range(40)]
    rows += [("WB", "alone.example", None, None, None, None), ("WB", None, None, None, "Two", "7"), ("WB", None, None, None, "two", "7 ext. 4")]
    records = spark.createDataFrame(rows, "source string, domain string, country_name string, city string, name string, phone string")
    mapped, left_out = master.assign_companies(records)
    assert sorted(r.records for r in master.company_master(mapped).collect()) == [2, 40]
    assert left_out.count() == 1
    assert master.company_master(master.assign_companies(records.where("false"))[0]).count() == 0


def test_only_tied_companies_are_searched_for_connections(spark, monkeypatch):
    # Made up: companies 0 to 29 have one record each.  The chain of the others shares two identifiers from record to record.
    rows = [("GG", f"d{i}.example", None, None, f"Name {i}", f"+1555{i:06}") for i in range(30)]
    rows += [("FB", f"e{(i + 2) // 3}.example", None, None, f"Chain {(i + 1) // 3}", f"+1666{i // 3:06}") for i in range(12)]
    records = spark.createDataFrame(rows, "source string, domain string, country_name string, city string, name string, phone string")
    searched = []
    search = master.smallest_connected
    monkeypatch.setattr(master, "smallest_connected", lambda edges, *ends: searched.append(edges) or search(edges, *ends))
    mapped, _ = master.assign_companies(records)
    companies = mapped.groupBy("source").agg(F.count_distinct("company_id").alias("n"), F.count("*").alias("rows")).collect()
    assert {r.source: (r.n, r.rows) for r in companies} == {"GG": (30, 30), "FB": (1, 12)}
    assert 0 < searched[0].count() <= 24


def test_smallest_connected(spark):
    random.seed(3)
    pairs = [(random.randrange(300), random.randrange(300)) for _ in range(220)]
    label = list(range(300))
    for _ in range(300):
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    got = {r.node: r.smallest for r in graph.smallest_connected(spark.createDataFrame(pairs, "a int, b int"), "a", "b").collect()}
    assert got == {k: v for k, v in enumerate(label) if v != k}


def plain_history(rows):
    """Versions by merging the changes so far anew at every time."""
    by_key = collections.defaultdict(set)
    for r in rows:
        by_key[r.domain, r.country_name, r.city].add(r)
    for key, found in by_key.items():
        last, start = None, None
        for t in [*sorted({r.observed_at for r in found}), None]:
            now = None
            if t is not None:
                live = {}
                for r in sorted((r for r in found if r.observed_at <= t), key=lambda r: (r.observed_at, r.change_id)):
                    live[r.source] = r
                live = {s: r for s, r in live.items() if r.op == "upsert"}

                def first(c, *tags):
                    return next((live[s][c] for s in tags if s in live and live[s][c]), None)

                if live:
                    now = (first("name", "GG", "FB", "WB"), first("phone", "GG", "FB", "WB"), first("category", "GG", "FB", "WB"),
                           first("address", "GG", "FB"), first("region_name", "FB", "GG"), tuple(sorted(live)))
            if now != last or t is None:
                if last is not None:
                    yield (*key, *last, start, t)
                last, start = now, t


def as_tuples(df):
    rows = df.select(*history.HISTORY_SCHEMA.names).collect()
    return collections.Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_golden_history(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = as_tuples(jobs.golden_history(spark, data_dir))
    feed = read_table(spark, data_dir, "record_changes")
    assert got == collections.Counter(plain_history(feed.collect()))
    assert got == as_tuples(history.versions(feed))


def test_history_is_corrected_by_late_changes(spark, scratch_dir):
    at = dt.datetime(2026, 3, 1, 12)
    schema = ("change_id long, source string, op string, domain string, country_name string, city string, name string, "
              "region_name string, address string, phone string, category string, observed_at timestamp")

    def change(k, op, days, name=None, source="GG"):
        return k, source, op, "a.example", "x", None, name, None, None, None, None, at + dt.timedelta(days=days)

    first = [change(1, "upsert", 0, "A"), change(2, "upsert", 3, "B"), change(3, "upsert", 5, "B"), change(1, "upsert", 0, "A")]
    late = [change(4, "delete", 1), change(5, "upsert", 3, "", "FB"), change(6, "delete", 3)]
    history.update_history(spark, spark.createDataFrame(first, schema), scratch_dir)
    spans = [(r.company_name, (r.valid_from - at).days, r.valid_to and (r.valid_to - at).days) for r in history.read_history(spark, scratch_dir).collect()]
    assert sorted(spans) == [("A", 0, 3), ("B", 3, None)]
    history.update_history(spark, spark.createDataFrame(late, schema), scratch_dir)
    found = history.read_history(spark, scratch_dir).collect()
    spans = [(r.company_name or "", (r.valid_from - at).days, r.valid_to and (r.valid_to - at).days, r.sources) for r in found]
    assert sorted(spans) == [("", 3, 5, ["FB"]), ("A", 0, 1, ["GG"]), ("B", 5, None, ["FB", "GG"])]


def test_a_late_change_can_leave_no_version(spark, scratch_dir):
    at = dt.datetime(2026, 3, 1)
    schema = ("change_id long, source string, op string, domain string, country_name string, city string, name string, "
              "region_name string, address string, phone string, category string, observed_at timestamp")
    for k, op in ((1, "upsert"), (2, "delete")):
        history.update_history(spark, spark.createDataFrame([(k, "GG", op, "a", "b", "c", "N", None, None, None, None, at)], schema), scratch_dir)
        assert history.read_history(spark, scratch_dir).count() == 2 - k
    assert history.versions(spark.createDataFrame([], schema)).count() == 0


def test_land_folder(spark, scratch_dir):
    # Made-up deliveries: equal names in two folders, other columns, blank and repeated lines, no rows, odd headers.
    files = {
        "in/a/shops.csv": ["id,name", "1,Ann", "", "id,name", '2,"B, b"', "3", "1,Ann", "4,x,extra"],
        "in/b/shops.csv": ["town", "Rome"],
        "in/shops.v2.txt": ["Name,,name,version,é a", "1,2,3,4,5"],
        "empty.csv": ["only,header"],
        "x/website_dataset.csv": ["p;q", "1,5;"],
        "test.csv": ["1,2", "1,2", "3,4"],
    }
    lines = spark.createDataFrame([(f, k, t) for f, ts in files.items() for k, t in enumerate(ts, 1)], "file_name string, line_no long, line string")
    want = {
        "in/a/shops.csv": ("shops", ["id", "name"], [("1", "Ann"), ("1", "Ann"), ("2", "B, b"), ("3", None), ("4", "x")]),
        "in/b/shops.csv": ("shops", ["town"], [("Rome",)]),
        "in/shops.v2.txt": ("shops", ["Name", "_c1", "_c2", "é a"], [("1", "2", "3", "5")]),
        "empty.csv": ("empty", ["only", "header"], []),
        "x/website_dataset.csv": ("website_dataset", ["p", "q"], [("1,5", None)]),
        "test.csv": ("test", ["_c0", "_c1"], [("1", "2"), ("1", "2"), ("3", "4")]),
    }
    for version in ("0", "02"):  # the second landing replaces the first
        got = land_folder.land_folder(lines, scratch_dir, land_folder.DELIVERIES, version=version, ingestion_date="2026-05-01")
        assert {r.file_name: (r.table_name, r.column_names, r.records) for r in got.collect()} == {f: (t, c, len(r)) for f, (t, c, r) in want.items()}
        for file, (_, columns, rows) in want.items():
            table = land_folder.read_landed(spark, scratch_dir, file)
            assert table.columns == [*columns, "version", "ingestion_date"]
            assert sorted(map(tuple, table.collect()), key=str) == [(*r, version, dt.date(2026, 5, 1)) for r in rows]
    assert land_folder.land_folder(lines.where("false"), scratch_dir).count() == 0

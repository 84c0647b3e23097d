"""Operators that compare rows with each other, against brute force on small made-up data."""

from __future__ import annotations

import collections
import random

import numpy as np
import pytest

from entitymerge.llm import cap_filters, chosen_path, components, hilbert, repeats


def classes_of(n: int, pairs) -> list[int]:
    label = list(range(n))
    for _ in range(n):
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_vectors(spark):
    random = np.random.default_rng(4)
    base = random.standard_normal((60, 16))
    near = base[:30] + 0.25 * random.standard_normal((30, 16))
    rows = [*base.tolist(), *near.tolist(), *near[:5].tolist(), *(2 * near[5:8]).tolist()]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1.0]]
    vectors = spark.createDataFrame(list(enumerate([*rows, *odd])), "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in cap_filters.near_duplicates(vectors).collect()}
    x = np.array(rows)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = np.triu(x @ x.T >= 0.9, 1)
    label = classes_of(len(rows), np.argwhere(linked).tolist())
    assert len(got) == len(rows) + len(odd)
    for k in range(len(got)):
        want = (int(linked[k].sum() + linked[:, k].sum()), label[k]) if k < len(rows) else (0, k)
        assert (got[k].n_links, got[k].component_id, got[k].kept) == (*want, want[1] == k)


def test_similar_documents(spark):
    random.seed(5)
    base = [[f"w{random.randrange(5000)}" for _ in range(120)] for _ in range(12)]
    texts = []
    for k in range(90):
        words = list(random.choice(base))
        for _ in range(random.choice([0, 1, 2, 3, 6])):
            words[random.randrange(120)] = f"x{k}"
        texts.append(" ".join(words))
    texts += ["Two words", "two, words!", "", None, "one"]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, weight int")
    got = {r.doc_id: r for r in chosen_path.similar_documents(docs, recall=0.99999).collect()}
    sets = []
    for t in texts:
        w = (t or "").lower().replace(",", "").replace("!", "").split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    n = collections.Counter(k for p in pairs for k in p)
    label = classes_of(len(texts), pairs)
    assert [(got[k].n_links, got[k].class_id) for k in range(len(texts))] == [(n[k], label[k]) for k in range(len(texts))]
    assert chosen_path.similar_documents(docs.where("false")).count() == 0


def test_classes_of_a_long_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 99), (5, 5)], "id long, other long")
    got = {r["node"]: r["class"] for r in components.classes(edges).collect()}
    assert got == {**{k: 0 for k in range(1, 61)}, 100: 99}


@pytest.mark.parametrize("merged_runs", [5000, 2])
def test_repeats_against_counting_every_passage(spark, monkeypatch, merged_runs):
    monkeypatch.setattr(repeats, "MERGED_RUNS", merged_runs)
    random.seed(6)
    source = "".join(random.choices("abcdefgh é", k=900))
    texts = []
    for k in range(50):
        a = random.randrange(800)
        texts.append("".join(random.choices("abcdefgh é", k=random.randrange(60))) + source[a : a + random.randrange(100)] + "ab" * (60 * (k % 9 == 0)))
    texts += [texts[0], "", "\n"]
    docs = spark.createDataFrame([*enumerate(texts), (99, None)], "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in repeats.remove_repeats(docs, length=30).collect()}
    raw = [t.encode() for t in texts]
    seen = collections.Counter(t[i : i + 30] for t in raw for i in range(len(t) - 29))
    for k, t in enumerate(raw):
        gone = {i + d for i in range(len(t) - 29) if seen[t[i : i + 30]] > 1 for d in range(30)}
        assert bytes(got[k].kept) == bytes(b for i, b in enumerate(t) if i not in gone)
        assert sum(s.high - s.low for s in got[k].removed) == len(gone)
    assert got[99].n_bytes == 0


def test_hilbert_shards(spark):
    points = np.array([[a, b, c] for a in range(8) for b in range(8) for c in range(8)])
    index = hilbert.curve_index(points, 3)
    assert sorted(index) == list(range(512))
    assert np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(axis=1).max() == 1
    rows = [(k, None if k % 11 == 0 else k % 40, None if k % 13 == 0 else "abc"[k % 3], "old") for k in range(1000)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, size int, source string, shard string")
    got = hilbert.hilbert_shards(docs, "doc_id", ["size", "source"], 7).toPandas()
    sizes = got.groupby("shard")["slot"].agg(["size", "nunique", "max"])
    assert len(got) == 1001 and sizes["size"].max() - sizes["size"].min() <= 1
    assert (sizes["nunique"] == sizes["size"]).all() and (sizes["max"] + 1 == sizes["size"]).all()
    assert hilbert.hilbert_shards(docs.where("false"), "doc_id", ["size", "source"], 7).count() == 0


def test_groups_with_the_same_rows_are_compared_once(spark):
    members = spark.createDataFrame([(g, i) for g, ids in ((1, "ab"), (2, "ab"), (3, "abc"), (4, "ac"), (5, "a"), (6, "abc")) for i in map(ord, ids)], "group long, id long")
    assert sorted(tuple(r) for r in chosen_path.different_groups(members).collect()) == [
        (1, 97), (1, 98), (3, 97), (3, 98), (3, 99), (4, 97), (4, 99)]


@pytest.mark.parametrize("copies", [500, 1000])
def test_a_large_group_of_near_copies_is_not_compared_pair_by_pair(spark, monkeypatch, copies):
    # Numbers are linked if they differ by up to 40: 0 to 30 are near copies, 60 hangs on to 30, and 200 is alone.
    value = {i: i % 31 for i in range(copies)} | {copies: 60, copies + 1: 200}
    rows = spark.createDataFrame([(i, 1, v) for i, v in value.items()], "id long, weight long, payload long")
    members = spark.createDataFrame([(g, i) for g in range(3) for i in value] + [(7, copies + 1), (7, copies + 2)], "group long, id long")
    rows = rows.union(spark.createDataFrame([(copies + 2, 1, 201)], rows.schema))
    dealt = []
    compared = components._compared
    monkeypatch.setattr(components, "_compared", lambda d, *args: dealt.append(d) or compared(d, *args))

    def similar(a, b):
        return np.abs(a.to_numpy()[:, None] - b.to_numpy()[None, :]) <= 40

    found = components.connected_in_groups(members, rows, similar, tile_rows=20).collect()
    assert {r["node"]: r["class"] for r in found} == {i: 0 for i in range(1, copies + 1)} | {copies + 2: copies + 1}
    assert sum(d.groupBy().sum("partners").first()[0] for d in dealt) < 12 * copies  # all pairs of blocks: 3 * copies * copies / 20


def test_links_of_sets_dealt_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(components, "TILE_SIZE", 60)
    random.seed(4)
    sets = [sorted(random.sample(range(14), 10)) for _ in range(50)]
    rows = spark.createDataFrame([(i, 1, s) for i, s in enumerate(sets)], "id long, weight long, payload array<long>")
    members = spark.createDataFrame([(1, i, 10) for i in range(50)], "group long, id long, size long")
    links = components.links_in_groups(members, rows, chosen_path._similar_sets(0.6)).groupBy("id").sum("links").collect()
    near = [sum(len({*a} & {*b}) >= 0.6 * len({*a} | {*b}) for b in sets) - 1 for a in sets]
    assert dict(map(tuple, links)) == {i: n for i, n in enumerate(near) if n}

"""Exact duplicates, hard negatives and token alignment, against plain versions on small made-up data."""

from __future__ import annotations

import collections
import itertools
import os
import random
import re

import numpy as np
import pytest

from entitymerge.llm import alignment, negatives, refinement


def test_exact_duplicates(spark):
    random.seed(11)
    long = "x" * 300
    texts = [None, "", " \n", "a b", "ab", "a\tb ", "ba", "é é", "éé", "a b", long + "a", long + "b", long + " a", long[:-1] + "ya"]
    texts += ["".join(random.choices("ab \r", k=random.randrange(6))) for _ in range(300)] + ["same text"] * 200
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "doc_id long, text string, kept string").repartition(5)
    groups = collections.defaultdict(list)
    for k, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), k))
    want = {k: (min(g)[1], len(g), min(g)[1] == k, "old") for g in groups.values() for _, k in g}
    got = refinement.exact_duplicates(docs.withColumnRenamed("kept", "_whole"), keep=["_whole"]).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r["_whole"]) for r in got} == want and len(got) == len(texts)
    assert refinement.exact_duplicates(docs.where("false")).count() == 0
    repeated = docs.where("doc_id = 3").union(docs.where("doc_id = 3")).selectExpr("cast(null as long) doc_id", "text")
    assert [(r.keep_id, r.group_size, r.kept) for r in refinement.exact_duplicates(repeated).collect()] == [(None, 2, True)] * 2


def test_a_large_group_is_dealt_over_tasks(spark):
    rows = spark.range(4000).selectExpr("id", "if(id % 2 = 0, 'hot', cast(id as string)) AS g", "1 AS n")
    groups = rows.groupBy("g").agg({"n": "sum"}).withColumnRenamed("sum(n)", "size")
    got = refinement.with_groups(rows, groups, "g", "size", ["id"])
    assert got.count() == 4000 and got.where("size = if(g = 'hot', 2000, 1)").count() == 4000


def test_residue_products_are_exact():
    rng = np.random.default_rng(12)
    for terms, size in ((1, 5), (64, 256), (3000, 100_000)):
        a, b = (rng.integers(-size, size, (7, terms)) for _ in range(2))
        largest = int(max((a * a).sum(axis=1).max(), (b * b).sum(axis=1).max()))
        assert (negatives.residue_product(a, b, negatives.primes_for(largest)) == a @ b.T).all()
    with pytest.raises(ValueError):
        negatives.primes_for(10**17)


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ROWS_PER_CELL", 60)
    monkeypatch.setattr(negatives, "ANCHORS_PER_CELL", 10)
    rng = np.random.default_rng(13)
    vectors = rng.integers(-3, 6, (300, 4)) / 4  # coarse values, so that many scores are equal
    rows = [(k, v.tolist(), int(rng.integers(3)), 1) for k, v in enumerate(vectors)]
    odd = [(400, None, 1, 1), (410, [], 1, 1), (420, [1.0, None, 1.0, 1.0], 1, 1), (430, [float("nan")] * 4, 1, 1), (440, [1.0] * 4, None, 1),
           (450, [1.0], 1, 1), (None, [1.0] * 4, 1, 1), (0, rows[0][1], rows[0][2], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, terms int")
    q = np.floor(256 * vectors).astype(int)
    want = set()
    for a in range(0, 300, 10):
        score = q @ q[a]
        order = sorted(range(300), key=lambda k: (-score[k], k))
        for p in [k for k in order if k != a and rows[k][2] == rows[a][2]][:5]:
            hard = [k for k in order if rows[k][2] != rows[a][2] and 50 * score[p] <= 100 * score[k] <= 95 * score[p]][:3]
            want |= {(a, p, rank, k, score[p], score[k]) for rank, k in enumerate(hard, 1)}
    got = negatives.hard_negatives(table, table["vec_id"] % 10 == 0).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert negatives.hard_negatives(table.where("false"), table["vec_id"] % 10 == 0).count() == 0


# Made-up texts with characters of several bytes, odd white space, and strings that look like special tokens.
TEXTS = [
    "The cat, it's 12.50 here", "héllo  wörld 🎉 \t x\n", "１２ é １", "中文字符 测试 🎉🎉\n\n b", " ", "  a b", "a\r\n b", "x y z　 w",
    "<|endoftext|> <s> a <0x41>", "ÿ ÿ þ ø é é", "a▁b c", "", None, "The cat, it's 12.50 here", "word " * 50,
]


def test_token_alignment(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    values = alignment._byte_values()

    def plain(text):
        raw, found = (" " + (text or "")).encode(), []
        for ids, token in (
            (first.encode(" " + (text or ""), add_special_tokens=False).ids, lambda k: bytes(values[c] for c in first.id_to_token(k))),
            (second.encode(text or ""), lambda k: bytes([int(second.id_to_piece(k)[3:-1], 16)]) if second.is_byte(k)
             else second.id_to_piece(k).replace("▁", " ").encode()),
        ):
            tokens = [token(k) for k in ids]
            if not text or b"".join(tokens) != raw:
                return 0, 0, "", []
            found.append(dict(zip(itertools.accumulate(map(len, tokens)), ids)))
        groups, links, low = [], [], 0
        for cut in sorted(found[0].keys() & found[1].keys()):
            groups.append("|".join(",".join(str(k) for end, k in side.items() if low < end <= cut) for side in found))
            links.append((found[0][cut], found[1][cut]))
            low = cut
        return len(found[0]), len(found[1]), ";".join(groups), links

    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(TEXTS)], "doc_id long, text string, links string").repartition(3)
    aligned = alignment.align_tokens(docs, *files)
    want = {k: plain(t) for k, t in enumerate(TEXTS)}
    got = {r.doc_id: (r.n_a, r.n_b, r.groups, [(x >> 32, x & 0xFFFFFFFF) for x in r.links]) for r in aligned.collect()}
    assert got == want and want[10][0] == 0 < want[8][0]
    count = collections.Counter(p for w in want.values() for p in w[3])
    highest = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    weighed = {r.doc_id: (r.n_best, r.count_sum) for r in alignment.weigh_links(aligned.select("doc_id", "links")).collect()}
    assert weighed == {k: (sum(count[p] == highest[p[1]] for p in w[3]), sum(count[p] for p in w[3])) for k, w in want.items()}
    assert alignment.weigh_links(aligned.where("false")).count() == 0
    nothing = alignment.align_tokens(docs.where("doc_id = 11"), *files).first()
    assert (nothing.n_a, nothing.n_b, nothing.groups, nothing.links) == (0, 0, "", [])

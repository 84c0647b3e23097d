"""Operators on single texts: language, tokens, personal data, licences, benchmark passages.

All texts, numbers and secrets here are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from entitymerge.llm import bpe_tree, language, licences, pseudonyms, spaced_seeds, token_spans


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts, **more):
    """Texts with their places as keys, and columns whose names operators use inside."""
    rows = [(k, t, None, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


ODD = [None, "", " ", "\n\n", "1234 !!", "a", "é" * 5000]


def test_language_on_held_out_texts(spark):
    random.seed(1)
    parts = {"aa": ["the", "ing", "and", "her", "wh"], "bb": ["der", "ung", "sch", "über", "ein"]}
    rows = [(k, " ".join("".join(random.choices(parts[lang], k=2)) for _ in range(20)), lang) for k, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 60"))
    got = language.identify(docs.where("doc_id >= 60"), model, keep=["doc_id", "lang"]).collect()
    assert len(got) == 60 and all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in got)
    odd = {r.doc_id: r for r in language.identify(documents(spark, ODD), model).collect()}
    assert [odd[k].lang_pred for k in range(5)] == ["und"] * 5 and odd[6].lang_pred == "bb"
    nothing = language.train(docs.where("false"))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_code_lengths_are_those_of_probabilities():
    import numpy as np

    gram = np.array([32 << 16 | 97 << 8 | 98, 97 << 16 | 98 << 8 | 97, 98 << 16 | 97 << 8 | 97])
    model = language.compile_model(np.array(["x"], object), np.zeros(3, int), gram, np.array([3, 2, 1]), 2, 6)
    chances = np.exp2(-model.bits[:, 0].astype(float)).reshape(-1, 6).sum(axis=1)
    assert np.allclose(chances, 1, atol=1e-4)


@pytest.mark.parametrize("piece", [50, 1 << 16])
def test_encoding_equals_the_tokenizer(spark, piece):
    random.seed(2)
    texts = [*ODD, "<|endoftext|> It's 'S <|ENDOFTEXT|>x", "a\x1fb \x1f c", "Σσς ΑΣ.", *("".join(random.choices("abAB' .,é́ 12\n", k=400)) for _ in range(20)), "ab" * 900]
    got = {r.doc_id: r for r in bpe_tree.encode_and_decode(documents(spark, texts), tokenizer("word_bpe_49k.json"), piece_chars=piece).collect()}
    with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as f:
        exact = bpe_tree.load_tokenizer(f.read())
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        ids = exact.encode(text or "", add_special_tokens=False).ids
        assert (got[k].ids, got[k].decoded) == (ids, exact.decode(ids, skip_special_tokens=False)), text


def test_tokens_of_sections_add_up(spark):
    import numpy as np

    texts = [*ODD, "one two\nthree\n\n\nfour", "x\n" * 50]
    counts = token_spans.section_token_counts(
        documents(spark, texts).select("doc_id", token_spans.lines().alias("lines")), "lines", tokenizer("byte_bpe_50k.tiktoken"))
    got = {r.doc_id: (r.n, r.b) for r in counts.groupBy("doc_id").agg(F.sum("n_tokens").alias("n"), F.sum("n_bytes").alias("b")).collect()}
    with open(tokenizer("byte_bpe_50k.tiktoken"), "rb") as f:
        encoding, _ = token_spans.load_encoding(f.read(), token_spans.SPLIT_PATTERN)
    assert got == {k: (len(encoding.encode_ordinary(t or "")), len((t or "").encode())) for k, t in enumerate(texts)}
    owned, crossing = token_spans.attribute(np.array([3, 6, 8]), np.array([0, 2, 4, 8]))
    assert owned.tolist() == [1, 0, 2] and crossing.tolist() == [1, 0, 1]


def test_passages_are_found_up_to_replaced_words(spark):
    random.seed(3)
    words = [f"w{k}" for k in range(3000)]
    item = random.sample(words, 40)
    changed = list(item)
    for k in (5, 13, 22, 31):
        changed[k] = "other"
    around = " ".join(random.sample(words, 30))
    texts = [*ODD, f"{around} {' '.join(item).upper()}, {around}", f"{around} {' '.join(changed)}", around, " ".join(item[:10])]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "")], "item_id long, text string")
    got = {r.doc_id: r for r in spaced_seeds.contaminated_passages(documents(spark, texts), bench).collect()}
    assert sorted(got) == [7, 8]
    assert (got[7].item_id, got[7].first_word, got[7].n_words, got[7].n_same) == (1, 30, 40, 40)
    assert got[8].n_same == 36
    assert spaced_seeds.contaminated_passages(documents(spark, texts), bench.where("false")).count() == 0


@pytest.mark.parametrize("share", [0.6, 0.8, 1.0])
def test_every_tolerated_replacement_keeps_a_seed(share):
    for n in range(1, 21):
        masks = spaced_seeds.masks_for(n, share)
        places = [{at + k for k, used in enumerate(m) if used == "1"} for m in masks for at in range(n - len(m) + 1)]
        replaced = max(k for k in range(n + 1) if n - k >= share * n)
        if replaced <= 4:
            assert all(any(p.isdisjoint(gone) for p in places) for gone in itertools.combinations(range(n), replaced)), n


def test_short_passages_are_found_up_to_replaced_words(spark):
    items = [[f"i{n}w{k}" for k in range(n)] for n in (1, 3, 5, 7, 15, 20)]
    replaced = [(), (), (2,), (3,), (3, 7, 11), (3, 7, 11, 15)]
    texts = [" ".join(["before", *("other" if k in gone else w for k, w in enumerate(item)), "after"]) for item, gone in zip(items, replaced)]
    too_many = " ".join("other" if k in (1, 3, 7, 11) else w for k, w in enumerate(items[4]))
    bench = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    got = spaced_seeds.contaminated_passages(documents(spark, [*texts, too_many]), bench).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(k, k, 1, len(items[k]), len(items[k]) - len(replaced[k])) for k in range(6)]


def test_pseudonyms_keep_format_and_links(spark):
    text = "Call +1 (988) 555-2485 or (212) 555-0000, card 4041894974608795, born 1984-02-29, from 42.144.35.254, SSN 123-45-6789, a.b@x.org."
    clean = "Version 1.2.3.4.5, card 4041894974608796, 1984-02-30, 12:30, x = 5 @ home"
    got = [r for r in pseudonyms.pseudonymise(documents(spark, [text, text, clean, *ODD]), "k").orderBy("doc_id").collect()]
    assert got[0].text == got[1].text != text and got[0].n_pseudonyms == 7
    assert (got[2].text, got[2].n_pseudonyms) == (clean, 0) and [r.text for r in got[3:]] == ODD
    shape = [re.sub(r"\d", "9", re.sub(r"\S+@", "@", t)) for t in (text, got[0].text)]
    assert re.sub(r"[\d.]+, SSN", "", shape[0]) == re.sub(r"[\d.]+, SSN", "", shape[1])
    digits = [int(d) for d in re.search(r"card (\d+)", got[0].text)[1]]
    assert sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2]) == 10 * ((sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])) // 10)


def test_numbers_beside_cards_and_phones_change_nothing(spark):
    # All numbers are made up for the test.
    card, phone = "4041894974608795", "+1 988 555 2485"
    texts = [card, f"{card} 12/27", f"{card} 123", f"123 {card}", phone, f"{phone} 12"]
    got = [r.text for r in pseudonyms.pseudonymise(documents(spark, texts), "k").orderBy("doc_id").collect()]
    assert got[0] != card and got[1:4] == [f"{got[0]} 12/27", f"{got[0]} 123", f"123 {got[0]}"]
    assert got[4] != phone and got[5] == f"{got[4]} 12"


def test_permutation_is_one_to_one(spark):
    moved = spark.range(189 * 773).select(pseudonyms.permute(F.col("id"), 189, 773, F.lit("k")).alias("to"))
    row = moved.agg(F.countDistinct("to").alias("n"), F.min("to").alias("low"), F.max("to").alias("high")).first()
    assert tuple(row) == (189 * 773, 0, 189 * 773 - 1)


def test_licences_against_a_plain_search(spark):
    texts = [*ODD, "Under the MIT  License, mit-license! permit license", "ccby CC-BY", "the GNU General\nPublic License", "Licensed under\nthe Apache License, Version 2.0",
             "Licensed under the Apache License, Version 2.0.", "version of the apache public license 0 2 is licensed under"]
    got = {r.doc_id: r for r in licences.scan(documents(spark, texts)).collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for k, text in enumerate(texts):
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        places = sorted(i for p in licences.PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split())
        r = got[k]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), *((places[0], places[-1]) if places else (None, None))), text
    assert got[11].labels == "apache,notice:apache-2.0" and got[10].labels == "apache,notice:apache-2.0"
    assert got[12].base_labels == "" and got[12].labels == "notice:apache-2.0" and got[12].score == 1


def test_notices_run_across_lines_but_not_across_texts(spark):
    bsd, mit = licences.TEMPLATES["notice:bsd"].split(" "), licences.TEMPLATES["notice:mit-permission"].split(" ")
    wrapped = ["\n * ".join(" ".join(t[k : k + 6]) for k in range(0, len(t), 6)) for t in (bsd, mit)]
    scattered = " ".join(w + " filler" * 40 for w in bsd)
    got = licences.scan(documents(spark, [f"x {wrapped[0]} y", "pad " * 200 + wrapped[1], scattered])).orderBy("doc_id").collect()
    assert [(r.labels, r.score) for r in got] == [("notice:bsd", 1), ("notice:mit-permission", 1), ("", 0)]

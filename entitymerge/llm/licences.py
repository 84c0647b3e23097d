"""Licence notices in texts, by phrases and by an exact set-similarity join.

Phrases: places where the words of a known phrase stand one after another.

Join: a text holds a template if at least ``threshold`` of the template's
distinct words are in some window of words, twice as long as the template, so
line ends do not matter and a few words may stand between.  Words are ordered
by how many documents of the whole corpus have them, rarest first.  To reach
the threshold a window must hold one of the template's first few words in this
order (prefix filter), and enough of its words must stand around that word
(length filter).  Only what passes is compared window by window, so the result
is exact.

Everything is a column expression, so texts never leave the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of ASCII letters and digits and of anything outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening words of common licence notices.
TEMPLATES = {
    "notice:apache-2.0": "licensed under the apache license version 2 0",
    "notice:cc-by-nc-4.0": "licensed under cc by nc 4 0",
    "notice:cc-by-sa-4.0": "licensed under cc by sa 4 0",
    "notice:gpl-3.0": "licensed under the gnu general public license version 3",
    "notice:gpl-redistribute": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "notice:mit": "released under the mit license",
    "notice:mit-permission": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "notice:bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "notice:mpl-2.0": "this source code form is subject to the terms of the mozilla public license v 2 0",
}


def _split_words(text: Column) -> Column:
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.split(lower, f"{NO_WORD}+")


def words(text: Column) -> Column:
    """The text's words with A-Z in lower case."""
    return F.filter(_split_words(text), lambda w: w != "")


def count_words(text: Column) -> Column:
    """Number of words; splitting also gives an empty string at an end that is no word."""
    ends = [F.substring(text, at, 1).rlike(NO_WORD).cast("int") for at in (1, -1)]
    return F.when(F.length(text) > 0, F.size(F.split(text, f"{NO_WORD}+")) - ends[0] - ends[1]).otherwise(0).cast("long")


def _any_of(terms: list[str]) -> str:
    """Pattern for any of the terms as whole words, whatever their case and what stands between."""
    return f"(?i)(?<!{WORD})(?:" + "|".join(sorted(t.replace(" ", f"{NO_WORD}+") for t in terms)) + f")(?!{WORD})"


def _places(found: Column, phrase: str) -> Column:
    """Where the phrase's words stand in an array of words."""
    parts = phrase.split(" ")

    def here(_: Column, i: Column) -> Column:
        hit = F.lit(True)
        for k, part in enumerate(parts):
            hit = hit & F.coalesce(F.get(found, i + k) == part, F.lit(False))
        return hit

    return F.filter(F.transform(found, lambda w, i: F.when(w == parts[0], i).otherwise(-1)), lambda i: (i >= 0) & here(i, i))


def _word_ranks(documents: DataFrame, templates: dict[str, str]) -> dict[str, int]:
    """Template words by the number of documents that have them, rarest first; ties by alphabet."""
    vocabulary = sorted({w for t in templates.values() for w in t.split(" ")})
    seen = F.array_intersect(_split_words(F.col("text")), F.array(*map(F.lit, vocabulary)))
    counts = {r["word"]: r["count"] for r in documents.select(F.explode(seen).alias("word")).groupBy("word").count().collect()}
    return {w: k for k, w in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}


def template_notices(
    documents: DataFrame, templates: dict[str, str] = TEMPLATES, threshold: float = 0.9, *, key: str = "doc_id",
) -> DataFrame:
    """Templates of which some window of a ``text`` holds ``threshold`` of the words.

    Returns ``key``, ``template`` and ``containment``, one row for each place
    of a word that is rare for the template, with the best window around it.
    What reaches the driver and is sent to all tasks is bounded by the words
    of ``templates``.
    """
    rank = _word_ranks(documents, templates)
    table, rare = [], set()
    for name, template in templates.items():
        ordered = sorted(set(template.split(" ")), key=rank.get)
        need = math.ceil(threshold * len(ordered) - 1e-9)
        for word in ordered[: len(ordered) - need + 1]:
            rare.add(word)
            table.append(F.struct(
                F.lit(word).alias("_word"), F.lit(name).alias("template"), F.lit(need).alias("_need"),
                F.lit(2 * len(template.split(" "))).alias("_width"), F.array(*map(F.lit, ordered)).alias("_set")))
    prefixes = documents.sparkSession.range(1).select(F.inline(F.array(*table)))
    reach = 2 * max(len(t.split(" ")) for t in templates.values()) - 1

    def around(i: Column) -> Column:
        """The word at ``i`` (from 0), how many words before it are kept, and the words around it."""
        before = F.least(i, F.lit(reach))
        return F.struct(F.get("_all", i).alias("_word"), before.alias("_before"), F.slice("_all", i - before + 1, before + reach + 1).alias("_near"))

    rare_words = F.array(*map(F.lit, sorted(rare)))
    texts = documents.where(F.col("text").rlike(_any_of(sorted(rare)))).select(key, words(F.col("text")).alias("_all"))
    at = F.filter(F.transform("_all", lambda w, i: F.when(F.array_contains(rare_words, w), i).otherwise(-1)), lambda i: i >= 0)
    places = texts.select(key, F.inline(F.transform(at, around)))
    first = F.greatest(F.col("_before") - F.col("_width") + 1, F.lit(0))
    pairs = places.join(F.broadcast(prefixes), "_word").select(
        key, "template", "_need", "_width", "_set", F.slice("_near", first + 1, F.col("_before") - first + F.col("_width")).alias("_near"))
    near = pairs.where(F.size(F.array_intersect("_near", "_set")) >= F.col("_need"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("_near") - F.col("_width") + 1, F.lit(1)))
    shared = F.array_max(F.transform(starts, lambda i: F.size(F.array_intersect(F.slice("_near", i, F.col("_width")), F.col("_set")))))
    return near.select(key, "template", "_need", "_set", shared.alias("_shared")).where("_shared >= _need").select(
        key, "template", (F.col("_shared") / F.size("_set")).alias("containment"))


def scan(documents: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES, *, key: str = "doc_id") -> DataFrame:
    """Licence phrases and notices of every whole ``text``, one row per document.

    Returns ``key``, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start, null
    without any), ``base_labels`` and ``labels`` (those of phrases, and those
    with the templates' names; distinct, sorted, joined by commas) and
    ``score`` (1 with a phrase, else the best containment, else 0).  A null
    text has no words.  ``key`` must be unique.
    """
    rows = documents.select(key, "text")
    hit = F.coalesce(F.col("text").rlike(_any_of(list(phrases))), F.lit(False))
    counted = rows.select(
        key, count_words(F.col("text")).alias("n_words"),
        F.when(hit, words(F.col("text"))).alias("_words"))
    places = counted.select(key, "n_words", *[F.coalesce(_places(F.col("_words"), p), F.array()).cast("array<long>").alias(f"_p{k}") for k, p in enumerate(phrases)])
    every = F.concat(*[F.col(f"_p{k}") for k in range(len(phrases))])
    labels = F.array_compact(F.array(*[F.when(F.size(f"_p{k}") > 0, label) for k, label in enumerate(phrases.values())]))
    base = places.select(
        key, "n_words", F.size(every).cast("long").alias("n_base"), F.array_min(every).alias("first_word"),
        F.array_max(every).alias("last_word"), F.array_sort(F.array_distinct(labels)).alias("_base"))
    notices = template_notices(rows.where("text IS NOT NULL"), templates, key=key).groupBy(key).agg(
        F.collect_set("template").alias("_notices"), F.max("containment").alias("_best"))
    both = F.array_union("_base", F.coalesce("_notices", F.array().cast("array<string>")))
    return base.join(notices, key, "left").select(
        key, "n_words", "n_base", "first_word", "last_word", F.array_join("_base", ",").alias("base_labels"),
        F.array_join(F.array_sort(both), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("_best", F.lit(0.0))).alias("score"))

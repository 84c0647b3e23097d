"""Similarity join of documents on their word shingles by chosen paths.

A document's set of shingles is first reduced to a fixed number of tokens (the
minimum of each of several hash functions, so two sets share a token with the
probability of their Jaccard similarity).  A run then splits all sets
recursively: each node of the recursion samples a few token places at random
and sends every set to the child named by its token there.  Sets at or above
the threshold stay together on at least one path with a known probability,
others part quickly.  The sets in a leaf are compared with each other.  Runs
repeat until the target recall is reached for pairs at the threshold.

Leaves compare short forms of the tokens.  What is linked so forms loose
classes, within which all pairs of whole shingle sets are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitymerge.llm.components import class_members, connected_in_groups, link_summary, links_in_groups
from entitymerge.llm.text_arrays import blocks, mix, shingle_hashes, word_hashes
from entitymerge.session import checkpoint_dir

TOKENS, DEPTH = 64, 3
_random = np.random.default_rng(5)
_SCALE = _random.integers(1, 2**63, TOKENS, dtype=np.uint64) | np.uint64(1)
_SHIFT = _random.integers(0, 2**63, TOKENS, dtype=np.uint64)


def runs_for(recall: float, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``.

    Such a pair keeps one common child per node on average, so the chance to
    meet in a leaf is that of a critical branching process to live ``depth`` steps.
    """
    alive = 1.0
    for _ in range(depth):
        alive = 1 - math.exp(-alive)
    return math.ceil(math.log(1 - recall) / math.log(1 - alive))


def _tokens(width: int):
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, byte_at in blocks(batch.column(1)):
                words, _, _, at = word_hashes(data, byte_at)
                full = np.flatnonzero(np.diff(at))
                if not len(full):
                    continue
                shingles, shingle_at = shingle_hashes(words, at, width)
                starts = shingle_at[full]
                tokens = np.empty((len(full), TOKENS), np.uint32)
                for k in range(TOKENS):
                    value = ((shingles * _SCALE[k] + _SHIFT[k]) >> np.uint64(32)).astype(np.uint32)
                    tokens[:, k] = np.minimum.reduceat(value, starts)
                place = (np.arange(len(words)) - np.repeat(at[:-1], np.diff(at))).astype(np.uint64)
                whole = np.add.reduceat(mix(words + mix(place + np.uint64(1))), at[full])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + full)), pa.array(whole.view(np.int64)), pa.array(np.diff(at)[full]),
                     pa.array([t.tobytes() for t in tokens], pa.binary())], ["id", "same", "n_words", "tokens"])

    return reduce


def leaves(tokens: np.ndarray, runs: int, threshold: float, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """Row and number of every leaf that each row of ``tokens`` reaches."""
    row = np.repeat(np.arange(len(tokens)), runs)
    node = np.tile(mix(np.arange(1, runs + 1, dtype=np.uint64)), len(tokens))
    sampled = np.uint64(2**64 / (threshold * TOKENS))
    places = mix(np.arange(TOKENS, dtype=np.uint64) + np.uint64(1 << 40))
    for _ in range(depth):
        at, place = np.nonzero(mix(node[:, None] ^ places[None, :]) < sampled)
        row = row[at]
        node = mix(mix(node[at] + places[place]) ^ tokens[row, place].astype(np.uint64))
    return row, node


def _leaves(runs: int, threshold: float):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                tokens = np.frombuffer(b"".join(part.column(1).to_pylist()), np.uint32).reshape(-1, TOKENS)
                row, node = leaves(tokens, runs, threshold)
                order = np.lexsort((node, row))  # each leaf once for every row
                row, node = row[order], node[order]
                new = np.r_[True, (row[1:] != row[:-1]) | (node[1:] != node[:-1])][:len(row)]
                row, node = row[new], node[new]
                yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), part.column(0).take(pa.array(row))], ["group", "id"])

    return split


def different_groups(members: DataFrame) -> DataFrame:
    """``members`` without groups of one row, and of groups with the same rows only one.

    Near copies meet again in many leaves.  Groups are told apart by their
    size and two 64-bit hashes over their rows.
    """
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = members.join(sizes.select("group"), "group", "left_semi").checkpoint()
    rows = [F.bit_xor(F.xxhash64("id", F.lit(i))).alias(f"rows_{i}") for i in (1, 2)]
    first = shared.groupBy("group").agg(F.count(F.lit(1)).alias("n"), *rows).groupBy("n", "rows_1", "rows_2").agg(F.min("group").alias("group"))
    return shared.join(first.select("group"), "group", "left_semi")


def _short_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, TOKENS).astype(np.uint8)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.ones(len(batch), np.int64)), pa.array([t.tobytes() for t in tokens], pa.binary())], ["id", "weight", "payload"])


def _similar_short(least: float):
    def similar(a: pa.Array, b: pa.Array) -> np.ndarray:
        x, y = (np.frombuffer(b"".join(v.to_pylist()), np.uint8).reshape(-1, TOKENS) for v in (a, b))
        if len(a) * len(b) < 1000:
            return np.count_nonzero(x[:, None, :] == y[None, :, :], axis=2) >= least * TOKENS
        common = np.zeros((len(a), len(b)), np.uint8)
        for ours, theirs in zip(x.T.copy(), y.T.copy()):  # one token at a time, which keeps the table of pairs small
            common += ours[:, None] == theirs[None, :]
        return common >= least * TOKENS

    return similar


def _shingle_sets(width: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, byte_at in blocks(batch.column(1)):
                words, _, _, at = word_hashes(data, byte_at)
                shingles, at = shingle_hashes(words, at, width)
                distinct = [np.unique(shingles[a:b]).view(np.int64) for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), batch.column(2).slice(row, end - row), pa.array(distinct, pa.list_(pa.int64()))],
                    ["id", "weight", "payload"])

    return sets


def _similar_sets(least: float):
    def similar(a: pa.Array, b: pa.Array) -> np.ndarray:
        sizes = [pa.compute.list_value_length(v).to_numpy() for v in (a, b)]
        values, number = np.unique(np.concatenate([v.flatten().to_numpy() for v in (a, b)]), return_inverse=True)
        owner = [np.repeat(np.arange(len(n)), n) for n in sizes]
        number = np.split(number, [len(owner[0])])
        # Only shingles of both sides can be common.
        shared = np.logical_and(*[np.bincount(n, minlength=len(values)) > (a is b) for n in number])
        owner = [own[shared[n]] for own, n in zip(owner, number)]
        number = [(np.cumsum(shared) - 1)[n[shared[n]]] for n in number]
        width = int(shared.sum())
        common = np.zeros((len(a), len(b)), np.float32)
        for low in range(0, width, 2048):
            sides = []
            for own, n, size in zip(owner, number, sizes):
                here = (n >= low) & (n < low + 2048)
                side = np.zeros((len(size), min(2048, width - low)), np.float32)
                side[own[here], n[here] - low] = 1
                sides.append(side)
            common += sides[0] @ sides[1].T
        return common >= least * (sizes[0][:, None] + sizes[1][None, :] - common) - 1e-3

    return similar


def similar_documents(
    documents: DataFrame, *, key: str = "doc_id", width: int = 5, threshold: float = 0.8, recall: float = 0.999,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of ``threshold``.

    Returns one row per document: ``key``, ``n_links`` (other documents linked
    to it), ``class_id`` (smallest key reachable by links) and ``kept`` (it is
    that key).  Words are compared without case and punctuation.  A text of
    fewer than ``width`` words has one shingle of all its words.  A text
    without words, or null, is linked to nothing, and neither is a row
    without a key.  Equal texts are compared once and all count.  Keys are
    unique integers.
    """
    checkpoint_dir(documents.sparkSession)
    docs = documents.select(F.col(key).cast("long").alias("id"), "text")
    reduced = docs.where("id IS NOT NULL AND text IS NOT NULL").mapInArrow(
        _tokens(width), "id long, same long, n_words long, tokens binary").checkpoint()
    copies = reduced.groupBy("same", "n_words").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.min_by("tokens", "id").alias("tokens"))
    distinct = copies.select(F.col("first").alias("id"), "tokens")

    met = distinct.mapInArrow(_leaves(runs_for(recall), threshold), "group long, id long").checkpoint()
    short = distinct.mapInArrow(_short_forms, "id long, weight long, payload binary")
    loose = connected_in_groups(different_groups(met), short, _similar_short(threshold - 0.2))
    sized = copies.select(F.col("first").alias("id"), F.col("copies").alias("weight"), F.col("n_words").alias("size"))
    members = class_members(loose).join(sized.select("id", "size"), "id").checkpoint()
    weights = sized.select("id", "weight").join(members.select("id"), "id", "left_semi")
    sets = docs.join(weights, "id").select("id", "text", "weight").mapInArrow(_shingle_sets(width), "id long, weight long, payload array<long>")
    links = link_summary(links_in_groups(members, sets, _similar_sets(threshold)))

    summary = copies.join(links, F.col("first") == F.col("id"), "left").select(
        "same", "n_words", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("class", "first").alias("class"))
    linked = reduced.select("id", "same", "n_words").join(summary, ["same", "n_words"]).select("id", "n_links", "class").where("n_links > 0")
    component = F.coalesce("class", "id")
    return docs.select("id").join(linked, "id", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("class_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))

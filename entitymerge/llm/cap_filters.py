"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector passes it if it lies in the cap around that
direction.  Similar vectors pass common filters.  Directions are the words of
a product code: the coordinates are dealt into parts, each part has a small
codebook, and a filter picks one word for each part.  A vector's score with a
filter is the sum of its scores with the words, so all filters above the
threshold are listed by extending the best words part by part, without
trying every filter.

Vectors that meet in a filter are compared by a short form of 1 byte for each
coordinate.  What is linked so forms loose classes, within which all pairs
are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitymerge.llm.components import class_members, connected_in_groups, link_summary, links_in_groups

PARTS, WORDS, CODES = 3, 24, 12
#: Least score of a vector with a direction, in standard deviations over random directions.
CAP = 3.2


@lru_cache(maxsize=64)
def codebook(dimension: int, code: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Order of the coordinates and the words of each part; the same in every task."""
    random = np.random.default_rng([dimension, code])
    order = random.permutation(dimension)
    sizes = [len(p) for p in np.array_split(order, min(PARTS, dimension))]
    return order, [random.standard_normal((size, WORDS)) for size in sizes]


def passed_filters(unit: np.ndarray, code: int, cap: float = CAP) -> tuple[np.ndarray, np.ndarray]:
    """Row and filter number of every cap that holds a row of ``unit``, and each row's best filter."""
    order, books = codebook(unit.shape[1], code)
    parts = np.split(unit[:, order], np.cumsum([len(b) for b in books])[:-1], axis=1)
    scores = [p @ b for p, b in zip(parts, books)]
    best = [s.max(axis=1) for s in scores]
    rest = [sum(best[k + 1 :], np.zeros(len(unit))) for k in range(len(scores))]
    row, number, total = np.arange(len(unit)), np.zeros(len(unit), np.int64), np.zeros(len(unit))
    for score, left in zip(scores, rest):
        sums = total[:, None] + score[row]
        at, word = np.nonzero(sums + left[row][:, None] >= np.minimum(cap, sum(best))[row][:, None] - 1e-9)
        row, number, total = row[at], number[at] * WORDS + word, sums[at, word]
    return row, number


def _matrix(vectors: pa.Array, kind: type) -> np.ndarray:
    return np.asarray(vectors.flatten().to_numpy(zero_copy_only=False), kind).reshape(len(vectors), -1)


def _by_dimension(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and unit vectors of each dimension in a batch."""
    ids, vectors = batch.column(0).to_numpy(), batch.column(1)
    sizes = pa.compute.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        x = _matrix(vectors.take(pa.array(own)), np.float64)
        x = x / np.abs(x).max(axis=1, keepdims=True)
        yield ids[own], x / np.linalg.norm(x, axis=1, keepdims=True)


def _filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 2000):
            for ids, unit in _by_dimension(batch.slice(start, 2000)):
                for code in range(CODES):
                    row, number = passed_filters(unit, code)
                    group = (number * CODES + code) * 100_003 + unit.shape[1]
                    yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(ids[row])], ["group", "id"])


def _short_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, unit in _by_dimension(batch):
            short = np.rint(unit / np.abs(unit).max(axis=1, keepdims=True) * 127).astype(np.int8)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(np.ones(len(ids), np.int64)), pa.array([r.tobytes() for r in short], pa.binary())], ["id", "weight", "payload"])


def _similar_short(least: float):
    def similar(a: pa.Array, b: pa.Array) -> np.ndarray:
        x, y = (np.frombuffer(b"".join(v.to_pylist()), np.int8).reshape(len(v), -1).astype(np.float32) for v in (a, b))
        x, y = x / np.linalg.norm(x, axis=1, keepdims=True), y / np.linalg.norm(y, axis=1, keepdims=True)
        return x @ y.T >= least

    return similar


def _similar(least: float):
    def similar(a: pa.Array, b: pa.Array) -> np.ndarray:
        x, y = (_matrix(v, np.float64) for v in (a, b))
        x, y = (v / np.abs(v).max(axis=1, keepdims=True) for v in (x, y))
        return (x @ y.T) / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)) >= least

    return similar


def near_duplicates(vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding", least: float = 0.9) -> DataFrame:
    """Link vectors of cosine ``least`` or more.

    Returns one row per input row: ``key``, ``n_links`` (other vectors linked
    to it), ``component_id`` (smallest key reachable by links, its own
    included) and ``kept`` (it is that key).  A vector that is null, empty or
    zero, or holds null or non-finite components, is linked to nothing, and
    so are vectors of different dimensions and rows without a key.  Equal
    vectors are compared once and all count.  Keys are unique integers.
    """
    bad = F.exists("_v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = F.col("id").isNotNull() & (F.size("_v") > 0) & ~bad & F.exists("_v", lambda x: x != 0)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("_v")).withColumn("_ok", F.coalesce(valid, F.lit(False)))
    same = [F.xxhash64("_v").alias("_h1"), F.hash("_v").alias("_h2")]
    copies = rows.where("_ok").groupBy(*same).agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.min_by("_v", "id").alias("_v"))
    distinct = copies.select(F.col("first").alias("id"), "_v")

    met = distinct.mapInArrow(_filters, "group long, id long")
    short = distinct.mapInArrow(_short_forms, "id long, weight long, payload binary")
    loose = connected_in_groups(met, short, _similar_short(least - 0.03))
    exact = copies.select(F.col("first").alias("id"), F.col("copies").alias("weight"), F.col("_v").alias("payload"))
    links = link_summary(links_in_groups(class_members(loose), exact, _similar(least)))

    summary = copies.join(links, F.col("first") == F.col("id"), "left").select(
        "_h1", "_h2", "first", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("class", "first").alias("class"))
    keyed = rows.select("id", *[F.when(F.col("_ok"), h).alias(n) for h, n in zip((F.xxhash64("_v"), F.hash("_v")), ("_h1", "_h2"))])
    component = F.coalesce("class", "id")
    return keyed.join(summary, ["_h1", "_h2"], "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))

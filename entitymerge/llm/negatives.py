"""Hard negatives by exact integer scores from float32 matrix products.

A float32 product of whole numbers is exact only while sums stay below 2**24,
too little for real scores.  So vectors are reduced modulo several small
primes, one float32 product is made for each prime, and the Chinese remainder
theorem puts the exact signed score together.  The number of primes follows
from the longest vector, so no score can leave the range.

Anchors meet all rows in a grid: anchors are dealt into blocks, rows into
blocks, and each cell is one task's group of bounded size.  A cell returns
only its best rows per anchor; windows over the cells' results make the final
choice.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entitymerge.session import checkpoint_dir

#: Pairwise coprime moduli; residues lie between -125 and 125.
PRIMES = (251, 241, 239, 233, 229, 227, 223)
#: Terms of a product that float32 sums exactly: 125 * 125 * 1,073 < 2**24.
EXACT_TERMS = 1024
#: Vectors and anchors of one cell.
ROWS_PER_CELL, ANCHORS_PER_CELL = 8192, 512


def primes_for(largest: int) -> tuple[int, ...]:
    """As many primes as scores between ``-largest`` and ``largest`` need."""
    for n in range(1, len(PRIMES) + 1):
        if math.prod(PRIMES[:n]) > 2 * largest:
            return PRIMES[:n]
    raise ValueError(f"scores up to {largest} are too large to be exact")


def residue_product(a: np.ndarray, b: np.ndarray, primes: tuple[int, ...]) -> np.ndarray:
    """Exact ``a @ b.T`` of int64 matrices whose results lie within half the product of ``primes``."""
    total, unit = np.zeros((len(a), len(b)), np.int64), 1
    for p in primes:
        x, y = (((m + p // 2) % p - p // 2).astype(np.float32) for m in (a, b))
        found = np.zeros(total.shape, np.int64)
        for k in range(0, a.shape[1], EXACT_TERMS):
            found += (x[:, k : k + EXACT_TERMS] @ y[:, k : k + EXACT_TERMS].T).astype(np.int64)
        # Mixed radix: the next digit makes the total agree modulo p as well.
        total += (found - total) % p * pow(unit, -1, p) % p * unit
        unit *= p
    return np.where(total > unit // 2, total - unit, total)


def _best(scores: np.ndarray, allowed: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``n`` highest allowed scores of each row; earlier columns win ties."""
    width = scores.shape[1]
    order = np.where(allowed, scores, np.iinfo(np.int64).min)
    if width > n:
        limit = np.partition(order, width - n, axis=1)[:, width - n, None]
        above, equal = allowed & (order > limit), allowed & (order == limit)
        allowed = above | (equal & (np.cumsum(equal, axis=1) <= n - above.sum(axis=1, keepdims=True)))
    row, column = np.nonzero(allowed)
    by = np.lexsort((column, -scores[row, column], row))
    by = by[np.arange(len(by)) - np.searchsorted(row, row) < n]
    return row[by], column[by]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _positives(primes: tuple[int, ...], n: int):
    def choose(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(anchors) or not len(rows):
            return pa.table({c: pa.array([], pa.int64()) for c in ("anchor_id", "positive_id", "positive_score")})
        rows = rows.sort_by("id")
        a, b = anchors["id"].to_numpy(), rows["id"].to_numpy()
        scores = residue_product(_matrix(anchors["q"]), _matrix(rows["q"]), primes)
        i, j = _best(scores, a[:, None] != b[None, :], n)
        return pa.table({"anchor_id": a[i], "positive_id": b[j], "positive_score": scores[i, j]})

    return choose


def _negatives(primes: tuple[int, ...], n: int, low: int, high: int):
    names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")

    def choose(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [pa.table({c: pa.array([], pa.int64()) for c in names})]
        if len(anchors) and len(rows):
            rows = rows.sort_by("id")
            ids = rows["id"].to_numpy()
            scores = residue_product(_matrix(anchors["q"]), _matrix(rows["q"]), primes)
            other = anchors["label"].to_numpy()[:, None] != rows["label"].to_numpy()[None, :]
            positives = anchors["positives"].combine_chunks()
            owner = np.repeat(np.arange(len(anchors)), np.diff(positives.offsets.to_numpy()))
            place = np.arange(len(owner)) - np.searchsorted(owner, owner)
            positive_ids, positive_scores = (f.to_numpy() for f in positives.flatten().flatten())
            for k in range(int(place.max(initial=-1)) + 1):
                at = np.flatnonzero(place == k)
                who, base = owner[at], positive_scores[at]
                # Whole-number bounds of low% and high% of the positive's score.
                least, most = -(-low * base // 100), high * base // 100
                i, j = _best(scores[who], other[who] & (scores[who] >= least[:, None]) & (scores[who] <= most[:, None]), n)
                columns = anchors["id"].to_numpy()[who[i]], positive_ids[at[i]], base[i], ids[j], scores[who[i], j]
                found.append(pa.table(dict(zip(names, columns))))
        return pa.concat_tables(found)

    return choose


def _grid(anchors: DataFrame, rows: DataFrame, by: list[str], cells: tuple[int, int], choose: Callable, schema: str) -> DataFrame:
    """Run ``choose`` on every pair of an anchor block and a row block with equal ``by``."""
    def block(n: int, name: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(name)

    def copies(n: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    on = [*by, "a_block", "r_block"]
    left = anchors.select("*", block(cells[0], "a_block"), copies(cells[1], "r_block"))
    right = rows.select(*[F.col(c).alias(c) for c in rows.columns], copies(cells[0], "a_block"), block(cells[1], "r_block"))
    return left.groupBy(*on).cogroup(right.groupBy(*on)).applyInArrow(choose, schema)


def _first(found: DataFrame, by: list[str], score: str, tie: str, n: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.col(score).desc(), tie)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, *, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    scale: int = 256, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
) -> DataFrame:
    """For each anchor and each of its closest rows of the same label, the closest rows of other labels that are not too close.

    Components become ``floor(scale * x)``; a score is the whole-number inner
    product with the anchor.  An anchor's positives are its ``positives``
    best other rows of the same label.  For each, the ``negatives`` best rows
    of other labels score between ``low`` and ``high`` percent of it.  Ties go
    to the smaller key.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from
    1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without a key, label or vector, with an empty vector, or with a
    component that is null or not finite take no part.  Only vectors of equal length are
    compared.  Of rows that repeat a key, the one with the smallest label,
    then vector, takes part.  An empty table gives no rows.  Vectors so long
    that a score could pass 1.9e16 raise an error.
    """
    checkpoint_dir(vectors.sparkSession)
    exact = F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")))
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0) & finite
    rows = vectors.where(usable).select(
        F.col(key).cast("long").alias("id"), F.struct(F.col(label).cast("long").alias("label"), exact.alias("q")).alias("row"), is_anchor.alias("anchor"),
    ).groupBy("id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor")).select(
        "id", "row.label", "row.q", F.size("row.q").alias("terms"), F.coalesce("anchor", F.lit(False)).alias("anchor")).checkpoint()
    norm = F.aggregate("q", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    total = rows.agg(F.count(F.lit(1)), F.count_if("anchor"), F.max(norm)).first()
    primes = primes_for(int((total[2] or 0) * 1.000001) + 1)
    cells = (max(1, -(-total[1] // ANCHORS_PER_CELL)), max(1, -(-total[0] // ROWS_PER_CELL)))
    rows, anchors = rows.drop("anchor"), rows.where("anchor").drop("anchor")

    close = _first(
        _grid(anchors, rows, ["terms", "label"], cells, _positives(primes, positives), "anchor_id long, positive_id long, positive_score long"),
        ["anchor_id"], "positive_score", "positive_id", positives)
    chosen = close.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = _grid(
        anchors.join(chosen, "id"), rows, ["terms"], cells, _negatives(primes, negatives, low, high),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

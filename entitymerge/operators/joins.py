"""Equi-joins that stay balanced when a few keys hold a large share of rows.

A shared platform domain can put a large part of all rows under one join key,
and full outer joins are never split by Spark itself.  :func:`skew_join`
counts the keys of both sides (counts combine inside each task, so counting is
not skewed) and calls a key hot by the number of rows that it will produce.

The rows of a hot key form a grid: those of the left side are dealt into
rows of the grid, those of the right side into columns, and each is copied to
all cells of its row or column.  Each pair of rows meets in one cell, and no
task holds a whole key.  A copy that finds no partner in its cell would look
unmatched; it is dropped, because a key that both sides have matches every one
of its rows in some cell.  Rows with a null key match nothing and are dealt
out evenly.

The same plan runs at every size; without hot keys, adaptive execution finds
their table empty and reduces it to the plain join.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Joined rows of one key from which it is dealt over several tasks.
DEFAULT_HOT_ROWS = 1_000_000
#: Column that says how many rows a row stands for, in tables that are only counted.
ROWS = "__rows"
_NULL_PARTS = 997
_HOW = {"inner", "left", "full"}


def hot_key_rows(spark: SparkSession) -> int:
    """Joined rows of one key from which this session deals it over several tasks."""
    return int(spark.conf.get("entitymerge.skew.hotKeyRows", str(DEFAULT_HOT_ROWS)))


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def _hot_keys(left: DataFrame, left_on: list[str], right: DataFrame, right_on: list[str], hot_rows: int) -> DataFrame:
    """Keys that produce ``hot_rows`` rows, with the parts of each side and whether both have it."""
    names = [f"__k{i}" for i in range(len(left_on))]

    def keys(df: DataFrame, on: list[str], is_left: bool) -> DataFrame:
        sides = (_rows(df), F.lit(0)) if is_left else (F.lit(0), _rows(df))
        return df.select(*[F.col(c).alias(n) for c, n in zip(on, names)], *[n.cast("long").alias(s) for n, s in zip(sides, ("__l", "__r"))])

    counts = keys(left, left_on, True).unionByName(keys(right, right_on, False)).where(_all([F.col(n).isNotNull() for n in names])).groupBy(
        *names).agg(F.sum("__l").alias("__l"), F.sum("__r").alias("__r"))
    side = math.isqrt(hot_rows)
    parts = [F.greatest(F.lit(1), F.ceil(F.col(c) / side)).cast("int").alias(n) for c, n in (("__l", "__nl"), ("__r", "__nr"))]
    made = F.greatest("__l", F.lit(1)) * F.greatest("__r", F.lit(1))
    return counts.where(made >= hot_rows).select(*names, *parts, ((F.col("__l") > 0) & (F.col("__r") > 0)).alias("__both"))


def _rows(df: DataFrame) -> Column:
    return F.col(ROWS) if ROWS in df.columns else F.lit(1)


def rows_after_join(left: DataFrame, left_on: list[str], right: DataFrame, right_on: list[str], by: list[str]) -> DataFrame:
    """How many rows the rows of ``left`` become in a left or full join, for each value of its columns ``by``.

    Both sides are reduced to counts before they meet, so this costs far less
    than the join.  The result can stand in for the joined table where the
    next join counts its keys.
    """
    ours = left.groupBy(*dict.fromkeys([*left_on, *by])).agg(F.sum(_rows(left)).alias("__ours"))
    theirs = right.groupBy(*[F.col(c).alias(f"__m{i}") for i, c in enumerate(right_on)]).agg(F.sum(_rows(right)).alias("__theirs"))
    met = ours.join(theirs, _all([F.col(c) == F.col(f"__m{i}") for i, c in enumerate(left_on)]), "left")
    return met.groupBy(*by).agg(F.sum(F.col("__ours") * F.coalesce("__theirs", F.lit(1))).alias(ROWS))


def skew_join(
    left: DataFrame,
    right: DataFrame,
    left_on: list[str],
    right_on: list[str],
    how: str = "inner",
    *,
    hot_rows: int | None = None,
    left_keys_from: DataFrame | None = None,
    right_keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join on ``left_on[i] = right_on[i]``; the result equals the plain join.

    Column names of the two inputs must be disjoint.  NULL never matches.
    ``how`` is ``inner``, ``left`` or ``full``.  ``left_keys_from`` and
    ``right_keys_from`` can name DataFrames that stand in for the sides when
    keys are counted, with a column :data:`ROWS` if a row stands for several;
    for a full join they must have exactly the keys of their sides.
    """
    if how not in _HOW:
        raise ValueError(f"unsupported join type {how!r}")
    if len(left_on) != len(right_on) or not left_on:
        raise ValueError("join keys must be non-empty and of equal length")
    clash = set(left.columns) & set(right.columns)
    if clash:
        raise ValueError(f"join inputs share column names: {sorted(clash)}")
    hot_rows = hot_rows or hot_key_rows(left.sparkSession)
    hot = _hot_keys(
        left if left_keys_from is None else left_keys_from, left_on, right if right_keys_from is None else right_keys_from, right_on, hot_rows)

    def dealt(df: DataFrame, on: list[str], s: str) -> DataFrame:
        own, other = ("__nl", "__nr") if s == "l" else ("__nr", "__nl")
        # A hot key has thousands of rows, so there are few; broadcasting them spares a shuffle of all rows.
        tagged = df.join(F.broadcast(hot), _all([F.col(k) == F.col(f"__k{i}") for i, k in enumerate(on)]), "left")
        null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in on])
        parts = F.when(null_key, _NULL_PARTS).otherwise(F.coalesce(F.col(own), F.lit(1)))
        part = F.pmod(F.xxhash64(*df.columns), parts).cast("int").alias(f"__own{s}")
        copies = F.explode(F.sequence(F.lit(0), F.coalesce(F.col(other), F.lit(1)) - 1)).alias(f"__other{s}")
        return tagged.select(*df.columns, part, copies, F.coalesce("__both", F.lit(False)).alias(f"__both{s}"))

    on = [F.col(a) == F.col(b) for a, b in zip(left_on, right_on)]
    cells = [F.col("__ownl") == F.col("__otherr"), F.col("__otherl") == F.col("__ownr")]
    joined = dealt(left, left_on, "l").join(dealt(right, right_on, "r"), _all(on + cells), how)
    if how != "inner":
        alone = (F.col("__bothl") & F.col("__ownr").isNull()) | (F.col("__bothr") & F.col("__ownl").isNull())
        joined = joined.where(~F.coalesce(alone, F.lit(False)))
    return joined.select(*left.columns, *right.columns)

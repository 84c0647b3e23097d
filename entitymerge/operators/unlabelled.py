"""Match weights learned without labels: how strongly agreement in each field speaks for the same business.

The model is that of record linkage after Fellegi and Sunter.  Each pair shows
a pattern of agreement levels, one for each field.  Pairs of the same business
and pairs of different ones show each level at their own rates, independently
for each field.  Expectation-maximisation finds these rates, and the share of
same pairs, that explain the observed patterns best.

Pairs are reduced to counts of patterns first.  There are at most
``levels ** fields`` patterns however many pairs there are, so the rounds run
on a table of fixed size on the driver.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entitymerge.functions.similarity import similarity, token_sort
from entitymerge.functions.text import normalize_domain, phone_digits

FIELDS = ("name", "city", "address", "phone", "domain", "category")
#: Scores from which a field counts as alike, by level: clearly different, similar, nearly equal.
LEVELS = (60, 90)
N_LEVELS = len(LEVELS) + 1
#: The fit has settled when no rate moves by more.
SETTLED = 1e-7
#: Rates start from the belief that the same business mostly agrees; this also tells which of the two groups is which.
START_SAME, START_OTHER = (0.1, 0.2, 0.7), (0.7, 0.2, 0.1)


def with_levels(pairs: DataFrame) -> DataFrame:
    """Add a level column for each field: from 0 (different) up to nearly equal, null where a side lacks the value.

    Names, cities, addresses and categories are compared by similarity;
    phones and domains by their normal form, all or nothing.
    """
    def level(field: str) -> Column:
        left, right = f"left_{field}", f"right_{field}"
        if field in ("phone", "domain"):
            a, b = ((phone_digits if field == "phone" else normalize_domain)(c) for c in (left, right))
            # Country codes are often left out, so the last nine digits decide.
            a, b = (F.right(x, F.lit(9)) if field == "phone" else x for x in (a, b))
            return F.when(a.isNotNull() & b.isNotNull(), F.when(a == b, N_LEVELS - 1).otherwise(0))
        score = F.col(f"_score_{field}")
        found = reduce(add, [(score >= at).cast("int") for at in LEVELS])
        return F.when((token_sort(left) != "") & (token_sort(right) != ""), found)

    scored = pairs.select("*", *[similarity(f"left_{f}", f"right_{f}").alias(f"_score_{f}") for f in FIELDS if f not in ("phone", "domain")])
    return scored.select(*pairs.columns, *[level(f).alias(f"level_{f}") for f in FIELDS])


def fit(patterns: np.ndarray, counts: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The share of same pairs, and the rates of each field's levels among same and other pairs.

    ``patterns`` has a row of levels for each pattern, -1 where a value is
    missing; missing values say nothing.
    """
    n_fields = patterns.shape[1]
    shown = patterns[:, :, None] == np.arange(N_LEVELS)
    same, other = (np.tile(np.array(r), (n_fields, 1)) for r in (START_SAME, START_OTHER))
    share = 0.5
    while len(counts):
        chance = chance_of_same(shown, share, same, other)
        before = np.concatenate([[share], same.ravel(), other.ravel()])
        share = float((counts @ chance + 1) / (counts.sum() + 2))
        # One imagined pair at each level keeps every rate above zero.
        same, other = (
            (rates + 1) / (rates + 1).sum(axis=1, keepdims=True)
            for rates in (np.einsum("p,pfl->fl", counts * w, shown) for w in (chance, 1 - chance)))
        if np.abs(np.concatenate([[share], same.ravel(), other.ravel()]) - before).max() <= SETTLED:
            break
    return share, same, other


def chance_of_same(shown: np.ndarray, share: float, same: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each pattern the chance that it comes from a same pair."""
    odds = np.log(share / (1 - share)) + (shown * np.log(same / other)).sum(axis=(1, 2))
    return 1 / (1 + np.exp(-np.clip(odds, -700, 700)))


def match_weights(spark: SparkSession, levels: DataFrame) -> tuple[DataFrame, float]:
    """Learn from pairs with levels: one row per ``field`` and ``level`` with its rates and ``weight``, and the share of same pairs.

    The weight is the logarithm to base 2 of how much likelier the level is
    among same pairs; it is above 0 where a level speaks for a match.
    """
    columns = [f"level_{f}" for f in FIELDS]
    found = levels.groupBy(*columns).count().fillna(-1, subset=columns).orderBy(*columns).toPandas()
    share, same, other = fit(found[columns].to_numpy(np.int64).reshape(-1, len(FIELDS)), found["count"].to_numpy(np.float64))
    rows = [
        (f, level, float(same[k, level]), float(other[k, level]), float(np.log2(same[k, level] / other[k, level])))
        for k, f in enumerate(FIELDS) for level in range(N_LEVELS)]
    return spark.createDataFrame(rows, "field string, level int, rate_same double, rate_other double, weight double"), share


def score_pairs(levels: DataFrame, weights: DataFrame, share: float) -> DataFrame:
    """Add ``p_same``: the chance that both records of a pair describe the same business."""
    weight = {(r["field"], r["level"]): r["weight"] for r in weights.collect()}  # one row per field and level

    def of(field: str) -> Column:
        chosen = [F.when(F.col(f"level_{field}") == level, weight[field, level]) for level in range(N_LEVELS)]
        return F.coalesce(*chosen, F.lit(0.0))

    total = reduce(add, [of(f) for f in FIELDS]) + float(np.log2(share / (1 - share)))
    return levels.withColumn("p_same", 1 / (1 + F.pow(F.lit(2.0), -total)))

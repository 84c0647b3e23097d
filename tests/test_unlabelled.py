"""Match weights without labels: judged by labels that the model never sees, and by planted rates."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from entitymerge.operators import unlabelled
from entitymerge.plans import jobs
from entitymerge.sources.schemas import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_scores_separate_the_labelled_pairs(spark, data_root, scratch_dir, folder):
    data_dir = os.path.join(data_root, folder)
    scored = jobs.unlabelled_match(spark, data_dir, scratch_dir)
    assert scored.columns == ["pair_id", "p_same"]
    rows = scored.join(read_table(spark, data_dir, "pair_labels").select("pair_id", "is_same"), "pair_id").toPandas()
    p, same = rows["p_same"].to_numpy(), rows["is_same"].to_numpy() == 1
    assert ((p >= 0) & (p <= 1)).all() and len(rows) == read_table(spark, data_dir, "pair_labels").count()
    rank = np.unique(p, return_inverse=True)[1]
    below, equal = np.cumsum(np.bincount(rank[~same], minlength=rank.max() + 1)), np.bincount(rank[~same], minlength=rank.max() + 1)
    area = (below[rank[same]] - equal[rank[same]] / 2).mean() / (~same).sum()
    assert area >= 0.9 and ((p >= 0.5) == same).mean() >= 0.85
    weights = {(r.field, r.level): r.weight for r in spark.read.parquet(f"{scratch_dir}/weights").collect()}
    assert all(weights[f, unlabelled.N_LEVELS - 1] > 0 > weights[f, 0] for f in ("name", "phone"))


def test_labels_and_ids_change_nothing(spark, data_root):
    pairs = read_table(spark, os.path.join(data_root, "odd"), "pair_labels")
    turned = pairs.withColumn("is_same", 1 - F.col("is_same")).withColumn("pair_id", -F.col("pair_id")).repartition(5)
    found = []
    for table in (pairs, turned):
        levels = unlabelled.with_levels(table)
        found.append({abs(r.pair_id): r.p_same for r in unlabelled.score_pairs(levels, *unlabelled.match_weights(spark, levels)).collect()})
    assert found[0] == pytest.approx(found[1], abs=1e-6)
    nothing = unlabelled.with_levels(pairs.where("false"))
    assert unlabelled.score_pairs(nothing, *unlabelled.match_weights(spark, nothing)).count() == 0


def test_planted_rates_are_recovered():
    rng = np.random.default_rng(21)
    n, fields = 40_000, len(unlabelled.FIELDS)
    same = rng.random(n) < 0.3
    rates = np.array([[0.05, 0.15, 0.8], [0.8, 0.15, 0.05]])
    level = np.array([[rng.choice(3, p=rates[0 if s else 1]) for _ in range(fields)] for s in same])
    level[rng.random(level.shape) < 0.1] = -1
    patterns, counts = np.unique(level, axis=0, return_counts=True)
    share, found_same, found_other = unlabelled.fit(patterns, counts.astype(float))
    assert share == pytest.approx(0.3, abs=0.02)
    assert found_same == pytest.approx(np.tile(rates[0], (fields, 1)), abs=0.03)
    assert found_other == pytest.approx(np.tile(rates[1], (fields, 1)), abs=0.03)

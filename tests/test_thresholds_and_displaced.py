"""Score thresholds and displaced companies against plain Python."""

from __future__ import annotations

import os

import pytest

from entitymerge.functions.similarity import score_normalized
from entitymerge.operators.matching import FIELDS, score_thresholds
from entitymerge.plans.registry import JOBS


def test_score_thresholds_match_a_plain_count(spark, data_root):
    folder = os.path.join(data_root, "odd")
    pairs = spark.read.parquet(os.path.join(folder, "pair_labels.parquet"))
    same = [r.is_same == 1 for r in pairs.orderBy("pair_id").collect()]
    scores = JOBS["similarity_scores"](spark, folder).orderBy("pair_id").collect()
    got = {(r.field, r.threshold): r for r in JOBS["score_thresholds"](spark, folder).collect()}
    assert len(got) == 500
    for field in FIELDS:
        for threshold in (1, 50, 77, 100):
            matched = [r[f"{field}_score"] >= threshold for r in scores]
            tp = sum(m and s for m, s in zip(matched, same))
            fp, fn = sum(matched) - tp, sum(same) - tp
            row = got[field, threshold]
            assert (row.true_positives, row.false_positives, row.false_negatives) == (tp, fp, fn)
            assert row.precision == (pytest.approx(tp / (tp + fp)) if tp + fp else None)
            assert row.recall == (pytest.approx(tp / (tp + fn)) if tp + fn else None)
    empty = score_thresholds(pairs.limit(0)).collect()
    assert len(empty) == 500 and all(r.true_positives == 0 and r.recall is None for r in empty)


def test_displaced_companies_explain_the_reconciliation_gap(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = JOBS["displaced_companies"](spark, folder).collect()
    assert len(rows) == JOBS["reconciliation"](spark, folder).first().cnt1 > 0
    kept = {}
    for r in JOBS["golden_records"](spark, folder).collect():
        kept.setdefault((r.domain, r.country_name, r.city), set()).add(r.company_name)

    def norm(text):
        return " ".join(sorted("".join(c if c.isalnum() or c == "_" else " " for c in text).lower().split()))

    for r in rows:
        names = kept[r.domain, r.country_name, r.city]
        assert r.kept_names == sorted(names) and r.sources and "GG" not in r.sources
        assert r.best_score == max(score_normalized(norm(r.name), norm(n)) for n in names)

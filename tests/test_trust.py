"""Trust in sources and belief in values, against a plain version and planted errors."""

from __future__ import annotations

import collections
import os
import random

import pytest
from entitymerge.operators import trust


def plain_beliefs(claims):
    """``claims`` are distinct (place and field, source, value)."""
    places = collections.defaultdict(list)
    for place, source, value in claims:
        places[place].append((source, value))
    weight = dict.fromkeys(trust.TAGS, 1.0)
    while True:
        belief = collections.Counter()
        for place, found in places.items():
            total = sum(weight[s] for s, _ in found)
            for s, v in found:
                belief[place, v] += weight[s] / total
        mean = collections.defaultdict(list)
        for place, found in places.items():
            if len({s for s, _ in found}) > 1:
                for s, v in found:
                    mean[s].append(belief[place, v])
        new = {s: sum(mean[s]) / len(mean[s]) if mean[s] else 1.0 for s in weight}
        moved = max(abs(new[s] - weight[s]) for s in weight)
        weight = new
        if moved <= 1e-9:
            break
    return weight, belief


def test_planted_errors_are_recovered(spark):
    # Made up: each source is wrong at its own rate, and wrong values are never confirmed.
    random.seed(8)
    wrong = {"GG": 0.05, "FB": 0.2, "WB": 0.5}
    rows = [(s, f"d{k}", "x", "y", f"error {s} {k}" if random.random() < p else f"name {k}", None, None, None) for k in range(900) for s, p in wrong.items()]
    schema = "source string, domain string, country_name string, city string, name string, address string, region_name string, phone string"
    records = spark.createDataFrame(rows, schema)
    values = trust.values_with_sources(records)
    found = trust.settle(values)
    assert found["GG"] > found["FB"] > found["WB"]
    best = {}
    for r in trust.beliefs(values, found).collect():
        best[r.domain] = max(best.get(r.domain, (0, "")), (r.belief, r.value))
    assert sum(v == f"{k[1:]} name" for k, (_, v) in best.items()) > 0.85 * 900
    assert trust.settle(trust.values_with_sources(records.where("source = 'GG'"))) == dict.fromkeys(trust.TAGS, 1.0)

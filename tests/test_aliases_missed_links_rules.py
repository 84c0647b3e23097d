"""Address aliases, missed links and rules between columns, against plain versions that compare everything."""

from __future__ import annotations

import collections
import os
from itertools import combinations

import pytest
from entitymerge.operators import aliases
from entitymerge.plans import jobs
from entitymerge.sources.schemas import read_sources

ADDRESS = "domain string, country_name string, city string, address string"
RECORD = "source string, country_name string, domain string, city string, name string"


def test_address_aliases_direction_and_ties(spark):
    # Made-up addresses.
    def rows(*found):
        return spark.createDataFrame([(d, "X", "Y", a) for d, a in found], ADDRESS)

    clean = rows(("a", "1 Main Street"), ("b", "2 Oak-Street"), ("b", "2 Oak-Street"), ("c", "3 Elm St"), ("d", "4 Elm Road"), ("e", "5 Elm Rd"),
                 ("d", "6 Low Road"), ("f", "1 Hill Lane"), ("g", None), (None, "1 Main Street"), ("h", "Lane Lane"), ("i", ""))
    other = rows(("a", "1 MAIN ST."), ("b", "2 oak st"), ("c", "3 Elm Street"), ("d", "4 Elm Rd"), ("e", "5 Elm Road"),
                 ("f", "1 Hill Ln"), ("g", "1 x"), (None, "1 Main St"), ("h", "Ln Ln"), ("i", "x"))
    assert [tuple(r) for r in aliases.address_aliases(clean, other).collect()] == [("st", "street", 2)]
    assert aliases.address_aliases(clean.where("false"), other).count() == 0


def plain_rules(rows, columns):
    """Every set of columns with every other column."""
    rows = set(rows)
    found = {}
    for size in range(1, len(columns)):
        for x in combinations(range(len(columns)), size):
            for a in set(range(len(columns))) - set(x):
                if any((part, a) in found for n in range(1, size) for part in combinations(x, n)):
                    continue
                groups = collections.defaultdict(collections.Counter)
                for r in rows:
                    if r[a] is not None and all(r[i] is not None for i in x):
                        groups[tuple(r[i] for i in x)][r[a]] += 1
                counted = [g for g in groups.values() if g.total() > 1]
                checked, kept = sum(g.total() for g in counted), sum(max(g.values()) for g in counted)
                if rows and 2 * checked >= len(rows) and 10 * kept >= 9 * checked:
                    found[x, a] = (checked, checked - kept)
    return {(tuple(sorted(columns[i] for i in x)), columns[a], *counts) for (x, a), counts in found.items()}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_column_rules(spark, data_root, scratch_dir, folder):
    data_dir = os.path.join(data_root, folder)
    got = jobs.column_rules(spark, data_dir, scratch_dir).collect()
    website = read_sources(spark, data_dir)[2]
    want = plain_rules([tuple(r) for r in website.collect()], website.columns)
    assert {(tuple(r.determinant), r.dependent, r.checked, r.exceptions) for r in got if r.source == "WB"} == want and want
    assert {r.source for r in got} == {"GG", "FB", "WB"} and len({(r.source, tuple(r.determinant), r.dependent) for r in got}) == len(got)
    broken = collections.Counter()
    for r in spark.read.parquet(f"{scratch_dir}/broken_values").collect():
        assert r.value != r.common
        broken[r.source, tuple(r.determinant), r.dependent] += r.rows
    assert broken == {(r.source, tuple(r.determinant), r.dependent): r.exceptions for r in got if r.exceptions}

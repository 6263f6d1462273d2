"""Pearson neighbours with one reviewer on most items, against every pair of items."""

from __future__ import annotations

import random
from collections import defaultdict
from math import sqrt

import pytest
from reviewlab.plans.recommend import item_pearson_heavy


def all_similarities(rows):
    """Every defined similarity of (item, other item), from all common raters."""
    ratings = defaultdict(lambda: defaultdict(list))
    for user, item, stars in rows:
        ratings[item][user].append(stars)
    deviations = {}
    for item, users in ratings.items():
        means = {u: sum(s) / len(s) for u, s in users.items()}
        centre = sum(means.values()) / len(means)
        deviations[item] = {u: m - centre if abs(m - centre) >= 1e-9 else 0.0 for u, m in means.items()}
    found = defaultdict(dict)
    for i, a in deviations.items():
        for j, b in deviations.items():
            common = a.keys() & b.keys() if i != j else ()
            size = sqrt(sum(a[u] ** 2 for u in common) * sum(b[u] ** 2 for u in common))
            if size > 0:
                found[i][j] = sum(a[u] * b[u] for u in common) / size
    return found


def check(result, rows, neighbours):
    got = defaultdict(dict)
    for r in result.collect():
        assert r["neighbourID"] not in got[r["itemID"]]
        got[r["itemID"]][r["neighbourID"]] = r["sim"]
    want = {i: {j: s for j, s in found.items() if s > 0.001} for i, found in all_similarities(rows).items()}
    assert set(got) == {i for i, found in want.items() if found}
    for item, found in got.items():
        strongest = sorted(want[item].values(), reverse=True)[:neighbours]
        assert sorted(found.values(), reverse=True) == pytest.approx(strongest, abs=1e-9)
        assert all(found[j] == pytest.approx(want[item][j], abs=1e-9) for j in found)


def test_job_over_a_table_with_a_dominant_reviewer(spark, sf01):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf01}/heavy_reviews.parquet").select("reviewerID", "itemID", "rating").collect()]
    check(item_pearson_heavy(spark, sf01), rows, 64)

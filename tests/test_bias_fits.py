"""Bias fits give the same result when the rows of heavy users and items are dealt over several parts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewlab.operators import ratings


def fitted(rows, scratch):
    mu, users, items = ratings.fit_regularized_baseline_grid(rows, [(1, 2), (15, 10)], 2)
    tables = [
        ratings.fit_bias_model(rows, 3).params, ratings.fit_regularized_baseline(rows, 2).params,
        ratings.fit_regularized_baseline_resumable(rows, scratch, 2).drop("epoch"),
        users.select(F.concat("_g", F.lit("u")), "reviewerID", "_bu"), items.select(F.concat("_g", F.lit("i")), "itemID", "_bi"),
    ]
    return [{(a, b): c for a, b, c in t.collect()} for t in tables]


def test_heavy_keys_do_not_change_the_fit(spark, scratch, monkeypatch):
    rows = [(f"u{i % 11}", "hot" if i % 3 else f"i{i % 7}", float(i % 5 + 1)) for i in range(300)] + [("u1", f"i{i}", 2.0) for i in range(100)]
    df = spark.createDataFrame(rows, "reviewerID string, itemID string, rating double").cache()
    whole = fitted(df, f"{scratch}/whole")
    monkeypatch.setattr(ratings, "HEAVY_ROWS", 20)
    kept = ratings._Kept(df, "itemID")
    assert kept.rows.filter("itemID = 'hot'").select("_part").distinct().count() > 3
    for got, want in zip(fitted(df, f"{scratch}/dealt"), whole):
        assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k], abs=1e-9) for k in want)


def test_a_stopped_fit_goes_on_from_its_last_epoch(spark, scratch):
    rows = [(f"u{i % 5}", f"i{i % 3}", float(i % 5 + 1)) for i in range(60)]
    df = spark.createDataFrame(rows, "reviewerID string, itemID string, rating double")
    ratings.fit_regularized_baseline_resumable(df, f"{scratch}/a", 2)
    resumed = ratings.fit_regularized_baseline_resumable(df, f"{scratch}/a", 4).collect()
    whole = {(r.field, r.id): r.value for r in ratings.fit_regularized_baseline_resumable(df, f"{scratch}/b", 4).collect()}
    assert {(r.field, r.id): pytest.approx(r.value) for r in resumed} == whole

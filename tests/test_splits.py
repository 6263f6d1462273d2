"""Evaluation pairs and the count of unknown labels."""

from __future__ import annotations

from collections import Counter

from reviewlab.operators import labels, splits


def test_every_user_with_an_unseen_item_gets_one_of_each_kind(spark):
    items = [f"B{i}" for i in range(40)]
    seen = {"most": items[:39], "all": items, "few": items[3:6]}
    rows = [(n, f"R{user}{n}", user, item, 1000 + n) for user, own in seen.items() for n, item in enumerate(own)]
    reviews = spark.createDataFrame(rows, "seq long, reviewHash string, reviewerID string, itemID string, unixReviewTime long")
    codes = spark.createDataFrame([(item, i) for i, item in enumerate(items)], "itemID string, code long")
    found = splits.balanced_pairs(reviews, codes).collect()
    assert sorted((r.reviewerID, r.purchased) for r in found) == [("few", 0), ("few", 1), ("most", 0), ("most", 1)]
    assert all((r.itemID in seen[r.reviewerID]) == bool(r.purchased) for r in found)


def test_unknown_labels_are_counted_by_dataset(spark, sf01):
    tweets = labels.read_tweets(spark.read.parquet(f"{sf01}/tweets.parquet"))
    want = Counter(r.dataset for r in tweets.collect() if not r.valid_label)
    assert {r.dataset: r.n_invalid for r in labels.count_invalid(tweets).collect() if r.n_invalid} == want

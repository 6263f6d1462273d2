"""The end-to-end purchase job: one 0/1 decision per query row, reviewed pairs decided 1, and
a held-out blend whose accuracy on balanced pairs beats both chance and the top-10% rule."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from reviewlab.plans import models
from reviewlab.plans.common import latest_train_reviews, query_pairs
from reviewlab.session import shared_dir


def test_decisions_and_held_out_accuracy(spark, sf01):
    out = models.purchase_prediction_job(spark, sf01)
    got = out.collect()
    queries = query_pairs(spark, sf01, "purchase_queries")
    assert len(got) == queries.count() and {r["prediction"] for r in got} <= {0, 1}
    assert len({r["seq"] for r in got}) == len(got)
    seen = latest_train_reviews(spark, sf01, ["reviewerID", "itemID"]).select(
        F.concat("reviewerID", F.lit("-"), "itemID").alias("pair_key")).distinct()
    reviewed = out.join(seen, "pair_key", "left_semi")
    assert reviewed.filter(F.col("prediction") != 1).count() == 0
    newest = max(glob.glob(f"{shared_dir(spark)}/reviewlab/purchase_prediction_job/*/metrics"), key=os.path.getmtime)
    best = spark.read.parquet(newest).filter("chosen").first()
    assert best["accuracy"] > 0.5 and best["accuracy"] > best["popular_10pct_accuracy"]

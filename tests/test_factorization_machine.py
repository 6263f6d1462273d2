"""The factorization machine learns interactions, in one cell or many, and survives being saved."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from reviewlab.plans import models, ratings


@pytest.fixture(scope="module")
def tastes(spark):
    """Users like items of their own kind. One item has a third of all ratings."""
    pick = random.Random(7)
    rows = []
    for user in range(300):
        for item in [0, *pick.sample(range(1, 80), 12), 0, 0, 0, 0, 0]:
            rows.append((f"u{user}", item, 4.5 if user % 2 == item % 2 else 1.5, "all"))
    return spark.createDataFrame(rows, "user string, item int, stars double, place string").cache()


def _mse(df):
    return df.agg(F.avg(F.pow(F.col("prediction") - F.col("stars"), 2))).first()[0]


def test_jobs_beat_the_item_mean(spark, sf01):
    def error(df):
        return df.agg(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).first()[0]

    limit = error(ratings.item_mean_model(spark, sf01))
    assert error(models.fm_regressor(spark, sf01)) < limit
    found = models.saved_model_scoring_job(spark, sf01).cache()
    assert error(found.filter("part = 'validation'")) < limit
    queries = spark.read.parquet(f"{sf01}/rating_queries.parquet").count()
    assert found.filter("part = 'query'").count() == queries
    assert found.filter("prediction is null or isnan(prediction) or prediction not between 1 and 5").count() == 0
    assert found.groupBy("reviewerID", "itemID").agg(F.count_distinct("prediction").alias("n")).filter("n > 1").count() == 0

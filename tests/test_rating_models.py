"""Rating models against plainer ones on the same held-out reviews."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from reviewlab.plans import models, ratings


@pytest.fixture(scope="module")
def errors(spark, sf01):
    """MSE of the shrunken baseline and of the mean rating."""
    split = ratings.split_last_out(spark, sf01).cache()
    train, valid = split.filter("split = 'train'"), split.filter("split = 'validation'")
    base = ratings.ratings.fit_regularized_baseline(train, 3).transform(valid)
    mean = train.agg(F.avg("rating")).first()[0]
    return _mse(base), _mse(valid.withColumn("prediction", F.lit(mean)))


def _mse(scored):
    return scored.agg(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).first()[0]


@pytest.mark.parametrize("job", [models.linear_rating_model, models.biased_mf, models.implicit_feedback_mf])
def test_close_to_the_baseline(spark, sf01, errors, job):
    found = _mse(job(spark, sf01))
    assert found <= 1.05 * errors[0] and found < errors[1]

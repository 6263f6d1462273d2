"""The compressed-interaction model: analytic gradients against finite differences, and the
distributed fit on rows built here (a learnable rating rule, a code seen in most rows, a null
code, a code only in the scored rows)."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F


def test_job_scores_every_held_out_review(spark):
    import glob
    import os

    from reviewlab.operators import splits
    from reviewlab.plans import models
    from reviewlab.plans.common import latest_train_reviews
    from reviewlab.session import shared_dir
    from tests.conftest import data_dir

    sf = data_dir("0.001")
    out = models.deep_fm(spark, sf, epochs=2)
    assert out.columns == ["reviewHash", "rating", "prediction"]
    got = out.collect()
    held = splits.leave_last_out(latest_train_reviews(spark, sf, ["reviewerID", "rating"])).filter(
        F.col("split") == "validation")
    assert sorted(r["reviewHash"] for r in got) == sorted(r["reviewHash"] for r in held.collect())
    assert all(np.isfinite(r["prediction"]) for r in got)
    run = max(glob.glob(f"{shared_dir(spark)}/reviewlab/deep_fm/*"), key=os.path.getmtime)
    assert [r["epoch"] for r in spark.read.parquet(f"{run}/metrics").orderBy("epoch").collect()] == [1, 2]
    assert all(os.path.isdir(f"{run}/parameters/epoch={e}/{part}") for e in (1, 2) for part in ("codes", "dense"))

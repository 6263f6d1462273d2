"""Audit, export, error and comparison jobs against SQL or plain loops."""

from __future__ import annotations

import random

import pytest
from reviewlab.plans import cleaning, models, ratings, recommend
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = {
    "audit": (cleaning.audit_reviews_job, cleaning.AUDIT_REVIEWS_SQL),
    "export": (models.model_input_export_job, models.MODEL_INPUT_EXPORT_SQL),
    "top_k": (recommend.purchase_by_top_k, recommend.PURCHASE_BY_TOP_K_SQL),
    "field_features": (recommend.field_features, recommend.FIELD_FEATURES_SQL),
    "error_by_history": (ratings.rating_error_by_history, ratings.RATING_ERROR_BY_HISTORY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    assert_same(job(spark, f"{data_root()}/{folder}"), duck(f"{data_root()}/{folder}"), sql)


def test_comparison_and_selection_jobs(spark, sf01):
    rules = recommend.compare_purchase_rules(spark, sf01).collect()
    assert {r["rule"] for r in rules} == {"top_k", "percentile", "volume", "rating"} and sum(r["best"] for r in rules) == 1
    found = {r["model"]: r for r in models.rating_model_selection_job(spark, sf01).collect()}
    assert [m for m, r in found.items() if r["chosen"]] == [min(found, key=lambda m: (found[m]["validation_rmse"], m))]
    assert set(found) == {"item_mean", "baseline", "factors", "implicit_factors"}

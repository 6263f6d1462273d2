"""The extension surface builds the rating rows and resolves query pairs."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewlab.plans import recommend
from reviewlab.plans.common import query_pairs, train_reviews
from tests.oracle import assert_same, duck


def test_rating_rows_match_sql(spark, sf01):
    assert_same(recommend.task_dataset(spark, sf01), duck(sf01), recommend.TASK_DATASET_SQL)


def test_caller_functions_plug_in(spark, sf01):
    ds = recommend.rating_task_dataset()
    ds.label = lambda df: (F.col("rating") >= 4).cast("int")
    rows = ds.build(train_reviews(spark, sf01))
    assert set(r.label for r in rows.select("label").distinct().collect()) <= {0, 1}
    queries = ds.build_queries(train_reviews(spark, sf01), query_pairs(spark, sf01))
    assert queries.count() == spark.read.parquet(f"{sf01}/rating_queries.parquet").count()

"""Loading helpers shared by the table-level jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlab.operators.cleaning import latest_reviews
from reviewlab.operators.features import split_pairs
from reviewlab.sources.tables import read_table


def train_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_reviews")


# The fields of the review table most jobs use.
INTERACTION_COLUMNS = ["reviewerID", "itemID", "rating", "unixReviewTime"]


def latest_train_reviews(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """train_reviews with one record per reviewHash (last wins, at the first position), no
    placeholder; only ``columns`` (plus seq and reviewHash) when given."""
    return latest_reviews(train_reviews(spark, data_dir), columns=columns)


def query_pairs(spark: SparkSession, data_dir: str, table: str = "rating_queries") -> DataFrame:
    return split_pairs(read_table(spark, data_dir, table))


# DuckDB text of the same inputs, for the oracle SQL of the jobs.
DEDUPED_REVIEWS_SQL = """
SELECT * EXCLUDE (rn_, first_seq_) REPLACE (first_seq_ AS seq)
FROM (SELECT *, row_number() OVER (PARTITION BY reviewHash ORDER BY seq DESC) AS rn_,
             min(seq) OVER (PARTITION BY reviewHash) AS first_seq_
      FROM train_reviews)
WHERE rn_ = 1
"""

LATEST_REVIEWS_SQL = f"SELECT * FROM ({DEDUPED_REVIEWS_SQL}) WHERE reviewHash IS DISTINCT FROM 'R0'"


def split_pairs_sql(table: str) -> str:
    return f"""
SELECT seq,
       CASE WHEN strpos(p, '-') > 0 THEN substr(p, 1, strpos(p, '-') - 1) ELSE p END AS reviewerID,
       CASE WHEN strpos(p, '-') > 0 THEN substr(p, strpos(p, '-') + 1) END AS itemID
FROM (SELECT seq, regexp_replace(pair, '^\\s+|\\s+$', '', 'g') AS p FROM {table})
"""


RATING_PAIRS_SQL = split_pairs_sql("rating_queries")
PURCHASE_PAIRS_SQL = split_pairs_sql("purchase_queries")

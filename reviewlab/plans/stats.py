"""Jobs that profile the review set: per item, per user, per class and per split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.operators import cleaning, ranking, splits, stats
from reviewlab.operators.features import factorize as factorize_codes
from reviewlab.plans.common import (
    INTERACTION_COLUMNS, DEDUPED_REVIEWS_SQL, LATEST_REVIEWS_SQL, RATING_PAIRS_SQL, latest_train_reviews, query_pairs, train_reviews,
)


def item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.item_stats(latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS))


ITEM_STATS_SQL = f"""
SELECT itemID, count(*) AS n_ratings, avg(rating) AS mean_rating FROM ({LATEST_REVIEWS_SQL}) GROUP BY itemID
"""


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.user_activity(latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS))


USER_ACTIVITY_SQL = f"""
SELECT reviewerID, count(*) AS n_ratings, count(*) > 2 AS over_2, count(*) > 5 AS over_5
FROM ({LATEST_REVIEWS_SQL}) GROUP BY reviewerID
"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.dataset_summary(latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS))


DATASET_SUMMARY_SQL = f"""
SELECT count(*) AS n_reviews, count(DISTINCT reviewerID) AS n_users, count(DISTINCT itemID) AS n_items,
       avg(rating) AS mean_rating
FROM ({LATEST_REVIEWS_SQL})
"""


def field_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = cleaning.drop_placeholder(train_reviews(spark, data_dir))
    pairs = query_pairs(spark, data_dir, "rating_queries")
    return stats.field_cardinalities([reviews, pairs], ["reviewerID", "itemID", "categoryID"])


FIELD_CARDINALITIES_SQL = f"""
WITH r AS (SELECT * FROM train_reviews WHERE reviewHash IS DISTINCT FROM 'R0'), q AS ({RATING_PAIRS_SQL})
SELECT 'reviewerID' AS field, count(DISTINCT v) AS n_distinct FROM (SELECT reviewerID AS v FROM r UNION ALL SELECT reviewerID FROM q)
UNION ALL
SELECT 'itemID', count(DISTINCT v) FROM (SELECT itemID AS v FROM r UNION ALL SELECT itemID FROM q)
UNION ALL
SELECT 'categoryID', count(DISTINCT categoryID) FROM r
"""


def approx_field_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = cleaning.drop_placeholder(train_reviews(spark, data_dir))
    return stats.approx_field_cardinalities(reviews, ["reviewerID", "itemID", "reviewHash"])


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.class_distribution(latest_train_reviews(spark, data_dir, ["categoryID"]))


CLASS_DISTRIBUTION_SQL = f"""
SELECT categoryID, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM ({LATEST_REVIEWS_SQL}) GROUP BY categoryID
"""


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.interaction_matrix(cleaning.drop_placeholder(train_reviews(spark, data_dir)))


INTERACTION_MATRIX_SQL = """
SELECT reviewerID, itemID, 1.0 AS value, count(*) AS n_rows FROM train_reviews
WHERE reviewHash IS DISTINCT FROM 'R0' GROUP BY reviewerID, itemID
"""


def normalize_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.normalize_interactions(latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS))


NORMALIZE_INTERACTIONS_SQL = f"""
WITH p AS (SELECT reviewerID, itemID, avg(rating) AS m FROM ({LATEST_REVIEWS_SQL}) GROUP BY reviewerID, itemID),
     b AS (SELECT itemID, min(m) AS lo, max(m) AS hi FROM p GROUP BY itemID HAVING max(m) > min(m))
SELECT reviewerID, itemID, (m - lo) / (hi - lo) AS scaled FROM p JOIN b USING (itemID)
"""


def interaction_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.interaction_histories(latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS))


INTERACTION_HISTORIES_SQL = f"""
WITH l AS ({LATEST_REVIEWS_SQL})
SELECT 'user' AS side, reviewerID AS id, list({{'other': itemID, 'rating': rating}} ORDER BY seq) AS history FROM l GROUP BY reviewerID
UNION ALL
SELECT 'item', itemID, list({{'other': reviewerID, 'rating': rating}} ORDER BY seq) FROM l GROUP BY itemID
"""


def interaction_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same histories in pages of at most 10,000 entries, so that no single value holds
    a heavy item's whole history."""
    return stats.interaction_history_pages(latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS), 10_000)


INTERACTION_HISTORY_PAGES_SQL = f"""
WITH l AS ({LATEST_REVIEWS_SQL}),
     e AS (SELECT 'user' AS side, reviewerID AS id, seq, itemID AS other, rating FROM l
           UNION ALL SELECT 'item', itemID, seq, reviewerID, rating FROM l),
     p AS (SELECT *, (row_number() OVER (PARTITION BY side, id ORDER BY seq, other) - 1) // 10000 AS page FROM e)
SELECT side, id, page, list({{'other': other, 'rating': rating}} ORDER BY seq, other) AS history FROM p GROUP BY side, id, page
"""


def item_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    out = stats.item_percentiles(stats.item_stats(latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS)))
    return out.select("itemID", "n_ratings", "count_pct", "mean_pct")


ITEM_PERCENTILES_SQL = f"""
WITH s AS (SELECT itemID, count(*) AS n_ratings, avg(rating) AS mean_rating FROM ({LATEST_REVIEWS_SQL}) GROUP BY itemID),
     c AS (SELECT *, ((rank() OVER (ORDER BY n_ratings)) - 1 + (count(*) OVER (PARTITION BY n_ratings) + 1) / 2.0)
                      / count(*) OVER () AS count_pct FROM s),
     m AS (SELECT itemID, ((rank() OVER (ORDER BY mean_rating)) - 1 + (count(*) OVER (PARTITION BY mean_rating) + 1) / 2.0)
                      / count(*) OVER () AS mean_pct FROM c WHERE count_pct >= 0.5)
SELECT itemID, n_ratings, count_pct, mean_pct FROM c LEFT JOIN m USING (itemID)
"""


def popularity_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.popularity_deciles(cleaning.dedupe_reviews(train_reviews(spark, data_dir).select("seq", "reviewHash", "itemID")))


POPULARITY_DECILES_SQL = f"""
WITH s AS (SELECT itemID, count(*) AS n_ratings FROM ({DEDUPED_REVIEWS_SQL}) GROUP BY itemID),
     m AS (SELECT itemID, n_ratings, count(*) OVER (ORDER BY n_ratings RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m,
                  count(*) OVER () AS n FROM s)
SELECT itemID, n_ratings, CASE WHEN n = 1 THEN 9 ELSE least(9, floor(10 * (m - 1) / (n - 1)))::INT END AS qid FROM m
"""


def recency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ranking.recency_rank(latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS))
    return out.select("reviewHash", "reviewerID", "unixReviewTime", "rank")


RECENCY_RANK_SQL = f"""
SELECT reviewHash, reviewerID, unixReviewTime,
       rank() OVER w + (count(*) OVER (PARTITION BY reviewerID, unixReviewTime) - 1) / 2.0 AS rank
FROM ({LATEST_REVIEWS_SQL}) WINDOW w AS (PARTITION BY reviewerID ORDER BY unixReviewTime DESC)
"""


def most_helpful_review(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = cleaning.helpful_ratio(latest_train_reviews(spark, data_dir, ["reviewerID", "helpful"]), name="score")
    return ranking.best_per_key(reviews, "reviewerID", "score").select("reviewHash", "reviewerID", "score")


MOST_HELPFUL_REVIEW_SQL = f"""
WITH s AS (SELECT reviewHash, reviewerID,
                  CASE WHEN helpful.outOf = 0 THEN NULL ELSE helpful.nHelpful::DOUBLE / helpful.outOf END AS score
           FROM ({LATEST_REVIEWS_SQL}))
SELECT reviewHash, reviewerID, score FROM (
  SELECT *, max(score) OVER (PARTITION BY reviewerID) AS top,
         count(*) FILTER (WHERE score IS NOT NULL) OVER (PARTITION BY reviewerID, score) AS n_top FROM s)
WHERE score IS NULL OR (score = top AND n_top = 1)
"""


def top_rated_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_rated_per_user(latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS), 10)


TOP_RATED_PER_USER_SQL = f"""
WITH b AS (SELECT reviewerID, itemID, max(rating) AS rating, arg_max(unixReviewTime, (rating, unixReviewTime)) AS t
           FROM ({LATEST_REVIEWS_SQL}) GROUP BY reviewerID, itemID)
SELECT reviewerID, itemID, rating, pos FROM (
  SELECT *, row_number() OVER (PARTITION BY reviewerID ORDER BY rating DESC, t DESC, itemID)::INT AS pos FROM b)
WHERE pos <= 10
"""


def factorize(spark: SparkSession, data_dir: str) -> DataFrame:
    return factorize_codes(latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS))


FACTORIZE_SQL = f"""
WITH l AS ({LATEST_REVIEWS_SQL})
SELECT 'reviewerID' AS field, reviewerID AS value, row_number() OVER (ORDER BY min(seq), reviewerID) - 1 AS code
FROM l GROUP BY reviewerID
UNION ALL
SELECT 'itemID', itemID, row_number() OVER (ORDER BY min(seq), itemID) - 1 FROM l GROUP BY itemID
"""


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.sample_users(train_reviews(spark, data_dir), 0.2, 1).select("seq", "reviewerID")


def hash_sql(key: str, seed: int = 1) -> str:
    """DuckDB text of ``seeded_hash``."""
    return f"('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8))::UBIGINT"


SAMPLE_USERS_SQL = f"SELECT seq, reviewerID FROM train_reviews WHERE {hash_sql('reviewerID')} < 0.2 * 4294967296"


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    out = splits.holdout_split(latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS), 0.1, shuffle=False, seed=1)
    return out.select("reviewHash", "seq", "split")


HOLDOUT_SPLIT_SQL = f"""
SELECT reviewHash, seq, CASE WHEN row_number() OVER (ORDER BY seq DESC) <= ceil(0.1 * count(*) OVER ()) THEN 'holdout' ELSE 'train' END AS split
FROM ({LATEST_REVIEWS_SQL})
"""


def holdout_split_shuffled(spark: SparkSession, data_dir: str) -> DataFrame:
    out = splits.holdout_split(latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS), 0.1, shuffle=True, seed=1)
    return out.select("reviewHash", "seq", "split")


SHUFFLED_HOLDOUT_SQL = f"""
SELECT reviewHash, seq, CASE WHEN row_number() OVER (ORDER BY {hash_sql('reviewHash')}, reviewHash) <= ceil(0.1 * count(*) OVER ())
                        THEN 'holdout' ELSE 'train' END AS split
FROM ({LATEST_REVIEWS_SQL})
"""


def leave_last_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.leave_last_out(latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS)).select("reviewHash", "reviewerID", "seq", "split")


LEAVE_LAST_OUT_SQL = f"""
SELECT reviewHash, reviewerID, seq,
       CASE WHEN count(*) OVER (PARTITION BY reviewerID) >= 2 AND seq = max(seq) OVER (PARTITION BY reviewerID)
            THEN 'validation' ELSE 'train' END AS split
FROM ({LATEST_REVIEWS_SQL})
"""


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.temporal_split(latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS)).select("reviewHash", "rank", "split")


TEMPORAL_SPLIT_SQL = f"SELECT reviewHash, rank, CASE WHEN rank < 2 THEN 'test' ELSE 'train' END AS split FROM ({RECENCY_RANK_SQL})"


def temporal_split_three(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.temporal_split_three(latest_train_reviews(spark, data_dir, INTERACTION_COLUMNS), "test").select("reviewHash", "rank", "split")


TEMPORAL_SPLIT_THREE_SQL = f"""
SELECT reviewHash, rank, CASE WHEN rank = 1 THEN 'test' WHEN rank = 2 THEN 'validation' WHEN rank > 2 THEN 'train'
                              ELSE 'unassigned' END AS split
FROM ({RECENCY_RANK_SQL})
"""


def oversample_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    out = splits.oversample(latest_train_reviews(spark, data_dir, ["categoryID"]), "categoryID", (2, 3, 4), 11000, 1)
    return out.select("reviewHash", "categoryID", F.col("copy").cast("int"))


OVERSAMPLE_CLASSES_SQL = f"""
WITH l AS ({LATEST_REVIEWS_SQL}),
     c AS (SELECT categoryID, CASE WHEN categoryID IN (2, 3, 4) THEN greatest(1, floor(11000 / count(*))::INT - 1) ELSE 1 END AS copies
           FROM l GROUP BY categoryID)
SELECT reviewHash, categoryID, copy::INT AS copy FROM l JOIN c USING (categoryID), range(1, copies + 1) t(copy)
"""


def cap_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.cap_classes(latest_train_reviews(spark, data_dir, ["categoryID"]), {0: 40000, 1: 11000}).select("reviewHash", "categoryID")


CAP_CLASSES_SQL = f"""
SELECT reviewHash, categoryID FROM (
  SELECT reviewHash, categoryID, row_number() OVER (PARTITION BY categoryID ORDER BY {hash_sql('reviewHash')}, reviewHash) AS r
  FROM ({LATEST_REVIEWS_SQL}))
WHERE (categoryID = 0 AND r <= 40000) OR (categoryID = 1 AND r <= 11000) OR categoryID NOT IN (0, 1)
"""


def balance_to_smallest(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.balance_to_smallest(latest_train_reviews(spark, data_dir, ["categoryID"])).select("reviewHash", "categoryID")


BALANCE_TO_SMALLEST_SQL = f"""
SELECT reviewHash, categoryID FROM (
  SELECT reviewHash, categoryID, row_number() OVER (PARTITION BY categoryID ORDER BY {hash_sql('reviewHash')}, reviewHash) AS r
  FROM ({LATEST_REVIEWS_SQL}))
WHERE r <= (SELECT min(n) FROM (SELECT count(*) AS n FROM ({LATEST_REVIEWS_SQL}) GROUP BY categoryID))
"""


def rebalance_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    out = splits.rebalance(latest_train_reviews(spark, data_dir, ["categoryID"]))
    return out.select("reviewHash", "categoryID", "split", F.col("copy").cast("int"))


REBALANCE_TRAINING_SET_SQL = f"""
WITH s AS ({SHUFFLED_HOLDOUT_SQL}),
     l AS (SELECT l.reviewHash, l.categoryID, s.split FROM ({LATEST_REVIEWS_SQL}) l JOIN s USING (reviewHash)),
     t AS (SELECT *, row_number() OVER (PARTITION BY categoryID ORDER BY {hash_sql('reviewHash')}, reviewHash) AS r
           FROM l WHERE split = 'train'),
     c AS (SELECT categoryID, CASE WHEN categoryID IN (2, 3, 4) THEN greatest(1, floor(11000 / count(*))::INT - 1) ELSE 1 END AS copies
           FROM t GROUP BY categoryID)
SELECT reviewHash, categoryID, split, copy::INT AS copy FROM t JOIN c USING (categoryID), range(1, copies + 1) x(copy)
WHERE NOT ((categoryID = 0 AND r > 40000) OR (categoryID = 1 AND r > 11000))
UNION ALL
SELECT reviewHash, categoryID, split, 1 FROM l WHERE split = 'holdout'
"""

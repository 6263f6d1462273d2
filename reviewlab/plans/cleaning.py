"""Jobs that load, clean and reshape review records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.functions.columns import parse_date, ratio
from reviewlab.functions.text import combine_text as combine_text_expr
from reviewlab.operators import cleaning, labels, ranking
from reviewlab.operators.audit import broken_rules, rule_summary
from reviewlab.plans.common import (
    DEDUPED_REVIEWS_SQL, LATEST_REVIEWS_SQL, RATING_PAIRS_SQL, query_pairs, train_reviews,
)
from reviewlab.session import new_output_dir
from reviewlab.sources.tables import read_table

AS_OF = dt.date(2015, 1, 1)


def prepare_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned review table (placeholder kept), written once as a cache and read from there."""
    prepared = cleaning.prepare_reviews(train_reviews(spark, data_dir))
    path = new_output_dir(spark, "prepare_reviews")
    prepared.write.parquet(path)
    return spark.read.schema(prepared.schema).parquet(path)


def dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    out = cleaning.dedupe_reviews(train_reviews(spark, data_dir))
    return out.select("seq", "reviewHash", "reviewerID", "itemID", "rating", "unixReviewTime", "summary", "reviewText", "categoryID")


DEDUPE_REVIEWS_SQL = f"""
SELECT seq, reviewHash, reviewerID, itemID, rating, unixReviewTime, summary, reviewText, categoryID
FROM ({DEDUPED_REVIEWS_SQL})
"""


def normalize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    out = cleaning.normalize_reviews(train_reviews(spark, data_dir))
    return out.select("seq", "reviewHash", "rating", "reviewDate", "nHelpful", "outOf")


NORMALIZE_REVIEWS_SQL = """
SELECT seq, reviewHash, rating, try_strptime(reviewTime, '%m %d, %Y')::DATE AS reviewDate,
       helpful.nHelpful AS nHelpful, helpful.outOf AS outOf
FROM train_reviews
"""


def helpful_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.helpful_ratio(train_reviews(spark, data_dir)).select("seq", "helpfulPerc")


HELPFUL_RATIO_SQL = """
SELECT seq, CASE WHEN helpful.outOf = 0 OR helpful.outOf IS NULL OR helpful.nHelpful IS NULL THEN NULL
                 ELSE helpful.nHelpful::DOUBLE / helpful.outOf END AS helpfulPerc
FROM train_reviews
"""


def text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.text_lengths(train_reviews(spark, data_dir)).select(
        "seq", "summaryCharacterLength", "reviewTextCharacterLength"
    )


TEXT_LENGTHS_SQL = """
SELECT seq, length(summary)::INT AS summaryCharacterLength, length(reviewText)::INT AS reviewTextCharacterLength
FROM train_reviews
"""


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.category_levels(train_reviews(spark, data_dir)).select("seq", *cleaning.CATEGORY_LEVEL_COLUMNS)


CATEGORY_LEVELS_SQL = """
SELECT seq,
  coalesce(categories[1][1], '') AS parentCategory, coalesce(categories[1][2], '') AS cat1,
  coalesce(categories[1][3], '') AS cat2, coalesce(categories[1][4], '') AS cat3,
  coalesce(categories[1][-1], '') AS cat1_child, coalesce(categories[2][1], '') AS cat2_parent,
  coalesce(categories[2][-1], '') AS cat2_child
FROM train_reviews
"""


def review_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.review_age(train_reviews(spark, data_dir), AS_OF).select("seq", F.col("age_days").cast("int"))


REVIEW_AGE_SQL = """
SELECT seq, (DATE '2015-01-01' - try_strptime(reviewTime, '%m %d, %Y')::DATE)::INT AS age_days
FROM train_reviews
"""


def keyword_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    levels = cleaning.category_levels(train_reviews(spark, data_dir))
    return labels.keyword_labels(levels).select("seq", "keyword")


def _keyword_sql() -> str:
    cols = cleaning.CATEGORY_LEVEL_COLUMNS
    tests = [(c, k) for c in cols for k in labels.AUDIENCE_KEYWORDS]
    cases = " ".join(f"WHEN contains(lower({c}), '{k}') THEN '{k}'" for c, k in reversed(tests))
    return f"SELECT seq, keyword FROM (SELECT seq, CASE {cases} END AS keyword FROM ({CATEGORY_LEVELS_SQL})) WHERE keyword IS NOT NULL"


KEYWORD_LABELS_SQL = _keyword_sql()


def drop_placeholder(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_placeholder(train_reviews(spark, data_dir)).select("seq", "reviewHash")


DROP_PLACEHOLDER_SQL = "SELECT seq, reviewHash FROM train_reviews WHERE reviewHash IS DISTINCT FROM 'R0'"


def most_reviewed_item(reviews: DataFrame) -> str | None:
    """The itemID with the most rows (ties by itemID), found by one aggregate."""
    row = reviews.groupBy("itemID").count().orderBy(F.col("count").desc(), "itemID").first()
    return None if row is None else row["itemID"]


def select_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the most-reviewed item (an equality filter pushed to the Parquet scan)."""
    reviews = train_reviews(spark, data_dir)
    item = most_reviewed_item(reviews)
    return reviews.filter(F.col("itemID") == F.lit(item)).select("seq", "reviewHash", "reviewerID", "itemID", "rating")


SELECT_REVIEWS_SQL = """
SELECT seq, reviewHash, reviewerID, itemID, rating FROM train_reviews
WHERE itemID = (SELECT itemID FROM train_reviews GROUP BY itemID ORDER BY count(*) DESC, itemID LIMIT 1)
"""


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.head_rows(train_reviews(spark, data_dir), 10000).select("seq", "reviewHash", "rating")


HEAD_ROWS_SQL = "SELECT seq, reviewHash, rating FROM train_reviews ORDER BY seq LIMIT 10000"


def stack_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled and unlabelled reviews in one table with a set tag; missing columns are NULL."""
    train = train_reviews(spark, data_dir).withColumn("set", F.lit("train"))
    unlabelled = read_table(spark, data_dir, "unlabelled_reviews").withColumn("set", F.lit("unlabelled"))
    stacked = train.unionByName(unlabelled, allowMissingColumns=True)
    return stacked.select("set", "seq", "reviewHash", "reviewerID", "itemID", "rating", "categoryID")


STACK_TAGGED_SQL = """
SELECT 'train' AS set, seq, reviewHash, reviewerID, itemID, rating, categoryID FROM train_reviews
UNION ALL
SELECT 'unlabelled', seq, reviewHash, reviewerID, NULL, rating, NULL FROM unlabelled_reviews
"""


def read_unlabelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews awaiting a category: deduplicated, placeholder removed, item and class NULL."""
    raw = read_table(spark, data_dir, "unlabelled_reviews")
    latest = cleaning.latest_reviews(raw)
    return latest.select(
        "seq", "reviewHash", "reviewerID", "rating", parse_date("reviewTime").alias("reviewTime"),
        "unixReviewTime", "summary", "reviewText",
        F.col("helpful.nHelpful").alias("nHelpful"), F.col("helpful.outOf").alias("outOf"),
        ratio("helpful.nHelpful", "helpful.outOf").alias("helpfulPerc"),
        F.lit(None).cast("string").alias("itemID"), F.lit(None).cast("int").alias("categoryID"),
    )


READ_UNLABELLED_REVIEWS_SQL = """
SELECT seq, reviewHash, reviewerID, rating, try_strptime(reviewTime, '%m %d, %Y')::DATE AS reviewTime,
       unixReviewTime, summary, reviewText, helpful.nHelpful AS nHelpful, helpful.outOf AS outOf,
       CASE WHEN helpful.outOf = 0 THEN NULL ELSE helpful.nHelpful::DOUBLE / helpful.outOf END AS helpfulPerc,
       NULL::VARCHAR AS itemID, NULL::INT AS categoryID
FROM (SELECT * EXCLUDE (rn_, first_seq_) REPLACE (first_seq_ AS seq)
      FROM (SELECT *, row_number() OVER (PARTITION BY reviewHash ORDER BY seq DESC) AS rn_,
                   min(seq) OVER (PARTITION BY reviewHash) AS first_seq_ FROM unlabelled_reviews)
      WHERE rn_ = 1 AND reviewHash IS DISTINCT FROM 'R0')
"""


def read_query_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return query_pairs(spark, data_dir, "rating_queries")


READ_QUERY_PAIRS_SQL = RATING_PAIRS_SQL


def combine_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_reviews(spark, data_dir).select("seq", combine_text_expr("summary", "reviewText").alias("text"))


COMBINE_TEXT_SQL = """
SELECT seq, CASE WHEN summary IS NULL AND reviewText IS NULL THEN NULL ELSE concat_ws(' ', summary, reviewText) END AS text
FROM train_reviews
"""


def read_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tweets with their date and a flag for known labels; how many labels are unknown in each
    dataset is written beside them."""
    tweets = labels.read_tweets(read_table(spark, data_dir, "tweets"))
    labels.count_invalid(tweets).write.parquet(new_output_dir(spark, "read_tweets_invalid_labels"))
    return tweets


READ_TWEETS_SQL = """
SELECT UserName, ScreenName, Location, try_strptime(TweetAt, '%d-%m-%Y')::DATE AS tweet_date, OriginalTweet,
       Sentiment, dataset,
       coalesce(Sentiment IN ('Extremely Negative', 'Negative', 'Neutral', 'Positive', 'Extremely Positive'), false) AS valid_label
FROM tweets
"""


def collapse_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.collapse_sentiment(read_table(spark, data_dir, "tweets")).select("UserName", "label")


COLLAPSE_SENTIMENT_SQL = """
SELECT UserName, CASE WHEN Sentiment IN ('Extremely Negative', 'Negative') THEN 0
                      WHEN Sentiment IN ('Neutral', 'Positive', 'Extremely Positive') THEN 1 END AS label
FROM tweets
"""


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    from reviewlab.operators.features import encode_labels as encode
    tweets = labels.collapse_sentiment(read_table(spark, data_dir, "tweets")).filter(F.col("label").isNotNull())
    named = tweets.withColumn("label_name", F.when(F.col("label") == 0, "Negative").otherwise("Positive"))
    return encode(named.select("UserName", "label_name"), "label_name").select("UserName", "label_name", "label")


ENCODE_LABELS_SQL = f"""
SELECT UserName, label_name, (dense_rank() OVER (ORDER BY label_name) - 1)::INT AS label
FROM (SELECT UserName, CASE label WHEN 0 THEN 'Negative' ELSE 'Positive' END AS label_name
      FROM ({COLLAPSE_SENTIMENT_SQL}) WHERE label IS NOT NULL)
"""


PREPARE_REVIEWS_SQL = f"""
WITH d AS ({DEDUPED_REVIEWS_SQL}),
     s AS (SELECT itemID, count(*) AS n FROM d GROUP BY itemID),
     m AS (SELECT itemID, count(*) OVER (ORDER BY n RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m,
                  count(*) OVER () AS k FROM s),
     q AS (SELECT itemID, CASE WHEN k = 1 THEN 9 ELSE least(9, floor(10 * (m - 1) / (k - 1)))::INT END AS qid FROM m)
SELECT seq, reviewHash, reviewerID, itemID, rating, try_strptime(reviewTime, '%m %d, %Y')::DATE AS reviewTime,
       unixReviewTime, summary, reviewText, helpful.nHelpful AS nHelpful, helpful.outOf AS outOf,
       CASE WHEN helpful.outOf = 0 OR helpful.outOf IS NULL OR helpful.nHelpful IS NULL THEN NULL
            ELSE helpful.nHelpful::DOUBLE / helpful.outOf END AS helpfulPerc,
       length(summary)::INT AS summaryCharacterLength, length(reviewText)::INT AS reviewTextCharacterLength,
       categories, categoryID,
       coalesce(categories[1][1], '') AS parentCategory, coalesce(categories[1][2], '') AS cat1,
       coalesce(categories[1][3], '') AS cat2, coalesce(categories[1][4], '') AS cat3,
       coalesce(categories[1][-1], '') AS cat1_child, coalesce(categories[2][1], '') AS cat2_parent,
       coalesce(categories[2][-1], '') AS cat2_child, qid
FROM d LEFT JOIN q USING (itemID)
"""


def audit_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts the raw reviews that break each rule. The failing rows, with the rules they break, and the
    rows that pass every rule are written to separate tables."""
    reviews = train_reviews(spark, data_dir)
    newest = reviews.groupBy("reviewHash").agg(F.max("seq").alias("_newest"))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("unixReviewTime") / 86400).cast("int"))
    votes = (F.col("helpful.nHelpful"), F.col("helpful.outOf"))
    rules = {
        "superseded": F.coalesce(F.col("seq") >= F.col("_newest"), F.lit(True)),
        "placeholder": F.coalesce(F.col("reviewHash") != "R0", F.lit(True)),
        "rating": F.col("rating").between(1, 5),
        "votes": (votes[0] >= 0) & (votes[1] >= votes[0]),
        "date": F.col("reviewTime") == F.date_format(day, "MM dd, yyyy"),
        "text": F.concat_ws("", "summary", "reviewText").rlike(r"[^ \t\r\n]"),
        "categories": F.size(F.get("categories", F.lit(0))) > 0,
        "class": F.col("categoryID").between(0, 4),
    }
    out = new_output_dir(spark, "audit_reviews_job")
    broken_rules(reviews.join(newest, "reviewHash", "left"), rules).drop("_newest").withColumn("passed", F.size("broken") == 0).write.partitionBy(
        "passed").parquet(f"{out}/reviews")
    return rule_summary(spark.read.parquet(f"{out}/reviews"), rules)


AUDIT_REVIEWS_SQL = """
WITH f AS (
  SELECT seq, unnest([
    {'rule': 'superseded', 'fails': seq < max(seq) OVER (PARTITION BY reviewHash)},
    {'rule': 'placeholder', 'fails': reviewHash = 'R0'},
    {'rule': 'rating', 'fails': rating IS NULL OR isnan(rating) OR rating < 1 OR rating > 5},
    {'rule': 'votes', 'fails': helpful.nHelpful IS NULL OR helpful.outOf IS NULL OR helpful.nHelpful < 0 OR helpful.outOf < 0 OR helpful.nHelpful > helpful.outOf},
    {'rule': 'date', 'fails': reviewTime IS NULL OR reviewTime <> strftime(make_date((floor(unixReviewTime / 86400.0))::INT), '%m %d, %Y')},
    {'rule': 'text', 'fails': trim(coalesce(summary, '') || coalesce(reviewText, ''), chr(32) || chr(9) || chr(10) || chr(13)) = ''},
    {'rule': 'categories', 'fails': coalesce(len(categories[1]), 0) = 0},
    {'rule': 'class', 'fails': categoryID IS NULL OR categoryID NOT BETWEEN 0 AND 4}]) AS r
  FROM train_reviews)
SELECT r.rule AS rule, count(*) FILTER (WHERE r.fails) AS failed, count(*) AS total, min(seq) FILTER (WHERE r.fails) AS first_seq
FROM f GROUP BY r.rule
"""

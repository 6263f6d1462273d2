"""Label derivations: review age, weak audience keywords, sentiment classes, tweet reading."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlab.functions.columns import TWEET_DATE_FORMAT, parse_date
from reviewlab.operators.cleaning import CATEGORY_LEVEL_COLUMNS

# Audience keywords, tested in this order inside each category column; the last match wins.
AUDIENCE_KEYWORDS = ["men", "women", "boy", "girl", "baby"]

# The five tweet sentiment levels and their two-class collapse (Neutral counts as positive).
SENTIMENT_CLASSES = {
    "Extremely Negative": 0,
    "Negative": 0,
    "Neutral": 1,
    "Positive": 1,
    "Extremely Positive": 1,
}
CLASS_NAMES = {0: "Negative", 1: "Positive"}


def review_age(df: DataFrame, as_of, time: str = "reviewTime", name: str = "age_days") -> DataFrame:
    """Whole days from the review date to ``as_of`` (required: never the wall clock)."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return df.withColumn(name, F.datediff(F.lit(as_of), parse_date(time)))


def keyword_labels(df: DataFrame, cols=CATEGORY_LEVEL_COLUMNS, keywords=AUDIENCE_KEYWORDS, name: str = "keyword") -> DataFrame:
    """Weak label: over (column, keyword) pairs in nested order, columns outer, the last
    substring match of the lower-cased column wins; rows without a match are dropped."""
    tests = [(c, k) for c in cols for k in keywords]
    label = F.coalesce(*[F.when(F.lower(F.col(c)).contains(k), F.lit(k)) for c, k in reversed(tests)])
    return df.withColumn(name, label).filter(F.col(name).isNotNull())


def collapse_sentiment(df: DataFrame, col: str = "Sentiment", name: str = "label", mapping=None) -> DataFrame:
    """Two-class label from the exact sentiment text; anything else (case, spaces, NULL) is NULL."""
    mapping = SENTIMENT_CLASSES if mapping is None else mapping
    expr = F.lit(None).cast("int")
    for text, cls in mapping.items():
        expr = F.when(F.col(col) == text, F.lit(cls)).otherwise(expr)
    return df.withColumn(name, expr)


def read_tweets(tweets: DataFrame) -> DataFrame:
    """Tweets with ``tweet_date`` (day-month-year; NULL when unparseable) and ``valid_label``
    (the sentiment is exactly one of the five known levels). Text is untouched."""
    return tweets.select(
        "UserName", "ScreenName", "Location",
        parse_date("TweetAt", TWEET_DATE_FORMAT).alias("tweet_date"),
        "OriginalTweet", "Sentiment", "dataset",
        F.coalesce(F.col("Sentiment").isin(list(SENTIMENT_CLASSES)), F.lit(False)).alias("valid_label"),
    )


def count_invalid(tweets: DataFrame) -> DataFrame:
    """``dataset`` and ``n_invalid``: how many of its tweets have no known label."""
    return tweets.groupBy("dataset").agg(F.count_if(~F.col("valid_label")).alias("n_invalid"))

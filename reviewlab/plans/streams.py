"""Streaming jobs over the tables, each drained to completion with an available-now trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.session import new_output_dir
from reviewlab.sources.schemas import BATCH_LOSSES, REVIEW_LINES, TRAIN_REVIEWS, TWEETS
from reviewlab.sources.tables import table_path
from reviewlab.streaming import jobs


def stream_review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_output_dir(spark, "stream_review_ingest")
    jobs.ingest_stream(jobs.read_stream(spark, table_path(data_dir, "review_lines"), REVIEW_LINES), out)
    accepted = jobs.read_batches(spark, f"{out}/accepted", "line_no bigint, reviewHash string, reviewerID string, "
                                 "itemID string, rating double, unixReviewTime bigint")
    return accepted.select("line_no", "reviewHash", "reviewerID", "itemID", "rating", "unixReviewTime")


def stream_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_output_dir(spark, "stream_item_stats")
    jobs.item_stats_stream(jobs.read_stream(spark, table_path(data_dir, "train_reviews"), TRAIN_REVIEWS), out)
    return jobs.current_item_stats(spark, out)


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_output_dir(spark, "stream_daily_sentiment")
    jobs.daily_sentiment_stream(jobs.read_stream(spark, table_path(data_dir, "tweets"), TWEETS), out)
    return jobs.latest_result(spark, out, "day date, Sentiment string, n bigint")


STREAM_DAILY_SENTIMENT_SQL = """
SELECT try_strptime(TweetAt, '%d-%m-%Y')::DATE AS day, Sentiment, count(*) AS n FROM tweets GROUP BY ALL
"""


def stream_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_output_dir(spark, "stream_training_history")
    jobs.training_history_stream(jobs.read_stream(spark, table_path(data_dir, "batch_losses"), BATCH_LOSSES), out)
    return jobs.latest_result(spark, out, "run_id string, epoch int, min_loss double, max_loss double, "
                              "last_loss double, val_loss double, n_nan bigint")

"""Streaming jobs: drained results equal the batch results, in any batch sizes and across a
restart in the middle of the stream."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from reviewlab.plans import streams
from reviewlab.plans.stats import ITEM_STATS_SQL
from reviewlab.sources.schemas import TRAIN_REVIEWS
from reviewlab.streaming import jobs
from tests.oracle import assert_same, duck


def split_into_files(spark, src: str, dest: str, parts: int, order: str):
    """Copy a table into ``parts`` files in ``order`` so a stream can read it batch by batch."""
    df = spark.read.parquet(src).withColumn("_b", F.ntile(parts).over(Window.orderBy(order)))
    for b in range(1, parts + 1):
        df.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{dest}/part{b:03d}")
    return dest


def test_daily_sentiment_matches_sql(spark, sf01):
    assert_same(streams.stream_daily_sentiment(spark, sf01), duck(sf01), streams.STREAM_DAILY_SENTIMENT_SQL)


@pytest.mark.parametrize("stop_at", [1, 3, 4, 6])
def test_item_stats_stream_stopped_between_any_two_writes(spark, scratch, monkeypatch, stop_at):
    rows = [(i, f"R{i % 40 + 1}", f"B{i % 7}", float(i % 5 + 1)) for i in range(120)]
    for part in range(3):
        spark.createDataFrame(rows[40 * part : 40 * part + 40], "seq long, reviewHash string, itemID string, rating double").coalesce(
            1).write.parquet(f"{scratch}/in/part{part}")
    writes, write = [], DataFrameWriter.parquet

    def stopping(self, path, *args, **kwargs):
        writes.append(path)
        if len(writes) == stop_at:
            raise RuntimeError("stopped")
        return write(self, path, *args, **kwargs)

    def drain():
        jobs.item_stats_stream(jobs.read_stream(spark, f"{scratch}/in/part*", TRAIN_REVIEWS, files_per_batch=1), f"{scratch}/out")

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
    with pytest.raises(Exception, match="stopped"):
        drain()
    drain()
    found = {r.itemID: (r.n_ratings, round(r.mean_rating, 9)) for r in jobs.current_item_stats(spark, f"{scratch}/out").collect()}
    ratings = {}
    for _, key, item, rating in rows[80:]:
        ratings.setdefault(item, []).append(rating)
    assert found == {item: (len(r), round(sum(r) / len(r), 9)) for item, r in ratings.items()}


def test_item_stats_stream_equals_batch(spark, sf01, scratch):
    src = split_into_files(spark, f"{sf01}/train_reviews.parquet", f"{scratch}/reviews", 5, "seq")
    out = f"{scratch}/stats"
    jobs.item_stats_stream(jobs.read_stream(spark, f"{src}/part*", TRAIN_REVIEWS, files_per_batch=2), out)
    assert_same(jobs.current_item_stats(spark, out), duck(sf01), ITEM_STATS_SQL)

"""Ranks, top-k lists, forward fills and distributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlab.operators.ordering import MONO, PART, ranged_partitions, with_running_sum

USER, ITEM = "reviewerID", "itemID"


def recency_rank(reviews: DataFrame, user: str = USER, time: str = "unixReviewTime", name: str = "rank") -> DataFrame:
    """Rank within ``user`` by ``time``, newest first; equal times share their average position.

    Ranked on the (user, time) histogram, so a heavy user's window holds one row per distinct
    time rather than one per review; the histogram is built with partial aggregation.
    """
    hist = reviews.groupBy(user, time).agg(F.count(F.lit(1)).alias("_ties"))
    newer = Window.partitionBy(user).orderBy(F.col(time).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        user, time,
        (F.coalesce(F.sum("_ties").over(newer), F.lit(0)) + (F.col("_ties") + 1) / 2.0).alias(name),
    )
    return reviews.join(ranks, [user, time], "left")


def best_per_key(df: DataFrame, key, score: str) -> DataFrame:
    """Rows that are alone at the top of their key by ``score`` (a tie for first keeps none),
    plus every row whose score is NULL."""
    keys = [key] if isinstance(key, str) else list(key)
    top = df.filter(F.col(score).isNotNull()).groupBy(*keys).agg(
        F.max(score).alias("_top"),
        F.count_if(F.lit(True)).alias("_n"),
    )
    counted = df.filter(F.col(score).isNotNull()).join(top, keys).filter(F.col(score) == F.col("_top"))
    winners = counted.groupBy(*keys).agg(F.count(F.lit(1)).alias("_at_top")).filter(F.col("_at_top") == 1)
    kept = counted.join(winners.select(*keys), keys, "left_semi").drop("_top", "_n")
    return kept.unionByName(df.filter(F.col(score).isNull()))


def top_k(df: DataFrame, key, order: list[Column], k: int, name: str = "pos") -> DataFrame:
    """The first ``k`` rows of each key in ``order`` with their 1-based position.

    ``row_number() <= k`` lets Spark insert a partial group limit before the shuffle, so a
    heavy key ships at most k rows per input partition.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)


def top_rated_per_user(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Each user's k best-rated distinct items, newest first among equal ratings, then by item."""
    best = reviews.groupBy(USER, ITEM).agg(
        F.max(F.struct(F.col("rating"), F.col("unixReviewTime"))).alias("_b")
    ).select(USER, ITEM, F.col("_b.rating").alias("rating"), F.col("_b.unixReviewTime").alias("_t"))
    ranked = top_k(best, USER, [F.col("rating").desc(), F.col("_t").desc(), F.col(ITEM)], k)
    return ranked.select(USER, ITEM, "rating", F.col("pos").cast("int"))


def head_rows(df: DataFrame, n: int = 10000, order: str = "seq") -> DataFrame:
    """The ``n`` rows with the smallest ``order`` (a top-n sort: each task keeps only n rows)."""
    return df.orderBy(order).limit(n)


def backfill(df: DataFrame, cols: list[str], order: str = "seq", suffix: str = "_filled") -> DataFrame:
    """A NULL in each of ``cols`` takes the value of the nearest later row (by ``order``) that
    has one; trailing NULLs stay NULL. Columns are filled independently.

    Distributed: rows are range-partitioned by ``order``; within a partition a running
    ``first(ignorenulls)`` over the following rows fills locally, and a NULL left at the end of
    a partition takes the first value of the nearest later partition that has one (a table
    with one row per partition, broadcast back).
    """
    ranged = ranged_partitions(df, [order])
    ahead = Window.partitionBy(PART).orderBy(MONO).rowsBetween(0, Window.unboundedFollowing)
    local = ranged.withColumns({f"_bf_{c}": F.first(c, ignorenulls=True).over(ahead) for c in cols})
    heads = ranged.groupBy(PART).agg(
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(MONO))).alias(f"_head_{c}") for c in cols]
    )
    later = Window.orderBy(PART).rowsBetween(1, Window.unboundedFollowing)
    carry = heads.select(PART, *[F.first(f"_head_{c}", ignorenulls=True).over(later).alias(f"_carry_{c}") for c in cols])
    out = local.join(F.broadcast(carry), PART, "left")
    out = out.withColumns({f"{c}{suffix}": F.coalesce(F.col(f"_bf_{c}"), F.col(f"_carry_{c}")) for c in cols})
    return out.drop(PART, MONO, *[f"_bf_{c}" for c in cols], *[f"_carry_{c}" for c in cols])


def ecdf(df: DataFrame, value: str, by: str = "set") -> DataFrame:
    """Cumulative distribution per ``by``: one row per distinct value with its count and the
    share of rows at or below it. Works on the (by, value) histogram."""
    hist = df.filter(F.col(value).isNotNull()).groupBy(by, value).agg(F.count(F.lit(1)).alias("n"))
    cum = with_running_sum(hist, [by, value], "n", "_cum")
    spans = cum.groupBy(by).agg(F.min(F.col("_cum") - F.col("n")).alias("_start"), F.max("_cum").alias("_end"))
    return cum.join(F.broadcast(spans), by).select(
        by, F.col(value).alias("value"), "n",
        ((F.col("_cum") - F.col("_start")) / (F.col("_end") - F.col("_start"))).alias("cum_share"),
    )

"""Reproducible sampling, splitting and class rebalancing.

Random choices use ``seeded_hash`` of the row key, so every split is reproducible and
independent of partitioning, and can be checked in SQL.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlab.functions.columns import hash_fraction_below, seeded_hash
from reviewlab.operators.ordering import with_position
from reviewlab.operators.ranking import recency_rank
from reviewlab.session import cut_lineage

USER, ITEM, KEY = "reviewerID", "itemID", "reviewHash"


def sample_users(reviews: DataFrame, fraction: float = 0.2, seed: int = 1, user: str = USER) -> DataFrame:
    """All rows of a seeded sample of users: a filter on the user's hash, no join or shuffle.
    The kept share of users is close to ``fraction``, not exact."""
    return reviews.filter(hash_fraction_below(user, fraction, seed))


def holdout_split(
    reviews: DataFrame, fraction: float = 0.1, shuffle: bool = False, seed: int = 1,
    key: str = KEY, order: str = "seq", name: str = "split",
) -> DataFrame:
    """Label ``ceil(fraction * n)`` rows 'holdout' and the rest 'train'.

    Without shuffle the holdout is the tail (largest ``order``); with shuffle it is the rows
    with the smallest (seeded hash, key). Positions come from a distributed global rank.

    With shuffle only hashes and keys are ranked. The last one held out labels the rows as they are read,
    unless it occurs on both sides of the cut.
    """
    n = reviews.count()
    k = math.ceil(fraction * n)
    if shuffle:
        hashed = reviews.withColumn("_h", seeded_hash(key, seed))
        ends = with_position(hashed.select("_h", key), ["_h", key], "_pos").filter(F.col("_pos").isin(k - 1, k)).orderBy("_pos").collect()
        if 0 < k and (len(ends) == 1 or ends[0][:2] != ends[1][:2]):
            last = F.struct(F.lit(ends[0]["_h"]).alias("_h"), F.lit(ends[0][key]).cast(reviews.schema[key].dataType).alias(key))
            return hashed.withColumn(name, F.when(F.struct("_h", key) <= last, "holdout").otherwise("train")).drop("_h")
        ranked = with_position(hashed, ["_h", key], "_pos").drop("_h")
    else:
        ranked = with_position(reviews, [F.col(order).desc(), F.col(key)], "_pos")
    return ranked.withColumn(name, F.when(F.col("_pos") < k, "holdout").otherwise("train")).drop("_pos")


def leave_last_out(reviews: DataFrame, user: str = USER, order: str = "seq", name: str = "split") -> DataFrame:
    """For users with two or more rows, the row with the largest ``order`` is 'validation';
    all other rows are 'train'. Whole rows move, in file order rather than time order.

    The per-user (last, count) table comes from a partially aggregated group-by, so a heavy
    user does not sit in one window task; the join back is split by AQE if it is skewed.
    """
    last = reviews.groupBy(user).agg(F.max(order).alias("_last"), F.count(F.lit(1)).alias("_n"))
    return reviews.join(last, user, "left").withColumn(
        name, F.when((F.col("_n") >= 2) & (F.col(order) == F.col("_last")), "validation").otherwise("train")
    ).drop("_last", "_n")


def temporal_split(reviews: DataFrame, user: str = USER, time: str = "unixReviewTime") -> DataFrame:
    """'test' where the recency rank within the user is below 2, else 'train'."""
    ranked = recency_rank(reviews, user, time)
    return ranked.withColumn("split", F.when(F.col("rank") < 2, "test").otherwise("train"))


def temporal_split_three(
    reviews: DataFrame, newest: str = "test", user: str = USER, time: str = "unixReviewTime"
) -> DataFrame:
    """Rank 1 is ``newest``, rank 2 the other of test/validation, rank > 2 'train'; shared
    ranks such as 1.5 are 'unassigned'."""
    if newest not in ("test", "validation"):
        raise ValueError("newest must be 'test' or 'validation'")
    second = "validation" if newest == "test" else "test"
    ranked = recency_rank(reviews, user, time)
    r = F.col("rank")
    return ranked.withColumn(
        "split",
        F.when(r == 1, newest).when(r == 2, second).when(r > 2, "train").otherwise("unassigned"),
    )


def repeat_counts(counts: DataFrame, label: str, classes, target: int, offset: int) -> DataFrame:
    """Copies per class: ``max(1, floor(target / n) - offset)`` for listed classes, else 1."""
    c = F.greatest(F.lit(1), F.floor(F.lit(target) / F.col("_n")).cast("int") - offset)
    return counts.select(label, F.when(F.col(label).isin(list(classes)), c).otherwise(1).alias("_copies"))


def oversample(
    df: DataFrame, label: str = "categoryID", classes=(2, 3, 4), target: int = 11000, offset: int = 1
) -> DataFrame:
    """Replace each listed class by ``max(1, floor(target / n) - offset)`` copies of its rows;
    other classes appear once. Adds ``copy`` (1-based). The per-class table has one row per
    class and is broadcast."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    copies = repeat_counts(counts, label, classes, target, offset)
    return df.join(F.broadcast(copies), label).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))
    ).drop("_copies")


def cap_classes(df: DataFrame, caps: dict, label: str = "categoryID", key: str = KEY, seed: int = 1) -> DataFrame:
    """Keep, within each capped class, the ``cap`` rows with the smallest (seeded hash, key);
    other classes stay whole. The within-class rank is a distributed global position minus the
    class start, so the largest class is never ranked in a single task."""
    ranked = with_position(df.withColumn("_h", seeded_hash(key, seed)), [label, "_h", key], "_pos")
    starts = ranked.groupBy(label).agg(F.min("_pos").alias("_start"))
    cap_expr = F.lit(None).cast("long")
    for cls, cap in caps.items():
        cap_expr = F.when(F.col(label) == cls, F.lit(int(cap))).otherwise(cap_expr)
    kept = ranked.join(F.broadcast(starts), label).filter(
        cap_expr.isNull() | ((F.col("_pos") - F.col("_start")) < cap_expr)
    )
    return kept.drop("_h", "_pos", "_start")


def balance_to_smallest(df: DataFrame, label: str = "categoryID", key: str = KEY, seed: int = 1) -> DataFrame:
    """Sample every class down to the size of the smallest class present."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    if not counts:
        return df
    smallest = min(counts.values())
    return cap_classes(df, {cls: smallest for cls in counts}, label, key, seed)


def rebalance(
    df: DataFrame, label: str = "categoryID", caps: dict | None = None, repeat=(2, 3, 4),
    target: int = 11000, offset: int = 1, fraction: float = 0.1, key: str = KEY, seed: int = 1,
) -> DataFrame:
    """Split first (seeded 'holdout' share), then cap large classes and repeat small ones in
    the training part only, so copies never reach the holdout. Adds ``split`` and ``copy``."""
    caps = {0: 40000, 1: 11000} if caps is None else caps
    split = holdout_split(df, fraction, shuffle=True, seed=seed, key=key)
    train = split.filter(F.col("split") == "train")
    held = split.filter(F.col("split") == "holdout").withColumn("copy", F.lit(1))
    capped = cap_classes(train, caps, label, key, seed)
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    copies = repeat_counts(counts, label, repeat, target, offset)
    repeated = capped.join(F.broadcast(copies), label).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))
    ).drop("_copies")
    return repeated.unionByName(held)


def balanced_pairs(reviews: DataFrame, item_codes: DataFrame, seed: int = 1) -> DataFrame:
    """Evaluation pairs, half purchased and half not: each user's held-out last review
    (leave-last-out) is a positive, and one item the user never reviewed is its negative.

    ``item_codes`` holds (itemID, code) with codes 0..n-1. The negative is the first unseen item
    from a hashed code on, wrapping around; among one more code than the user has items there is
    always one. Only a user who has reviewed every item gets no pair at all.
    """
    n_items = item_codes.count()
    positives = leave_last_out(reviews).filter(F.col("split") == "validation").select(USER, ITEM, "seq")
    history = reviews.select(USER, ITEM).distinct()
    n_seen = history.groupBy(USER).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") < n_items)
    first = seeded_hash(F.concat_ws(":", F.col(USER), F.col("seq").cast("string")), seed)
    candidates = positives.join(n_seen, USER).select(
        USER, "seq", first.alias("_first"), F.explode(F.sequence(F.lit(0), F.col("_n"))).alias("_step")).select(
        USER, "seq", "_step", ((F.col("_first") + F.col("_step")) % F.lit(n_items)).alias("code"))
    unseen = candidates.join(item_codes, "code").join(history, [USER, ITEM], "left_anti")
    negatives = unseen.groupBy(USER, "seq").agg(F.min_by(ITEM, "_step").alias(ITEM)).select(USER, ITEM, "seq", F.lit(0).alias("purchased"))
    paired = positives.join(n_seen.select(USER), USER, "left_semi").withColumn("purchased", F.lit(1))
    return cut_lineage(paired.unionByName(negatives))


def drop_placeholder_dedupe(df: DataFrame) -> DataFrame:
    """Deduplicated records without the placeholder (the usual starting point of a job)."""
    from reviewlab.operators.cleaning import latest_reviews
    return latest_reviews(df)

"""Cleaning review records: deduplication, flattening, derived columns and the whole cleaning job."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlab.functions.columns import parse_date, path_leaf, path_level, ratio

KEY = "reviewHash"
ORDER = "seq"
PLACEHOLDER = "R0"

CATEGORY_LEVEL_COLUMNS = ["parentCategory", "cat1", "cat2", "cat3", "cat1_child", "cat2_parent", "cat2_child"]


def dedupe_reviews(df: DataFrame, key: str = KEY, order: str = ORDER) -> DataFrame:
    """One row per ``key``: every field from the record with the largest ``order``,
    except ``order`` itself, which is the smallest of the key (the last record wins,
    at the position of the first).

    A single hash aggregation; the whole last record travels as one struct, so fields of
    different records are never mixed.
    """
    others = [c for c in df.columns if c not in (key, order)]
    agg = df.groupBy(key).agg(
        F.min(order).alias(order),
        F.max_by(F.struct(*others), F.col(order)).alias("_last"),
    )
    return agg.select(*[F.col(order) if c == order else F.col(key) if c == key else F.col(f"_last.{c}") for c in df.columns])


def drop_placeholder(df: DataFrame, key: str = KEY, sentinel: str = PLACEHOLDER) -> DataFrame:
    """Remove the blank placeholder record; rows with a NULL key are kept."""
    return df.filter(~F.col(key).eqNullSafe(sentinel))


def latest_reviews(df: DataFrame, key: str = KEY, order: str = ORDER, columns=None) -> DataFrame:
    """The review set most jobs start from: deduplicated, placeholder removed.

    ``columns`` names the fields a job needs; projecting them before the deduplication keeps
    the Parquet scan narrow (the winning record travels as one struct, which the optimizer
    cannot prune afterwards).
    """
    if columns is not None:
        df = df.select(*dict.fromkeys([order, key, *columns]))
    return drop_placeholder(dedupe_reviews(df, key, order), key)


def normalize_reviews(df: DataFrame, date_format: str | None = None) -> DataFrame:
    """Flatten ``helpful`` into ``nHelpful``/``outOf`` and parse ``reviewTime`` to ``reviewDate``."""
    fmt = {} if date_format is None else {"fmt": date_format}
    return df.select(
        "*",
        parse_date("reviewTime", **fmt).alias("reviewDate"),
        F.col("helpful.nHelpful").alias("nHelpful"),
        F.col("helpful.outOf").alias("outOf"),
    )


def helpful_ratio(df: DataFrame, on_zero: float | None = None, name: str = "helpfulPerc") -> DataFrame:
    """``helpful.nHelpful / helpful.outOf``; ``on_zero`` where there are no votes."""
    return df.withColumn(name, ratio("helpful.nHelpful", "helpful.outOf", on_zero))


def text_lengths(df: DataFrame) -> DataFrame:
    """Code-point lengths of ``summary`` and ``reviewText`` as stored; NULL stays NULL."""
    return df.withColumns({
        "summaryCharacterLength": F.char_length("summary"),
        "reviewTextCharacterLength": F.char_length("reviewText"),
    })


def category_levels(df: DataFrame, categories: str = "categories") -> DataFrame:
    """Fixed levels of the ragged category paths; an absent path or level is ''."""
    c = F.col(categories)
    return df.withColumns({
        "parentCategory": path_level(c, 0, 0),
        "cat1": path_level(c, 0, 1),
        "cat2": path_level(c, 0, 2),
        "cat3": path_level(c, 0, 3),
        "cat1_child": path_leaf(c, 0),
        "cat2_parent": path_level(c, 1, 0),
        "cat2_child": path_leaf(c, 1),
    })


def popularity_deciles(reviews: DataFrame, item: str = "itemID") -> DataFrame:
    """Popularity bucket 0..9 per item by record count.

    With n items and m of them having a count not above this item's, the bucket is
    min(9, floor(10 (m-1) / (n-1))), and 9 when n = 1; equal counts share a bucket.
    m comes from a histogram of counts: at most sqrt(2 * rows) distinct counts exist, so the
    ordered window over it and the broadcast back stay small at any scale.
    """
    items = reviews.groupBy(item).agg(F.count(F.lit(1)).alias("n_ratings"))
    hist = items.groupBy("n_ratings").agg(F.count(F.lit(1)).alias("_n_items"))
    upto = Window.orderBy("n_ratings").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    hist = hist.select(
        "n_ratings",
        F.sum("_n_items").over(upto).alias("_m"),
        F.sum("_n_items").over(everything).alias("_n"),
    )
    qid = F.when(F.col("_n") == 1, F.lit(9)).otherwise(
        F.least(F.lit(9), F.floor((F.col("_m") - 1) * 10 / (F.col("_n") - 1)).cast("int"))
    ).cast("int")
    return items.join(F.broadcast(hist.select("n_ratings", qid.alias("qid"))), "n_ratings").select(
        item, "n_ratings", "qid"
    )


PREPARED_COLUMNS = [
    "seq", "reviewHash", "reviewerID", "itemID", "rating", "reviewTime", "unixReviewTime",
    "summary", "reviewText", "nHelpful", "outOf", "helpfulPerc", "summaryCharacterLength",
    "reviewTextCharacterLength", "categories", "categoryID", *CATEGORY_LEVEL_COLUMNS, "qid",
]


# The long fields and the columns that come from them.
LONG_FIELDS = {
    "summary": {"summary", "summaryCharacterLength"},
    "reviewText": {"reviewText", "reviewTextCharacterLength"},
    "categories": {"categories", *CATEGORY_LEVEL_COLUMNS},
}


def prepare_reviews(raw: DataFrame, date_format: str | None = None, columns=None) -> DataFrame:
    """The whole cleaning job: deduplicate, flatten votes, parse dates, derive the helpful
    ratio, text lengths, category levels and the item popularity decile ``qid``.

    The placeholder record is kept (its item '' gets a bucket like any other).
    ``columns`` names the columns to return; long fields that none of them needs are neither read nor shuffled.
    """
    columns = PREPARED_COLUMNS if columns is None else list(columns)
    raw = raw.withColumns({field: F.lit(None).cast(raw.schema[field].dataType)
                           for field, needed_by in LONG_FIELDS.items() if needed_by.isdisjoint(columns)})
    fmt = {} if date_format is None else {"fmt": date_format}
    deduped = dedupe_reviews(raw)
    flat = category_levels(text_lengths(helpful_ratio(deduped))).select(
        "*",
        F.col("helpful.nHelpful").alias("nHelpful"),
        F.col("helpful.outOf").alias("outOf"),
        parse_date("reviewTime", **fmt).alias("_date"),
    ).drop("reviewTime").withColumnRenamed("_date", "reviewTime")
    deciles = popularity_deciles(deduped).select("itemID", "qid")
    return flat.join(deciles, "itemID", "left").select(*columns)

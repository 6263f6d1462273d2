"""Benchmark decontamination: finds the passages of evaluation items inside documents.

A prefix-filtered join. An item is cut into windows of consecutive words. For a window to be
contained in full, its rarest word must occur, so only that word (the necessary prefix when words
are ordered by corpus frequency) is looked up. Where it stands in a document fixes where the
window would begin; begin and end must lie inside the document, and the words there must equal
the window. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlab.llm.storage import ROW_KEY, stored, with_row_key

WINDOW_WORDS = 13
# Word tables up to this size are sent to every executor; larger ones are joined by shuffle.
BROADCAST_BYTES = 32 << 20

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _CAPITALS, _CAPITALS.lower())
    return F.array_remove(F.split(lowered, _SEPARATORS), "")


def _if_small(table: DataFrame, text: str, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``table`` marked for broadcast when its measured size is within ``limit``."""
    size = table.agg(F.sum(F.octet_length(text) + 64)).first()[0] or 0
    return F.broadcast(table) if size <= limit else table


def item_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``item_id`` and each distinct ``window`` of its words, joined by spaces. A shorter item is
    one window; an item without words has none."""
    words = items.select("item_id", words_of(F.col("text")).alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return words.select("item_id", F.explode(F.transform(
        starts, lambda i: F.array_join(F.slice("words", i, size), " "))).alias("window")).distinct()


def find_contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """For every row of ``docs`` its ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurring
    window) and ``item_ids`` (sorted strings of the items with an occurring window).

    Null or empty texts have no words, items without words match nothing, and a null item id
    counts as none. Repeated documents each get their row. Other columns are ignored.
    """
    keyed = with_row_key(docs)
    words = keyed.select(*ROW_KEY, F.posexplode(words_of(F.col("text"))).alias("at", "word"))
    belongs = stored(item_windows(items, size))
    placed = belongs.select("window").distinct().select("window", F.posexplode(F.split("window", " ")).alias("offset", "word"))

    vocabulary = placed.select("word").distinct()
    counts = words.select("word").join(_if_small(vocabulary, "word"), "word", "left_semi").groupBy("word").count()
    rarest = stored(placed.join(counts, "word").groupBy("window").agg(
        F.count(F.lit(1)).alias("found"), F.min(F.struct("count", "word", "offset")).alias("first")).filter(
        F.col("found") == F.size(F.split("window", " "))).select("window", "first.word", "first.offset"))

    candidates = words.join(_if_small(rarest, "window"), "word").filter(F.col("at") >= F.col("offset")).groupBy(*ROW_KEY).agg(F.collect_set(F.struct((F.col("at") - F.col("offset")).alias("start"), "window")).alias("candidates"))
    joined = keyed.join(candidates, ROW_KEY, "left").select(
        "doc_id", *ROW_KEY, "candidates", words_of(F.col("text")).alias("words"))

    def end(c: Column) -> Column:
        return c["start"] + F.size(F.split(c["window"], " "))

    occurs = F.filter("candidates", lambda c: (end(c) <= F.size("words")) & (
        F.array_join(F.slice("words", c["start"] + 1, F.size(F.split(c["window"], " "))), " ") == c["window"]))
    checked = joined.select("doc_id", *ROW_KEY, F.size("words").cast("long").alias("n_words"),
                            F.coalesce(F.array_sort(occurs), F.array().cast("array<struct<start:int,window:string>>")).alias("hits"))
    covered = F.aggregate(
        "hits", F.struct(F.lit(0).alias("until"), F.lit(0).cast("long").alias("n")),
        lambda a, c: F.struct(F.greatest(a["until"], end(c)).alias("until"),
                              (a["n"] + F.greatest(end(c) - F.greatest(a["until"], c["start"]), F.lit(0))).alias("n")),
        lambda a: a["n"])
    found = stored(checked.select("doc_id", *ROW_KEY, "n_words", covered.alias("n_hit"),
                                        F.array_distinct(F.transform("hits", lambda c: c["window"])).alias("windows")))
    items_of = found.select(*ROW_KEY, F.explode("windows").alias("window")).join(belongs, "window").groupBy(*ROW_KEY).agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    return found.drop("windows").join(items_of, ROW_KEY, "left").select(
        "doc_id", "n_words", "n_hit", F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def is_contaminated() -> Column:
    """True from a twentieth of a document's words inside benchmark windows on."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))

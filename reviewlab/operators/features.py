"""Feature encoding: dense codes, label codes, field index lists, one-hot vectors and
the lookups that put codes and scores on query pairs."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlab.operators.ordering import with_position
from reviewlab.operators.ranking import backfill

USER, ITEM = "reviewerID", "itemID"


def factorize(df: DataFrame, fields=(USER, ITEM), order: str = "seq") -> DataFrame:
    """Dense 0-based codes per field in order of first appearance (smallest ``order``).

    Returns long form (field, value, code). All fields are ranked in one distributed pass:
    positions over (field, first, value) minus the field's start.
    """
    firsts = reduce(DataFrame.unionByName, [
        df.filter(F.col(f).isNotNull()).groupBy(F.col(f).alias("value")).agg(F.min(order).alias("_first"))
        .withColumn("field", F.lit(f))
        for f in fields
    ])
    ranked = with_position(firsts, ["field", "_first", "value"], "_pos")
    starts = ranked.groupBy("field").agg(F.min("_pos").alias("_start"))
    return ranked.join(F.broadcast(starts), "field").select(
        "field", "value", (F.col("_pos") - F.col("_start")).alias("code")
    )


def codes_for(codes: DataFrame, field: str, name: str) -> DataFrame:
    """The (value, code) table of one field, renamed to (field, name)."""
    return codes.filter(F.col("field") == field).select(F.col("value").alias(field), F.col("code").alias(name))


def add_codes(df: DataFrame, codes: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Left-join the code of each field (``{field: code_column}``); unseen values get NULL."""
    for field, name in fields.items():
        df = df.join(codes_for(codes, field, name), field, "left")
    return df


def field_sizes(codes: DataFrame) -> dict[str, int]:
    """Number of codes per field (one small aggregate)."""
    return {r["field"]: r["n"] for r in codes.groupBy("field").agg(F.count(F.lit(1)).alias("n")).collect()}


def encode_labels(df: DataFrame, col: str, name: str = "label") -> DataFrame:
    """Integer codes of a text label in ascending string order (MLlib ``StringIndexer``)."""
    indexer = StringIndexer(inputCol=col, outputCol="_label_index", stringOrderType="alphabetAsc", handleInvalid="keep")
    return indexer.fit(df).transform(df).withColumn(name, F.col("_label_index").cast("int")).drop("_label_index")


def field_features(df: DataFrame, fields: list[tuple[str, int]], name: str = "features") -> DataFrame:
    """One index list per row: each field's code shifted by the summed sizes of the earlier
    fields, so all fields share one index space. ``fields`` is [(column, size), ...]."""
    offset, parts = 0, []
    for col, size in fields:
        parts.append((F.col(col).cast("long") + F.lit(offset)))
        offset += size
    return df.withColumn(name, F.array(*parts))


def one_hot_active(df: DataFrame, n_uid: int, uid: str = "uid", pid: str = "pid") -> DataFrame:
    """Active indices of the concatenated user and item one-hot vectors."""
    return df.withColumn("active", F.array(F.col(uid).cast("int"), (F.col(pid) + n_uid).cast("int")))


def one_hot_vector(df: DataFrame, n_uid: int, n_pid: int, uid: str = "uid", pid: str = "pid", name: str = "features") -> DataFrame:
    """Sparse concatenated user and item one-hot vector (size ``n_uid + n_pid``) for MLlib.

    An unseen (NULL) side maps to one extra category that ``dropLast`` encodes as all zeros,
    so it contributes nothing. Category counts are declared as column metadata, so the
    encoder needs no pass over the data.
    """
    def nominal(col: str, n: int, out: str):
        meta = {"ml_attr": {"type": "nominal", "num_vals": n + 1, "name": out}}
        return F.coalesce(F.col(col).cast("double"), F.lit(float(n))).alias(out, metadata=meta)

    staged = df.select("*", nominal(uid, n_uid, "_uid_ix"), nominal(pid, n_pid, "_pid_ix"))
    encoder = OneHotEncoder(inputCols=["_uid_ix", "_pid_ix"], outputCols=["_uid_vec", "_pid_vec"], dropLast=True)
    encoded = encoder.fit(staged.limit(0)).transform(staged)
    assembled = VectorAssembler(inputCols=["_uid_vec", "_pid_vec"], outputCol=name).transform(encoded)
    return assembled.drop("_uid_ix", "_pid_ix", "_uid_vec", "_pid_vec")


def split_pairs(queries: DataFrame, pair: str = "pair") -> DataFrame:
    """(seq, reviewerID, itemID) from 'reviewerID-itemID' lines: trimmed, split at the first
    '-'; no '-' gives a NULL item. File order is kept in ``seq``."""
    p = F.regexp_replace(F.col(pair), r"^\s+|\s+$", "")
    dash = F.instr(p, "-")
    return queries.select(
        "seq",
        F.when(dash > 0, F.substring(p, F.lit(1), dash - 1)).otherwise(p).alias(USER),
        F.when(dash > 0, F.substring(p, dash + 1, F.length(p))).alias(ITEM),
    )


def pair_key(user: str = USER, item: str = ITEM):
    return F.concat_ws("-", F.col(user), F.col(item))


def known_pairs(pairs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Whether each query's user and item occur in ``reviews``; 'warm' when both do."""
    users = reviews.select(USER).distinct().withColumn("user_seen", F.lit(True))
    items = reviews.select(ITEM).distinct().withColumn("item_seen", F.lit(True))
    out = pairs.join(users, USER, "left").join(items, ITEM, "left")
    out = out.withColumns({
        "user_seen": F.coalesce("user_seen", F.lit(False)),
        "item_seen": F.coalesce("item_seen", F.lit(False)),
    })
    return out.withColumn("part", F.when(F.col("user_seen") & F.col("item_seen"), "warm").otherwise("cold"))


def attach_codes(pairs: DataFrame, codes: DataFrame, fill_forward: bool = True) -> DataFrame:
    """Training codes on each query row (``uid_raw``/``pid_raw``, NULL when unseen), and with
    ``fill_forward`` the optional fill where a NULL takes the next query row's code."""
    out = add_codes(pairs, codes, {USER: "uid_raw", ITEM: "pid_raw"})
    if fill_forward:
        out = backfill(out, ["uid_raw", "pid_raw"], "seq").withColumnsRenamed(
            {"uid_raw_filled": "uid", "pid_raw_filled": "pid"}
        )
    return out


def attach_predictions(pairs: DataFrame, scores: DataFrame, on=(USER, ITEM), score: str = "score", default=None) -> DataFrame:
    """Every query row gets the score of its exact key, else ``default``; ``matched`` tells which."""
    keys = list(on)
    s = scores.select(*keys, F.col(score).alias("_score"), F.lit(True).alias("matched"))
    out = pairs.join(s, keys, "left")
    return out.withColumns({
        "prediction": F.coalesce(F.col("_score"), F.lit(default).cast("double")),
        "matched": F.coalesce(F.col("matched"), F.lit(False)),
    }).drop("_score")


TASK_COLUMNS = {
    "rating": ["reviewHash", "reviewerID", "unixReviewTime", "itemID", "rating", "uid", "pid"],
    "purchase": ["reviewHash", "reviewerID", "itemID", "uid", "pid", "categoryID", "qid"],
    "category": ["reviewTime", "reviewText", "helpful", "reviewerID", "reviewHash", "unixReviewTime", "rating", "summary", "categoryID"],
    "sentiment": ["OriginalTweet", "Sentiment"],
}


def task_view(df: DataFrame, task: str) -> DataFrame:
    """The fixed column subset a task works on."""
    try:
        cols = TASK_COLUMNS[task]
    except KeyError:
        raise ValueError(f"unknown task {task!r}; use one of {sorted(TASK_COLUMNS)}") from None
    return df.select(*cols)

"""Text preparation as corpus jobs: tokens, stop words, vocabularies, TF-IDF, id sequences,
padding and word pieces. Vocabularies are tables built with group-bys and distributed ranks,
and applied with joins, so nothing is collected to the driver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlab.functions.text import tokens as tokens_expr
from reviewlab.operators.lookup import looked_up
from reviewlab.operators.ordering import with_position

PAD, UNK = "<pad>", "<unk>"


def tokenize(df: DataFrame, text: str, mode: str, name: str = "tokens") -> DataFrame:
    return df.withColumn(name, tokens_expr(text, mode))


def remove_stopwords(df: DataFrame, tokens: str, words, name: str = "kept") -> DataFrame:
    """Tokens in order, repeats kept, minus exact (case-sensitive) stop words."""
    stop = F.array(*[F.lit(w) for w in words]) if words else F.array().cast("array<string>")
    return df.withColumn(name, F.filter(F.col(tokens), lambda t: ~F.array_contains(stop, t)))


def term_counts(df: DataFrame, key: str, tokens: str) -> DataFrame:
    """(key, term, count) for every term of every document."""
    return df.select(key, F.explode(tokens).alias("term")).groupBy(key, "term").agg(F.count(F.lit(1)).alias("count"))


def build_vocabulary(df: DataFrame, tokens: str, reserved=(PAD, UNK)) -> DataFrame:
    """(term, term_id, freq): reserved terms first with freq 0, then every distinct token by
    total count descending, then token (code-point order)."""
    counts = df.select(F.explode(tokens).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("freq"))
    ranked = with_position(counts, [F.col("freq").desc(), F.col("term")], "_pos")
    start = len(reserved)
    vocab = ranked.select("term", (F.col("_pos") + start).cast("int").alias("term_id"), "freq")
    spark = df.sparkSession
    fixed = spark.createDataFrame([(t, i, 0) for i, t in enumerate(reserved)], "term string, term_id int, freq long")
    return fixed.unionByName(vocab)


def sorted_vocabulary(df: DataFrame, tokens: str, first_id: int = 1) -> DataFrame:
    """(term, term_id) for distinct tokens in ascending code-point order, ids from ``first_id``."""
    terms = df.select(F.explode(tokens).alias("term")).distinct()
    return with_position(terms, ["term"], "_pos").select("term", (F.col("_pos") + first_id).cast("int").alias("term_id"))


def encode_tokens(df: DataFrame, key: str, tokens: str, vocab: DataFrame, unknown_id: int = 1, name: str = "ids") -> DataFrame:
    """Token ids in text order with repeats; tokens absent from ``vocab`` get ``unknown_id``."""
    return looked_up(df, key, tokens, vocab.select("term", "term_id"), "term",
                     F.array(F.coalesce("term_id", F.lit(unknown_id))), name, how="left")


def term_id_sets(df: DataFrame, key: str, tokens: str, vocab: DataFrame, name: str = "term_ids") -> DataFrame:
    """Sorted distinct vocabulary ids present in each document ([] when none)."""
    terms = df.select(key, F.array_distinct(tokens).alias("_terms"))
    ids = looked_up(terms, key, "_terms", vocab, "term", F.array("term_id"), name)
    return ids.withColumn(name, F.array_sort(F.array_distinct(name)))


def pad_sequences(df: DataFrame, ids: str, length: int, start_id: int | None = None, end_id: int | None = None,
                  pad_id: int = 0, name: str = "ids", mask: str | None = "mask") -> DataFrame:
    """Truncate or right-pad id arrays to ``length``, optionally wrapping them in start and end
    ids; ``mask`` marks the non-padding positions."""
    room = length - (start_id is not None) - (end_id is not None)
    body = F.slice(F.col(ids), 1, room)
    parts = ([F.array(F.lit(start_id))] if start_id is not None else []) + [body] + (
        [F.array(F.lit(end_id))] if end_id is not None else [])
    wrapped = F.concat(*parts) if len(parts) > 1 else body
    padded = F.concat(wrapped, F.array_repeat(F.lit(pad_id), F.lit(length) - F.size(wrapped)))
    out = df.withColumn("_wrapped_len", F.size(wrapped)).withColumn(name, padded)
    if mask:
        out = out.withColumn(mask, F.concat(F.array_repeat(F.lit(1), F.col("_wrapped_len")),
                                            F.array_repeat(F.lit(0), F.lit(length) - F.col("_wrapped_len"))))
    return out.drop("_wrapped_len")


def tfidf(train: DataFrame, docs: DataFrame, key: str, tokens: str) -> DataFrame:
    """Smoothed TF-IDF fitted on ``train``: idf = ln((1 + N) / (1 + df)) + 1 over the training
    documents, weight = count * idf, L2-normalized per document; terms outside the training
    vocabulary are ignored. Returns the long table (key, term, weight)."""
    n = train.count()
    df_counts = train.select(key, F.explode(tokens).alias("term")).distinct().groupBy("term").agg(
        F.count(F.lit(1)).alias("_df"))
    idf = df_counts.select("term", (F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("_df"))) + 1.0).alias("_idf"))
    raw = term_counts(docs, key, tokens).join(idf, "term").withColumn("_raw", F.col("count") * F.col("_idf"))
    norms = raw.groupBy(key).agg(F.sqrt(F.sum(F.col("_raw") * F.col("_raw"))).alias("_norm"))
    return raw.join(norms, key).select(key, "term", (F.col("_raw") / F.col("_norm")).alias("weight"))


def stem_dictionary(df: DataFrame, tokens: str) -> DataFrame:
    """(token, stem) for every distinct token of the corpus: each distinct token is stemmed
    once, in Arrow batches, however often it occurs."""
    from reviewlab.functions.porter import stem

    @F.pandas_udf("string")
    def porter(words: pd.Series) -> pd.Series:
        return words.map(stem)

    distinct = df.select(F.explode(tokens).alias("token")).distinct()
    return distinct.withColumn("stem", porter("token"))


def apply_dictionary(df: DataFrame, key: str, tokens: str, dictionary: DataFrame, name: str = "stems") -> DataFrame:
    """Replace every token by its dictionary entry, keeping text order and repeats."""
    return looked_up(df, key, tokens, dictionary, "token", F.array(F.coalesce("stem", "token")), name, how="left")


# Punctuation split off as its own word: ASCII symbol ranges and every Unicode punctuation character.
PUNCTUATION = r"[\p{P}\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]"


def pre_tokenize(text_col) -> "F.Column":
    """Lower-case, split on white space and split each punctuation character off as a word."""
    from reviewlab.functions.text import whitespace_tokens
    spaced = F.regexp_replace(F.lower(F.coalesce(text_col, F.lit(""))), f"({PUNCTUATION})", " $1 ")
    return whitespace_tokens(spaced)


def word_pieces(words: DataFrame, vocab: DataFrame, unk_id: int, max_chars: int = 100) -> DataFrame:
    """(word, piece_ids) for distinct ``words``: greedy longest match from the left, pieces after
    the first looked up with a '##' prefix; a word with an unmatched position, or longer than
    ``max_chars``, becomes [unk_id].

    Every substring of every distinct word is joined to the vocabulary (at most max_chars^2/2
    per word), the longest piece per start is kept, and the left-to-right walk runs as an
    ``aggregate`` over the word's positions.
    """
    w = words.select("word").distinct().withColumn("_len", F.char_length("word"))
    short = w.filter(F.col("_len") <= max_chars)
    spans = short.select("word", "_len", F.explode(F.sequence(F.lit(0), F.col("_len") - 1)).alias("_s")).select(
        "word", "_len", "_s", F.explode(F.sequence(F.col("_s") + 1, F.col("_len"))).alias("_e"))
    sub = F.substring("word", F.col("_s") + 1, F.col("_e") - F.col("_s"))
    spans = spans.withColumn("piece", F.when(F.col("_s") == 0, sub).otherwise(F.concat(F.lit("##"), sub)))
    hits = spans.join(vocab.select("piece", "piece_id"), "piece")
    longest = hits.groupBy("word", "_len", "_s").agg(F.max_by(F.struct("_e", "piece_id"), "_e").alias("_m"))
    maps = longest.groupBy("word", "_len").agg(F.map_from_entries(F.collect_list(F.struct("_s", "_m"))).alias("_map"))
    start = F.struct(F.lit(0).alias("pos"), F.array().cast("array<int>").alias("ids"), F.lit(True).alias("ok"))

    def step(acc, i):
        hit = F.element_at(F.col("_map"), acc["pos"])
        at = acc["ok"] & (acc["pos"] == i)
        return F.when(~at, acc).when(hit.isNull(), F.struct(acc["pos"], acc["ids"], F.lit(False).alias("ok"))).otherwise(
            F.struct(hit["_e"].alias("pos"), F.concat(acc["ids"], F.array(hit["piece_id"])).alias("ids"), F.lit(True).alias("ok")))

    walked = maps.withColumn("_w", F.aggregate(F.sequence(F.lit(0), F.col("_len") - 1), start, step))
    done = walked.select("word", F.when(F.col("_w.ok") & (F.col("_w.pos") == F.col("_len")), F.col("_w.ids"))
                         .otherwise(F.array(F.lit(unk_id))).alias("piece_ids"))
    unmatched = w.join(done, "word", "left_anti").select("word", F.array(F.lit(unk_id)).alias("piece_ids"))
    return done.unionByName(unmatched)


def encode_subwords(df: DataFrame, key: str, text_col: str, vocab: DataFrame, unk_piece: str = "[UNK]",
                    max_chars: int = 100, name: str = "piece_ids") -> DataFrame:
    """Word-piece ids of each text in order (no start or end markers)."""
    unk_id = vocab.filter(F.col("piece") == unk_piece).select("piece_id").first()[0]
    texts = df.select(key, pre_tokenize(F.col(text_col)).alias("_words"))
    pieces = word_pieces(texts.select(F.explode("_words").alias("word")), vocab, unk_id, max_chars)
    return looked_up(texts, key, "_words", pieces, "word", F.col("piece_ids"), name)

"""Text jobs over review and tweet text: tokens, stop words, stems, vocabularies, TF-IDF,
id sequences, padding, word pieces and metadata sentences."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.functions.columns import parse_date, plain_decimal, ratio
from reviewlab.functions.text import combine_text, tokens
from reviewlab.operators import text
from reviewlab.plans.common import LATEST_REVIEWS_SQL, latest_train_reviews, train_reviews
from reviewlab.sources.tables import read_table

# A short English stop list (the caller's choice; matching is case-sensitive).
STOP_WORDS = ["the", "a", "it", "is", "was", "and", "to", "for", "of", "with", "this", "that", "in", "on",
              "my", "but", "not", "very", "so", "too"]
PAD_LENGTH, START_ID, END_ID = 248, 2, 3
AS_OF = dt.date(2015, 1, 1)

REVIEW_TEXT_SQL = "CASE WHEN summary IS NULL AND reviewText IS NULL THEN NULL ELSE concat_ws(' ', summary, reviewText) END"
WS_TOKENS_SQL = "list_filter(regexp_split_to_array(coalesce({t}, ''), '\\s+'), lambda x: x <> '')"
WORD_TOKENS_SQL = "regexp_extract_all(lower(coalesce({t}, '')), '[\\p{{L}}\\p{{N}}_]{{2,}}')"
BASIC_TOKENS_SQL = ("list_filter(regexp_split_to_array(regexp_replace(regexp_replace(regexp_replace(regexp_replace("
                    "lower(coalesce({t}, '')), '\"', '', 'g'), '<br />', ' ', 'g'), '[;:]', ' ', 'g'), "
                    "'([''.,()!?])', ' \\1 ', 'g'), '\\s+'), lambda x: x <> '')")


def _review_text(df: DataFrame) -> DataFrame:
    return df.withColumn("text", combine_text("summary", "reviewText"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every review text in each of the three modes, one row per (seq, mode)."""
    reviews = _review_text(train_reviews(spark, data_dir))
    modes = ["whitespace", "word", "basic"]
    return reduce(DataFrame.unionByName, [
        reviews.select("seq", F.lit(m).alias("mode"), tokens("text", m).alias("tokens")) for m in modes
    ])


TOKENIZE_SQL = f"""
WITH r AS (SELECT seq, {REVIEW_TEXT_SQL} AS text FROM train_reviews)
SELECT seq, 'whitespace' AS mode, {WS_TOKENS_SQL.format(t='text')} AS tokens FROM r
UNION ALL SELECT seq, 'word', {WORD_TOKENS_SQL.format(t='text')} FROM r
UNION ALL SELECT seq, 'basic', {BASIC_TOKENS_SQL.format(t='text')} FROM r
"""


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = text.tokenize(_review_text(train_reviews(spark, data_dir)), "text", "whitespace")
    return text.remove_stopwords(reviews, "tokens", STOP_WORDS).select("seq", "kept")


REMOVE_STOPWORDS_SQL = f"""
SELECT seq, list_filter({WS_TOKENS_SQL.format(t=REVIEW_TEXT_SQL)}, lambda x: NOT list_contains({STOP_WORDS!r}, x)) AS kept
FROM train_reviews
"""


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = text.tokenize(_review_text(latest_train_reviews(spark, data_dir, ["summary", "reviewText"])), "text", "basic")
    return text.build_vocabulary(reviews, "tokens")


BUILD_VOCABULARY_SQL = f"""
WITH t AS (SELECT unnest({BASIC_TOKENS_SQL.format(t=REVIEW_TEXT_SQL)}) AS term FROM ({LATEST_REVIEWS_SQL})),
     c AS (SELECT term, count(*) AS freq FROM t GROUP BY term)
SELECT '<pad>' AS term, 0 AS term_id, 0 AS freq UNION ALL SELECT '<unk>', 1, 0
UNION ALL SELECT term, (row_number() OVER (ORDER BY freq DESC, term) + 1)::INT, freq FROM c
"""


def _tweet_tokens(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    return text.tokenize(read_table(spark, data_dir, "tweets"), "OriginalTweet", mode)


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    tweets = _tweet_tokens(spark, data_dir, "word")
    return text.tfidf(tweets.filter(F.col("dataset") == "train"), tweets, "UserName", "tokens")


TFIDF_SQL = f"""
WITH t AS (SELECT UserName, dataset, {WORD_TOKENS_SQL.format(t='OriginalTweet')} AS toks FROM tweets),
     n AS (SELECT count(*) AS n FROM t WHERE dataset = 'train'),
     d AS (SELECT term, count(DISTINCT UserName) AS df FROM (SELECT UserName, unnest(toks) AS term FROM t WHERE dataset = 'train') GROUP BY term),
     c AS (SELECT UserName, term, count(*) AS cnt FROM (SELECT UserName, unnest(toks) AS term FROM t) GROUP BY ALL),
     r AS (SELECT UserName, term, cnt * (ln((1 + (SELECT n FROM n)) / (1 + df)) + 1) AS raw FROM c JOIN d USING (term))
SELECT UserName, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY UserName)) AS weight FROM r
"""


def term_id_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct ids of each review's word tokens; ids from 1 over the sorted vocabulary."""
    reviews = text.tokenize(_review_text(latest_train_reviews(spark, data_dir, ["summary", "reviewText"])), "text", "word")
    vocab = text.sorted_vocabulary(reviews, "tokens", 1)
    return text.term_id_sets(reviews, "reviewHash", "tokens", vocab)


TERM_ID_SETS_SQL = f"""
WITH l AS (SELECT reviewHash, {WORD_TOKENS_SQL.format(t=REVIEW_TEXT_SQL)} AS toks FROM ({LATEST_REVIEWS_SQL})),
     v AS (SELECT term, row_number() OVER (ORDER BY term)::INT AS term_id FROM (SELECT DISTINCT unnest(toks) AS term FROM l)),
     x AS (SELECT DISTINCT reviewHash, unnest(toks) AS term FROM l),
     s AS (SELECT reviewHash, list_sort(list(term_id)) AS term_ids FROM x JOIN v USING (term) GROUP BY reviewHash)
SELECT l.reviewHash, coalesce(s.term_ids, []::INT[]) AS term_ids FROM l LEFT JOIN s USING (reviewHash)
"""


def tweet_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic-token ids of every tweet against the vocabulary of the train tweets."""
    tweets = _tweet_tokens(spark, data_dir, "basic")
    vocab = text.build_vocabulary(tweets.filter(F.col("dataset") == "train"), "tokens")
    return text.encode_tokens(tweets, "UserName", "tokens", vocab, unknown_id=1)


def encode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tweet_ids(spark, data_dir)


TWEET_IDS_SQL = f"""
WITH t AS (SELECT UserName, dataset, {BASIC_TOKENS_SQL.format(t='OriginalTweet')} AS toks FROM tweets),
     c AS (SELECT term, count(*) AS freq FROM (SELECT unnest(toks) AS term FROM t WHERE dataset = 'train') GROUP BY term),
     v AS (SELECT term, (row_number() OVER (ORDER BY freq DESC, term) + 1)::INT AS term_id FROM c),
     x AS (SELECT UserName, unnest(toks) AS term, unnest(generate_series(1, len(toks))) AS p FROM t),
     e AS (SELECT UserName, list(coalesce(term_id, 1) ORDER BY p) AS ids FROM x LEFT JOIN v USING (term) GROUP BY UserName)
SELECT t.UserName, coalesce(e.ids, []::INT[]) AS ids FROM t LEFT JOIN e USING (UserName)
"""
ENCODE_TOKENS_SQL = TWEET_IDS_SQL


def pad_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = tweet_ids(spark, data_dir)
    return text.pad_sequences(ids, "ids", PAD_LENGTH, START_ID, END_ID).select("UserName", "ids", "mask")


PAD_SEQUENCES_SQL = f"""
WITH e AS ({TWEET_IDS_SQL}), w AS (SELECT UserName, [{START_ID}] || ids[1:{PAD_LENGTH - 2}] || [{END_ID}] AS ids2 FROM e)
SELECT UserName, ids2 || list_transform(range({PAD_LENGTH} - len(ids2)), lambda x: 0) AS ids,
       list_transform(range(len(ids2)), lambda x: 1) || list_transform(range({PAD_LENGTH} - len(ids2)), lambda x: 0) AS mask
FROM w
"""


def sequence_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = text.tokenize(_review_text(latest_train_reviews(spark, data_dir, ["summary", "reviewText"])), "text", "whitespace")
    n = F.size("tokens")
    return reviews.agg(F.max(n).cast("int").alias("max_len"), F.count(F.when(n > 512, 1)).alias("n_over_512"),
                       F.count(F.lit(1)).alias("n_docs"))


SEQUENCE_LENGTH_STATS_SQL = f"""
SELECT max(len(t))::INT AS max_len, count(*) FILTER (WHERE len(t) > 512) AS n_over_512, count(*) AS n_docs
FROM (SELECT {WS_TOKENS_SQL.format(t=REVIEW_TEXT_SQL)} AS t FROM ({LATEST_REVIEWS_SQL}))
"""


def verbalize(df: DataFrame, as_of) -> DataFrame:
    """One sentence per review from its metadata and text; the reviewer id stays unchanged in
    its own column."""
    days = F.datediff(F.lit(as_of), parse_date("reviewTime"))
    helpful = F.when(F.col("helpful.outOf") == 0, F.lit("0")).otherwise(
        plain_decimal(ratio("helpful.nHelpful", "helpful.outOf")))
    sentence = F.concat(
        F.lit("written by "), F.col("reviewerID"), F.lit(" rated "), plain_decimal("rating"),
        F.lit(" review is "), helpful, F.lit(" helpful written "), days.cast("string"), F.lit(" days ago "),
        F.coalesce("summary", F.lit("")), F.lit(" "), F.coalesce("reviewText", F.lit("")),
    )
    return df.withColumn("text", sentence)


def verbalize_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return verbalize(read_table(spark, data_dir, "unlabelled_reviews"), AS_OF).select("seq", "reviewerID", "text")


VERBALIZE_METADATA_SQL = """
SELECT seq, reviewerID,
       'written by ' || reviewerID || ' rated ' || rating::VARCHAR || ' review is '
       || CASE WHEN helpful.outOf = 0 THEN '0' ELSE (helpful.nHelpful::DOUBLE / helpful.outOf)::VARCHAR END
       || ' helpful written ' || (DATE '2015-01-01' - try_strptime(reviewTime, '%m %d, %Y')::DATE)::VARCHAR
       || ' days ago ' || coalesce(summary, '') || ' ' || coalesce(reviewText, '') AS text
FROM unlabelled_reviews
"""


def stem_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word-to-stem dictionary of every whitespace token of the reviews, and the stemmed
    token lists per review written with it."""
    from reviewlab.session import new_output_dir
    reviews = text.tokenize(_review_text(train_reviews(spark, data_dir)), "text", "whitespace")
    dictionary = text.stem_dictionary(reviews, "tokens")
    out = new_output_dir(spark, "stem_corpus")
    dictionary.write.parquet(f"{out}/dictionary")
    dictionary = spark.read.parquet(f"{out}/dictionary")
    text.apply_dictionary(reviews, "seq", "tokens", dictionary).write.parquet(f"{out}/stemmed")
    return dictionary


def encode_subwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-piece ids of every unlabelled review text against the given vocabulary."""
    reviews = _review_text(read_table(spark, data_dir, "unlabelled_reviews"))
    return text.encode_subwords(reviews, "seq", "text", read_table(spark, data_dir, "subword_vocab"))

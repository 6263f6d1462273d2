"""Array entries looked up in tables: repeats, unknown entries, repeated and missing keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewlab.operators import text
from reviewlab.operators.splits import holdout_split

VOCAB = [("a", 1), ("b", 2), ("c", 3)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(1, ["b", "x", "a", "b"]), (2, []), (3, None), (None, ["a"]), (4, ["c"]), (4, ["a"])],
                                 "id long, words array<string>")


@pytest.fixture(scope="module")
def vocab(spark):
    return spark.createDataFrame(VOCAB, "term string, term_id int")


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def rows(df) -> list:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_term_id_sets_hold_known_terms_once(docs, vocab):
    found = text.term_id_sets(docs, "id", "words", vocab)
    assert rows(found) == sorted([(1, [1, 2]), (2, []), (3, []), (None, []), (4, [1, 3]), (4, [1, 3])], key=str)
    assert "collect_set" not in plan(found)


def test_encode_tokens_keeps_order_and_repeats(docs, vocab):
    found = text.encode_tokens(docs, "id", "words", vocab, unknown_id=9)
    assert rows(found) == sorted([(1, [2, 9, 1, 2]), (2, []), (3, []), (None, []), (4, [1, 3]), (4, [1, 3])], key=str)


def test_stems_replace_tokens_without_a_row_per_token(spark, docs):
    stems = spark.createDataFrame([("a", "A"), ("b", "B")], "token string, stem string")
    found = text.apply_dictionary(docs.filter("id < 4"), "id", "words", stems)
    assert rows(found) == [(1, ["B", "x", "A", "B"]), (2, []), (3, [])]
    assert "collect_list" not in plan(found)


def test_word_pieces_replace_words_without_a_row_per_word(spark):
    pieces = spark.createDataFrame([("[UNK]", 0), ("ab", 1), ("##c", 2), ("a", 3)], "piece string, piece_id int")
    texts = spark.createDataFrame([(1, "abc a zz ABC"), (2, None)], "id long, t string")
    found = text.encode_subwords(texts, "id", "t", pieces)
    assert rows(found) == [(1, [1, 2, 3, 0, 1, 2]), (2, [])]
    assert "posexplode" not in plan(found)


def test_shuffled_holdout_ranks_only_keys(spark):
    reviews = spark.range(50).select(F.concat(F.lit("R"), "id").alias("reviewHash"), F.repeat(F.lit("long text "), 20).alias("text"))
    split = holdout_split(reviews, 0.25, shuffle=True, seed=1)
    assert split.filter("split = 'holdout'").count() == 13
    assert "Window" not in plan(split)
    twice = holdout_split(reviews.withColumn("reviewHash", F.lit("R1")), 0.25, shuffle=True, seed=1)
    assert twice.filter("split = 'holdout'").count() == 13

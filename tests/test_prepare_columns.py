"""Preparing only some columns of the reviews gives the same rows without reading the long fields."""

from __future__ import annotations

from reviewlab.operators.cleaning import prepare_reviews
from reviewlab.sources.tables import read_table

COLUMNS = ["reviewHash", "reviewerID", "rating", "reviewTextCharacterLength", "qid"]


def test_chosen_columns_equal_those_of_the_whole_job(spark, sf01):
    reviews = read_table(spark, sf01, "train_reviews")
    chosen, whole = prepare_reviews(reviews, columns=COLUMNS), prepare_reviews(reviews)
    assert chosen.columns == COLUMNS
    assert chosen.exceptAll(whole.select(COLUMNS)).count() == 0 and chosen.count() == whole.count()


def test_long_fields_that_no_column_needs_are_not_read(spark, sf01, capsys):
    prepare_reviews(read_table(spark, sf01, "train_reviews"), columns=["reviewHash", "qid"]).explain("formatted")
    read = [line for line in capsys.readouterr().out.splitlines() if line.startswith("ReadSchema")]
    assert read and not any(field in line for line in read for field in ("reviewText", "summary", "categories"))

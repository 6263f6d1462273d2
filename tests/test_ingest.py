"""Raw-line ingest, the CSV round trip, the cleaned-review cache and the merge."""

from __future__ import annotations

import ast

import pandas as pd
import pytest

from reviewlab.plans import cleaning
from reviewlab.sources import review_lines
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


def test_prepare_reviews_matches_sql(spark, sf01, con):
    assert_same(cleaning.prepare_reviews(spark, sf01), con, cleaning.PREPARE_REVIEWS_SQL)


def brute_force_accepted(lines: pd.DataFrame) -> dict:
    accepted = {}
    for line_no, line in zip(lines.line_no, lines.line):
        try:
            value = ast.literal_eval(line)
        except Exception:
            continue
        if isinstance(value, dict) and all(k in value for k in review_lines.REQUIRED_KEYS):
            accepted[line_no] = value
    return accepted


def test_ingest_rejects_code_and_keeps_every_line(spark):
    # Made-up lines for the test: a valid record, one with Python-only literals, a function
    # call, a truncated line and an empty line.
    record = ("{'reviewHash': 'R1', 'reviewerID': 'U1', 'itemID': 'I1', 'rating': 4.0, 'reviewTime': '09 26, 2013', "
              "'unixReviewTime': 1380153600, 'summary': %s, 'reviewText': u'caf\\xe9\\x07', "
              "'helpful': {'nHelpful': 1, 'outOf': 2}, 'categories': [['A', 'B']], 'categoryID': 0, 'extra': True}")
    rows = [(1, record % "'Good'"), (2, record % "None"), (3, "__import__('os').getcwd()"),
            (4, record[:40]), (5, "")]
    lines = spark.createDataFrame(rows, "line_no long, line string")
    parsed = review_lines.parse_review_lines(lines)
    accepted = {r.line_no: r for r in review_lines.accepted_records(parsed).collect()}
    rejected = {r.line_no: r.reason for r in review_lines.rejected_lines(parsed).collect()}
    assert set(accepted) == {1, 2} and set(rejected) == {3, 4, 5}
    assert accepted[2].summary is None and accepted[1].reviewText == "café\u0007"
    assert accepted[1].categories == [["A", "B"]]


def test_any_line_is_accepted_or_rejected(spark):
    good = {"reviewHash": "R1", "reviewerID": "A1", "itemID": "B1", "rating": 5.0, "reviewTime": "01 02, 2010", "unixReviewTime": 1,
            "summary": "s", "reviewText": "t", "helpful": {"nHelpful": 1, "outOf": 2}, "categories": [["a"]], "categoryID": 1}
    # Deliberately damaged copies of one record, made up for the test.
    bad = [repr(good | {"unixReviewTime": 1 << 63}), repr(good | {"categoryID": 1 << 31}), repr(good).replace("5.0", "9" * 400),
           repr(good | {"summary": "#"}).replace("#", "\\ud800"), repr(good | {"other": set()}), repr(good).replace("5.0", "1e999"),
           "{" * 5000, "", None, "{}", "\x00"]
    lines = spark.createDataFrame(list(enumerate([repr(good), *bad])), "line_no long, line string")
    parsed = {r.line_no: r.accepted for r in review_lines.parse_review_lines(lines).collect()}
    assert parsed == {i: i == 0 for i in range(len(bad) + 1)}

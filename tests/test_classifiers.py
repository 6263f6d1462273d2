"""Classifiers do no worse than naming the largest class, and better where the data allow it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from reviewlab.operators.embedding_bag import fit_embedding_bag


def accuracy_and_largest_share(scored):
    rows = [(r.label, r.prediction) for r in scored.select("label", "prediction").collect()]
    labels = [label for label, _ in rows]
    return sum(a == b for a, b in rows) / len(rows), max(map(labels.count, set(labels))) / len(rows)


@pytest.mark.parametrize("rows_per_cell", [50_000, 60])
def test_embedding_bag_in_one_cell_or_many(spark, rows_per_cell):
    """Made-up texts whose label follows from one of their words; id 7 is in all of them."""
    rows = [(i, [7, 10 + i % 40, 50 + i % 3, 1000 + i], i % 40 % 2) for i in range(600)]
    texts = spark.createDataFrame(rows, "key long, ids array<int>, label int")
    model = fit_embedding_bag(texts, rows_per_cell=rows_per_cell, epochs=4)
    scored = model.transform(texts, "key")
    assert scored.filter((F.col("p1") > 0.5) == (F.col("label") == 1)).count() > 570
    assert model.parameters.filter("size(factors) = 64 and value = '7'").first()["n"] == 600

    odd = spark.createDataFrame([(1, [7, 10, 99_998]), (2, [99_999, 7, 10]), (3, []), (4, None)], "key long, ids array<int>")
    p1 = {r["key"]: r["p1"] for r in model.transform(odd, "key").collect()}
    assert p1[1] == pytest.approx(p1[2]) and p1[3] == p1[4] and None not in p1.values()

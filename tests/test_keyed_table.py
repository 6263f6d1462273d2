"""The stored table after updates, restarts and competing writers."""

from __future__ import annotations

import pytest
from reviewlab.sources.keyed_table import KeyedTable


def rows(table):
    return sorted(((r["k"], r["v"]) for r in table.read().collect()), key=str)


def test_updates_touch_only_their_buckets(spark, scratch):
    path = f"{scratch}/table"
    assert KeyedTable.open(spark, path) is None
    first = KeyedTable.create(spark.createDataFrame([(f"k{i}", i) for i in range(50)] + [(None, -1)], "k string, v int"), "k", path, buckets=8)
    second = first.upsert(spark.createDataFrame([(7, "k1"), (8, "new"), (9, None)], "v int, k string"))
    want = {f"k{i}": i for i in range(50)} | {"k1": 7, "new": 8, None: 9}
    assert rows(second) == sorted(want.items(), key=str) and rows(KeyedTable.open(spark, path)) == rows(second)
    assert len(rows(first)) == 51 and ("k1", 1) in rows(first)  # an open version stays as it is
    kept = set(first.state["folders"].items()) & set(second.state["folders"].items())
    assert len(kept) >= 5
    assert second.upsert(second.read().limit(0)).version == 2
    with pytest.raises(RuntimeError):
        first.upsert(spark.createDataFrame([("late", 1)], "k string, v int"))
    assert rows(KeyedTable.open(spark, path)) == rows(second)

"""Global positions and running sums agree between the single-task and distributed plans."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewlab.operators.ordering import average_rank, with_position, with_running_sum
from reviewlab.operators.ranking import backfill


def test_position_plans_agree(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), F.col("id"))
    small = {r.id: r.pos for r in with_position(df, ["k", "id"], "pos").collect()}
    big = {r.id: r.pos for r in with_position(df, ["k", "id"], "pos", partitions=7, single_task_rows=0).collect()}
    assert small == big and sorted(small.values()) == list(range(5000))


def test_running_sum_plans_agree(spark):
    df = spark.range(0, 3000).select((F.col("id") % 97).alias("w"), F.col("id"))
    small = {r.id: r.cum for r in with_running_sum(df, ["id"], "w", "cum").collect()}
    big = {r.id: r.cum for r in with_running_sum(df, ["id"], "w", "cum", partitions=5, single_task_rows=0).collect()}
    assert small == big


def test_average_rank_ties(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (7,)], "c long")
    got = sorted(r.avg_rank / 4 for r in average_rank(df, "c").collect())
    assert got == [0.375, 0.375, 0.75, 1.0]


def test_backfill_across_partitions(spark):
    vals = [None, 4, None, 7, None]
    df = spark.createDataFrame(list(enumerate(vals)), "seq long, v long")
    got = [r.v_filled for r in backfill(df, ["v"], "seq").orderBy("seq").collect()]
    assert got == [4, 4, 7, 7, None]

"""Global order statistics that scale past a single task.

A window with no PARTITION BY runs in one task. These helpers measure their input first: up
to ``SINGLE_TASK_ROWS`` rows that window is the cheapest plan; beyond it they range-partition
the rows, freeze the partition assignment with a reliable checkpoint, number or sum rows
within each partition, and add per-partition offsets. The offsets table has one row per
partition, so broadcasting it is always safe.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlab.session import cut_lineage

_PART, _MONO, _OFFSET = "_rl_part", "_rl_mono", "_rl_offset"

# Up to this many rows a single ordered window is cheaper than range partitioning and a
# checkpoint; the row count is measured on the persisted input before choosing.
SINGLE_TASK_ROWS = 1_000_000


def _small(df: DataFrame, limit: int | None) -> tuple[DataFrame, bool]:
    limit = SINGLE_TASK_ROWS if limit is None else limit
    if limit <= 0:
        return df, False
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    return kept, kept.count() <= limit


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


PART, MONO = _PART, _MONO


def ranged_partitions(df: DataFrame, order: list, partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted by ``order``, checkpointed, with the partition index
    (``PART``) and an increasing in-partition row id (``MONO``) as columns."""
    return _ranged(df, [F.col(o) if isinstance(o, str) else o for o in order], partitions)


def _ranged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    n = _partitions(df, partitions)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_MONO, F.monotonically_increasing_id())
    )
    # Range boundaries come from sampling; freeze them so a recomputation cannot move rows.
    return cut_lineage(ranged)


def with_position(df: DataFrame, order: list, name: str = "pos", partitions: int | None = None,
                  single_task_rows: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in the total order ``order``.

    ``order`` must be a total order (end it with a unique key) for positions to be reproducible.
    """
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    df, small = _small(df, single_task_rows)
    if small:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order)) - 1)
    ranged = _ranged(df, order, partitions)
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rl_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_rl_n").over(before), F.lit(0)).alias(_OFFSET))
    local = F.col(_MONO) - F.col(_PART).cast("long") * F.lit(1 << 33)
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(name, F.col(_OFFSET) + local)
        .drop(_PART, _MONO, _OFFSET)
    )


def with_running_sum(
    df: DataFrame, order: list, weight: str, name: str = "cum", partitions: int | None = None,
    single_task_rows: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows up to and including this one in ``order``."""
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    df, small = _small(df, single_task_rows)
    if small:
        upto = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumn(name, F.sum(weight).over(upto))
    ranged = _ranged(df, order, partitions)
    upto = Window.partitionBy(_PART).orderBy(_MONO).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_rl_local", F.sum(weight).over(upto))
    totals = ranged.groupBy(_PART).agg(F.sum(weight).alias("_rl_total"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PART, F.coalesce(F.sum("_rl_total").over(before), F.lit(0)).alias(_OFFSET))
    return (
        local.join(F.broadcast(offsets), _PART)
        .withColumn(name, F.col(_OFFSET) + F.col("_rl_local"))
        .drop(_PART, _MONO, _OFFSET, "_rl_local")
    )


def average_rank(df: DataFrame, value: str, by: list[str] | None = None, name: str = "avg_rank") -> DataFrame:
    """Add ``name``: the 1-based average rank of ``value`` (ascending) within ``by``.

    Rows with equal values share the mean of the positions they occupy. Computed on the
    histogram of distinct (by, value) keys, which is never larger than the input, with a
    distributed running sum, and joined back on the key.
    """
    by = by or []
    hist = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_rl_ties"))
    cum = with_running_sum(hist, [*by, value], "_rl_ties", "_rl_cum")
    if by:
        starts = cum.groupBy(*by).agg(F.min(F.col("_rl_cum") - F.col("_rl_ties")).alias("_rl_start"))
        cum = cum.join(starts, by)
    else:
        cum = cum.withColumn("_rl_start", F.lit(0))
    ranks = cum.select(
        *by,
        value,
        (F.col("_rl_cum") - F.col("_rl_start") - F.col("_rl_ties") + (F.col("_rl_ties") + 1) / 2.0).alias(name),
    )
    return df.join(ranks, [*by, value], "left")

"""Looking up the entries of array columns in a table of any size.

A join would turn every entry into a row of its own, and a second shuffle would put the arrays together
again. Here the rows are dealt into blocks. Each block is sent the part of the table that its arrays name,
every entry once, and its arrays are shuffled once, as they are.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from reviewlab.operators.products import numbered

# Array entries of one block, which a task holds at a time.
ENTRIES_PER_BLOCK = 2_000_000


def _solved(rows: DataFrame, key: str, arrays: str, table: DataFrame, on: str, value: Column, how: str,
            solve: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``solve`` gets the rows of a block (``key``, ``arrays``) and the entries (``on``, ``_value``) they name."""
    n = rows.select(F.sum(F.size(arrays))).first()[0] or 0
    blocks = max(ceil(n / ENTRIES_PER_BLOCK), min(16, ceil(n / 50_000)), 1)
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # All rows of a key lie in one block.
    dealt = rows.select(F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("_block"), key, arrays).repartition(
        tasks, "_block").persist(StorageLevel.MEMORY_AND_DISK)
    named = dealt.select(F.col("_block").alias("_for"), F.explode(arrays).alias(on)).distinct()
    sent = named.join(table, on, how).select("_for", on, value.alias("_value"))
    return dealt.groupBy("_block").cogroup(sent.groupBy("_for")).applyInArrow(solve, schema)


def _numbered_keys(keys: pa.ChunkedArray) -> tuple[np.ndarray, int]:
    """Each key's number, and how many there are; null keys get the number after the last."""
    encoded = keys.combine_chunks().dictionary_encode()
    return encoded.indices.fill_null(len(encoded.dictionary)).to_numpy().astype(np.int64), len(encoded.dictionary)


def _matches(rows: pa.Table, arrays: str, table: pa.Table, on: str):
    """For every value listed for an entry of the arrays: its row, the entry's place in the array, the value's
    place in its list, and its position among all values of ``table``, which are returned as well."""
    lists, values = rows.column(arrays).combine_chunks(), table.column("_value").combine_chunks()
    size = pc.list_value_length(lists).fill_null(0).to_numpy()
    row = np.repeat(np.arange(len(lists)), size)
    place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    at = pc.index_in(lists.flatten(), value_set=table.column(on).combine_chunks()).fill_null(-1).to_numpy()
    row, place, at = row[at >= 0], place[at >= 0], at[at >= 0]
    listed = pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
    n = listed[at]
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.repeat(row, n), np.repeat(place, n), within, np.repeat((np.cumsum(listed) - listed)[at], n) + within, values.flatten()


def looked_up(rows: DataFrame, key: str, arrays: str, table: DataFrame, on: str, values: Column, name: str, how: str = "inner") -> DataFrame:
    """``key`` and, as ``name``, what ``table`` has for the entries of ``arrays``, in their order and with repeats.

    ``values`` is an array for each row of ``table``, whose ``on`` is unique; ``how`` is "left" if it also gives
    values for entries that the table lacks. Rows with the same key get the values of all of them, and rows
    without a key none.
    """
    kind = table.select(values.alias("v")).schema["v"].dataType.simpleString()

    def solve(block: pa.Table, found: pa.Table) -> pa.Table:
        keys, n_keys = _numbered_keys(block.column(key))
        row, place, within, at, every = _matches(block, arrays, found, on)
        owner = keys[row]
        if n_keys < len(keys):
            rank = numbered(every)[0] if len(every) else at
            order = np.lexsort((rank[at], within, place, owner))
            order = order[owner[order] < n_keys]
            owner, at = owner[order], at[order]
            ends = np.cumsum(np.bincount(owner, minlength=n_keys + 1))
        else:
            keys, ends = np.arange(len(keys)), np.cumsum(np.bincount(row, minlength=len(keys)))
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), every.take(pa.array(at)))
        return pa.table([block.column(key), lists.take(pa.array(keys))], [key, name])

    return _solved(rows, key, arrays, table, on, values, how, solve, f"{key} {rows.schema[key].dataType.simpleString()}, {name} {kind}")


def summed_by_class(rows: DataFrame, key: str, arrays: str, weights: DataFrame, on: str, classes: dict) -> DataFrame:
    """``key``, ``class`` and ``score`` for every row and class: the class's start in ``classes`` plus the weights
    (``class``, ``on``, ``w``) of all entries of the row's array. Rows with the same key are added up."""
    whole = isinstance(weights.schema["w"].dataType, IntegralType) and all(isinstance(b, int) for b in classes.values())
    of_entry = weights.groupBy(on).agg(F.collect_list(F.struct("class", F.col("w").cast("double").alias("w"))).alias("_weights"))
    names, starts = pa.array(list(classes)), np.array(list(classes.values()), dtype=float)

    def solve(block: pa.Table, found: pa.Table) -> pa.Table:
        keys, n_keys = _numbered_keys(block.column(key))
        row, _, _, at, every = _matches(block, arrays, found, on)
        total = np.zeros((n_keys + 1) * len(names))
        if len(at):
            of_class, weight = pc.index_in(every.field("class").cast(names.type), value_set=names).fill_null(-1).to_numpy()[at], every.field("w").to_numpy()[at]
            kept = (of_class >= 0) & (keys[row] < n_keys)
            total = np.bincount(keys[row][kept] * len(names) + of_class[kept], weight[kept], len(total))
        scores = total.reshape(-1, len(names))[keys] + starts
        return pa.table([block.column(key).take(pa.array(np.repeat(np.arange(len(keys)), len(names)))),
                         names.take(pa.array(np.tile(np.arange(len(names)), len(keys)))).cast(pa.int32()),
                         pa.array(scores.ravel()).cast(pa.int64() if whole else pa.float64())], [key, "class", "score"])

    schema = f"{key} {rows.schema[key].dataType.simpleString()}, class int, score {'long' if whole else 'double'}"
    return _solved(rows, key, arrays, of_entry, on, F.col("_weights"), "inner", solve, schema)

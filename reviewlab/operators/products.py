"""Sums over all keys that a row and a column share, as numpy arrays inside one task.

A join that scores pairs writes one row for each pair and shared key, and these grow with the square of
a key's entries. Adding them up where they arise leaves only each row's best columns to be shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Shared keys that are added up at a time; a single row may have more.
MATCHES_AT_ONCE = 1 << 20


def numbered(values: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each value's place among the distinct values in ascending order, and these values. No value is null."""
    column = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    encoded = column.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary)
    place = np.empty(len(order), dtype=np.int64)
    place[order.to_numpy()] = np.arange(len(order))
    return place[encoded.indices.to_numpy()], encoded.dictionary.take(order)


def shared_keys(rows: np.ndarray, row_keys: np.ndarray, column_keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all row entries and column entries with equal keys, in parts that hold whole rows.
    ``rows`` and ``column_keys`` are ascending."""
    n_keys = max(row_keys.max(initial=-1), column_keys.max(initial=-1)) + 1
    start_of = np.concatenate([[0], np.cumsum(np.bincount(column_keys, minlength=n_keys))])
    start, n = start_of[row_keys], start_of[row_keys + 1] - start_of[row_keys]
    before = np.concatenate([[0], np.cumsum(n)])
    ends = np.append(np.flatnonzero(np.diff(rows)) + 1, len(rows))
    at = 0
    while at < len(rows):
        room = np.searchsorted(before, before[at] + MATCHES_AT_ONCE, "right") - 1
        stop = ends[max(np.searchsorted(ends, room, "right") - 1, np.searchsorted(ends, at, "right"))]
        left = np.repeat(np.arange(at, stop), n[at:stop])
        yield left, np.arange(len(left)) + np.repeat(start[at:stop] - before[at:stop] + before[at], n[at:stop])
        at = stop


def add_up(rows: np.ndarray, columns: np.ndarray, n_columns: int, weights: list[np.ndarray]):
    """The distinct (row, column) pairs in ascending order, how often each occurs, and its sum of every weight."""
    if not len(rows):
        return rows, columns, rows, weights
    first = rows.min()
    cells = (rows - first) * n_columns + columns
    n_cells = int(rows.max() - first + 1) * n_columns
    if n_cells <= 8 * len(cells):
        counts = np.bincount(cells, minlength=n_cells)
        found = np.flatnonzero(counts)
        counts, sums = counts[found], [np.bincount(cells, w, n_cells)[found] for w in weights]
    elif weights:
        found, at, counts = np.unique(cells, return_inverse=True, return_counts=True)
        sums = [np.bincount(at, w, len(found)) for w in weights]
    else:
        (found, counts), sums = np.unique(cells, return_counts=True), []
    return found // n_columns + first, found % n_columns, counts, sums


def best_per_row(rows: np.ndarray, scores: np.ndarray, k: int, decimals: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of each row's ``k`` highest scores and their places from 1; scores equal to ``decimals``
    stay in the given order. ``rows`` is ascending."""
    if not len(rows):
        return rows, rows
    # One plain sort finds about where each row's list ends; only entries up to there are put in exact order.
    first = np.append(0, np.flatnonzero(np.diff(rows)) + 1)
    size = np.diff(np.append(first, len(rows)))
    rough = np.repeat(np.arange(len(first)), size) - scores / (4 * np.abs(scores).max() + 1e-300)
    last = np.sort(rough)[first + np.minimum(size, k) - 1]
    near = np.flatnonzero(rough <= np.repeat(last + 1e-8, size))
    rows = rows[near]
    order = np.lexsort((-np.round(scores[near], decimals), rows))
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return near[order[place < k]], place[place < k] + 1

"""Removal of byte strings that occur more than once anywhere in a corpus.

Two equal strings of ``LENGTH`` bytes contain the same shorter grams, and of those the one with
the smallest hash (an anchor) stands at the same place in both. Anchors that occur once rule out
all strings around them. An anchor that occurs again in the same surroundings proves all its
strings repeated. Only where surroundings differ are single strings compared, and equal
surroundings are looked at once, so heavily copied passages cost no more than rare ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlab.llm.storage import ROW_KEY, stored, with_row_key
from reviewlab.llm.words import mix, powers, text_slices

LENGTH = 200
GRAM = 90

_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class _Digests:
    """Hashes of any byte range of ``data``, from running sums."""

    def __init__(self, data: np.ndarray):
        self._back = powers(len(data) + 1, inverse=True)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[data] * powers(len(data) + 1)[:-1], out=self._sums[1:])

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[begin]) * self._back[begin] + (end - begin).astype(np.uint64))


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    span = 1
    while 2 * span <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (size - span)], values[size - span :])


def anchors(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """For texts end to end in ``data``: by anchor its text, the first and last start of the
    strings it stands for, the hash of its gram and the hash of its surroundings."""
    text = np.repeat(np.arange(len(offsets) - 1), np.maximum(np.diff(offsets) - length + 1, 0))
    if not len(text):
        return (np.zeros(0, dtype=np.int64),) * 5
    first_of_text = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    starts = offsets[text] + np.arange(len(text)) - np.repeat(first_of_text, np.diff(np.r_[first_of_text, len(text)]))
    digests, at = _Digests(data), np.arange(len(data) - gram + 1)
    grams = digests.of(at, at + gram)
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    chosen = (_sliding_min(ranked, length - gram + 1)[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begins = np.flatnonzero(np.r_[True, (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])])
    ends = np.r_[begins[1:], len(starts)] - 1
    text, place, low, high = text[begins], chosen[begins], starts[begins], starts[ends]
    left, right = np.maximum(place - (length - gram), offsets[text]), np.minimum(place + length, offsets[text + 1])
    around = mix(digests.of(left, right) + (place - left).astype(np.uint64))
    return text, low - offsets[text], high - offsets[text], grams[place].view(np.int64), around.view(np.int64)


def _anchor_rows(length: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_slices(batch.column("text")):
                text, *columns = anchors(data, offsets, length, gram)
                rows = pa.array(text + first)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(rows) for c in ROW_KEY),
                     *(pa.array(c.astype(t)) for c, t in zip(columns, (np.int32, np.int32, np.int64, np.int64)))],
                    [*ROW_KEY, "low", "high", "gram", "around"])

    return run


def _string_rows(length: int):
    """Every string that the listed ranges of starts stand for; ``single`` goes with its range. Only the places
    of single ones are given, the others just count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = batch.column("ranges").to_pylist()
            for first, last, data, offsets in text_slices(batch.column("text")):
                found = [(i, offsets[i - first] + r["low"], r["high"] - r["low"] + 1, r["single"])
                         for i in range(first, last) for r in ranges[i]]
                row, low, count, single = (np.array(c, dtype=np.int64) for c in zip(*found))
                starts = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
                row, single = np.repeat(row, count), np.repeat(single, count) == 1
                strings = _Digests(data).of(starts, starts + length).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.where(single, batch.column(c).to_numpy()[row], 0)) for c in ROW_KEY), pa.array(strings),
                     pa.array(np.where(single, starts - offsets[row - first], 0).astype(np.int32)), pa.array(single)],
                    [*ROW_KEY, "string", "start", "single"])

    return run


def _cut_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
                data = (text or "").encode("utf-8", "surrogatepass")
                kept, until, removed, spans = [], 0, 0, 0
                for low, high in sorted((r["low"], r["high"] + length) for r in ranges or ()):
                    if low > until or not spans:
                        kept.append(data[until:low])
                        spans += 1
                        removed += high - low
                    else:
                        removed += max(high - until, 0)
                    until = max(until, high)
                rows.append((len(data), removed, spans, b"".join([*kept, data[until:]])))
            columns = zip(*rows) if rows else ([], [], [], [])
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def remove_repeated_spans(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (bytes) for every row.

    Removed is every byte of a ``length``-byte string that also starts anywhere else, in the same
    text or another one; overlapping strings count, and all are judged on the input. Null texts
    are empty. A row that repeats another exactly counts as a second text.
    """
    keyed = with_row_key(docs)
    found = keyed.mapInArrow(_anchor_rows(length, gram), "_key long, _check int, low int, high int, gram long, around long")
    common = found.groupBy("gram").agg(
        F.count(F.lit(1)).alias("n"), (F.min("around") != F.max("around")).alias("differs")).filter("n > 1").drop("n")
    shared = stored(found.join(common, "gram").drop("gram"))
    place = F.struct(*ROW_KEY, "low", "high")
    contexts = shared.groupBy("around").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("place"), F.max("differs").alias("differs"))

    looked_at = contexts.filter("differs").groupBy("place._key", "place._check").agg(F.collect_list(F.struct(
        "place.low", "place.high", (F.col("n") == 1).cast("int").alias("single"))).alias("ranges"))
    # Reads the same columns as the last join, so that both share one shuffle of the texts.
    strings = keyed.join(looked_at, ROW_KEY).select("doc_id", "text", *ROW_KEY, "ranges").mapInArrow(
        _string_rows(length), "_key long, _check int, string long, start int, single boolean")
    single = strings.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("string"))).filter("single and n > 1").select(
        *ROW_KEY, F.col("start").alias("low"), F.col("start").alias("high"))
    copied = shared.join(contexts.filter("n > 1").select("around"), "around").select(*ROW_KEY, "low", "high")

    ranges = copied.union(single).groupBy(*ROW_KEY).agg(F.collect_set(F.struct("low", "high")).alias("ranges"))
    return keyed.join(ranges, ROW_KEY, "left").select("doc_id", "text", "ranges").mapInArrow(
        _cut_rows(length), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary")

"""Removal of passages that repeat earlier ones, line by line.

Winnowing: of every window of ``RUN_LINES`` consecutive lines, or of fewer lines with many words,
the line with the smallest hash is a fingerprint, so two equal runs always share one. Fingerprints
that stand in several places are joined with their positions and extended both ways to all the
windows they stand for; a window that occurred earlier is deleted, and overlapping windows delete
a whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from reviewlab.llm.schemas import schema_with
from reviewlab.llm.storage import ROW_KEY, row_key, stored, with_row_key
from reviewlab.llm.words import mix, powers, run_hashes

RUN_LINES = 3
LONG_WORDS = 50  # fewer lines than RUN_LINES count as a run when they hold more words than this

_SPACES = " \t\n\r\x0b\x0c"
_IS_SPACE = np.isin(np.arange(256), [ord(c) for c in _SPACES])
_BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64))


def filled_lines(text: str | None) -> tuple[list[str], list[int]]:
    """The lines of a text, and the numbers of those that hold more than white space."""
    lines = (text or "").split("\n")
    return lines, [i for i, line in enumerate(lines) if line.strip(_SPACES)]


def line_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each filled line without the white space around it, and its words."""
    data = [line.strip(_SPACES).encode("utf-8", "surrogatepass") for line in lines]
    flat = np.frombuffer(b"".join(data), dtype=np.uint8)
    lengths = np.array([len(d) for d in data])
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(flat)) - np.repeat(starts, lengths)
    hashes = mix(np.add.reduceat(_BYTE_HASHES[flat] * powers(int(lengths.max()))[place], starts))
    # A word ends before white space; the last one ends with its line.
    space = _IS_SPACE[flat]
    ends = np.flatnonzero(space[1:] & ~space[:-1])
    return hashes, 1 + np.diff(np.searchsorted(ends, np.append(starts, len(flat))))


def fingerprints(hashes: np.ndarray, words: np.ndarray, size: int, long_words: int) -> Iterator[tuple[int, int, int, list[int]]]:
    """Each fingerprint, the first window it stands for, their length, and the hashes of all such
    windows. Of equal line hashes the last one counts.

    Windows have ``size`` lines, or fewer with over ``long_words`` words. One that two shorter
    windows cover adds nothing and is left out.
    """
    sums, shorter = words, np.zeros(len(words) + 1, dtype=bool)
    for n in range(1, min(size, len(words)) + 1):
        if n > 1:
            sums = sums[:-1] + words[n - 1 :]
        enough = sums > long_words
        at = np.flatnonzero((enough | (n == size)) & ~(shorter[:-1] & shorter[1:]))
        shorter = enough
        if len(at):
            chosen = at + n - 1
            for k in range(n - 2, -1, -1):
                chosen = np.where(hashes[at + k] < hashes[chosen], at + k, chosen)
            windows = run_hashes(hashes, n).view(np.int64)[at].tolist()
            cuts = [0, *(np.flatnonzero((chosen[1:] != chosen[:-1]) | (at[1:] - at[:-1] > 1)) + 1).tolist(), len(at)]
            firsts = cuts[:-1]
            prints = (hashes[chosen[firsts]] + np.uint64(n)).view(np.int64).tolist()
            for k, (line, first) in enumerate(zip(prints, at[firsts].tolist())):
                yield line, first, n, windows[cuts[k] : cuts[k + 1]]


def _fingerprint_rows(size: int, long_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                lines, filled = filled_lines(text)
                if filled:
                    hashes, words = line_hashes([lines[k] for k in filled])
                    prints = list(fingerprints(hashes, words, size, long_words))
                    rows += [i] * len(prints)
                    found += prints
            at = pa.array(rows, pa.int64())
            columns = zip(*found) if found else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(at) for c in ("doc_id", *ROW_KEY)),
                 *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()))))],
                ["doc_id", *ROW_KEY, "print", "first", "lines", "windows"])

    return run


def _without_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = [], []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
            if runs:
                lines, filled = filled_lines(text)
                gone = {k for r in runs for k in filled[r["start"] : r["start"] + r["lines"]]}
                text = "\n".join(line for i, line in enumerate(lines) if i not in gone)
                removed.append(len(gone))
            else:
                removed.append(0)
            texts.append(text)
        yield pa.RecordBatch.from_arrays(
            [batch.column("others"), pa.array(texts, pa.string()), pa.array(removed, pa.int32())],
            ["others", "text", "n_removed_lines"])


def remove_repeated_runs(docs: DataFrame, size: int = RUN_LINES, long_words: int = LONG_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``n_removed_lines``.

    A line goes when it lies in ``size`` or more consecutive lines, or in fewer that together hold
    over ``long_words`` words, that also occur earlier: in a document with a smaller doc_id, or
    further up in the same one. White space around lines does
    not count and blank lines are passed over and stay. Null and empty texts stay as they are;
    rows that repeat another row exactly are treated as that row. Lines and windows are compared
    by 64-bit hashes.
    """
    keyed = with_row_key(docs)
    schema = keyed.drop("text").schema
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    prints = keyed.mapInArrow(_fingerprint_rows(size, long_words), f"{kinds}, print long, first int, lines int, windows array<long>")
    shared = prints.groupBy("print").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("print")
    places = stored(prints.join(shared, "print").select(
        "doc_id", *ROW_KEY, "first", "lines", F.posexplode("windows").alias("step", "window")).select(
        "window", F.struct("doc_id", *ROW_KEY, (F.col("first") + F.col("step")).alias("start"), "lines").alias("place")))
    earliest = places.groupBy("window").agg(F.min("place").alias("earliest"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    later = places.join(earliest, "window").filter(F.col("place") > F.col("earliest"))
    runs = later.groupBy(*(F.col(f"place.{k}").alias(k) for k in ROW_KEY)).agg(
        F.collect_set(F.struct("place.start", "place.lines")).alias("runs"))

    columns = docs.drop("n_removed_lines").columns
    rows = docs.select(F.struct(*(c for c in columns if c.lower() != "text")).alias("others"), "text", *row_key())
    joined = rows.join(runs, ROW_KEY, "left").select("others", "text", "runs")
    cut = joined.mapInArrow(_without_runs, schema_with(joined.select("others"), text=StringType(), n_removed_lines=IntegerType()))
    return cut.select("others.*", "text", "n_removed_lines").select(*columns, "n_removed_lines")

"""Quality rule: texts that compress far better or far worse than prose are rejected.

Repetitive text (boilerplate, loops) gives a low zstandard ratio, random-looking text (encoded
data, symbol noise) a high one. Short texts always compress worse, so each length has its own
limits; fixed chunks and the rest after them catch a bad part inside a text that is fine on the
whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

# (shortest length in bytes, lowest ratio, highest ratio), compressed size over size. From 200 bytes on, about
# 1 % of the documents labelled good compress better than the lowest ratio; none reaches the highest one. Long texts repeat more of their own words,
# so beyond 16,384 bytes it is mostly the chunks that tell.
BANDS = (
    (0, 0.00, 9.00),
    (100, 0.40, 1.20),
    (200, 0.59, 0.95),
    (400, 0.535, 0.85),
    (800, 0.49, 0.78),
    (1600, 0.455, 0.72),
    (4096, 0.41, 0.68),
    (16_384, 0.37, 0.68),
    (65_536, 0.32, 0.68),
)
CHUNK_BYTES = 4096
# Of 560 longer documents labelled good, one has any bad part; labelled bad ones are bad throughout or not at all.
BAD_SHARE = 0.2

SYMBOLS = "#*$%&|<>"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
REPEAT_WINDOW = 8

COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "whole_ratio double, n_chunks long, n_bad_chunks long, in_bands boolean"
)


def repeated_window_words(words: list[str], size: int = REPEAT_WINDOW) -> int:
    """How many words lie in a run of ``size`` words that the text has twice or more."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, until = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + size - max(start, until)
            until = start + size
    return covered


def _in_band(size: int, ratio: float, bands) -> bool:
    _, low, high = next(b for b in reversed(bands) if size >= b[0])
    return low <= ratio <= high


def measure(text: str | None, bands=BANDS, chunk_bytes: int = CHUNK_BYTES, bad_share: float = BAD_SHARE,
            compress=None) -> tuple:
    """The values of ``COLUMNS`` for one text; a null text counts as empty."""
    compress = compress or zstandard.ZstdCompressor(level=3).compress
    text = text or ""
    words = _WORD.findall(text)
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    data = text.encode("utf-8", "surrogatepass")
    ratio = len(compress(data)) / len(data) if data else 1.0
    chunks = [data[i : i + chunk_bytes] for i in range(0, len(data) - chunk_bytes + 1, chunk_bytes)]
    rest = data[len(chunks) * chunk_bytes :] if chunks else b""
    bad = sum(not _in_band(len(c), len(compress(c)) / len(c), bands) for c in chunks)
    bad_bytes = bad * chunk_bytes
    if rest and not _in_band(len(rest), len(compress(rest)) / len(rest), bands):
        bad_bytes += len(rest)
    fine = _in_band(len(data), ratio, bands) and bad_bytes <= bad_share * len(data)
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_window_words(words), ratio, len(chunks), bad, fine)


def compression_bands(docs: DataFrame, bands=BANDS, chunk_bytes: int = CHUNK_BYTES,
                      bad_share: float = BAD_SHARE) -> DataFrame:
    """``doc_id`` and the measures of every text, one row for each row of ``docs``.

    ``in_bands`` is false when the whole text's ratio leaves the limits of its length, or when
    parts that leave theirs make up more than ``bad_share`` of its bytes. Parts are the full
    chunks, which ``n_chunks`` and ``n_bad_chunks`` count, and the rest after them. Null and empty texts have no words,
    ratio 1 and stay in the bands; other columns of ``docs`` are ignored.
    """
    names = [c.split()[0] for c in COLUMNS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            rows = [measure(text.as_py(), bands, chunk_bytes, bad_share, compress) for text in batch.column(1)]
            columns = list(zip(*rows)) or [()] * len(names)
            kinds = [pa.int64()] * 5 + [pa.float64(), pa.int64(), pa.int64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, type=k) for c, k in zip(columns, kinds))], ["doc_id", *names])

    narrow = docs.select("doc_id", "text")
    return narrow.mapInArrow(run, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, {COLUMNS}")

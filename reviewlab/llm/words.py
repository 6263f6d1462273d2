"""Words and word runs of many texts at once, as flat numpy arrays.

A word is a run of bytes other than space, tab and the line and page breaks (0x09-0x0D). Texts
stay UTF-8 bytes throughout, so nothing is decoded and only A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_POSITION_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_BYTE_VALUES[_SPACE] = 0


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of an odd constant, or of its inverse, modulo 2^64."""
    base = pow(int(_POSITION_BASE), -1, 1 << 64) if inverse else _POSITION_BASE
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows of ``texts`` whose bytes come to about ``limit``; a longer text is alone.

    Yields the first row, the row after the last, the bytes of the texts end to end, and the
    n + 1 offsets of the texts in them. A null text is empty.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_pieces(data: np.ndarray, offsets: np.ndarray, prefixes: tuple[int, ...] = (),
                lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word and of its first ``prefixes`` bytes, one row per word, and the n + 1
    offsets of the texts in the rows. A word shorter than a prefix gives its own hash again."""
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    words = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros((0, 1 + len(prefixes)), dtype=np.uint64), words
    ends = np.append(starts[1:], len(data))
    lengths = ends - starts
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data[starts[0] :]] * powers(int(lengths.max()))[place], out=sums[starts[0] + 1 :])
    stops = [ends, *(np.minimum(starts + p, ends) for p in prefixes)]
    return np.stack([mix(sums[stop] - sums[starts]) for stop in stops], axis=1), words


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the n + 1 offsets of the texts in that array."""
    hashes, words = word_pieces(data, offsets, (), lower)
    return hashes[:, 0], words


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive values."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for i in range(1, size):
        out = out * _POSITION_BASE + hashes[i : i + n]
    return mix(out)

"""SentencePiece byte-pair encoding and decoding of whole columns with numpy.

Texts are cut before every run of spaces, where no piece can cross. All distinct words of a
slice are then merged together: each round finds the best-ranked pair of every word, merges its
leftmost occurrence in all words at once and closes the gaps, until no word has a pair left.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType

from reviewlab.llm.schemas import schema_with

SPACE = "▁"
SLICE_CHARS = 4 << 20
# Longer words are merged one at a time from a heap: a round costs as much as the word is long.
LONG_WORD = 200
MOST_WORDS = 400_000

_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
_NONE = np.int32(2**31 - 1)


@dataclass(frozen=True)
class Vocabulary:
    """The pieces of a model, and for every pair of symbols that joins to a piece its rank.

    Symbols are piece ids; characters that are no piece themselves have ids above them.
    ``char_symbols`` holds the symbol of every code point, ``pair_keys`` left * n_symbols + right in
    ascending order.
    """

    surface: tuple[bytes, ...]
    byte_ids: tuple[int, ...]
    char_symbols: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pair_ids: np.ndarray
    n_symbols: int


def load_vocabulary(model_file: str) -> Vocabulary:
    """Reads a byte-pair model with byte fallback and no text normalization."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(size)]
    normal = {p: i for i, p in enumerate(names)
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    symbols = dict(normal)
    for char in sorted({c for p in normal for c in p}):
        symbols.setdefault(char, len(names) + len(symbols) - len(normal))
    n_symbols = len(names) + len(symbols) - len(normal) + 1
    scores = {model.get_score(i) for i in normal.values()}
    rank = {s: r for r, s in enumerate(sorted(scores, reverse=True))}
    pairs = sorted(
        (symbols[p[:cut]] * n_symbols + symbols[p[cut:]], rank[model.get_score(i)], i)
        for p, i in normal.items() for cut in range(1, len(p)) if p[:cut] in symbols and p[cut:] in symbols)
    char_symbols = np.full(0x110000, n_symbols - 1, dtype=np.int32)
    for text, symbol in symbols.items():
        if len(text) == 1:
            char_symbols[ord(text)] = symbol
    byte_ids = {int(names[i][3:5], 16): i for i in range(size) if model.is_byte(i)}

    def surface(i: int) -> bytes:
        if model.is_byte(i):
            return bytes([int(names[i][3:5], 16)])
        if model.is_unknown(i):
            return " ⁇ ".encode()
        return b"" if model.is_control(i) else names[i].replace(SPACE, " ").encode()

    keys, ranks, ids = (np.array(c, dtype=t) for c, t in zip(zip(*pairs), (np.int64, np.int32, np.int32)))
    return Vocabulary(tuple(map(surface, range(size))), tuple(byte_ids[b] for b in range(256)), char_symbols,
                      keys, ranks, ids, n_symbols)


def _pairs(v: Vocabulary, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank and joined id of each pair; rank ``_NONE`` where the two join to no piece."""
    keys = left.astype(np.int64) * v.n_symbols + right
    at = np.minimum(np.searchsorted(v.pair_keys, keys), len(v.pair_keys) - 1)
    found = v.pair_keys[at] == keys
    return np.where(found, v.pair_ranks[at], _NONE), v.pair_ids[at]


def _merge_rounds(v: Vocabulary, word: np.ndarray, slot: np.ndarray, out: np.ndarray, kept: np.ndarray) -> None:
    """Merges words whose symbols stand at ``slot`` in ``out``, marking swallowed ones in ``kept``."""
    symbols = out[slot]
    rank, joined = np.full(len(symbols), _NONE), np.zeros(len(symbols), dtype=np.int32)

    def look_up(at: np.ndarray) -> None:
        at = at[(at >= 0) & (at < len(symbols) - 1)]
        rank_of, found = _pairs(v, symbols[at], symbols[at + 1])
        rank[at] = np.where(word[at] == word[at + 1], rank_of, _NONE)
        joined[at] = found

    look_up(np.arange(len(symbols)))
    while len(symbols):
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        sizes = np.diff(np.r_[starts, len(symbols)])
        best = np.minimum.reduceat(rank, starts)
        is_open = np.repeat(best < _NONE, sizes)
        leftmost = np.flatnonzero((rank == np.repeat(best, sizes)) & is_open)
        if not len(leftmost):
            return
        leftmost = leftmost[np.r_[True, word[leftmost[1:]] != word[leftmost[:-1]]]]
        symbols[leftmost] = joined[leftmost]
        out[slot[leftmost]] = joined[leftmost]
        kept[slot[leftmost + 1]] = False
        is_open[leftmost + 1] = False
        changed = (np.cumsum(is_open) - 1)[leftmost]
        symbols, word, slot, rank, joined = (x[is_open] for x in (symbols, word, slot, rank, joined))
        rank[changed] = _NONE
        look_up(np.r_[changed - 1, changed])


def _merge_long(v: Vocabulary, out: np.ndarray, kept: np.ndarray) -> None:
    """The same merges for the one word that fills ``out``, in n log n steps."""
    symbols, after, before = out.tolist(), [*range(1, len(out)), -1], [*range(-1, len(out) - 1)]
    heap: list[tuple[int, int, int, int, int]] = []

    def offer(lefts: list[int]) -> None:
        lefts = [i for i in lefts if i >= 0 and after[i] >= 0]
        pairs = _pairs(v, np.array([symbols[i] for i in lefts]), np.array([symbols[after[i]] for i in lefts]))
        for i, rank, joined in zip(lefts, pairs[0].tolist(), pairs[1].tolist()):
            if rank < _NONE:
                heapq.heappush(heap, (rank, i, joined, symbols[i], symbols[after[i]]))

    offer(list(range(len(out))))
    while heap:
        _, i, joined, left, right = heapq.heappop(heap)
        if symbols[i] != left or after[i] < 0 or symbols[after[i]] != right:
            continue
        gone = after[i]
        symbols[i], symbols[gone], after[i] = joined, -1, after[gone]
        if after[i] >= 0:
            before[after[i]] = i
        offer([before[i], i])
    out[:] = symbols
    kept[:] = out >= 0


def _encode_words(v: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the distinct ``words``, end to end, and how many each has."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    starts = np.cumsum(lengths) - lengths
    out, kept = v.char_symbols[codes], np.ones(len(codes), dtype=bool)
    word = np.repeat(np.arange(len(words)), lengths)
    slot = np.flatnonzero(lengths[word] <= LONG_WORD)
    _merge_rounds(v, word[slot], slot, out, kept)
    for i in np.flatnonzero(lengths > LONG_WORD):
        part = slice(starts[i], starts[i] + lengths[i])
        _merge_long(v, out[part], kept[part])
    # A character that is no piece becomes its UTF-8 bytes.
    is_char = (out >= len(v.surface)) & kept
    n_bytes = 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
    sizes = np.where(is_char, n_bytes, kept)
    ids = np.repeat(out, sizes)
    at = np.flatnonzero(np.repeat(is_char, sizes))
    if len(at):
        code, left = np.repeat(codes[is_char], n_bytes[is_char]), np.repeat(n_bytes[is_char], n_bytes[is_char])
        k = np.arange(len(at)) - np.repeat(np.cumsum(n_bytes[is_char]) - n_bytes[is_char], n_bytes[is_char])
        lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[left]
        bits = code >> (6 * (left - 1 - k)).astype(np.uint32)
        ids[at] = np.array(v.byte_ids)[np.where(k == 0, lead | bits, 0x80 | (bits & 0x3F))]
    return ids, np.add.reduceat(sizes, starts)


class Encoder:
    """Encodes lists of texts, remembering the words of earlier ones up to ``MOST_WORDS``."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self._rows: dict[str, int] = {}
        self._ids, self._counts = np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The piece ids of every text, without begin or end ids; null and empty texts have none."""
        if len(self._rows) > MOST_WORDS:
            self._forget()
        rows, known = self._rows, len(self._rows)
        codes, per_text = [], []
        for text in texts:
            found = _WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []
            codes += [rows.setdefault(w, len(rows)) for w in found]
            per_text.append(len(found))
        if len(rows) > known:
            ids, counts = _encode_words(self.vocabulary, list(islice(rows, known, None)))
            self._ids, self._counts = np.r_[self._ids, ids], np.r_[self._counts, counts]
        codes = np.array(codes, dtype=np.int64)
        begins, sizes = np.cumsum(self._counts) - self._counts, self._counts[codes]
        ends = np.r_[0, np.cumsum(sizes)]
        values = self._ids[np.repeat(begins[codes] - ends[:-1], sizes) + np.arange(ends[-1])]
        offsets = ends[np.r_[0, np.cumsum(per_text)]]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))


def decode_ids(v: Vocabulary, ids: pa.ListArray) -> list[str]:
    """The text of every list of ids; the space that encoding puts in front is taken off."""
    flat = pa.array(v.surface, pa.large_binary()).take(ids.flatten())
    _, ends, data = flat.buffers()
    data = memoryview(data) if data is not None else b""
    counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    cuts = np.frombuffer(ends, dtype=np.int64)[np.r_[0, np.cumsum(counts)]].tolist() if len(flat) else [0] * (len(ids) + 1)
    texts = [bytes(data[a:b]) for a, b in zip(cuts, cuts[1:])]
    return [(t[1:] if t[:1] == b" " else t).decode("utf-8", "replace") for t in texts]


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Adds ``ids``, the piece ids of ``text``, to ``docs``; a column of that name is replaced."""
    spread = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kept = docs.drop("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(spread.value)
        for batch in batches:
            texts, first, chars = batch.column("text").to_pylist(), 0, 0
            for i, text in enumerate(texts):
                chars += len(text or "")
                if chars >= SLICE_CHARS or i == len(texts) - 1:
                    part = batch.slice(first, i + 1 - first)
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, encoder.encode(texts[first : i + 1])], [*part.schema.names, "ids"])
                    first, chars = i + 1, 0

    return kept.mapInArrow(run, schema_with(kept, ids=ArrayType(IntegerType())))


def decode_pieces(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Adds ``decoded``, the text of ``ids``, to ``tokens``; null ids give an empty text."""
    spread = tokens.sparkSession.sparkContext.broadcast(vocabulary)
    kept = tokens.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(decode_ids(spread.value, batch.column("ids")), pa.string())],
                [*batch.schema.names, "decoded"])

    return kept.mapInArrow(run, schema_with(kept, decoded=StringType()))

"""Toxic-text classifier: a small convolutional network over hashed word embeddings.

A word's vector is the sum of the vectors of its hash and of the hashes of its first letters, so
inflected and compound forms share what was learnt. Filters of several widths run over the word
vectors, each keeps its strongest response anywhere in the text, and a logistic layer weighs
those. Scores are then shifted so that one cut-off suits every language; the language is guessed
from the same word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from reviewlab.llm.schemas import schema_with
from reviewlab.llm.words import text_slices, word_pieces

CUT_OFF = 0.3
SAMPLE_ROWS = 6_000
SAMPLE_CHARS = 30_000
BUCKETS = 1 << 16
PREFIXES = (4, 5, 6, 7)
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 8
EPOCHS = 8
BATCH = 32
CALIBRATION_SHARE = 4


def _word_ids(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for first, last, data, offsets in text_slices(texts):
        hashes, words = word_pieces(data, offsets, PREFIXES)
        yield first, last, (hashes % np.uint64(BUCKETS)).astype(np.uint16), words


@dataclass
class ToxicityModel:
    """``filters[k]`` has one matrix (dimensions x filters) for each word that width k + 1 sees."""

    embeddings: np.ndarray
    filters: list[list[np.ndarray]]
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    language_weights: np.ndarray
    language_cuts: np.ndarray

    def responses(self, ids: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Vectors of all words, and by width the response of each filter at each word. A filter
        that reaches past the end of its text sees nothing there."""
        vectors = self.embeddings[ids].sum(axis=1)
        text = np.repeat(np.arange(len(words) - 1), np.diff(words))
        out = []
        for filters in self.filters:
            total = vectors @ filters[0]
            for step, matrix in enumerate(filters[1:], 1):
                total[:-step] += (vectors[step:] @ matrix) * (text[step:] == text[:-step])[:, None]
            out.append(total)
        return vectors, out

    def logits(self, ids: np.ndarray, words: np.ndarray) -> np.ndarray:
        pooled = np.zeros((len(words) - 1, len(self.weights)), dtype=np.float32)
        full = np.flatnonzero(np.diff(words))
        if len(full):
            _, found = self.responses(ids, words)
            pooled[full] = np.hstack([np.maximum.reduceat(x, words[full], axis=0) for x in found])
        return np.maximum(pooled + self.bias, 0) @ self.weights + self.offset

    def languages(self, ids: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The likeliest language of each text, as a row of ``language_cuts``."""
        sums = np.zeros((len(ids) + 1, self.language_weights.shape[1]))
        np.cumsum(self.language_weights[ids[:, 0]], axis=0, out=sums[1:])
        return (sums[words[1:]] - sums[words[:-1]]).argmax(axis=1)

    def scores(self, ids: np.ndarray, words: np.ndarray) -> np.ndarray:
        cut = np.log(CUT_OFF / (1 - CUT_OFF))
        shifted = self.logits(ids, words) - self.language_cuts[self.languages(ids, words)] + cut
        return 1 / (1 + np.exp(-np.clip(shifted, -30, 30)))


def _evidence(docs: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """By bucket, how far its texts are toxic more often than texts at large, in deviations."""
    seen, toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for ids, label in zip(docs, labels):
        found = np.unique(ids)
        seen[found] += 1
        toxic[found] += label
    expected = seen * labels.mean()
    return (toxic - expected) / np.sqrt(expected + 1)


def _cut(logits: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The logit above which texts are toxic with the best weighted F1, amid the gap it lies in."""
    order = np.argsort(-logits, kind="stable")
    hits = np.cumsum((labels * weights)[order])
    f1 = 2 * hits / (np.cumsum(weights[order]) + (labels * weights).sum() + 1e-9)
    best = int(f1.argmax())
    ranked = logits[order]
    return float((ranked[best] + ranked[best + 1]) / 2 if best + 1 < len(ranked) else ranked[best] - 1)


def train(docs: list[np.ndarray], labels: np.ndarray, langs: list[str | None], seed: int = 7) -> ToxicityModel:
    """Fits a model on the word ids of texts; every fourth text only sets the cut-offs."""
    random = np.random.default_rng(seed)
    names = sorted({lang for lang in langs if lang is not None}) or [""]
    counts = np.full((BUCKETS, len(names)), 0.5)
    for ids, lang in zip(docs, langs):
        if lang is not None:
            np.add.at(counts[:, names.index(lang)], ids[:, 0], 1)
    n = len(WIDTHS) * FILTERS
    model = ToxicityModel(
        embeddings=random.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32),
        filters=[[random.normal(0, 0.2, (DIMENSIONS, FILTERS)).astype(np.float32) for _ in range(w)] for w in WIDTHS],
        bias=np.zeros(n, dtype=np.float32), weights=random.normal(0, 0.1, n).astype(np.float32), offset=-2.0,
        language_weights=np.log(counts / counts.sum(axis=0)).astype(np.float32),
        language_cuts=np.zeros(len(names)))
    if not len(docs) or labels.min() == labels.max():
        model.weights[:] = 0
        return model
    fitted = np.arange(len(docs)) % CALIBRATION_SHARE > 0
    if len(set(labels[fitted])) < 2:
        fitted[:] = True
    # The first dimension starts from plain counts, and one filter of each width reads it.
    chosen = np.flatnonzero(fitted)
    model.embeddings[:, 0] = _evidence([docs[i] for i in chosen], labels[chosen]) / 4
    for k, filters in enumerate(model.filters):
        filters[0][0, 0], model.weights[k * FILTERS] = 1.0, 0.5

    parts = [model.bias, model.weights, *(m for f in model.filters for m in f)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    step = 0
    for _ in range(EPOCHS):
        random.shuffle(chosen)
        for begin in range(0, len(chosen), BATCH):
            batch = [i for i in chosen[begin : begin + BATCH] if len(docs[i])]
            if not batch:
                continue
            ids, words = np.concatenate([docs[i] for i in batch]), np.cumsum([0, *(len(docs[i]) for i in batch)])
            vectors, found = model.responses(ids, words)
            at = np.stack([np.hstack([x[a:b].argmax(axis=0) + a for x in found]) for a, b in zip(words, words[1:])])
            column = np.tile(np.arange(FILTERS), len(WIDTHS))
            pooled = np.hstack([found[k][at[:, k * FILTERS : (k + 1) * FILTERS], column[:FILTERS]] for k in range(len(WIDTHS))])
            active = np.maximum(pooled + model.bias, 0)
            error = (1 / (1 + np.exp(-(active @ model.weights + model.offset))) - labels[batch]) / len(batch)
            back = error[:, None] * model.weights * (active > 0)
            gradients = [back.sum(axis=0), active.T @ error + 1e-3 * model.weights]
            for k, filters in enumerate(model.filters):
                mine, places = back[:, k * FILTERS : (k + 1) * FILTERS], at[:, k * FILTERS : (k + 1) * FILTERS]
                for ahead, matrix in enumerate(filters):
                    inside = places + ahead < words[1:, None]
                    reached, signal = np.minimum(places + ahead, len(ids) - 1), mine * inside
                    gradients.append(np.einsum("bfd,bf->df", vectors[reached], signal))
                    change = signal[:, :, None] * matrix.T
                    np.add.at(model.embeddings, ids[reached].astype(np.int64), -0.5 * change[:, :, None, :])
            model.offset -= 0.05 * float(error.sum())
            step += 1
            for part, gradient, (mean, square) in zip(parts, gradients, moments):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient**2 - square)
                part -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)

    held = ~fitted if len(set(labels[~fitted])) == 2 else fitted
    rows = [i for i in np.flatnonzero(held)]
    ids, words = np.concatenate([docs[i] for i in rows]), np.cumsum([0, *(len(docs[i]) for i in rows)])
    logits, spoken, truth = model.logits(ids, words), model.languages(ids, words), labels[rows]
    for k in range(len(names)):
        # Other languages count a little, which settles the cut where a language has few texts.
        model.language_cuts[k] = _cut(logits, truth, np.where(spoken == k, 1.0, 0.1))
    return model


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Trains on ``text``, ``toxic`` (0 or 1) and ``lang`` of at most ``SAMPLE_ROWS`` rows.

    Rows without text or label and texts of over ``SAMPLE_CHARS`` characters are left out, which
    bounds what reaches the driver. Without toxic or without clean rows every text scores alike.
    """
    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic"), "lang").filter(
        F.col("toxic").isNotNull() & (F.length("text") <= SAMPLE_CHARS))
    rows = rows.orderBy(F.xxhash64("text"), "toxic", "lang").limit(SAMPLE_ROWS).toArrow()
    docs = []
    for _, _, ids, words in _word_ids(rows.column("text").combine_chunks()):
        docs += np.split(ids, words[1:-1])
    return train(docs, np.array(rows.column("toxic").to_pylist(), dtype=np.float64), rows.column("lang").to_pylist())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``toxic_score`` (0 to 1; toxic from ``CUT_OFF`` on) to ``docs``, judged by ``text`` alone.

    Null and empty texts get the score of a text without any known word. A column of that name
    is replaced.
    """
    spread = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("toxic_score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [spread.value.scores(ids, words) for _, _, ids, words in _word_ids(batch.column("text"))]
            scores = np.concatenate(found) if found else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "toxic_score"])

    return kept.mapInArrow(run, schema_with(kept, toxic_score=DoubleType()))

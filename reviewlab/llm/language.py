"""Language identification from word frequencies, with character n-grams for unseen words.

Each language scores a text by the log frequencies of its words. A word that training never saw
falls back to its character n-grams, the longest known ones first.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from reviewlab.llm.schemas import schema_with
from reviewlab.llm.storage import stored

UNKNOWN = "und"
SAMPLE_ROWS = 20_000
MAX_WORDS = 60_000
MAX_GRAMS = 60_000
GRAM_SIZES = (5, 4, 3, 2, 1)

_LETTERS = re.compile(r"[^\W\d_]+")
_PIECE = "\x01"


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies per language: of known words, and of n-grams by size."""

    languages: tuple[str, ...]
    words: dict[str, tuple[float, ...]]
    grams: dict[str, tuple[float, ...]]
    prior: tuple[float, ...]

    def word_scores(self, word: str) -> tuple[float, ...]:
        known = self.words.get(word)
        return known if known is not None else self._backed_off(word)

    def _backed_off(self, word: str) -> tuple[float, ...]:
        """Covers the word from left to right, each step by the longest known n-gram."""
        padded, at, total = f"^{word}$", 0, [0.0] * len(self.languages)
        while at < len(padded):
            for size in GRAM_SIZES:
                found = self.grams.get(padded[at : at + size]) if at + size <= len(padded) else None
                if found is not None:
                    total = [a + b for a, b in zip(total, found)]
                    break
            at += size
        return tuple(total)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without any letter."""
        counts = Counter(_LETTERS.findall((text or "").lower()))
        # The pattern also takes signs such as ² and ½, which are no letters.
        if not self.languages or not any(c.isalpha() for word in counts for c in word):
            return UNKNOWN, 0.0
        total = list(self.prior)
        for word, n in counts.items():
            for i, value in enumerate(self.word_scores(word)):
                total[i] += n * value
        best = max(range(len(total)), key=total.__getitem__)
        return self.languages[best], 1.0 / sum(math.exp(max(v - total[best], -700.0)) for v in total)


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words, and n-grams marked by a leading control character, counted by language."""
    for batch in batches:
        words: dict[str, Counter] = defaultdict(Counter)
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            words[lang].update(_LETTERS.findall((text or "").lower()))
        for lang, counts in words.items():
            grams: Counter = Counter()
            for word, n in counts.items():
                padded = f"^{word}$"
                for size in GRAM_SIZES:
                    for i in range(len(padded) - size + 1):
                        grams[_PIECE + padded[i : i + size]] += n
            both = [*counts.items(), *grams.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(both), pa.string()), pa.array([t for t, _ in both], pa.string()),
                 pa.array([n for _, n in both], pa.int64())], ["lang", "token", "n"])


def fit_language_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, max_words: int = MAX_WORDS,
                       max_grams: int = MAX_GRAMS) -> LanguageModel:
    """Learns from the ``text`` and ``lang`` of at most ``sample_rows`` rows with both.

    The sample is the rows with the smallest text hashes. The ``max_words`` most frequent words
    seen twice or more and the ``max_grams`` most frequent n-grams are kept, which bounds the
    model. Without any labelled row every text is ``und``.
    """
    rows = labelled.select("text", "lang").dropna()
    order = F.xxhash64("text")
    # The last hash of the sample is found on hashes alone, so only texts up to it are sorted.
    last = rows.select(order.alias("order")).orderBy("order").limit(sample_rows).agg(F.max("order")).first()[0]
    if last is None:
        return LanguageModel((), {}, {}, ())
    sample = stored(rows.filter(order <= last).orderBy(order, "lang").limit(sample_rows).repartition(
        labelled.sparkSession.sparkContext.defaultParallelism))
    languages = tuple(sorted(r.lang for r in sample.select("lang").distinct().collect()))
    counted = (sample.mapInArrow(_token_counts, "lang string, token string, n long")
               .groupBy("token").pivot("lang", list(languages)).sum("n").na.fill(0))
    total = sum((F.col(f"`{c}`") for c in languages), F.lit(0))
    counted = counted.withColumn("_total", total).persist()
    is_gram = F.col("token").startswith(_PIECE)

    def log_shares(kept: DataFrame) -> tuple[dict[str, tuple[float, ...]], list[int]]:
        table = {r[0]: r[1:-1] for r in kept.collect()}
        sums = [sum(r[i] for r in table.values()) for i in range(len(languages))]
        return {t: tuple(math.log((n + 0.5) / (s + 0.5 * len(table))) for n, s in zip(r, sums))
                for t, r in table.items()}, sums

    order = [F.desc("_total"), F.col("token")]
    words, sums = log_shares(counted.filter(~is_gram & (F.col("_total") > 1)).orderBy(*order).limit(max_words))
    grams, _ = log_shares(counted.filter(is_gram).orderBy(*order).limit(max_grams))
    counted.unpersist()
    prior = tuple(math.log((s + 1) / (sum(sums) + len(sums))) for s in sums)
    return LanguageModel(languages, words, {t[1:]: v for t, v in grams.items()}, prior)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred`` and ``lang_score`` to ``docs``, judged by ``text`` alone.

    Null texts and texts without a letter get ``und`` and 0. Columns of those names are replaced.
    """
    spread = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "lang_score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = spread.value
        for batch in batches:
            found = [model.predict(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], [*batch.schema.names, "lang_pred", "lang_score"])

    return kept.mapInArrow(run, schema_with(kept, lang_pred=StringType(), lang_score=DoubleType()))

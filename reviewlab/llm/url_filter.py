"""URL filters: allow and block lists of hosts and paths, held in Bloom filter cascades.

The first filter of a cascade encodes the listed keys, the next one those keys of the corpus that
the first takes for listed by mistake, the next one the listed keys that the second takes for such
mistakes, and so on until no mistake is left. The first filter that a key misses then tells for
certain whether it is listed, for every key that the corpus holds. Filters grow with the lists and
hardly with the corpus, so each task tests its URLs on its own, without a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reviewlab.llm.schemas import schema_with
from reviewlab.llm.storage import stored
from reviewlab.llm.words import mix

KEYS_PER_CASCADE = 2_000_000
"""Longer lists are split by key hash into several cascades, through which the URLs pass in turn, so
that no task ever holds more than about 15 MB of filters."""


@dataclass(frozen=True)
class BloomFilter:
    """A bit array of ``size`` bits in 64-bit words; ``probes`` bits stand for a key."""

    words: np.ndarray
    size: int
    probes: int
    level: int


def _bits(first: np.ndarray, second: np.ndarray, size: int, probes: int, level: int) -> np.ndarray:
    """The places of every key's bits, one row per key. Levels use unrelated places."""
    salt = np.uint64((0x9E3779B97F4A7C15 * (level + 1)) % (1 << 64))
    start, step = mix(first ^ salt), mix(second + salt) | np.uint64(1)
    return np.stack([mix(start + np.uint64(i) * step) % np.uint64(size) for i in range(probes)], axis=1)


def _contains(found: BloomFilter, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    places = _bits(first, second, found.size, found.probes, found.level)
    return ((found.words[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1)).all(axis=1)


def is_listed(cascade: list[BloomFilter], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether keys, given by two hashes, are listed: exact for every key of the fitted corpus."""
    listed = np.zeros(len(first), dtype=bool)
    at = np.arange(len(first))
    for found in cascade:
        at = at[_contains(found, first[at], second[at])]
        # A key in this filter is taken for what the filter encodes until a later one corrects that.
        listed[at] = found.level % 2 == 0
    return listed


def _hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return tuple(batch.column(name).to_numpy(zero_copy_only=False).view(np.uint64) for name in ("first", "second"))


def _encode(keys: DataFrame, n: int, error: float, level: int) -> BloomFilter:
    """A filter of ``n`` keys that takes a share ``error`` of all others for them. Tasks turn keys
    into words of bits, which Spark merges."""
    probes = max(1, round(-math.log2(error)))
    size = max(64, math.ceil(n * probes / math.log(2)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = _bits(*_hashes(batch), size, probes, level).ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.array((places >> np.uint64(6)).view(np.int64)),
                 pa.array((np.uint64(1) << (places & np.uint64(63))).view(np.int64))], ["word", "bits"])

    merged = keys.select("first", "second").mapInArrow(run, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(size // 64 + 1, dtype=np.uint64)
    words[merged.column("word").to_numpy()] = merged.column("bits").to_numpy().view(np.uint64)
    return BloomFilter(words, size, probes, level)


def _passing(keys: DataFrame, found: BloomFilter) -> DataFrame:
    """The keys that ``found`` contains, rightly or not."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_contains(found, *_hashes(batch))))

    return keys.mapInArrow(run, keys.schema)


def _with_hashes(keys: DataFrame) -> DataFrame:
    return keys.select("key", F.xxhash64("key").alias("first"), F.xxhash64(F.lit(1), "key").alias("second"))


def fit_cascade(listed: DataFrame, corpus: DataFrame) -> list[BloomFilter]:
    """A cascade that tells the keys ``listed`` from all others in ``corpus``; both have a column
    ``key`` without nulls and may repeat keys."""
    inside = stored(_with_hashes(listed.select("key").distinct()))
    n = inside.count()
    if not n:
        return []
    others = max(corpus.agg(F.approx_count_distinct("key")).first()[0], 1)
    # This share of mistakes at the first level makes the whole cascade smallest.
    cascade = [_encode(inside, n, min(0.5, math.sqrt(0.5) * n / others), 0)]
    # Only mistakes are ever shuffled, never the corpus.
    outside = stored(_passing(_with_hashes(corpus), cascade[0]).distinct().join(inside.select("key"), "key", "left_anti"))
    while n := outside.count():
        cascade.append(_encode(outside, n, 0.5, len(cascade)))
        inside, outside = outside, stored(_passing(inside, cascade[-1]))
    return cascade


def _lower(text: Column | str) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str) -> tuple[Column, Column]:
    """Host and path of a column: the host runs from the first ``://`` to the next ``/``, ``?`` or
    ``#`` and has A-Z lower-cased; the path runs on to the next ``?`` or ``#``. Both are empty for a
    null or a text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    address = F.regexp_extract(rest, r"^[^?#]*", 0)
    host = F.regexp_extract(address, r"^[^/]*", 0)
    return _lower(host), F.substring(address, F.char_length(host) + 1, F.char_length(address))


def _rank(key: Column) -> Column:
    """Orders the rules that fit a URL: by their length, then by that of their host."""
    return F.struct(F.char_length(key).alias("length"), F.instr(F.concat(key, F.lit("/")), "/").alias("host"))


def _fitting_keys(lengths: list[int]) -> Column:
    """The keys of all rules that could fit ``host`` and ``path``, the longest first: the host and
    its parent domains with every start of the path that is as long as some rule's path."""
    labels = F.size(F.split("host", r"\."))
    hosts = F.transform(F.sequence(F.lit(1), labels), lambda i: F.call_function("substring_index", F.col("host"), F.lit("."), -i))
    fitting = F.filter(F.lit(lengths).cast("array<int>"), lambda n: n <= F.char_length("path"))
    keys = F.flatten(F.transform(hosts, lambda host: F.transform(fitting, lambda n: F.concat(host, F.substring("path", F.lit(1), n)))))
    order = F.reverse(F.array_sort(F.transform(keys, lambda key: F.struct(_rank(key).alias("rank"), key.alias("key")))))
    return F.when(F.col("host") != "", F.transform(order, lambda k: k["key"])).otherwise(F.array().cast("array<string>"))


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``; columns of those names are replaced.

    ``rules`` has the text columns ``host``, ``path`` and ``verdict`` ('allow' or 'block'). A rule fits
    its host and all subdomains if the URL's path starts with the rule's. The longest fitting rule wins,
    of equally long ones that with the longest host (``rule`` is its host and path); one that is both
    allowed and blocked blocks. URLs that no rule fits get ``default`` and a null ``rule``. Rules with a null or empty host, an unknown verdict, or a path that
    starts with anything but a slash fit nothing; a null path is empty.
    """
    known = rules.select(_lower("host").alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict").filter(
        (F.col("host") != "") & F.col("path").rlike(r"^(/|$)") & F.col("verdict").isin("allow", "block"))
    known = stored(known.select(F.concat("host", "path").alias("key"), F.char_length("path").alias("n"), (F.col("verdict") == "block").alias("blocks")))
    lengths = sorted(row["n"] for row in known.select("n").distinct().collect())
    parts = max(1, math.ceil(known.count() / KEYS_PER_CASCADE))

    host, path = split_url(url)
    found = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path, "rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    for part in range(parts):
        def here(key: Column | str) -> Column:
            return F.pmod(F.hash(key), F.lit(parts)) == part

        listed = known.filter(here("key"))
        corpus = found.select(F.explode(_fitting_keys(lengths)).alias("key")).filter(here("key"))
        cascades = [fit_cascade(listed.filter(F.col("blocks") == blocks), corpus) for blocks in (False, True)]
        found = _judge(found, F.filter(_fitting_keys(lengths), here), cascades)
        found = stored(found) if part < parts - 1 else found
    return found


def _judge(found: DataFrame, keys: Column, cascades: list[list[BloomFilter]]) -> DataFrame:
    """Puts the longest listed key of every row in ``rule`` if it is longer than the one there."""
    columns = found.columns
    hashed = found.withColumn("_keys", keys).withColumns({
        "_first": F.transform("_keys", lambda k: F.xxhash64(k)), "_second": F.transform("_keys", lambda k: F.xxhash64(F.lit(1), k))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second, texts = (batch.column(name) for name in ("_first", "_second", "_keys"))
            a, b = (c.flatten().to_numpy(zero_copy_only=False).view(np.uint64) for c in (first, second))
            allowed, blocked = (is_listed(cascade, a, b) for cascade in cascades)
            hits = np.flatnonzero(allowed | blocked)
            rows = np.repeat(np.arange(batch.num_rows), np.diff(first.offsets.to_numpy()))[hits]
            rows, longest = np.unique(rows, return_index=True)
            hits = hits[longest]
            rule, verdict = (np.full(batch.num_rows, None, dtype=object) for _ in range(2))
            rule[rows] = texts.flatten().take(pa.array(hits)).to_numpy(zero_copy_only=False)
            verdict[rows] = np.where(blocked[hits], "block", "allow")
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in columns), pa.array(rule, pa.string()), pa.array(verdict, pa.string())], [*columns, "_rule", "_verdict"])

    judged = hashed.mapInArrow(run, schema_with(found, _rule=StringType(), _verdict=StringType()))
    longer = F.col("_rule").isNotNull() & (F.col("rule").isNull() | (_rank(F.col("rule")) < _rank(F.col("_rule"))))
    return judged.withColumns({"rule": F.when(longer, F.col("_rule")).otherwise(F.col("rule")),
                               "verdict": F.when(longer, F.col("_verdict")).otherwise(F.col("verdict"))}).select(*columns)

"""Secret scan: known credential shapes, and strings that pass for random.

Known shapes come from patterns. Any other long token is tested: its encoding is inferred from
its characters, and chi-squared, runs and serial-correlation statistics compare it with uniform
random characters of that encoding. A token that passes gets the ratio of its probabilities as
ordinary text and as random characters. Text of any length has a ratio of x or less with a chance
of at most x (Markov's inequality), so short tokens need no approximation. The false-discovery
rate over the tokens of a text is held by the Benjamini-Hochberg rule. Everything is column
expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_RUN = r"[0-9a-f]{32,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
MIN_SECRET = 8

ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/-_"
# Pattern of a whole token, and letters in its alphabet
ENCODINGS = ((r"^[0-9a-f]+$|^[0-9A-F]+$", 16), (r"^[a-z]+$|^[A-Z]+$", 26), (r"^[0-9a-z]+$|^[0-9A-Z]+$", 36), (r"", 64))

# Rough shares of letters in western European text; rare ones are rounded up.
LETTER_SHARES = dict(zip("abcdefghijklmnopqrstuvwxyz", (
    82, 14, 30, 43, 148, 15, 20, 38, 72, 4, 8, 44, 27, 77, 55, 22, 6, 66, 73, 77, 48, 12, 12, 4, 11, 7)))
# Kinds of characters, and how often each follows each in words, names, numbers and paths (rows: the one before)
CHARACTER_KINDS = ("0123456789", "aeiouy", "bcdfghjklmnpqrstvwxz", "AEIOUY", "BCDFGHJKLMNPQRSTVWXZ", "+/-_")
FOLLOWING = (
    (0.78, 0.02, 0.05, 0.02, 0.05, 0.08),
    (0.02, 0.13, 0.76, 0.01, 0.02, 0.06),
    (0.02, 0.50, 0.36, 0.01, 0.03, 0.08),
    (0.03, 0.05, 0.25, 0.12, 0.50, 0.05),
    (0.03, 0.25, 0.10, 0.37, 0.20, 0.05),
    (0.25, 0.15, 0.30, 0.08, 0.17, 0.05),
)
_KIND = [next(k for k, kind in enumerate(CHARACTER_KINDS) if c in kind) for c in ALPHABET]


def _text_logs() -> list[float]:
    """Log probability in ordinary text of each character after each kind, one kind after another."""
    weights = [LETTER_SHARES.get(c.lower(), 1) for c in ALPHABET]
    sums = [sum(w for w, k in zip(weights, _KIND) if k == kind) for kind in range(len(CHARACTER_KINDS))]
    return [math.log(row[k] * w / sums[k]) for row in FOLLOWING for w, k in zip(weights, _KIND)]


FALSE_DISCOVERY_RATE = 0.01
LARGEST_DEVIATION = 3.3

SPAN = "array<struct<start:int,kind:int,end:int>>"


def _found(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _spans(text: Column, pattern: str, found: Column, kind: int) -> Column:
    """Where the leftmost matches stand, in code points: the text between them is counted along."""
    gaps = F.split(text, pattern, -1)
    sizes = F.arrays_zip(F.transform(F.slice(gaps, 1, F.size(found)), F.char_length).alias("gap"),
                         F.transform(found, F.char_length).alias("size"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(done: Column, match: Column) -> Column:
        begin = done["at"] + match["gap"]
        end = begin + match["size"]
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(sizes, start, step, lambda done: done["spans"])
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(SPAN))


def _sum(values: Column, of) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + of(x))


def text_likeness(token: Column) -> Column:
    """An upper limit of the chance that ordinary text looks as random as the token does; 1 when
    the counts, runs or serial correlation of its characters already speak against randomness.
    """
    letters = F.lit(float(ENCODINGS[-1][1]))
    for pattern, size in reversed(ENCODINGS[:-1]):
        letters = F.when(token.rlike(pattern), float(size)).otherwise(letters)
    measured = F.transform(F.array(F.struct(
        F.transform(F.filter(F.split(token, ""), lambda c: c != ""),
                    lambda c: F.instr(F.lit(ALPHABET), c).cast("double") - 1).alias("codes"),
        letters.alias("letters"))), _likeness)
    return measured[0]


def _likeness(token: Column) -> Column:
    codes, letters = token["codes"], token["letters"]
    n = F.size(codes).cast("double")
    ordered = F.array_sort(codes)
    # Sum of squared counts: each character adds the odd number that its repeat count stands for.
    squares = F.aggregate(
        ordered, F.struct(F.lit(-1.0).alias("last"), F.lit(0.0).alias("run"), F.lit(0.0).alias("total")),
        lambda a, c: F.struct(c.alias("last"), F.when(c == a["last"], a["run"] + 1).otherwise(1.0).alias("run"),
                              (a["total"] + 2 * F.when(c == a["last"], a["run"] + 1).otherwise(1.0) - 1).alias("total")),
        lambda a: a["total"])
    uniformity = (squares * letters / n - n - (letters - 1)) / F.sqrt(2 * (letters - 1))

    half = F.element_at(ordered, (n / 2).cast("int") + 1)
    pairs = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1),
                       lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    high = _sum(codes, lambda c: F.when(c >= half, 1.0).otherwise(0.0))
    expected = 2 * high * (n - high) / n
    runs = _sum(pairs, lambda p: F.when((p["a"] >= half) != (p["b"] >= half), 1.0).otherwise(0.0))
    run_deviation = (runs - expected) / F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(0.25)))

    mean = _sum(codes, lambda c: c) / n
    spread = F.greatest(_sum(codes, lambda c: c * c) / n - mean * mean, F.lit(0.01))
    serial = (_sum(pairs, lambda p: p["a"] * p["b"]) / (n - 1) - mean * mean) / spread * F.sqrt(n)

    kinds, logs = F.array(*map(F.lit, _KIND)), F.array(*map(F.lit, _text_logs()))
    as_text = _sum(pairs, lambda p: F.get(logs, F.get(kinds, p["a"].cast("int")) * len(ALPHABET) + p["b"].cast("int")))
    ratio = F.exp(F.least(as_text + (n - 1) * F.log(letters), F.lit(0.0)))
    structured = (uniformity > LARGEST_DEVIATION) | (F.abs(run_deviation) > LARGEST_DEVIATION) | (F.abs(serial) > LARGEST_DEVIATION)
    return F.when(structured, 1.0).otherwise(ratio)


def _discoveries(chances: Column, rate: float) -> Column:
    """The largest chance that the Benjamini-Hochberg rule still accepts, or -1."""
    ranked = F.transform(F.array_sort(chances), lambda p, i: F.struct(p.alias("p"), i.alias("i")))
    return F.aggregate(ranked, F.lit(-1.0),
                       lambda best, x: F.when(x["p"] <= rate * (x["i"] + 1) / F.size(chances), x["p"]).otherwise(best))


def scan_secrets(docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """``doc_id`` and ``secrets`` of every row: spans (start, kind, end) in code points, the end
    exclusive and ``kind`` an index into ``KINDS``, ordered by start.

    Known shapes are always reported; a random-looking token is added where it overlaps none. A
    null or empty text has no secrets. Other columns of ``docs`` are ignored.
    """
    text = F.col("text")
    found = docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text")).select(
        "doc_id", "text", _found(text, ASSIGNMENT).alias("assign"), _found(text, ACCESS_KEY).alias("access"),
        _found(text, HEX_RUN).alias("hex"), _found(text, TOKEN).alias("token"))
    values = F.when(F.size("assign") > 0, F.regexp_extract_all(text, F.lit(ASSIGNMENT), F.lit(2)))
    # A token without letters is a number or a rule; nothing tells a random number from another.
    lettered = F.exists("token", lambda t: t.rlike("[A-Za-z]"))
    spans = found.select(
        "doc_id", "token",
        F.transform(F.filter(F.arrays_zip(_spans(text, ASSIGNMENT, F.col("assign"), 0).alias("span"), values.alias("value")),
                             lambda m: F.char_length(m["value"]) >= MIN_SECRET), lambda m: m["span"]).alias("assign"),
        _spans(text, ACCESS_KEY, F.col("access"), 1).alias("access"),
        _spans(text, HEX_RUN, F.col("hex"), 2).alias("hex"),
        F.when(lettered, _spans(text, TOKEN, F.col("token"), 3)).alias("token_spans"))
    known = spans.select("doc_id", F.concat(F.coalesce("assign", F.array().cast(SPAN)), "access", "hex").alias("known"),
                         F.arrays_zip(F.col("token_spans").alias("span"), F.col("token").alias("token")).alias("tokens"))
    free = F.filter("tokens", lambda t: t["token"].rlike("[A-Za-z]") & ~F.exists(
        "known", lambda k: (k["start"] < t["span"]["end"]) & (t["span"]["start"] < k["end"])))
    tested = known.select("doc_id", "known", F.transform(free, lambda t: F.struct(
        t["span"].alias("span"), text_likeness(t["token"]).alias("chance"))).alias("tested"))
    limited = tested.select("doc_id", "known", "tested", _discoveries(
        F.transform("tested", lambda t: t["chance"]), false_discovery_rate).alias("limit"))
    random = F.transform(F.filter("tested", lambda t: t["chance"] <= F.col("limit")), lambda t: t["span"])
    return limited.select("doc_id", F.array_sort(F.concat("known", F.coalesce(random, F.array().cast(SPAN)))).alias("secrets"))

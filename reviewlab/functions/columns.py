"""Scalar column expressions: dates, ratios, seeded hashes, category levels, clamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Review dates are written as month, day, year, e.g. "09 26, 2013"; one-digit fields also parse.
REVIEW_DATE_FORMAT = "M d, yyyy"
# Tweet dates are written day-month-year, e.g. "16-03-2020".
TWEET_DATE_FORMAT = "d-M-yyyy"

HASH_SPACE = 1 << 32


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c, fmt: str = REVIEW_DATE_FORMAT) -> Column:
    """Date from text; '' or an unparseable value gives NULL instead of an error."""
    return F.try_to_date(as_col(c), fmt)


def ratio(num, den, on_zero: float | None = None) -> Column:
    """``num / den`` as double; a zero or NULL operand gives ``on_zero`` (never NaN or infinity)."""
    num, den = as_col(num), as_col(den)
    fallback = F.lit(on_zero).cast("double")
    return F.when(num.isNull() | den.isNull() | (den == 0), fallback).otherwise(
        F.try_divide(num.cast("double"), den.cast("double"))
    )


def seeded_hash(key, seed: int = 1) -> Column:
    """The first 8 hex digits of md5('<seed>:<key>') as an unsigned 32-bit integer.

    A reproducible pseudo-random number per key; equal in Spark and DuckDB, so samples and
    shuffles made with it can be checked in SQL.
    """
    text = F.concat(F.lit(f"{seed}:"), as_col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def hash_fraction_below(key, fraction: float, seed: int = 1) -> Column:
    """True for keys whose seeded hash falls below ``fraction`` of the hash space."""
    return seeded_hash(key, seed) < F.lit(fraction * HASH_SPACE)


def path_level(categories, path: int, level: int) -> Column:
    """``categories[path][level]``, or '' when that path or level is absent."""
    return F.coalesce(F.get(F.get(as_col(categories), path), level), F.lit(""))


def path_leaf(categories, path: int) -> Column:
    """Last level of ``categories[path]``, or '' when the path is absent or empty."""
    return F.coalesce(F.try_element_at(F.get(as_col(categories), path), F.lit(-1)), F.lit(""))


def clamp(c, lo: float, hi: float) -> Column:
    """``lo`` below the range, ``hi`` above it, the value inside it; NULL stays NULL."""
    c = as_col(c)
    return F.when(c < lo, F.lit(float(lo))).when(c > hi, F.lit(float(hi))).otherwise(c.cast("double"))


def plain_decimal(c) -> Column:
    """A double as its shortest round-trip text, without exponent ('4.0', '0.5', '0.0005')."""
    c = as_col(c)
    short = c.cast("string")
    widened = F.regexp_replace(
        F.regexp_replace(c.cast("decimal(38,18)").cast("string"), r"0+$", ""), r"\.$", ".0"
    )
    return F.when(short.contains("E"), widened).otherwise(short)


def dot(a, b) -> Column:
    """Dot product of two numeric arrays; a NULL array counts as zero."""
    prods = F.zip_with(as_col(a), as_col(b), lambda x, y: x.cast("double") * y.cast("double"))
    total = F.aggregate(prods, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    return F.coalesce(total, F.lit(0.0))

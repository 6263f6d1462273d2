"""Text expressions: joining review fields and the three tokenizer modes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlab.functions.columns import as_col

# Runs of two or more Unicode letters, digits or underscores (Unicode-aware, so 'café' is one token).
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


def combine_text(first, second, sep: str = " ") -> Column:
    """``first || sep || second``; a NULL side is skipped, both NULL give NULL."""
    a, b = as_col(first), as_col(second)
    return F.when(a.isNull() & b.isNull(), F.lit(None).cast("string")).otherwise(F.concat_ws(sep, a, b))


def whitespace_tokens(text) -> Column:
    """Split on runs of white space; no empty tokens; case kept. NULL gives []."""
    parts = F.split(F.coalesce(as_col(text), F.lit("")), r"\s+")
    return F.filter(parts, lambda t: t != "")


def word_tokens(text) -> Column:
    """Lower-case, then every maximal run of 2+ letters, digits or underscores."""
    return F.regexp_extract_all(F.lower(F.coalesce(as_col(text), F.lit(""))), F.lit(WORD_PATTERN), 0)


def basic_tokens(text) -> Column:
    """Lower-case; drop double quotes; isolate ' . , ( ) ! ?; turn ; : and '<br />' into spaces;
    split on white space."""
    t = F.lower(F.coalesce(as_col(text), F.lit("")))
    t = F.regexp_replace(t, '"', "")
    t = F.regexp_replace(t, "<br />", " ")
    t = F.regexp_replace(t, r"[;:]", " ")
    t = F.regexp_replace(t, r"(['.,()!?])", " $1 ")
    return whitespace_tokens(t)


TOKENIZERS = {
    "whitespace": whitespace_tokens,
    "word": word_tokens,
    "basic": basic_tokens,
}


def tokens(text, mode: str) -> Column:
    try:
        return TOKENIZERS[mode](text)
    except KeyError:
        raise ValueError(f"unknown tokenizer mode {mode!r}; use one of {sorted(TOKENIZERS)}") from None

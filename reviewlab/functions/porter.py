"""Stems of English words by M. F. Porter's algorithm ("An algorithm for suffix stripping", 1980).

Beyond the paper, words of one or two letters stay as they are, some irregular words have fixed
stems, short words in -ies and -ied keep their e, and -ally, -fully and -logy are known suffixes.

A per-word helper: the corpus job stems each distinct token once and joins the result back.
"""

from __future__ import annotations

# Irregular words and their stems
IRREGULAR = {
    "skies": "sky", "sky": "sky", "dying": "die", "lying": "lie", "tying": "tie", "news": "news", "innings": "inning", "inning": "inning",
    "outings": "outing", "outing": "outing", "cannings": "canning", "canning": "canning", "howe": "howe", "proceed": "proceed",
    "exceed": "exceed", "succeed": "succeed",
}


def _table(text: str) -> dict[str, str]:
    """``suffix>replacement`` pairs; nothing after the sign removes the suffix."""
    return dict(pair.split(">") for pair in text.split())


# The suffixes of the paper's steps 2, 3 and 4, each with what takes its place
DERIVED = _table("""
    ational>ate tional>tion enci>ence anci>ance izer>ize bli>ble entli>ent eli>e ousli>ous ization>ize ation>ate ator>ate alism>al
    iveness>ive fulness>ful ousness>ous aliti>al iviti>ive biliti>ble fulli>ful""")
ADJECTIVAL = _table("icate>ic ative> alize>al iciti>ic ical>ic ful> ness>")
RESIDUAL = _table("al> ance> ence> er> ic> able> ible> ant> ement> ment> ent> sion>s tion>t ou> ism> ate> iti> ous> ive> ize>")


def _shape(letters: str) -> str:
    """v for every vowel and c for every consonant. A y is a vowel after a consonant."""
    shape = ""
    for letter in letters:
        shape += "v" if letter in "aeiou" or (letter == "y" and shape.endswith("c")) else "c"
    return shape


def _syllables(letters: str) -> int:
    """The paper's measure m: how often a consonant follows a vowel."""
    return _shape(letters).count("vc")


def _is_short(letters: str) -> bool:
    """Whether a stem ends like "hop" or is like "at", so that a final e belongs to it."""
    shape = _shape(letters)
    return shape == "vc" or (shape.endswith("cvc") and letters[-1] not in "wxy")


def _exchange(word: str, table: dict[str, str], least: int) -> str:
    """Replaces the longest suffix that ``table`` knows if at least ``least`` syllables are left."""
    for cut in range(max(len(word) - 7, 0), len(word)):
        put = table.get(word[cut:])
        if put is not None:
            # A single letter that stays, as in -sion and -tion, belongs to what is left.
            left = word[:cut] + put if len(put) == 1 else word[:cut]
            return word[:cut] + put if _syllables(left) >= least else word
    return word


def _singular(word: str) -> str:
    if word.endswith("ies"):
        return word[:-1] if len(word) == 4 else word[:-2]
    if word.endswith("sses"):
        return word[:-2]
    return word[:-1] if word.endswith("s") and not word.endswith("ss") else word


def _present(word: str) -> str:
    """Takes off -ed and -ing and mends what is left."""
    if word.endswith("ied"):
        return word[:-1] if len(word) == 4 else word[:-2]
    if word.endswith("eed"):
        return word[:-1] if _syllables(word[:-3]) else word
    left = word.removesuffix("ed") if word.endswith("ed") else word.removesuffix("ing")
    if left == word or "v" not in _shape(left):
        return word
    if left.endswith(("at", "bl", "iz")):
        return left + "e"
    if left[-2:-1] == left[-1] and _shape(left).endswith("c"):
        return left if left[-1] in "lsz" else left[:-1]
    return left + "e" if _syllables(left) == 1 and _is_short(left) else left


def _without_final_letter(word: str) -> str:
    """Takes off a final e that the stem doesn't need, then one l of two."""
    if word.endswith("e"):
        syllables = _syllables(word[:-1])
        if syllables > 1 or (syllables == 1 and not _is_short(word[:-1])):
            word = word[:-1]
    return word[:-1] if word.endswith("ll") and _syllables(word[:-1]) > 1 else word


def stem(word: str) -> str:
    """The stem of a word, in lower case."""
    word = word.lower()
    if word in IRREGULAR or len(word) <= 2:
        return IRREGULAR.get(word, word)
    word = _present(_singular(word))
    if word.endswith("y") and len(word) > 2 and _shape(word[:-1]).endswith("c"):
        word = word[:-1] + "i"
    if word.endswith("alli") and _syllables(word[:-4]):
        word = word[:-2]
    if word.endswith("logi"):
        word = word[:-1] if _syllables(word[:-3]) else word
    else:
        word = _exchange(word, DERIVED, 1)
    return _without_final_letter(_exchange(_exchange(word, ADJECTIVAL, 1), RESIDUAL, 2))

"""Small document tables with awkward rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, Text_Note string, _key string"


def prose(seed: int, words: int = 120) -> str:
    pick = random.Random(seed)
    made = ["".join(pick.choices(["ra", "to", "mi", "len", "sor", "ba", "ue"], k=pick.randint(1, 4))) for _ in range(words)]
    return "\n".join(" ".join(made[i : i + 12]) for i in range(0, words, 12))


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls, empty and long texts, copies, near copies, repeated lines and a repeated row."""
    base = prose(1)
    texts = [
        base, base, base.replace("ra", "RA", 1), base + " one more", prose(2), prose(2)[:-40], None, "", "  \n\t ", "word",
        "two words", "line\n" * 40, prose(3, 20_000), prose(4) + "\n" + prose(4), "é ü 漢字 😀 " * 9, "a\x00b  c　d " * 30,
        prose(5) + "\n" + base, "x" * 3000,
    ]
    rows = [(i, t, ("en", "de", None)[i % 3], "note", "k") for i, t in enumerate(texts)]
    return [*rows, rows[4], (None, base, "en", None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)

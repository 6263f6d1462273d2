"""Porter stems of the examples in the 1980 paper and of the usual extensions."""

from __future__ import annotations

import pytest

from reviewlab.functions.porter import stem

CASES = [
    ("caresses", "caress"), ("ponies", "poni"), ("ties", "tie"), ("caress", "caress"), ("cats", "cat"),
    ("feed", "feed"), ("agreed", "agre"), ("plastered", "plaster"), ("bled", "bled"), ("motoring", "motor"),
    ("sing", "sing"), ("conflated", "conflat"), ("troubled", "troubl"), ("sized", "size"), ("hopping", "hop"),
    ("tanned", "tan"), ("falling", "fall"), ("hissing", "hiss"), ("fizzed", "fizz"), ("failing", "fail"),
    ("filing", "file"), ("happy", "happi"), ("sky", "sky"), ("relational", "relat"), ("conditional", "condit"),
    ("rational", "ration"), ("valenci", "valenc"), ("hesitanci", "hesit"), ("digitizer", "digit"),
    ("conformabli", "conform"), ("radicalli", "radic"), ("differentli", "differ"), ("vileli", "vile"),
    ("analogousli", "analog"), ("vietnamization", "vietnam"), ("predication", "predic"), ("operator", "oper"),
    ("feudalism", "feudal"), ("decisiveness", "decis"), ("hopefulness", "hope"), ("callousness", "callous"),
    ("formaliti", "formal"), ("sensitiviti", "sensit"), ("sensibiliti", "sensibl"), ("triplicate", "triplic"),
    ("formative", "form"), ("formalize", "formal"), ("electriciti", "electr"), ("electrical", "electr"),
    ("hopeful", "hope"), ("goodness", "good"), ("revival", "reviv"), ("allowance", "allow"), ("inference", "infer"),
    ("airliner", "airlin"), ("gyroscopic", "gyroscop"), ("adjustable", "adjust"), ("defensible", "defens"),
    ("irritant", "irrit"), ("replacement", "replac"), ("adjustment", "adjust"), ("dependent", "depend"),
    ("adoption", "adopt"), ("homologou", "homolog"), ("communism", "commun"), ("activate", "activ"),
    ("angulariti", "angular"), ("homologous", "homolog"), ("effective", "effect"), ("bowdlerize", "bowdler"),
    ("probate", "probat"), ("rate", "rate"), ("cease", "ceas"), ("controll", "control"), ("roll", "roll"),
    ("generously", "gener"), ("dying", "die"), ("news", "news"), ("is", "is"), ("Running", "run"),
]


@pytest.mark.parametrize("word,want", CASES)
def test_stem(word, want):
    assert stem(word) == want


@pytest.mark.parametrize("word", ["News", "SKY", "Dying", "Proceed", "Is"])
def test_case_does_not_matter(word):
    assert stem(word) == stem(word.lower())


def test_corpus_dictionary_covers_every_token(spark, sf01):
    from reviewlab.plans.text import stem_corpus
    import pandas as pd
    d = {r.token: r.stem for r in stem_corpus(spark, sf01).collect()}
    reviews = pd.read_parquet(f"{sf01}/train_reviews.parquet")
    words = set()
    for s, t in zip(reviews.summary, reviews.reviewText):
        parts = [p for p in (s, t) if p is not None]
        words.update(" ".join(parts).split())
    assert set(d) == words
    assert all(d[w] == stem(w) for w in list(words)[:500])

"""Word pieces against a direct greedy longest-match implementation."""

from __future__ import annotations

import unicodedata

import pandas as pd

from reviewlab.plans.text import encode_subwords


def is_punct(ch: str) -> bool:
    cp = ord(ch)
    if 33 <= cp <= 47 or 58 <= cp <= 64 or 91 <= cp <= 96 or 123 <= cp <= 126:
        return True
    return unicodedata.category(ch).startswith("P")


def brute_force(text: str, vocab: dict, unk: int) -> list:
    out = []
    for token in text.lower().split():
        words, cur = [], ""
        for ch in token:
            if is_punct(ch):
                if cur:
                    words.append(cur)
                words.append(ch)
                cur = ""
            else:
                cur += ch
        if cur:
            words.append(cur)
        for w in words:
            if len(w) > 100:
                out.append(unk)
                continue
            start, ids = 0, []
            while start < len(w):
                end, hit = len(w), None
                while start < end:
                    piece = w[start:end] if start == 0 else "##" + w[start:end]
                    if piece in vocab:
                        hit = vocab[piece]
                        break
                    end -= 1
                if hit is None:
                    ids = [unk]
                    break
                ids.append(hit)
                start = end
            out.extend(ids)
    return out


def test_matches_brute_force(spark, sf01):
    vocab_df = pd.read_parquet(f"{sf01}/subword_vocab.parquet")
    vocab = dict(zip(vocab_df.piece, vocab_df.piece_id))
    unk = vocab["[UNK]"]
    reviews = pd.read_parquet(f"{sf01}/unlabelled_reviews.parquet")
    got = {r.seq: list(r.piece_ids) for r in encode_subwords(spark, sf01).collect()}
    for seq, s, t in zip(reviews.seq, reviews.summary, reviews.reviewText):
        text = " ".join(p for p in (s, t) if p is not None)
        assert got[seq] == brute_force(text, vocab, unk), seq

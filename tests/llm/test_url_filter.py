"""URL filters against a plain scan of all rules. Rules and URLs are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlab.llm import url_filter

RULES = "host string, path string, verdict string"


def plain_verdict(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", rest, re.DOTALL).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [((len(h + (p or "")), len(h), v == "block"), h + (p or ""), v) for h, p, v in rules
               if h and v and host and (host == h or host.endswith("." + h)) and path.startswith(p or "")]
    _, rule, verdict = max(fitting, default=(0, None, "allow"))
    return host, path, rule, verdict


@pytest.mark.parametrize("keys_per_cascade", [2_000_000, 40])
def test_longest_fitting_rule_wins(spark, monkeypatch, keys_per_cascade):
    monkeypatch.setattr(url_filter, "KEYS_PER_CASCADE", keys_per_cascade)
    pick = random.Random(3)
    hosts = [".".join(pick.choices(["a", "b", "c", "news", "shop"], k=pick.randint(1, 3))) for _ in range(150)]
    rules = [(h, pick.choice([None, "", "/", "/en", "/en/x", "/shop/"]), pick.choice(["allow", "block"])) for h in hosts[:100]]
    urls = [f"https://{h}{pick.choice(['', '/', '/en', '/english', '/en/xy?q=/', '/shop/1#top', '?a'])}" for h in hosts for _ in range(5)]
    urls += [None, "", "no address", "://", "http://", "HTTP://A.News/EN", "x://a/y://b", "http://a/\nb?c", "http://é.a/漢字", "http://" + "a." * 300 + "b/" + "x" * 5000]
    pages = spark.createDataFrame([(i, u, "mine", 7) for i, u in enumerate(urls)], "page_id long, url string, rule string, first int").repartition(3)
    found = url_filter.filter_urls(pages, spark.createDataFrame(rules, RULES))
    assert found.columns == ["page_id", "url", "first", "host", "path", "rule", "verdict"]
    got = {r["page_id"]: tuple(r)[3:] for r in found.collect()}
    assert got == {i: plain_verdict(u, rules) for i, u in enumerate(urls)}


def test_cascade_is_exact_over_the_corpus(spark):
    corpus = spark.range(40_000).select(F.concat(F.lit("key"), "id").alias("key"))
    listed = spark.range(0, 40_000, 9).select(F.concat(F.lit("key"), "id").alias("key"))
    cascade = url_filter.fit_cascade(listed, corpus)
    assert len(cascade) > 2
    keys = url_filter._with_hashes(corpus).toPandas()
    found = url_filter.is_listed(cascade, *(keys[c].to_numpy().view(np.uint64) for c in ("first", "second")))
    assert set(keys["key"][found]) == {f"key{i}" for i in range(0, 40_000, 9)}


def test_odd_rules_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://b.com/x")], "page_id long, url string")
    odd = spark.createDataFrame([(None, "/", "block"), ("", "/", "block"), ("com", "x", "block"), ("com", "/", "maybe"), ("com", "/", None)], RULES)
    assert [tuple(r) for r in url_filter.filter_urls(pages, odd, default="block").select("rule", "verdict").collect()] == [(None, "block")]
    twice = spark.createDataFrame([("com", "/", "allow"), ("COM", "/", "block"), ("com", "/", "allow")], RULES)
    assert [tuple(r) for r in url_filter.filter_urls(pages, twice).select("rule", "verdict").collect()] == [("com/", "block")]
    assert url_filter.filter_urls(pages.limit(0), twice).count() == 0
    assert url_filter.filter_urls(pages, twice.limit(0)).select("verdict").collect() == [("allow",)]

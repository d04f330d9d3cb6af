"""Toxicity, language, quality and URL rules over small tables that the tests make up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mercata.llm import language, quality, toxicity, url_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_toxicity_learns_marked_words(spark):
    rng = random.Random(1)
    common = [f"word{i}" for i in range(300)]

    def text(toxic):  # invented words stand for insults
        return " ".join(rng.sample([*rng.choices(common, k=40), *(["Grobian!", "flegel"] if toxic else [])], 40 if not toxic else 42))

    rows = [(text(k % 4 == 0), int(k % 4 == 0)) for k in range(800)]
    table = spark.createDataFrame([*rows, ("odd", None), (None, 0), ("", 0)], "text string, label int")
    weights = toxicity.train(table)
    assert 0 < len(weights) < 2000
    fresh = [(text(k % 2 == 0), k % 2) for k in range(100)]
    scored = spark.createDataFrame([*fresh, (None, 2), ("", 2)], "text string, clean int")
    got = scored.select("clean", toxicity.toxicity_score(F.col("text"), weights).alias("score")).collect()
    assert all(r.score >= 0.7 for r in got if r.clean == 0) and all(r.score < 0.7 for r in got if r.clean)
    assert toxicity.train(table.filter("false")) == {}
    assert scored.select(toxicity.toxicity_score(F.col("text"), {}).alias("s")).distinct().collect()[0].s == 0.5


def test_language_by_nearest_profile(spark):
    texts = {"aa": "lorem ipsum dolor sit amet ", "bb": "der die das und nicht schön "}
    known = [(lang, t * k) for lang, t in texts.items() for k in (1, 2, 3)]
    profiles = language.learn_profiles(spark.createDataFrame([*known, (None, "xyz"), ("aa", None)], "lang string, text string"))
    asked = ["Ipsum AMET", "NICHT das", "12 34 ²½ !", "", None, "ж", "das " * 50_000]
    table = spark.createDataFrame(list(enumerate(asked)), "id int, text string")
    found = table.select("id", language.language(F.col("text"), profiles).alias("l")).orderBy("id").collect()
    assert [r.l.lang for r in found] == ["aa", "bb", "und", "und", "und", "aa", "bb"]
    assert all(0 <= r.l.score <= 1 for r in found) and found[5].l.score == 0
    assert {r.l.lang for r in table.select(language.language(F.col("text"), {}).alias("l")).collect()} == {"und"}


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    again = {k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_quality_measures_match_plain_python(spark, documents):
    rng = random.Random(2)
    texts = [None, "", " \n\x0b ", "a" * 70_000, "x " * 20_000, "😀 é\n😀 é\n\n", "a b c d e f g h a b c d e f g h"]
    for _ in range(40):
        texts.append("".join(rng.choices(["a", "b", "é", "#", "|", " ", " ", "\n", " ", "\x1f"], k=rng.randint(0, 400))))
    got = quality.judge_quality(documents(list(enumerate(texts)))).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in got] == [plain_measures(t) for t in texts]
    for r in got:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_quality_thresholds_follow_the_group(spark, documents):
    rng = random.Random(4)
    word = lambda n: "".join(rng.choices("abcdefgh", k=n))
    make = lambda n, ids: [(i, " ".join(word(max(1, n + rng.randint(-1, 1))) for _ in range(60))) for i in ids]
    short, long = documents(make(4, range(600)), source="s"), documents(make(12, range(1000, 1600)), source="l")
    odd = documents(make(12, [5000]), source="s").union(documents(make(4, [5001]), source="l"))
    kept = {r.doc_id for r in quality.judge_quality(short.union(long).union(odd)).filter("kept").collect()}
    assert kept == {*range(600), *range(1000, 1600)}
    assert quality.judge_quality(short.filter("false")).count() == 0


def test_sources_full_of_junk_set_no_limit_of_their_own(spark, documents):
    rng = random.Random(5)

    def text(junk):  # made-up junk: every word starts with a symbol
        return " ".join(("#" if junk else rng.choice("abcdefgh")) + "".join(rng.choices("abcdefgh", k=3)) for _ in range(60))

    table, at, clean = documents([]), 0, set()
    for source, n, every in (("a", 300, 0), ("b", 300, 0), ("c", 300, 0), ("large", 1000, 3), ("small", 200, 3)):
        rows = [(at + k, text(every and k % every == 0)) for k in range(n)]
        clean |= {i for i, t in rows if "#" not in t}
        table, at = table.union(documents(rows, source=source)), at + n
    assert {r.doc_id for r in quality.judge_quality(table).filter("kept").collect()} == clean


@pytest.mark.parametrize(
    "url,host,path,rule,verdict",
    [
        ("http://WWW.a.ORG/x?q#f", "www.a.org", "/x", "org/", "allow"),
        ("https://example.org/es/1", "example.org", "/es/1", "example.org/es/", "block"),
        ("https://m.example.org/en/17", "m.example.org", "/en/17", "example.org/en/1", "block"),
        ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://notcom/de/", "notcom", "/de/", None, "allow"),
        ("http://b.com/de/?x", "b.com", "/de/", "com/de/", "block"),
        ("http://org", "org", "", None, "allow"),
        ("http://É.com?u=http://c.com/de/", "É.com", "", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_given_url_rules(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "clash")], "page_id bigint, url string, rule string")
    split = pages.select(url_rules.url_host(F.col("url")).alias("h"), url_rules.url_path(F.col("url")).alias("p"))
    given = split.select("*", url_rules.given_rule(F.col("h"), F.col("p"), url_rules.GIVEN_RULES).alias("g")).first()
    assert (given.h, given.p, given.g and given.g.rule, given.g.verdict if given.g else "allow") == (host, path, rule, verdict)


def test_mined_url_rules(spark):
    labelled = [(f"http://site{k % 7}.net/{'casino' if k % 2 else 'news'}/{k}", "block" if k % 2 else "allow") for k in range(400)]
    asked = [(1, "http://new.net/casino/5"), (1, "http://new.net/casino/5"), (2, "http://new.net/news/5"), (3, "http://new.net/"), (None, None)]
    pages = spark.createDataFrame(asked, "page_id bigint, url string")
    got = url_rules.judge_urls(pages, labelled=spark.createDataFrame(labelled, "url string, verdict string"))
    assert sorted((r.page_id or 0, r.verdict) for r in got.collect()) == [(0, "allow"), (1, "block"), (1, "block"), (2, "allow"), (3, "allow")]
    assert url_rules.judge_urls(pages.filter("false")).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages).collect()} == {"allow"}


def test_url_rules_come_from_document_labels(spark, tmp_path):
    # Made-up pages: documents under /shop/ are poor or toxic, those under /es/ are fine, also on a blocked host.
    urls = [f"http://{'a.net' if k % 3 else 'example.org'}/{'shop' if k % 2 else 'es'}/{k}{'.html' if k % 5 else '/?x=1'}" for k in range(200)]
    urls += ["http://b.net/shop/900", "http://b.net/es/901", "http://b.net/rare/902", "http://b.net/rare/903", "http://c.net/rare/904"]
    spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").write.parquet(f"{tmp_path}/pages.parquet")
    labels = [(k, int(k % 4 != 1), int(k % 4 == 3)) for k in range(200)] + [(5, 1, 0), (902, 0, 0), (903, 0, 0), (7, None, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.page_id: r.verdict for r in url_rules.url_filter(spark, str(tmp_path)).collect()}
    assert [got[k] for k in range(200, 205)] == ["block", "allow", "allow", "allow", "allow"]  # two URLs make no rule

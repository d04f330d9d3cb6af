"""Long repeats against brute force over texts that the tests make up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from mercata.llm import arrays
from mercata.llm.repeats import anchored_stretches, covered, keyed, repeated_spans
from mercata.llm.substring_dedup import remove_repeated_passages
from mercata.llm.suffix_dedup import remove_repeated_strings, without_repeated_strings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus(seed: int, n: int = 60) -> list[tuple[int | None, str | None]]:
    """Invented texts that share passages, with edited copies, exact copies and odd rows."""
    rng = random.Random(seed)
    words = ["ab", "a", "né", "x", "the", "日本", "zz"]
    passages = [" ".join(rng.choices(words, k=rng.randint(5, 40))) for _ in range(6)]
    rows: list[tuple[int | None, str | None]] = [(1000, None), (1001, ""), (1002, " \n\t "), (None, passages[0]), (1003, "a " * 300)]
    for i in range(n):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(4)]
        rows.append((i, rng.choice([" ", "\n", "  "]).join(parts)))
    rows += [(2000, rows[7][1]), (2001, rows[7][1]), (7, rows[8][1]), rows[9], rows[9]]
    return rows


def brute_strings(rows, length):
    starts = Counter()
    for _, t in rows:
        b = (t or "").encode()
        starts.update(b[i : i + length] for i in range(len(b) - length + 1))
    out = []
    for i, t in rows:
        b = (t or "").encode()
        gone = [False] * len(b)
        for s in range(len(b) - length + 1):
            if starts[b[s : s + length]] > 1:
                gone[s : s + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(b), spans, bytes(c for c, g in zip(b, gone) if not g)))
    return sorted(out, key=repr)


def brute_passages(rows, length):
    least = defaultdict(lambda: float("inf"))
    rank = lambda i: -1 if i is None else i
    split = [(i, WORD.findall(t or "")) for i, t in rows]
    for i, w in split:
        for s in range(len(w) - length + 1):
            key = tuple(w[s : s + length])
            least[key] = min(least[key], rank(i))
    out = []
    for i, w in split:
        gone = set()
        for s in range(len(w) - length + 1):
            if least[tuple(w[s : s + length])] < rank(i):
                gone.update(range(s, s + length))
        out.append((i, len(w), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("length", [12, 45])
def test_strings_match_brute_force(spark, documents, length):
    rows = corpus(length)
    got = remove_repeated_strings(documents(rows), length=length, batches=3).collect()
    assert sorted(((r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in got), key=repr) == brute_strings(rows, length)


@pytest.mark.parametrize("length", [4, 11])
def test_passages_match_brute_force(spark, documents, length):
    rows = corpus(length)
    got = remove_repeated_passages(documents(rows), length=length).collect()
    assert sorted(((r.doc_id, r.n_words, r.kept) for r in got), key=repr) == brute_passages(rows, length)


@pytest.mark.parametrize("earlier_only", [True, False])
def test_wide_and_narrow_comparison_agree(spark, documents, earlier_only):
    texts = keyed(documents(corpus(5)), "doc_id", "text")
    places = anchored_stretches(texts, 9, "words")

    def cover(limit):
        rows = repeated_spans(texts, places, 9, "words", earlier_only, group_limit=limit).collect()
        return {(r._id, r._text_hash): covered([tuple(s) for s in r.spans]).tolist() for r in rows}

    assert cover(0) == cover(1_000_000)


def test_long_text_is_cut_across_blocks(monkeypatch):
    monkeypatch.setattr(arrays, "BLOCK", 64)
    values = np.random.default_rng(1).integers(0, 3, 1000).astype(np.uint64)
    parts = list(arrays.stretches(values, 20, 6))
    starts = np.concatenate([np.arange(a, b + 1) for _, _, first, last in parts for a, b in zip(first, last)])
    assert starts.tolist() == list(range(981))


def test_empty_table_and_carried_columns(spark, documents):
    assert remove_repeated_strings(documents([]), length=10).count() == 0
    assert remove_repeated_passages(documents([]), length=10).count() == 0
    clash = documents([(1, "abcdefgh" * 4), (2, "ij")]).withColumnRenamed("lang", "spans").withColumnRenamed("source", "_text")
    got = remove_repeated_strings(clash.drop("n_chars"), length=10, carry=("_text",)).orderBy("doc_id").collect()
    assert [(r["_text"], bytes(r.kept)) for r in got] == [("web", b""), ("web", b"ij")]


def test_repeated_passages_stay_in_the_first_document_only(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(k, f"own{k}\n{passage}\n end{k}", "u", "a", "b", "c", "d", k) for k in (3, 1, 2)] + [(4, None, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _id string, _key string, text_hash string, kept string, spans string, n_bytes int")
    out = without_repeated_strings(docs, length=50)
    assert out.columns == docs.columns
    got = {r.doc_id: r for r in out.collect()}
    assert {i: r.text for i, r in got.items()} == {1: f"own1\n{passage}\n end1", 2: "own2\n\n end2", 3: "own3\n\n end3", 4: ""}
    assert tuple(got[3])[2:] == ("u", "a", "b", "c", "d", 3)
    by_bytes = {r.doc_id: r.text for r in without_repeated_strings(docs, length=100, unit="bytes").collect()}
    assert passage in by_bytes[1] and "p30" not in by_bytes[2] + by_bytes[3]

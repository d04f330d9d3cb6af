"""Periodic runs against brute force over word sequences that the tests make up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from mercata.llm.periodic_runs import describe_runs, find_runs


def brute_runs(words: list, min_length: int, times: int) -> list[tuple[int, int, int]]:
    """Every stretch that keeps a period as far as it goes, with its smallest period."""
    out = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(min_length, times * period):
                out.setdefault((start, end + period), period)  # smaller periods come first
            start = end + 1
    return sorted((a, b - a, p) for (a, b), p in out.items())


def looping(rng: random.Random) -> list[int]:
    words: list[int] = []
    for _ in range(rng.randint(0, 5)):
        if rng.random() < 0.4:
            words += rng.choices(range(4), k=rng.randint(0, 20))
        else:
            loop = rng.choices(range(rng.choice([1, 2, 5])), k=rng.randint(1, 9))
            words += (loop * 9)[: rng.randint(1, 9 * len(loop))]
    return words


@pytest.mark.parametrize(("min_length", "times"), [(24, 3), (6, 2), (5, 3), (1, 2)])
def test_runs_equal_brute_force(min_length, times):
    rng = random.Random(min_length)
    texts = [looping(rng) for _ in range(400)]
    found = find_runs([np.array(t, dtype=np.uint64) for t in texts], min_length, times)
    want = [sorted(brute_runs(t, min_length, times), key=lambda r: (r[0], r[2])) for t in texts]
    assert found == want
    assert sum(map(len, found)) > 200


def test_copies_of_a_text_do_not_mix():
    loop = np.array([1, 2, 3] * 20, dtype=np.uint64)
    assert find_runs([loop, loop, loop]) == [[(0, 60, 3)]] * 3


def test_a_long_loop_inside_a_long_text():
    rng = np.random.default_rng(3)
    text = np.concatenate([rng.integers(0, 50, 40_000), np.tile(rng.integers(0, 50, 700), 60), rng.integers(50, 99, 5_000)])
    assert find_runs([text.astype(np.uint64)])[0] == brute_long(text, 700)


def brute_long(text: np.ndarray, period: int) -> list[tuple[int, int, int]]:
    same = np.flatnonzero(text[:-period] != text[period:])
    gaps = np.diff(same)
    at = int(gaps.argmax())
    return [(int(same[at]) + 1, int(gaps[at]) - 1 + period, period)]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_described_documents(spark):
    loop = "go on " * 20
    rows = [
        (1, f"say\n{loop} stop é", "mine"),
        (2, None, None),
        (3, "", "x"),
        (4, "no loop here", "x"),
        (4, "no loop here", "x"),
        (None, "a " * 24 + "b " * 30, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, kept string")
    got = sorted(map(tuple, describe_runs(docs).collect()), key=repr)
    none = (0, None, None, None, None, digest(""))
    want = [
        (1, 1, 1, 40, 2, 20_000, digest("1,40,2\n"), digest("say go on stop é")),
        (2, *none, digest("")),
        (3, *none, digest("")),
        (4, *none, digest("no loop here")),
        (4, *none, digest("no loop here")),
        (None, 2, 24, 30, 1, 30_000, digest("0,24,1\n24,30,1\n"), digest("a b")),
    ]
    assert got == sorted(want, key=repr)
    assert describe_runs(docs.limit(0)).count() == 0

"""Licence notices against a search without seeds, over sentences that the tests make up."""

from __future__ import annotations

import random
import re

import pytest

from mercata.llm.license_scan import NAMES, NOTICES, Notice, NoticeSearch, license_labels, plain, scan_licenses

FILLER = ["work", "licensed", "under", "the", "public", "general", "it", "license", "cc", "by", "été", "日本", "version", "2"]


def slip(rng: random.Random, text: str) -> str:
    """One letter dropped, doubled or replaced."""
    at = rng.randrange(len(text))
    return text[:at] + rng.choice(["", text[at] * 2, rng.choice("abcxyz")]) + text[at + 1 :]


def made_up_texts(n: int) -> list[str]:
    rng = random.Random(5)
    out = []
    for _ in range(n):
        parts = rng.choices(FILLER, k=rng.randint(0, 12))
        for _ in range(rng.randint(0, 3)):
            notice = rng.choice(list(NOTICES))
            for _ in range(rng.randint(0, 3)):
                notice = slip(rng, notice)
            parts.insert(rng.randint(0, len(parts)), notice)
        out.append(" ".join(parts))
    return out


def test_pieces_lose_no_occurrence():
    search = NoticeSearch(NOTICES)
    texts = [plain(t) for t in made_up_texts(1500)]
    slips = 0
    for text in texts:
        found = {}
        for notice, n, start, end in search.occurrences(text):
            found.setdefault(notice.words, []).append((n, start, end))
        for notice in search.notices:
            everywhere = [m for m in notice.pattern.finditer(text) if sum(m.fuzzy_counts) <= notice.slips]
            for m in everywhere:
                assert any(a < m.end() and m.start() < b for _, a, b in found.get(notice.words, [])), (notice.words, text)
            slips += sum(any(m.fuzzy_counts) for m in everywhere)
            exact = [m.start() for m in re.finditer(rf"(?<![^ ]){re.escape(notice.words)}(?![^ ])", text)]
            assert [a for n, a, _ in found.get(notice.words, []) if not n] == exact
    assert slips > 500


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the MIT License.", ["mit"]),
        ("released under the mit licence", ["mit"]),
        ("GNU Genral Public-License", ["gpl"]),
        ("the limit license", []),
        ("it license", []),
        ("CC  BY-NC 4.0", ["cc-by", "cc-by-nc"]),
        ("cc bye", []),
        (None, []),
        ("", []),
    ],
)
def test_what_counts_as_a_notice(text, labels):
    assert sorted(n["label"] for n in NoticeSearch(NOTICES).scan(text)["notices"]) == labels


def test_spans_count_words():
    found = NoticeSearch(NAMES).scan("a -- b: MIT License, c. Apache Licence")
    assert found["n_words"] == 7
    assert [(n["label"], n["first"], n["stop"], n["slips"]) for n in found["notices"]] == [("mit", 2, 4, 0), ("apache", 5, 7, 1)]


def test_one_piece_more_than_slips():
    notice = Notice("gnu general public license", "gpl")
    assert len(notice.pieces) == notice.slips + 1
    assert "".join(p for _, p in notice.pieces) == notice.words


def test_other_columns_stay(spark):
    rows = [(1, "MIT License", "mine", 3), (None, None, None, None), (1, "MIT License", "mine", 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, notices string, first int")
    out = scan_licenses(docs)
    assert out.columns == [*docs.columns, "license_scan"]
    assert sorted(r["license_scan"]["n_words"] for r in out.collect()) == [0, 2, 2]
    assert scan_licenses(docs.limit(0)).count() == 0


def test_labels_by_plain_counting(spark, sf_small):
    """Words, places of the plain names and their labels, by a loop over the words of every document."""
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = {c: c + 32 for c in range(65, 91)}
    want = {}
    for row in spark.read.parquet(f"{sf_small}/documents.parquet").collect():
        words = word.findall((row["text"] or "").translate(lower))
        places, labels = [], set()
        for name, label in NAMES.items():
            parts = name.split()
            here = [i for i in range(len(words)) if words[i : i + len(parts)] == parts]
            places += here
            labels |= {label} if here else set()
        want[row["doc_id"]] = (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels)))
    got = {r["doc_id"]: r for r in license_labels(spark, sf_small).collect()}
    assert {i: tuple(r[c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels")) for i, r in got.items()} == want
    for r in got.values():
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))
        assert 0 <= r["score"] <= 1

"""Search for short licence notices that tolerates spelling slips.

Texts and notices are compared as words in lower case, joined by single
spaces. A notice may differ by a few letters, so it is cut into one piece more
than it may have slips: by the pigeonhole principle every occurrence
holds one piece unchanged. One automaton finds all pieces of all notices in a
single pass, and only around those places does a regular expression with
bounded errors look for the whole notice and report its span.

Slips are allowed in words of at least ``LONG_WORD`` letters and in the space before
them, so ``mit license`` also stands for ``MIT Licence``, never for ``it license``.

Defined cases: null and empty texts have no words and no notice; texts are
searched whole, whatever their length; repeated rows get the same result; an
occurrence without slips is always reported, and of overlapping occurrences with
slips the one with the fewest, then the first; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names that licences are referred to by, and the label of each.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Further names and first sentences of licence texts.
NOTICES = NAMES | {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

#: Words from this many letters on may be misspelt, by one letter for every ``LETTERS_PER_SLIP`` letters of the notice's long words.
LONG_WORD, LETTERS_PER_SLIP = 5, 10

FOUND = "struct<n_words: bigint, notices: array<struct<notice: string, label: string, first: bigint, stop: bigint, slips: int, text: string>>>"

#: For each byte of UTF-8: A to Z in lower case, and a space for all other ASCII characters that are no digit or letter.
_PLAIN = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


def plain(text: str | None) -> str:
    """The words of a text in lower case, joined by single spaces."""
    return b" ".join((text or "").encode().translate(_PLAIN).split()).decode()


@dataclass(frozen=True)
class Notice:
    words: str
    label: str

    @cached_property
    def slips(self) -> int:
        letters = sum(len(w) for w in self.words.split(" ") if len(w) >= LONG_WORD)
        return -(-letters // LETTERS_PER_SLIP)

    @cached_property
    def pieces(self) -> list[tuple[int, str]]:
        """Offset and text of ``slips + 1`` pieces of about equal length."""
        cuts = [len(self.words) * k // (self.slips + 1) for k in range(self.slips + 2)]
        return [(a, self.words[a:b]) for a, b in zip(cuts, cuts[1:])]

    @cached_property
    def pattern(self) -> regex.Pattern:
        parts = []
        for k, word in enumerate(self.words.split(" ")):
            part = regex.escape(f" {word}" if k else word)
            parts.append(f"(?:{part}){{e<={min(self.slips, 2)}}}" if len(word) >= LONG_WORD else part)
        return regex.compile(f"(?b)(?<![^ ]){''.join(parts)}(?![^ ])")

    def near(self, text: str, at: int) -> tuple[int, int, int] | None:
        """(slips, start, end) of the notice where it would begin at about ``at``."""
        end = at + len(self.words)
        if at >= 0 and text.startswith(self.words, at) and text[at - 1 : at] in ("", " ") and text[end : end + 1] in ("", " "):
            return 0, at, end
        if not self.slips:
            return None
        end += self.slips + 1  # the character behind the last possible end is needed to see where the word ends
        found = self.pattern.search(text, max(at - self.slips, 0), end)
        if found is None or sum(found.fuzzy_counts) > self.slips or (found.end() == end and text[end : end + 1] not in ("", " ")):
            return None
        return sum(found.fuzzy_counts), *found.span()


class NoticeSearch:
    """All notices at once over plain texts."""

    def __init__(self, notices: Mapping[str, str]):
        self.notices = [Notice(plain(words), label) for words, label in notices.items()]
        places: dict[str, list[tuple[Notice, int]]] = {}
        for notice in self.notices:
            for offset, piece in notice.pieces:
                places.setdefault(piece, []).append((notice, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, users in places.items():
            self.automaton.add_word(piece, (len(piece) - 1, users))
        self.automaton.make_automaton()

    def occurrences(self, text: str) -> Iterator[tuple[Notice, int, int, int]]:
        """(notice, slips, start, end) in order of the start."""
        found: dict[Notice, set[tuple[int, int, int]]] = {}
        tried: dict[Notice, int] = {}
        for last, (back, users) in self.automaton.iter(text):
            for notice, offset in users:
                at = last - back - offset
                if tried.get(notice) != at:  # pieces of one occurrence mostly point to the same place
                    tried[notice] = at
                    if hit := notice.near(text, at):
                        found.setdefault(notice, set()).add(hit)
        kept = []
        for notice, hits in found.items():
            exact = sorted((start, end) for slips, start, end in hits if not slips)
            taken = [(0, a, b) for a, b in exact]
            rivals = []
            at = 0
            for slips, start, end in sorted((h for h in hits if h[0]), key=lambda h: h[1]):
                while at < len(exact) and exact[at][1] <= start:
                    at += 1
                if at < len(exact) and exact[at][0] < end:
                    continue
                if rivals and start < rivals[-1][2]:
                    rivals[-1] = min(rivals[-1], (slips, start, end))
                else:
                    rivals.append((slips, start, end))
            kept += [(notice, *hit) for hit in taken + rivals]
        yield from sorted(kept, key=lambda k: (k[2], k[3], k[0].words))

    def scan(self, text: str | None) -> dict:
        text = plain(text)
        out, words, seen = [], 0, 0
        for notice, slips, start, end in self.occurrences(text):
            words += text.count(" ", seen, start)
            seen = start
            size = text.count(" ", start, end) + 1
            out.append(
                {"notice": notice.words, "label": notice.label, "first": words, "stop": words + size, "slips": slips, "text": text[start:end]}
            )
        return {"n_words": text.count(" ") + 1 if text else 0, "notices": out}


def find_notices(text: Column, notices: Mapping[str, str] = NOTICES) -> Column:
    """Struct of ``n_words`` and the ``notices`` of a text: notice, label, word span, number of slips and the words found."""
    own: list[NoticeSearch] = []
    kind = pa.struct(
        [
            ("n_words", pa.int64()),
            (
                "notices",
                pa.list_(
                    pa.struct(
                        [
                            ("notice", pa.string()),
                            ("label", pa.string()),
                            ("first", pa.int64()),
                            ("stop", pa.int64()),
                            ("slips", pa.int32()),
                            ("text", pa.string()),
                        ]
                    )
                ),
            ),
        ]
    )

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        if not own:  # built once in each worker
            own.append(NoticeSearch(notices))
        return pa.array([own[0].scan(t.as_py()) for t in texts], kind)

    return search(text)


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES, text_col: str = "text") -> DataFrame:
    """The documents with a ``license_scan`` column as ``find_notices`` returns it; a column of that name is replaced."""
    return docs.withColumn("license_scan", find_notices(F.col(f"`{text_col}`").cast("string"), notices))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names, exactly or with slips, and where the plain names stand."""
    scanned = scan_licenses(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).drop("text")
    hits = F.col("license_scan.notices")
    named = F.filter(hits, lambda h: (h["slips"] == 0) & h["notice"].isin(*NAMES))
    closeness = F.transform(hits, lambda h: 1 - h["slips"] / F.length(h["notice"]))

    def labels(of: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda h: h["label"]))), ",")

    return scanned.select(
        "doc_id",
        F.col("license_scan.n_words").alias("n_words"),
        F.size(named).cast("bigint").alias("n_base"),
        F.array_min(F.transform(named, lambda h: h["first"])).alias("first_word"),
        F.array_max(F.transform(named, lambda h: h["first"])).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(hits).alias("labels"),
        F.coalesce(F.array_max(closeness), F.lit(0.0)).alias("score"),
    )

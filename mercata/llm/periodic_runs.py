"""Detection of periodic runs: stretches of a text that repeat the same words over and over.

Two places in a text that are ``p`` words apart and go on alike for ``l`` words
(their longest common prefix, LCP) make a stretch of ``l + p`` words with period ``p``.
To find all runs without comparing all places, suffixes of a text are sorted
and joined into classes by decreasing LCP, as Kruskal's algorithm joins trees by
weight. A class keeps its places in order. When two classes join at LCP ``l``,
places that become neighbours at a distance within reach of ``l`` are the seed
of a run, and each run is seeded exactly once, with its smallest period.

Most texts have no run. A run of ``min_length`` words with ``times`` periods holds
two equal word sequences of at least ``min_length * (times - 1) / times`` words, so
texts without such a pair are passed over before anything is sorted.

Defined cases: null and empty texts have no words and no run; texts are searched
whole, whatever their length; repeated rows get the same result; an empty table
gives an empty one.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.llm.arrays import prefix_sums, slice_hash, utf8_rows, word_hashes, word_spans
from mercata.llm.repeats import covered

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

#: Texts are searched together until they hold this many words, or alone if they are longer.
WORDS_AT_ONCE = 200_000


def repeats_itself(words: np.ndarray, width: int) -> bool:
    """Whether any ``width`` consecutive words stand in the text twice."""
    if len(words) <= width:
        return False
    starts = np.arange(len(words) - width + 1)
    grams = np.sort(slice_hash(prefix_sums(words), starts, starts + width))
    return bool((grams[1:] == grams[:-1]).any())


def suffix_ranks(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Ranks of all places by their first 1, 2, 4 ... words, until no two are equal; the last entry of each array is a guard.

    Words of different texts count as different, so places of two texts never share a rank.
    """
    sizes = np.array([len(t) for t in texts])
    text, stop = np.repeat(np.arange(len(texts)), sizes), np.repeat(np.cumsum(sizes), sizes)
    n = len(text)
    _, words = np.unique(np.concatenate(texts), return_inverse=True)
    _, rank = np.unique(text * (n + 1) + words, return_inverse=True)
    levels, width, place = [], 1, np.arange(n)
    while True:
        levels.append(np.append(rank, -1).astype(np.int32))
        if rank.max() == n - 1:
            return levels
        inside = place + width < stop
        behind = np.where(inside, rank[np.minimum(place + width, n - 1)] + 1, 0)
        _, rank = np.unique(rank * (n + 1) + behind, return_inverse=True)
        width *= 2


def common_prefixes(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal words that follow the places ``a`` and ``b``."""
    a, b, shared = a.copy(), b.copy(), np.zeros(len(a), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        step = (levels[k][a] == levels[k][b]).astype(np.int64) << k
        a, b, shared = a + step, b + step, shared + step
    return shared


def new_neighbours(links: Iterator[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Join classes of places link by link; yields (place, next place, LCP) for each pair that becomes adjacent."""
    classes: dict[int, list[int]] = {}  # each place's class, a sorted list that all its places share
    for a, b, shared in links:
        large, small = classes.setdefault(a, [a]), classes.setdefault(b, [b])
        if len(large) < len(small):
            large, small = small, large
        for place in small:
            insort(large, place)
            classes[place] = large
        own = set(small) if len(small) > 1 else small
        for place in small:
            at = bisect_left(large, place)
            if at and large[at - 1] not in own:
                yield large[at - 1], place, shared
            if at + 1 < len(large) and large[at + 1] not in own:
                yield place, large[at + 1], shared


def find_runs(texts: list[np.ndarray], min_length: int = 24, times: int = 3) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of all runs of each text, by start, then period.

    A run is a stretch with smallest period ``period`` that no neighbouring word
    extends, at least ``min_length`` words and ``times`` periods long.
    """
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    width = -(-min_length * (times - 1) // times)
    some = [k for k, t in enumerate(texts) if repeats_itself(t, width)]
    if not some:
        return runs
    levels = suffix_ranks([texts[k] for k in some])
    order = np.argsort(levels[-1][:-1])
    shared = common_prefixes(levels, order[:-1], order[1:])
    links = np.flatnonzero(shared >= width)
    links = links[np.argsort(-shared[links], kind="stable")]
    words = levels[0].tolist()
    begins = np.cumsum([0, *[len(texts[k]) for k in some]])
    found = []
    for a, b, same in new_neighbours(zip(order[links].tolist(), order[links + 1].tolist(), shared[links].tolist())):
        period = b - a
        # Unequal words before both places mean that the run starts here; at its end, the LCP has seen to that.
        if (times - 1) * period <= same and same + period >= min_length and words[a - 1] != words[b - 1]:
            found.append((a, same + period, period))
    if found:
        owners = np.searchsorted(begins, [a for a, _, _ in found], side="right") - 1
        for k, (start, length, period) in zip(owners.tolist(), found):
            runs[some[k]].append((start - int(begins[k]), length, period))
    return [sorted(r, key=lambda run: (run[0], run[2])) for r in runs]


def find_periodic_runs(text: Column, min_length: int = 24, times: int = 3) -> Column:
    """Struct of ``n_words``, the ``runs`` (start, length, period, in words) and ``kept``.

    ``kept`` joins by single spaces the words that stay when every run is cut down to its first period.
    """

    def describe(group: list[np.ndarray], hashes: list[np.ndarray]) -> Iterator[tuple[int, list[dict], str]]:
        for data, words, runs in zip(group, hashes, find_runs(hashes, min_length, times)):
            if runs:
                starts, ends = word_spans(data)
                cut = covered([(s + p, s + n) for s, n, p in runs])
                edges = [0, *cut.ravel().tolist(), len(starts)]
                rest = b" ".join(data[starts[a] : ends[b - 1]].tobytes() for a, b in zip(edges[::2], edges[1::2]) if a < b)
            else:
                rest = data.tobytes()
            yield len(words), [{"start": s, "length": n, "period": p} for s, n, p in runs], b" ".join(rest.split()).decode()

    @F.arrow_udf("n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, kept string")
    def search(texts: pa.Array) -> pa.Array:
        out, group, hashes, held = [], [], [], 0
        for data in utf8_rows(texts):
            words = word_hashes(data, *word_spans(data))
            if held and held + len(words) > WORDS_AT_ONCE:
                out += describe(group, hashes)
                group, hashes, held = [], [], 0
            group.append(data)
            hashes.append(words)
            held += len(words)
        out += describe(group, hashes)
        n_words, runs, kept = zip(*out) if out else ([], [], [])
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(runs, pa.list_(RUN)), pa.array(kept, pa.string())], names=["n_words", "runs", "kept"]
        )

    return search(text)


def describe_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its number of runs, the run repeated most often, and digests of all runs and of the text without them.

    The run with the greatest length per period comes first, equals by start, then period.
    """
    found = docs.select(F.col(f"`{id_col}`").alias(id_col), find_periodic_runs(F.col(f"`{text_col}`").cast("string")).alias("found"))
    runs = F.col("found.runs")
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    best = F.aggregate(
        runs, none, lambda b, r: F.when(b.isNull() | (r["length"] * b["period"] > b["length"] * r["period"]), r).otherwise(b)
    )
    listed = F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), "")
    return found.select(
        id_col, F.size(runs).cast("bigint").alias("n_runs"), best.alias("best"), F.sha2(lines, 256).alias("runs_sha256"), "found.kept"
    ).select(
        id_col,
        "n_runs",
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        "runs_sha256",
        F.sha2("kept", 256).alias("collapsed_sha256"),
    )

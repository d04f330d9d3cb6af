"""Documents that hold test items, copied or edited.

Test items are cut into short runs of words, the seeds. Wherever a document has a
seed, however common it is, the passage around it is aligned with the item by
Smith-Waterman, which tolerates changed, added and missing words. A match covers a large share of the item, or so many words that it
is a copy whatever their share, as with an excerpt of a long item. Passages that
share too few words with the item to reach the score asked for are passed over
first, which loses no match. Items are handled in blocks of bounded size that travel to the
texts, so texts are never shuffled and a passage in any number of documents
costs each of them one alignment.

Items shorter than a seed have no room for slips and are found where they stand word for word. Such
an item of under ``TELLING`` letters says nothing by itself and counts only as a whole text.

Defined cases: words are compared without letter case and punctuation, and characters
of scripts that write no spaces count as words; null and empty texts hold nothing;
repeated documents give repeated rows; an empty table on either side gives none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.arrays import MIX_A, MIX_B, mix, plain_words, slices, utf8_rows
from mercata.session import materialize

#: Words of a seed.
SEED = 3

#: What a changed, added or missing word costs; a matching word counts one.
PENALTY = 0.5

#: Letters (bytes of UTF-8) from which an item shorter than a seed is searched inside texts.
TELLING = 8

MATCH = "_id bigint, text_hash int, item_id bigint, score double, stop bigint"


def seeds_of(words: np.ndarray) -> np.ndarray:
    """One hash per run of ``SEED`` words."""
    return mix(words[:-2] * MIX_A + words[1:-1] * MIX_B + words[2:])


def runs_of(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words, fewer than a seed has."""
    return words if size == 1 else mix(words[:-1] * MIX_A + words[1:])


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment score of two word lists, and where in the passage it ends."""
    steps = PENALTY * np.arange(len(passage) + 1)
    above, best, stop = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        row = np.maximum(above - PENALTY, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(passage == word, 1, -PENALTY))
        above = np.maximum.accumulate(row + steps) - steps  # words added in the passage
        at = int(above.argmax())
        if above[at] > best:
            best, stop = float(above[at]), at
    return best, stop


class SeedIndex:
    """Hashes of word runs and the items that own them, with a bit table that rules out nearly all other words at once."""

    def __init__(self, seeds: np.ndarray, owners: np.ndarray):
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owners = seeds[order], owners[order]
        self.maybe = np.zeros(1 << 22, dtype=bool)
        self.maybe[self.slots(seeds)] = True

    @staticmethod
    def slots(seeds: np.ndarray) -> np.ndarray:
        return (seeds >> np.uint64(42)).astype(np.int64)

    def find(self, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place, owner) of every hit among the hashes of a text's word runs."""
        places = np.flatnonzero(self.maybe[self.slots(own)])
        low, high = (np.searchsorted(self.seeds, own[places], side) for side in ("left", "right"))
        counts = high - low
        at = np.repeat(low, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return np.repeat(places, counts), self.owners[at]


def most_score(item: np.ndarray, passage: np.ndarray) -> float:
    """No alignment of the two word lists scores more: every word that the other list lacks costs the penalty."""
    bounds = []
    for own, other in ((item, passage), (passage, item)):
        sums = np.concatenate([[0], np.cumsum(np.where(np.isin(own, other), 1, -PENALTY))])
        bounds.append(float((sums - np.minimum.accumulate(sums)).max()))
    return min(bounds)


class ItemBlock:
    """A block of items, with indexes of their seeds and of the items shorter than a seed."""

    def __init__(self, items: list[tuple[int | None, str]], least: float, enough: int):
        self.ids = [i for i, _ in items]
        self.words = [plain_words(np.frombuffer(text.encode(), dtype=np.uint8)) for _, text in items]
        sizes = np.array([len(w) for w in self.words])
        self.asked = np.minimum(least * sizes, enough)
        self.telling = [len(w) >= SEED or sum(map(str.isalnum, text)) >= TELLING for w, (_, text) in zip(self.words, items)]
        self.all_words, self.begin = np.concatenate(self.words), np.cumsum(sizes) - sizes
        long = np.flatnonzero(sizes >= SEED)
        self.seeds = self._index([seeds_of(self.words[k]) for k in long], long)
        self.short = {}
        for size in range(1, SEED):
            own = np.flatnonzero(sizes == size)
            if len(own):
                self.short[size] = self._index([runs_of(self.words[k], size) for k in own], own)

    @staticmethod
    def _index(runs: list[np.ndarray], owners: np.ndarray) -> SeedIndex:
        sizes = [len(r) for r in runs]
        return SeedIndex(np.concatenate(runs) if runs else np.empty(0, np.uint64), np.repeat(owners, sizes))

    def sharing_enough(self, found: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The found items of which the text has as many words as their score asks for; all others are no match."""
        near = np.unique(found)
        if not len(near):
            return near
        sizes = np.array([len(self.words[k]) for k in near])
        starts = np.cumsum(sizes) - sizes
        at = np.repeat(self.begin[near] - starts, sizes) + np.arange(sizes.sum())
        return near[np.add.reduceat(np.isin(self.all_words[at], words).astype(np.int64), starts) >= self.asked[near]]

    def matches(self, words: np.ndarray) -> Iterator[tuple[int, float, int]]:
        """(item number, score, end of the passage) of each item that the text holds."""
        for size, index in self.short.items():
            if len(words) >= size:
                places, found = index.find(runs_of(words, size))
                for k, first in zip(*np.unique(found, return_index=True)):
                    if self.telling[k] or len(words) == size:
                        yield k, 1.0, int(places[first]) + size
        if len(words) < SEED:
            return
        places, found = self.seeds.find(seeds_of(words))
        for k in self.sharing_enough(found, words):
            item, best = self.words[k], (0.0, 0)
            hits = places[found == k]
            for near in np.split(hits, np.flatnonzero(np.diff(hits) > 2 * len(item)) + 1):
                begin = max(0, near[0] - 2 * len(item))
                passage = words[begin : near[-1] + 2 * len(item)]
                if most_score(item, passage) >= self.asked[k]:
                    score, stop = align(item, passage)
                    best = max(best, (score, int(begin + stop)))
            if best[0] >= self.asked[k]:
                yield k, best[0] / len(item), best[1]


def _matches(texts: DataFrame, items: list[tuple[int | None, str]], least: float, enough: int) -> DataFrame:
    """Matches of one block of (id, text) items."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = ItemBlock(items, least, enough)
        for batch in slices(batches):
            out = [(row, block.ids[k], score, stop) for row, data in enumerate(utf8_rows(batch.column(1))) for k, score, stop in block.matches(plain_words(data))]
            columns = list(zip(*out)) or [(), (), (), ()]
            kinds = (pa.int32(), pa.int64(), pa.float64(), pa.int64())
            rows, *rest = (pa.array(c, t) for c, t in zip(columns, kinds))
            yield pa.record_batch([batch.column(0).take(rows), batch.column(2).take(rows), *rest], names=["_id", "text_hash", "item_id", "score", "stop"])

    return texts.select("_id", "_text", "text_hash").mapInArrow(search, MATCH)


def find_test_items(
    docs: DataFrame,
    items: DataFrame,
    least: float = 0.5,
    block: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    enough: int = 50,
) -> DataFrame:
    """(id, text_hash, item_id, score, stop) for each document and (item_id, text) item whose alignment reaches ``least`` or ``enough`` words.

    The score is the share of the item's words that the best passage matches,
    less penalties; ``enough`` holds for the same sum before it is divided by
    the item's length. ``stop`` is the passage's end, in words. ``block`` items
    at a time are held against all documents.
    """
    text = F.col(f"`{text_col}`").cast("string")
    texts = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("_id"), text.alias("_text"), F.hash(text).alias("text_hash"))
    asked = materialize(items.filter("text is not null").select("item_id", "text").distinct(), "test-items")
    blocks = -(-asked.count() // block)
    found = []
    for k in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").collect()
        found.append(_matches(texts, [(row["item_id"], row["text"]) for row in rows], least, enough))
    return reduce(DataFrame.union, found, docs.sparkSession.createDataFrame([], MATCH)).withColumnRenamed("_id", id_col)


def remove_test_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no test item, with all their columns, whatever their names."""
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    found = find_test_items(texts, items, id_col="id").select(F.col("id").alias("found_id"), "text_hash").distinct()
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(f"`{id_col}`").cast("bigint").alias("id"),
        F.hash(F.col(f"`{text_col}`").cast("string")).alias("hash"),
    )
    return rows.join(found, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("hash") == F.col("text_hash")), "left_anti").select("row.*")


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the alignment score."""
    found = find_test_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "item_id", "score", "stop")

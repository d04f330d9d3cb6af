"""Language identification by rank-order profiles of character n-grams.

A language's profile is the ranking of its most frequent letters, letter pairs
and letter triples. A document is ranked the same way and goes to the language
whose profile is nearest by out-of-place distance: the sum of how far each of the
document's n-grams stands from its place in the profile.

Defined cases: null texts and texts without a letter are ``und`` with score 0;
texts that share no n-gram with any profile go to the first language by name
with score 0; repeated rows count and are judged one by one; equal distances go to the first language by name; without any
learnable text everything is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercata.llm.arrays import slices

SPACE = 32

#: One row per language is broadcast up to this many languages.
BROADCAST_LANGUAGES = 50_000


@cache
def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def ngrams(text: str) -> np.ndarray:
    """All one to three letter runs of a text in lower case; a space marks where a word begins or ends."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.int64)
    points = np.where(letters()[points], points, SPACE)
    points = points[np.append(True, (points[1:] != SPACE) | (points[:-1] != SPACE))]
    gap = points == SPACE
    pairs = points[:-1] << 21 | points[1:]
    triples = points[:-2] << 42 | points[1:-1] << 21 | points[2:]
    return np.concatenate([points[~gap], pairs, triples[~gap[1:-1]]])


def ranked(grams: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, equals by code."""
    found, counts = np.unique(grams, return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(docs: DataFrame, size: int = 300, sample: int = 5_000, lang_col: str = "lang", text_col: str = "text") -> dict[str, list[int]]:
    """Profile of each language from at most about ``sample`` of its texts, chosen by hash."""
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).filter("lang is not null and text is not null")
    # Texts are chosen where they lie; only a table of very many languages would be too large to send there.
    share = known.groupBy("lang").agg((F.lit(sample) / F.count(F.lit(1))).alias("share"))
    few = share.limit(BROADCAST_LANGUAGES + 1).collect()
    if len(few) <= BROADCAST_LANGUAGES:
        share = F.broadcast(docs.sparkSession.createDataFrame(few, share.schema))
    chosen = known.join(share, "lang").filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share") * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts: dict[str, list[str]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                found, counts = np.unique(np.concatenate([ngrams(t) for t in own]), return_counts=True)
                yield pa.record_batch([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(counts)], names=["lang", "gram", "n"])

    counts = chosen.select("lang", "text").mapInArrow(count, "lang string, gram bigint, n bigint")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def language(text: Column, profiles: dict[str, list[int]], size: int = 300) -> Column:
    """Struct of the nearest language and its closeness, from 0 (nothing in common) to 1 (the same ranking)."""
    names = sorted(profiles)
    known = np.unique(np.concatenate([np.array(profiles[n], dtype=np.int64) for n in names])) if names else np.empty(0, np.int64)
    places = np.full((len(names), len(known) + 1), -1, dtype=np.int64)  # the last column stands for unknown n-grams
    for k, name in enumerate(names):
        places[k, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))

    def nearest(text: str | None) -> tuple[str, float]:
        own = ranked(ngrams(text), size) if text and names else ()
        if not len(own):
            return "und", 0.0
        at = np.searchsorted(known, own)
        at[known[np.minimum(at, len(known) - 1)] != own] = len(known)
        place = places[:, at]
        apart = np.where(place < 0, size, np.abs(place - np.arange(len(own)))).sum(axis=1)
        best = int(apart.argmin())
        return names[best], 1 - float(apart[best]) / (size * len(own))

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        found = [nearest(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], names=["lang", "score"]
        )

    return identify(text)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from all but the documents held out for tests."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    profiles = learn_profiles(docs.filter(F.crc32(F.col("doc_id").cast("string")) % 5 != 0))
    found = docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))

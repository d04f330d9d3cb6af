"""Toxicity scores from a sparse linear model over hashed words, word pairs and skip-grams.

The model is a logistic regression learned by FTRL-proximal: every coordinate
has its own learning rate, and an L1 penalty keeps weights at zero until the
evidence for them outgrows it. What remains is a few thousand weights at most,
small enough to travel with every scoring task.

Defined cases: a null or empty text has no feature and gets the score of the
model's bias; labels other than 0 and 1 are not learned from; without any
learnable row every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.arrays import MIX_A, MIX_B, mix, plain_words, slices, utf8_rows

#: Features are hashed to this many coordinates; the last one is the bias.
WIDTH = 1 << 20


def text_features(data: np.ndarray) -> np.ndarray:
    """Distinct coordinates of the words, adjacent pairs and pairs with one word between, in any letter case."""
    words = plain_words(data)
    pairs = mix(words[:-1] * MIX_A + words[1:])
    skips = mix(words[:-2] * MIX_B + words[2:])
    hashed = np.concatenate([words, pairs, skips]) % np.uint64(WIDTH - 1)
    return np.append(np.unique(hashed.astype(np.int64)), WIDTH - 1)


@dataclass
class Ftrl:
    """FTRL-proximal logistic regression over binary features."""

    alpha: float = 5.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.0

    def __post_init__(self) -> None:
        self.z, self.n = np.zeros(WIDTH), np.zeros(WIDTH)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, label: int) -> None:
        w, n = self.weights(at), self.n[at]
        error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        self.z[at] += error - (np.sqrt(n + error**2) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + error**2


def train(examples: DataFrame, sample: int = 15_000, passes: int = 6, text_col: str = "text", label_col: str = "label") -> dict[int, float]:
    """Nonzero weights learned from labelled texts.

    At most about ``sample`` rows, chosen by hash, are learned from, in one
    task; their features are made across the cluster beforehand. Scoring
    covers any number of texts.
    """
    usable = examples.filter(F.col(label_col).isin(0, 1)).select(
        F.col(label_col).cast("int").alias("label"), F.col(text_col).alias("text"), F.xxhash64(text_col, label_col).alias("order")
    )
    share = min(1.0, sample / max(1, usable.count()))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            made = [text_features(data).astype(np.int32) for data in utf8_rows(batch.column(1))]
            ends = np.cumsum([0, *map(len, made)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *made])))
            yield pa.record_batch([batch.column(0), batch.column(2), lists], names=["label", "order", "features"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(label, x) for b in batches for label, x in zip(b.column(0).to_pylist(), (v.values.to_numpy() for v in b.column(2)))]
        model = Ftrl()
        for _ in range(passes):
            for label, x in rows:
                model.learn(x, label)
        weights = model.weights(np.arange(WIDTH))
        at = np.flatnonzero(weights)
        yield pa.record_batch([pa.array(at), pa.array(weights[at])], names=["at", "weight"])

    chosen = usable.filter(F.pmod("order", F.lit(1_000_000)) < share * 1_000_000)
    ready = chosen.select("label", "text", "order").mapInArrow(features, "label int, order bigint, features array<int>")
    model = ready.repartition(1).sortWithinPartitions("order", "label").mapInArrow(learn, "at bigint, weight double")
    return {row["at"]: row["weight"] for row in model.collect()}


def toxicity_score(text: Column, weights: dict[int, float]) -> Column:
    """Chance that a text is toxic, between 0 and 1."""
    at, values = np.array(list(weights), dtype=np.int64), np.array(list(weights.values()))
    dense: list[np.ndarray] = []

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not dense:
            dense.append(np.zeros(WIDTH))
            dense[0][at] = values
        sums = np.array([dense[0][text_features(data)].sum() for data in utf8_rows(texts)])
        return pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))))

    return score(text)


def learned_part(doc_id: str, folds: int, left_out: int) -> Column:
    """Whether a document's label may be learned: its id's checksum leaves another remainder."""
    return F.crc32(F.col(doc_id).cast("string")) % folds != left_out


def train_on_labels(docs: DataFrame, labels: DataFrame, sample: int = 15_000) -> dict[int, float]:
    """Weights from the ``toxic`` labels of at most about ``sample`` documents, none of them held out for tests.

    The labels to learn from are chosen by hash before they meet the texts, so
    their number is bounded and they travel to the texts, which stay in place.
    """
    known = labels.filter(learned_part("doc_id", 3, 1) & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return train(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), sample)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    weights = train_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    held_out = F.coalesce(~learned_part("doc_id", 3, 1), F.lit(False))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))

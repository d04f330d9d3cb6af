"""Training corpus from raw documents: toxic texts, near copies, repeated passages and test items go, then sources are mixed.

Each stage takes the documents that the one before it kept, and is written as
Parquet before the next one reads it, so a lost executor never costs more than
the stage at hand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.decontamination import remove_test_items
from mercata.llm.mixing import mix_sources
from mercata.llm.simhash import keep_one_of_each
from mercata.llm.suffix_dedup import without_repeated_strings
from mercata.llm.toxicity import toxicity_score, train_on_labels
from mercata.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below 0.7."""
    weights = train_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.filter(toxicity_score(F.col("text"), weights) < 0.7)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: 3-word shingles, at most 2 differing bits."""
    return keep_one_of_each(docs, shingle=3, distance=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages of 50 words that an earlier document holds.

    Texts with long unbroken stretches, such as scripts without spaces and
    encoded data, have few words; they also lose strings of 400 bytes that an earlier one of them
    holds. Null texts become empty.
    """
    cut = materialize(without_repeated_strings(docs, length=50, unit="words"), "without-passages")
    unbroken = F.col("text").rlike(r"[^\x20\x09-\x0D]{200}")
    rest = without_repeated_strings(cut.filter(unbroken), length=400, unit="bytes")
    both = cut.filter(~unbroken).unionByName(rest)
    return both.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return remove_test_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with the number of ``copies`` to train on."""
    return mix_sources(docs).filter("copies > 0")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated strings", cut_repeated_passages),
    ("test items", drop_test_items),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

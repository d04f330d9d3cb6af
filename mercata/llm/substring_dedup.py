"""Removal of passages that an earlier document already holds, by seeds and extension.

Seeds are winnowed anchors: of every window of ``length`` words, the rarest
looking short run of words, chosen by hash. Documents meet where they share
a seed. A seed is extended both ways over every window that it stands for;
windows that an earlier document holds as well join into maximal repeats, which
are never shorter than ``length`` words. A seed shared by any number of
documents costs one row each, as every passage is held against its earliest
holder instead of against all others.

Defined cases: null and empty texts have no words; texts shorter than
``length`` words keep everything; rows with equal ids never remove words from
each other; a null id counts as the smallest; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.arrays import slices, utf8_rows, word_spans
from mercata.llm.repeats import anchored_stretches, beside, keyed, repeated_spans, span_rows
from mercata.session import materialize


def remove_repeated_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every word covered by ``length`` consecutive words that also stand in a document with a smaller id.

    Words are runs of characters other than ASCII white space. Returns the id,
    ``n_words``, ``repeats`` (the maximal removed runs, as word offsets) and
    ``kept`` (the remaining words, joined by single spaces).
    """
    texts = keyed(docs, id_col, text_col)
    seeds = materialize(anchored_stretches(texts, length, "words"), "seeds")
    spans = repeated_spans(texts, seeds, length, "words", earlier_only=True)

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows):
            kept, sizes, removed = [], [], []
            for data, runs in zip(utf8_rows(batch.column(1)), span_rows(batch.column(2))):
                starts, ends = word_spans(data)
                edges = [0, *runs.ravel().tolist(), len(starts)]
                parts = [data[starts[a] : ends[b - 1]].tobytes() for a, b in zip(edges[::2], edges[1::2]) if a < b]
                kept.append(b" ".join(b" ".join(parts).split()).decode())
                sizes.append(len(starts))
                removed.append([{"start": a, "stop": b} for a, b in runs.tolist()])
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array(np.array(sizes, dtype=np.int64)),
                    pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                    pa.array(kept, pa.string()),
                ],
                names=["_id", "n_words", "repeats", "kept"],
            )

    out = beside(texts, spans, "left").select("_id", "_text", "spans").mapInArrow(
        cut, "_id bigint, n_words bigint, repeats array<struct<start: bigint, stop: bigint>>, kept string"
    )
    return out.withColumnRenamed("_id", id_col)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of 50 words that an earlier one holds are cut."""
    out = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    removed = F.aggregate("repeats", F.lit(0).cast("bigint"), lambda n, r: n + r["stop"] - r["start"])
    return out.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))

"""Removal of long repeated strings, of bytes or of words, with a logarithmic family of suffix arrays.

Each batch of documents becomes a suffix array: a table of its sampled
suffixes, sorted by suffix key. Suffixes are sampled at content-defined anchors,
about one in 150 bytes, and every string of ``length`` bytes holds an anchor,
so no long match is missed. A new array is merge-scanned against each level of
the family to find the suffixes it shares with earlier batches; levels that
have taken in equally many batches are then merged, so ``n`` batches leave at most log2(n) levels
and each suffix is rewritten log2(n) times. Only suffixes that met another one
are extended to the exact strings of ``length`` bytes.

Defined cases: null and empty texts have no suffix and keep everything; a
text shorter than ``length`` is never cut; repeated rows are documents of
their own, so each is a copy of the other; input columns may have any names; an
empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mercata.llm.arrays import slices, utf8_rows, word_spans
from mercata.llm.repeats import anchored_stretches, beside, keyed, repeated_spans, span_rows
from mercata.session import materialize


class SuffixArrayFamily:
    """Suffix arrays of all batches added so far, as a few sorted levels of growing size."""

    def __init__(self, length: int, unit: str = "bytes"):
        self.length = length
        self.unit = unit
        self.levels: list[tuple[int, DataFrame]] = []
        self.shared: list[DataFrame] = []

    def add(self, docs: DataFrame) -> None:
        """Sort a batch's suffixes, merge-scan them against every level, and merge equal levels."""
        new = materialize(anchored_stretches(docs, self.length, self.unit).sortWithinPartitions("anchor"), "suffix-array")
        keys = new.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
        met = keys.filter("n > 1").select("anchor")
        for _, level in self.levels:
            met = met.union(level.select("anchor").distinct().join(keys, "anchor", "left_semi"))
        self.shared.append(materialize(met.distinct(), "shared-suffixes"))
        batches, equal = 1, [new]
        while self.levels and self.levels[-1][0] == batches:
            equal.append(self.levels.pop()[1])
            batches *= 2
        if len(equal) > 1:
            new = materialize(reduce(DataFrame.unionByName, equal).sortWithinPartitions("anchor"), "suffix-level")
        self.levels.append((batches, new))

    def suffixes(self) -> DataFrame:
        """All suffixes of the family."""
        return reduce(DataFrame.unionByName, [level for _, level in self.levels])

    def shared_keys(self) -> DataFrame:
        """The keys of suffixes that occur more than once in the family."""
        return reduce(DataFrame.union, self.shared).distinct()


def _cut(texts: DataFrame, length: int, batches: int, unit: str, keep_first: bool, whole_characters: bool) -> DataFrame:
    """(_id, _row, n_bytes, spans, kept) of keyed documents without their repeated strings."""
    family = SuffixArrayFamily(length, unit)
    for k in range(batches):
        family.add(texts.filter(F.pmod("_text_hash", F.lit(batches)) == k))
    spans = repeated_spans(texts, family.suffixes(), length, unit, earlier_only=keep_first, shared=family.shared_keys())

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows):
            kept, sizes, removed = [], [], []
            for data, runs in zip(utf8_rows(batch.column(1)), span_rows(batch.column(3))):
                if unit == "words" and len(runs):
                    starts, ends = word_spans(data)
                    runs = np.column_stack([starts[runs[:, 0]], ends[runs[:, 1] - 1]])
                edges = [0, *runs.ravel().tolist(), len(data)]
                left = [data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])]
                kept.append(b"".join(x.decode("utf-8", "ignore").encode() for x in left) if whole_characters else b"".join(left))
                sizes.append(len(data))
                removed.append([{"start": a, "stop": b} for a, b in runs.tolist()])
            yield pa.record_batch(
                [
                    batch.column(0),
                    batch.column(2),
                    pa.array(np.array(sizes, dtype=np.int64)),
                    pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                    pa.array(kept, pa.binary()),
                ],
                names=["_id", "_row", "n_bytes", "spans", "kept"],
            )

    joined = beside(texts, spans, "left").select("_id", "_text", "_row", "spans")
    made = StructType.fromDDL("n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary")
    return joined.mapInArrow(cut, StructType([*joined.select("_id", "_row").schema, *made]))


def remove_repeated_strings(
    docs: DataFrame,
    length: int = 400,
    batches: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: tuple[str, ...] = (),
    unit: str = "bytes",
    keep_first: bool = False,
) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts anywhere else in the corpus.

    Strings are judged on the texts as given and never cross documents. With
    ``unit="words"`` they are ``length`` consecutive words. With ``keep_first``, a string
    stays in the document with the smallest id that holds it. Returns the id,
    ``carry`` columns, ``n_bytes``, ``spans`` (the maximal removed runs, as byte offsets) and ``kept`` (the remaining bytes).
    """
    out = _cut(keyed(docs, id_col, text_col, carry), length, batches, unit, keep_first, whole_characters=False)
    return out.select(F.col("_id").alias(id_col), *[F.col(f"_row.`{c}`") for c in carry], "n_bytes", "spans", "kept")


def without_repeated_strings(
    docs: DataFrame, length: int = 50, batches: int = 4, id_col: str = "doc_id", text_col: str = "text", unit: str = "words"
) -> DataFrame:
    """The documents with all their columns, and texts without the strings that a document with a smaller id holds.

    What is left of a text keeps its line breaks and spaces; parts of characters are dropped, and null texts become empty.
    """
    others = tuple(c for c in docs.columns if c != text_col)
    out = _cut(keyed(docs, id_col, text_col, others), length, batches, unit, keep_first=True, whole_characters=True)
    text = F.col("kept").cast("string").alias(text_col)
    return out.select(*[text if c == text_col else F.col(f"_row.`{c}`") for c in docs.columns])


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once repeated strings of 400 bytes are cut."""
    out = remove_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"))
    return out.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("bigint").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

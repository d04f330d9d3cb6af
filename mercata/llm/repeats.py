"""Exact search for long repeated windows over a whole corpus, without comparing documents in pairs.

A window is ``window`` consecutive units (bytes or words) of one document.
``anchored_stretches`` cuts every document into stretches of windows that share
an anchor; equal windows always meet under equal anchors. Stretches with equal
content are settled by counting alone, which takes care of copies in any
number. Only stretches whose anchor occurs with different surroundings (the
rims of a shared passage, or edited copies) need their windows compared; their
text is fetched, and each anchor's stretches are compared in one task, or
window by window across all tasks once an anchor has more than ``group_limit``
of them. Both ways are exact and linear in the number of windows.

Rows are told apart by id and text, so a repeated id with another text is
another document, and a null id counts as the smallest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.llm.arrays import flat, slices, stretches, utf8_rows, window_hashes, word_hashes, word_spans
from mercata.session import materialize

KEY = ["_id", "_text_hash"]

#: Bytes or words of an anchor; shorter than any useful window, long enough to be rare.
GRAM = {"bytes": 32, "words": 6}


def keyed(docs: DataFrame, id_col: str, text_col: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """(_id, _text_hash, _text, _row) of each document; ``_row`` holds the columns to carry along."""
    row = F.struct(*[F.col(f"`{c}`") for c in carry]) if carry else F.lit(None).cast("boolean")
    text = F.col(f"`{text_col}`").cast("string")
    return docs.select(
        F.col(f"`{id_col}`").cast("bigint").alias("_id"), F.hash(text).alias("_text_hash"), text.alias("_text"), row.alias("_row")
    )


def units(data: np.ndarray, unit: str) -> np.ndarray:
    """The text as comparable numbers: one per byte or per word."""
    return data.astype(np.uint64) + np.uint64(1) if unit == "bytes" else word_hashes(data, *word_spans(data))


def anchored_stretches(docs: DataFrame, window: int, unit: str) -> DataFrame:
    """(_id, _text_hash, anchor, digest, first, last) of every stretch of the keyed documents."""
    gram = min(GRAM[unit], window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, rows = [], []
            for i, data in enumerate(utf8_rows(batch.column(2))):
                if len(data) >= window:
                    for part in stretches(units(data, unit), window, gram):
                        found.append(part)
                        rows.append(np.full(len(part[0]), i, dtype=np.int32))
            parts = list(zip(*found)) or [[], [], [], []]
            owner = pa.array(flat(rows, np.int32))
            yield pa.record_batch(
                [
                    batch.column(0).take(owner),
                    batch.column(1).take(owner),
                    *[pa.array(flat(list(p), t)) for p, t in zip(parts, (np.int64, np.int64, np.int32, np.int32))],
                ],
                names=["_id", "_text_hash", "anchor", "digest", "first", "last"],
            )

    return docs.select("_id", "_text_hash", "_text").mapInArrow(
        cut, "_id bigint, _text_hash int, anchor bigint, digest bigint, first int, last int"
    )


def repeated_spans(
    docs: DataFrame,
    places: DataFrame,
    window: int,
    unit: str,
    earlier_only: bool,
    group_limit: int = 20_000,
    shared: DataFrame | None = None,
) -> DataFrame:
    """(_id, _text_hash, spans) of the units covered by repeated windows; spans may touch and overlap.

    ``places`` are the stretches to judge, at least all whose anchor occurs
    more than once; ``shared`` names these anchors if they are known. A window is repeated if it also starts anywhere else, or,
    with ``earlier_only``, in a document with a smaller id.
    """
    here = F.struct("_id", "_text_hash", "first", "last")
    contents = places.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("n"), F.min(here).alias("least"))
    # Stretches meet by anchor only once equal ones are counted together, so a common anchor is no hot key.
    contents = contents if shared is None else contents.join(shared, "anchor", "left_semi")
    variants = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("uses")).filter("uses > 1")
    if earlier_only:
        whole, witness = ~F.col("_id").eqNullSafe(F.col("least._id")), F.col("_id").eqNullSafe(F.col("least._id"))
    else:
        whole, witness = F.col("n") > 1, here == F.col("least")
    contested = F.col("variants") > 1
    judged = materialize(
        places.join(contents.join(variants, "anchor"), ["anchor", "digest"])
        .select(*KEY, "anchor", "first", "last", "variants", whole.alias("whole"), (contested & witness).alias("open"))
        .filter("whole or open"),
        "stretches",
    )
    wanted = judged.filter("open").groupBy(*KEY).agg(F.collect_list(F.struct("first", "last", "anchor", "variants")).alias("wanted"))
    pieces = _pieces(beside(docs, wanted).select(*KEY, "_text", "wanted"), window, unit)
    near = _compare(pieces.filter(F.col("variants") <= group_limit), window, unit, earlier_only)
    far = _compare_widely(pieces.filter(F.col("variants") > group_limit), window, unit, earlier_only)
    settled = judged.filter("whole").select(*KEY, F.col("first").alias("start"), (F.col("last") + window).alias("stop"))
    return settled.unionByName(near).unionByName(far).groupBy(*KEY).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def beside(docs: DataFrame, lists: DataFrame, how: str = "inner") -> DataFrame:
    """Documents with their row of ``lists``; the texts are dealt by key, and not sorted."""
    lists = lists.withColumnsRenamed({c: f"{c}_of" for c in KEY}).hint("shuffle_hash")
    same: Column = F.col("_id").eqNullSafe(F.col("_id_of")) & (F.col("_text_hash") == F.col("_text_hash_of"))
    return docs.join(lists, same, how).drop("_id_of", "_text_hash_of")


def _pieces(docs: DataFrame, window: int, unit: str) -> DataFrame:
    """The units of each wanted stretch, as bytes."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            wanted = batch.column(3)
            inner, ends = wanted.flatten(), np.diff(wanted.offsets.to_numpy())
            first, last = (inner.field(k).to_numpy() for k in (0, 1))
            out, at = [], 0
            for data, n in zip(utf8_rows(batch.column(2)), ends):
                values = data if unit == "bytes" else units(data, unit)
                for a, b in zip(first[at : at + n], last[at : at + n]):
                    out.append(values[a : b + window].tobytes())
                at += n
            owner = pa.array(np.repeat(np.arange(len(ends), dtype=np.int32), ends))
            yield pa.record_batch(
                [batch.column(0).take(owner), batch.column(1).take(owner), *[inner.field(k) for k in range(4)], pa.array(out, pa.binary())],
                names=["_id", "_text_hash", "first", "last", "anchor", "variants", "piece"],
            )

    return docs.mapInArrow(fetch, "_id bigint, _text_hash int, first int, last int, anchor bigint, variants bigint, piece binary")


def _piece_windows(pieces: pa.Array, window: int, unit: str) -> list[np.ndarray]:
    """Hashes of all windows of each piece."""
    out = []
    for piece in pieces:
        data = np.frombuffer(piece.as_buffer(), dtype=np.uint8 if unit == "bytes" else np.uint64)
        values = data.astype(np.uint64) + np.uint64(1) if unit == "bytes" else data
        out.append(window_hashes(values, 0, len(values) - window, window))
    return out


def _compare(pieces: DataFrame, window: int, unit: str, earlier_only: bool) -> DataFrame:
    """Spans of repeated windows, where all pieces of an anchor fit one task."""

    def spans(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        hashes = _piece_windows(table["piece"].chunk(0), window, unit)
        sizes = np.array([len(h) for h in hashes])
        owner, start = np.repeat(np.arange(len(sizes)), sizes), np.concatenate([np.arange(n) for n in sizes])
        _, group, count = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        if earlier_only:
            ids = table["_id"].fill_null(np.iinfo(np.int64).min).to_numpy()[owner]
            least = np.full(len(count), np.iinfo(np.int64).max)
            np.minimum.at(least, group, ids)
            hit = least[group] < ids
        else:
            hit = count[group] > 1
        owner, start = owner[hit], start[hit]
        new = np.ones(len(owner), dtype=bool)
        new[1:] = (np.diff(owner) != 0) | (np.diff(start) != 1)
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(owner))[: len(begin)] - 1
        first = table["first"].to_numpy()[owner[begin]]
        rows = pa.array(owner[begin])
        return pa.record_batch(
            [
                table["_id"].chunk(0).take(rows),
                table["_text_hash"].chunk(0).take(rows),
                pa.array((first + start[begin]).astype(np.int32)),
                pa.array((first + start[end] + window).astype(np.int32)),
            ],
            names=["_id", "_text_hash", "start", "stop"],
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in slices(batches):
            if not batch.num_rows:
                continue
            anchors = batch.column(2).to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on in the next batch
            if cut or (held and held[-1].column(2)[-1].as_py() != anchors[0]):
                before = [*held, batch.slice(0, cut)] if cut else held
                yield spans(pa.Table.from_batches(before))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield spans(pa.Table.from_batches(held))

    return (
        pieces.select("_id", "_text_hash", "anchor", "first", "piece")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(compare, "_id bigint, _text_hash int, start int, stop int")
    )


def _compare_widely(pieces: DataFrame, window: int, unit: str, earlier_only: bool) -> DataFrame:
    """The same for anchors with any number of pieces: one row per window, counted across all tasks."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            if not batch.num_rows:
                continue
            hashes = _piece_windows(batch.column(4), window, unit)
            sizes = np.array([len(h) for h in hashes])
            owner = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            start = np.repeat(batch.column(3).to_numpy(), sizes) + np.concatenate([np.arange(n) for n in sizes])
            yield pa.record_batch(
                [*[batch.column(k).take(owner) for k in range(3)], pa.array(start.astype(np.int32)), pa.array(flat(hashes, np.int64))],
                names=["_id", "_text_hash", "anchor", "start", "hash"],
            )

    windows = pieces.select("_id", "_text_hash", "anchor", "first", "piece").mapInArrow(
        explode, "_id bigint, _text_hash int, anchor bigint, start int, hash bigint"
    )
    order = F.coalesce("_id", F.lit(-(2**63)))
    met = windows.groupBy("anchor", "hash").agg(F.count(F.lit(1)).alias("n"), F.min(order).alias("least"), F.max(order).alias("most"))
    met = met.filter("least < most" if earlier_only else "n > 1").drop("n", "most")
    hits = windows.join(met, ["anchor", "hash"])
    hits = hits.filter(order > F.col("least")) if earlier_only else hits
    return hits.select(*KEY, "start", (F.col("start") + window).alias("stop"))


def covered(spans: list[tuple[int, int]] | np.ndarray) -> np.ndarray:
    """Sorted, disjoint spans with the same union; touching spans become one."""
    spans = np.asarray(spans, dtype=np.int64).reshape(-1, 2)
    if not len(spans):
        return spans
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.append(True, spans[1:, 0] > reach[:-1]))
    return np.column_stack([spans[new, 0], reach[np.append(new[1:], len(spans)) - 1]])


def span_rows(column: pa.Array) -> Iterator[np.ndarray]:
    """The covered spans of each row of an Arrow list of (start, stop); null counts as none."""
    inner = column.flatten()
    pairs = np.column_stack([inner.field(0).to_numpy(), inner.field(1).to_numpy()])
    sizes = np.diff(column.offsets.to_numpy())
    missing, at = column.is_null().to_numpy(zero_copy_only=False), 0
    for size, none in zip(sizes, missing):
        n = 0 if none else size
        yield covered(pairs[at : at + n])
        at += n

"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

Vectors are rounded down to whole numbers, so scores are exact and ties are real
ties. Scores come from Kronecker-packed products: the components of several candidates are
shifted above zero and written side by side into fields of one wide number.
One product with an anchor's component then multiplies all of them, the sum over all components
holds one whole score per field, and no field ever spills into the next. The wide numbers are the whole
numbers that doubles hold exactly, up to 2**53, which matrix products handle fast;
vectors whose scores don't fit use integers of any width in the same way.

Anchors travel to the candidates in passes of bounded size; each task keeps only its best
rows for every anchor, so neither candidates nor scores are shuffled. A first
pass finds an anchor's positives, a second one their negatives.

Defined cases: rows take no part if their id, label or vector is null, if a component is null
or not finite, or if their score with themselves reaches ``SCORE_LIMIT``; shorter
vectors count as if filled up with zeros; rows with equal ids are rows of their own, but never
each other's positive; a positive without a fitting negative gives no row; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Doubles hold whole numbers exactly up to this many bits.
EXACT_BITS = 53

#: Candidates scored at once (a power of two), and anchors scored at once against them.
CANDIDATES, ANCHORS = 2_048, 512

#: Components of all anchors of one pass, which bounds what is sent to every task, and scores that one task computes.
PASS_COMPONENTS, TASK_SCORES = 4_000_000, 2_000_000_000

#: Scores stay below this, so that a score and a candidate's number fit one 64-bit value.
SCORE_LIMIT = 2.0**51

NOWHERE = -(2**63) + 1

FOUND = "pair bigint, anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"


def whole_rows(column: pa.Array, scale: int, width: int = 0) -> np.ndarray:
    """A matrix of ``floor(scale * x)``, one row per vector, filled up with zeros to equal length."""
    sizes = np.diff(column.offsets.to_numpy())
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    out = np.zeros((len(sizes), max(int(sizes.max(initial=0)), width)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def packed_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of all anchors (rows) with all candidates (columns)."""
    low_a, low_c = anchors.min(initial=0), candidates.min(initial=0)
    most = anchors.shape[1] * int(anchors.max(initial=0) - low_a) * int(candidates.max(initial=0) - low_c)
    bits = max(most.bit_length(), 1)
    fields = EXACT_BITS // bits
    kind = np.float64 if fields else object
    fields = fields or 4
    raised, places = (anchors - low_a).astype(kind), (candidates - low_c).astype(kind)
    if kind is object:
        raised, places = np.frompyfunc(int, 1, 1)(raised), np.frompyfunc(int, 1, 1)(places)
    columns = -(-len(places) // fields)
    packed = np.zeros((columns, places.shape[1]), dtype=kind)
    for k in range(fields):
        part = places[k * columns : (k + 1) * columns]
        packed[: len(part)] += part * (1 << (k * bits))
    sums = raised @ packed.T
    sums = sums.astype(np.int64) if kind is np.float64 else sums
    scores = np.concatenate([(sums >> (k * bits)) & ((1 << bits) - 1) for k in range(fields)], axis=1)[:, : len(places)]
    # (a - low_a)(c - low_c) = ac - low_a c - low_c a + low_a low_c, summed over all components
    of_a, of_c = (m.astype(np.int64).sum(axis=1).astype(sums.dtype) for m in (anchors, candidates))
    low_a, low_c = int(low_a), int(low_c)
    return (scores + low_c * of_a[:, None] + low_a * of_c[None, :] - anchors.shape[1] * low_a * low_c).astype(np.int64)


@dataclass
class Best:
    """The best ``(score, id)`` so far in each row: higher scores first, ties by smaller id."""

    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def none(cls, rows: int, size: int) -> Best:
        return cls(np.full((rows, size), NOWHERE), np.full((rows, size), np.iinfo(np.int64).max))

    def take(self, scores: np.ndarray, ids: np.ndarray) -> None:
        size = self.scores.shape[1]
        scores, ids = np.concatenate([self.scores, scores], axis=1), np.concatenate([self.ids, ids], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, :size]
        self.scores, self.ids = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def ranked(scores: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Each row's allowed scores in ascending order, each joined with its column's number; equal scores by falling number."""
    columns = np.arange(CANDIDATES - 1, CANDIDATES - 1 - scores.shape[1], -1)
    keys = np.where(allowed, scores * CANDIDATES + columns, NOWHERE)
    keys.sort(axis=1)
    return keys


def best_below(keys: np.ndarray, stop: np.ndarray, size: int, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the last ``size`` entries before ``stop`` in each row of ``keys``, best first."""
    at = stop[:, None] - 1 - np.arange(size)
    near = np.where(at >= 0, np.take_along_axis(keys, np.maximum(at, 0), 1), NOWHERE)
    column = np.where(near == NOWHERE, 0, CANDIDATES - 1 - near % CANDIDATES)
    return np.where(near == NOWHERE, NOWHERE, near // CANDIDATES), ids[column]


@dataclass
class AnchorPass:
    """The anchors of one pass, the number of the first of them and, once known, their positives."""

    first: int
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    positives: np.ndarray | None = None
    positive_ids: np.ndarray | None = None

    def blocks(self) -> Iterator[slice]:
        for at in range(0, len(self.ids), ANCHORS):
            yield slice(at, at + ANCHORS)


def candidate_blocks(batches: Iterator[pa.RecordBatch], scale: int, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, CANDIDATES):
            part = batch.slice(at, CANDIDATES)
            by_id = np.argsort(part.column(0).to_numpy(), kind="stable")
            yield part.column(0).to_numpy()[by_id], part.column(1).to_numpy()[by_id], whole_rows(part.column(2), scale, width)[by_id]


def widened(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))


def best_positives(anchors: AnchorPass, scale: int, size: int):
    """For ``mapInArrow``: each task's best rows of the anchor's own label, by the anchor's number."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {s.start: Best.none(len(anchors.ids[s]), size) for s in anchors.blocks()}
        for ids, labels, vectors in candidate_blocks(batches, scale, anchors.vectors.shape[1]):
            for block in anchors.blocks():
                for label in np.unique(anchors.labels[block]):
                    rows, own = np.flatnonzero(anchors.labels[block] == label), labels == label
                    if own.any():
                        scores = packed_scores(widened(anchors.vectors[block][rows], vectors.shape[1]), vectors[own])
                        allowed = anchors.ids[block][rows][:, None] != ids[own][None, :]
                        part = Best(best[block.start].scores[rows], best[block.start].ids[rows])
                        part.take(*best_below(ranked(scores, allowed), np.full(len(rows), scores.shape[1]), size, ids[own]))
                        best[block.start].scores[rows], best[block.start].ids[rows] = part.scores, part.ids
        for start, part in best.items():
            row, col = np.nonzero(part.scores != NOWHERE)
            yield pa.record_batch(
                [pa.array((start + row).astype(np.int64)), pa.array(part.ids[row, col]), pa.array(part.scores[row, col])],
                names=["anchor", "positive_id", "positive_score"],
            )

    return search


def best_negatives(anchors: AnchorPass, scale: int, size: int, low: int, high: int):
    """For ``mapInArrow``: each task's best rows of other labels within reach of each positive."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = anchors.positives.shape[1]
        best = {(s.start, k): Best.none(len(anchors.ids[s]), size) for s in anchors.blocks() for k in range(most)}
        for ids, labels, vectors in candidate_blocks(batches, scale, anchors.vectors.shape[1]):
            for block in anchors.blocks():
                scores = packed_scores(widened(anchors.vectors[block], vectors.shape[1]), vectors)
                keys = ranked(scores, anchors.labels[block][:, None] != labels[None, :])
                for k in range(most):
                    # Whole scores between low and high hundredths of the positive's score; without a positive, none.
                    known = anchors.positives[block, k] != NOWHERE
                    goal = np.where(known, anchors.positives[block, k], 0)
                    floor, ceiling = -(-low * goal // 100), high * goal // 100
                    near, near_ids = best_below(keys, (keys < (ceiling[:, None] + 1) * CANDIDATES).sum(axis=1), size, ids)
                    near = np.where(known[:, None] & (near >= floor[:, None]), near, NOWHERE)
                    if (near != NOWHERE).any():
                        best[block.start, k].take(near, near_ids)
        for (start, k), part in best.items():
            row, col = np.nonzero(part.scores != NOWHERE)
            yield pa.record_batch(
                [
                    pa.array((anchors.first + start + row) * most + k),
                    pa.array(anchors.ids[start + row]),
                    pa.array(anchors.positive_ids[start + row, k]),
                    pa.array(anchors.positives[start + row, k]),
                    pa.array(part.ids[row, col]),
                    pa.array(part.scores[row, col]),
                ],
                names=["pair", "anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"],
            )

    return search


def usable(vectors: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, label, vector) of the rows that take part."""
    rows = vectors.select(
        F.col(f"`{id_col}`").cast("bigint").alias("id"),
        F.col(f"`{label_col}`").cast("bigint").alias("label"),
        F.col(f"`{vector_col}`").cast("array<double>").alias("vector"),
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + (F.abs(x) * scale + 1) * (F.abs(x) * scale + 1))
    return rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & (square < SCORE_LIMIT))


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``negatives`` best rows of another label for each anchor and each of its ``positives`` best rows of its own label.

    A row's score is the inner product of its vector, times ``scale`` and rounded
    down, with the anchor's. Negatives score between ``low`` and ``high`` per cent of the positive;
    ranks count from 1 by score, then id. ``is_anchor`` is a condition on the input columns.
    """
    rows = usable(vectors, id_col, label_col, vector_col, scale)
    chosen = usable(vectors.filter(is_anchor), id_col, label_col, vector_col, scale)
    n_rows = rows.count()
    n_anchors, width = chosen.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    passes = max(-(-n_anchors * max(width, 1) // PASS_COMPONENTS), 1)
    tasks = max(n_rows * n_anchors // passes // TASK_SCORES, 2 * vectors.sparkSession.sparkContext.defaultParallelism)
    rows = rows.coalesce(tasks)
    found, before = vectors.sparkSession.createDataFrame([], FOUND), 0
    for turn in range(passes):
        own = chosen.filter(F.pmod(F.xxhash64("id", "vector"), F.lit(passes)) == turn).toArrow().combine_chunks()
        if own.num_rows:
            anchors = AnchorPass(before, own["id"].to_numpy(), own["label"].to_numpy(), whole_rows(own["vector"].chunk(0), scale))
            _find_positives(rows, anchors, scale, positives)
            found = found.unionByName(rows.mapInArrow(best_negatives(anchors, scale, negatives, low, high), FOUND))
            before += own.num_rows
    order = Window.partitionBy("pair").orderBy(F.desc("negative_score"), "negative_id")
    ranked_rows = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
    return ranked_rows.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _find_positives(rows: DataFrame, anchors: AnchorPass, scale: int, size: int) -> None:
    """Fill in the positives of a pass, at most ``size`` per anchor."""
    near = rows.mapInArrow(best_positives(anchors, scale, size), "anchor bigint, positive_id bigint, positive_score bigint")
    order = Window.partitionBy("anchor").orderBy(F.desc("positive_score"), "positive_id")
    best = near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size).toArrow()
    anchors.positives = np.full((len(anchors.ids), size), NOWHERE)
    anchors.positive_ids = np.zeros((len(anchors.ids), size), dtype=np.int64)
    at = best["anchor"].to_numpy(), best["rank"].to_numpy() - 1
    anchors.positives[at], anchors.positive_ids[at] = best["positive_score"].to_numpy(), best["positive_id"].to_numpy()

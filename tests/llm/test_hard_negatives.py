"""Hard negatives against brute force over vectors that the tests make up."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercata.llm import hard_negatives
from mercata.llm.hard_negatives import mine_hard_negatives, packed_scores

SCHEMA = "vec_id bigint, embedding array<float>, label int, rank string"


@pytest.mark.parametrize("size", [1, 300, 2**20, 2**24])
def test_packed_scores_are_exact(size):
    rng = np.random.default_rng(size)
    a, c = rng.integers(-size, size + 1, (5, 16)), rng.integers(-size, size // 2 + 1, (23, 16))
    assert (packed_scores(a.astype(float), c.astype(float)) == a @ c.T).all()


def made_up_vectors(seed: int, n: int) -> list[tuple]:
    """Coarse vectors, so that many scores are equal, and odd rows."""
    rng = random.Random(seed)
    rows = [(i, [rng.randint(-3, 6) / 8 + 0.001 for _ in range(4)], rng.choice([0, 0, 1, 2]), "own") for i in range(n)]
    rows += [
        (None, [1.0, 1.0], 1, None),
        (n + 1, None, 1, None),
        (n + 2, [1.0, None], 1, None),
        (n + 3, [1.0, math.nan], 0, None),
        (n + 4, [math.inf], 0, None),
        (n + 5, [1.0], None, None),
        (n + 6, [1e30, 0.0], 0, None),
        (n + 7, [], 0, None),
        (n + 8, [0.5, 0.5], 2, None),
    ]
    return rows


def brute(rows: list[tuple], step: int) -> set[tuple]:
    valid = []
    for i, v, label, _ in rows:
        if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) and abs(x) < 1e6 for x in v):
            valid.append((i, [math.floor(256 * float(np.float32(x))) for x in v], label))
    out = set()
    for a, va, la in valid:
        if a % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, label) for i, v, label in valid)
        for goal, p, _ in [s for s in scored if s[2] == la and s[1] != a][:5]:
            near = [s for s in scored if s[2] != la and 30 * -goal <= 100 * -s[0] <= 90 * -goal][:10]
            out |= {(a, p, k, i, -goal, -score) for k, (score, i, _) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("small_blocks", [False, True])
def test_equal_to_brute_force(spark, monkeypatch, small_blocks):
    if small_blocks:  # several passes, and several blocks in each task
        monkeypatch.setattr(hard_negatives, "PASS_COMPONENTS", 60)
        monkeypatch.setattr(hard_negatives, "ANCHORS", 3)
    rows = made_up_vectors(2, 260)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = [tuple(r) for r in mine_hard_negatives(vectors, F.col("vec_id") % 7 == 0).collect()]
    assert len(got) == len(set(got)) > 500
    assert set(got) == brute(rows, 7)


def test_tables_without_rows_or_anchors(spark):
    vectors = spark.createDataFrame(made_up_vectors(1, 9), SCHEMA)
    assert mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(vectors, F.lit(False)).count() == 0


def test_repeated_rows_are_anchors_of_their_own(spark):
    rows = [(0, [1.0], 0, None), (0, [1.0], 0, None), (1, [1.0], 0, None), (2, [0.5], 1, None), (3, [0.75], 1, None)]
    got = sorted(tuple(r)[:4] for r in mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect())
    assert got == [(0, 1, 1, 3)] * 2 + [(0, 1, 2, 2)] * 2

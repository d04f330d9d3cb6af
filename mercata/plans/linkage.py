"""Finding the same people in two lists that share no id, despite typos.

Pairs worth comparing agree on all columns of a block up to one typo each: two
spellings one typo apart become equal once at most one letter is left out of
each. How much an agreement says is learned from the pairs themselves, without
known links: two kinds of pairs are assumed, and expectation maximisation finds how
often each kind agrees on each column.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.session import materialize

#: Levels of agreement: unknown (a value is missing), different, one or two letters apart, equal.
UNKNOWN, DIFFERENT, NEAR, EQUAL = -1, 0, 1, 2

TYPED = ("first_name", "last_name", "email")
CHOSEN = ("country", "city")
BLOCKS = (("country", "first_name", "last_name"), ("email",))


def spellings(c: Column) -> Column:
    """The text itself and the text without each one of its letters; null for missing or empty text."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(c)), lambda i: F.concat(F.substring(c, F.lit(1), i - 1), F.substring(c, i + 1, F.length(c))))
    return F.when(F.length(c) > 0, F.array_distinct(F.concat(F.array(c), shorter)))


def combined(keys: Column, options: Column) -> Column:
    """Every key continued by every option; null if there are no options."""
    return F.flatten(F.transform(keys, lambda k: F.transform(options, lambda o: F.concat(k, F.lit("\n"), o))))


def block_keys(typed: Sequence[str], blocks: Sequence[Sequence[str]]) -> Column:
    """All keys of a record, as hashes. A record has no key in a block of which it lacks a column."""
    found = []
    for number, columns in enumerate(blocks):
        keys = F.array(F.lit(str(number)))
        for c in columns:
            options = spellings(F.col(c)) if c in typed else F.when(F.col(c).isNotNull(), F.array(c))
            keys = combined(keys, options)
        found.append(F.coalesce(F.transform(keys, lambda k: F.xxhash64(k)), F.array().cast("array<bigint>")))
    return F.array_distinct(F.concat(*found))


def compared(pairs: DataFrame, left: DataFrame, right: DataFrame, typed: Sequence[str], chosen: Sequence[str]) -> DataFrame:
    """Add ``levels``, the agreement on each column, and ``edits``, the letters that differ in all of them."""
    levels, edits = [], F.lit(0)
    for c in (*typed, *chosen):
        a, b = F.col(f"l.{c}"), F.col(f"r.{c}")
        level = F.when(a.isNull() | b.isNull(), UNKNOWN).when(a == b, EQUAL)
        if c in typed:
            level = level.when(F.levenshtein(a, b, 2) >= 0, NEAR)
            edits = edits + F.coalesce(F.levenshtein(a, b), F.lit(0))
        levels.append(level.otherwise(DIFFERENT))
    both = pairs.join(left.select("a", F.struct(*typed, *chosen).alias("l")), "a").join(right.select("b", F.struct(*typed, *chosen).alias("r")), "b")
    return both.select("a", "b", F.array(*levels).alias("levels"), edits.alias("edits"))


def match_probabilities(levels: np.ndarray, weights: np.ndarray, expected: float, rounds: int = 100) -> np.ndarray:
    """For each pattern of agreement, the probability that such a pair is the same person.

    ``weights`` says how many pairs show each pattern, and ``expected`` how many
    links to start from. Half a pair is added to every count, so nothing ever becomes impossible.
    """
    seen = np.stack([levels == level for level in (DIFFERENT, NEAR, EQUAL)], axis=2)
    total = weights.sum()
    share = min(expected / total, 0.5)
    same = np.tile([0.05, 0.45, 0.5], (levels.shape[1], 1))
    other = (weights[:, None, None] * seen).sum(axis=0) + 0.5
    other /= other.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        odds = np.log(share) - np.log1p(-share) + (seen * (np.log(same) - np.log(other))).sum(axis=(1, 2))
        linked = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        share = float(np.clip((weights * linked).sum() / total, 1e-15, 0.5))
        same = ((weights * linked)[:, None, None] * seen).sum(axis=0) + 0.5
        other = ((weights * (1 - linked))[:, None, None] * seen).sum(axis=0) + 0.5
        same, other = same / same.sum(axis=1, keepdims=True), other / other.sum(axis=1, keepdims=True)
    return linked


def one_to_one(pairs: DataFrame) -> DataFrame:
    """Pairs of which each side prefers the other to all that are still free, best first.

    ``pairs`` has ``a``, ``b``, ``probability`` and ``edits``. All pairs that are the best of both their
    sides are taken at once, so a few rounds are enough; ties are broken by a hash.
    """
    order = F.struct("probability", (-F.col("edits")).alias("closeness"), F.xxhash64("a", "b").alias("tie"), "a", "b")
    free, taken = materialize(pairs.select("a", "b", order.alias("order")), "link-candidates"), None
    while not free.isEmpty():
        best = [free.groupBy(side).agg(F.max("order").alias("order")).select("order.*") for side in ("a", "b")]
        chosen = materialize(best[0].join(best[1].select("a", "b"), ["a", "b"]).select("a", "b", "probability"), "links")
        taken = chosen if taken is None else taken.unionByName(chosen)
        free = materialize(free.join(chosen.select("a"), "a", "left_anti").join(chosen.select("b"), "b", "left_anti"), "link-candidates")
    return pairs.select("a", "b", "probability").limit(0) if taken is None else taken


def link_records(
    left: DataFrame,
    right: DataFrame,
    left_id: str,
    right_id: str,
    typed: Sequence[str] = TYPED,
    chosen: Sequence[str] = CHOSEN,
    blocks: Sequence[Sequence[str]] = BLOCKS,
    threshold: float = 0.5,
    sample_pairs: int = 200_000,
) -> DataFrame:
    """(left id, right id, match_probability) of linked records, each at most once.

    ``typed`` columns may hold typos, ``chosen`` ones are equal or not. All
    pairs that share a block are compared. What pairs outside blocks look like is
    learned from about ``sample_pairs`` of them, or all if there are fewer.
    """
    def prepared(rows: DataFrame, key: str, name: str) -> DataFrame:
        return materialize(rows.select(F.col(key).alias(name), *[F.lower(F.trim(c)).alias(c) for c in (*typed, *chosen)]), "link-records")

    a, b = prepared(left, left_id, "a"), prepared(right, right_id, "b")
    all_pairs = a.count() * b.count()
    keyed = [side.select(name, F.explode(block_keys(typed, blocks)).alias("key")) for side, name in ((a, "a"), (b, "b"))]
    pairs = keyed[0].join(keyed[1], "key").select("a", "b").distinct()
    near = materialize(compared(pairs, a, b, typed, chosen), "link-pairs")
    buckets = max(1, all_pairs // sample_pairs)
    placed = [side.select(name, F.pmod(F.xxhash64(name), F.lit(buckets)).alias("bucket")) for side, name in ((a, "a"), (b, "b"))]
    apart = placed[0].join(placed[1], "bucket").select("a", "b").join(near.select("a", "b"), ["a", "b"], "left_anti")
    # At most four levels for each column, whatever the number of pairs.
    patterns = [rows.groupBy("levels").count().collect() for rows in (near, compared(apart, a, b, typed, chosen))]
    if not patterns[0]:
        return near.select(F.col("a").alias(left_id), F.col("b").alias(right_id), F.lit(0.0).alias("match_probability"))
    counts = [np.array([r["count"] for r in found], dtype=float) for found in patterns]
    counts[1] *= (all_pairs - counts[0].sum()) / max(counts[1].sum(), 1)
    levels = np.array([r["levels"] for found in patterns for r in found])
    learned = match_probabilities(levels, np.concatenate(counts), expected=counts[0].sum())
    table = [(r["levels"], float(p)) for r, p in zip(patterns[0], learned)]
    scored = near.join(F.broadcast(near.sparkSession.createDataFrame(table, "levels array<int>, probability double")), "levels")
    links = one_to_one(scored.filter(F.col("probability") >= threshold))
    return links.select(F.col("a").alias(left_id), F.col("b").alias(right_id), F.col("probability").alias("match_probability"))

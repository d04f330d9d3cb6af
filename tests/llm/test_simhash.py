"""Fingerprints and near-copy groups against brute force over invented texts."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from mercata.llm import simhash
from mercata.operators.graph import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text, width=3):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, distance):
    """Smallest id reachable from each (id, fingerprint) row."""
    label = list(range(len(prints)))
    for a, b in combinations(range(len(prints)), 2):
        if (prints[a][1] ^ prints[b][1]).bit_count() <= distance and label[a] != label[b]:
            old, new = label[b], label[a]
            label = [new if x == old else x for x in label]
    least = {k: min((i for (i, _), x in zip(prints, label) if x == k and i is not None), default=None) for k in label}
    return [least[k] for k in label]


def test_near_duplicates_match_brute_force(spark, documents):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["É", "日本"]
    rows = [(0, None), (1, ""), (2, " \n "), (3, "One"), (4, "one TWO"), (None, "One"), (3, "other text of three")]
    for i in range(10, 60):
        text = rng.choices(words, k=rng.randint(1, 900))
        rows.append((i, " ".join(text)))
        if i % 3 == 0:
            text[rng.randrange(len(text))] = "edited"
            rows += [(i + 100, "  ".join(text).upper()), (i + 200, " ".join(text))]
    expected = [(i, plain_fingerprint(t)) for i, t in rows]
    wanted = sorted(((i, f, c) for (i, f), c in zip(expected, groups(expected, 2))), key=repr)
    got = simhash.near_duplicates(documents(rows)).collect()
    assert sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got), key=repr) == wanted
    kept = simhash.keep_one_of_each(documents([*rows, rows[20], rows[20]])).select("doc_id").collect()
    assert len(kept) == len(set(groups(expected, 2))) + 1  # the id 3 leads two groups


@pytest.mark.parametrize("distance,limit", [(2, 64), (2, 1), (3, 64), (3, 1), (1, 0)])
def test_links_connect_all_near_fingerprints(spark, distance, limit):
    rng = random.Random(distance)
    seeds = [rng.getrandbits(64) for _ in range(12)]
    values = set(seeds)
    for s in seeds:
        for _ in range(12):
            for b in rng.sample(range(64), rng.randint(1, 5)):
                s ^= 1 << b
            values.add(s)
    signed = [(v - 2**64 if v >> 63 else v,) for v in values]
    prints = spark.createDataFrame(signed, "fingerprint bigint")
    nodes = prints.select(F.col("fingerprint").alias("node"))
    got = {r.node: r.component for r in connected_components(nodes, simhash.near_links(prints, distance, limit)).collect()}
    assert [got[v] for (v,) in signed] == groups([(v, v % 2**64) for (v,) in signed], distance)


def test_correlated_bits_share_a_part_that_is_left_out():
    rng = np.random.default_rng(1)
    bits = rng.random((4000, 64)) < 0.5
    bits[:, :20] = bits[:, :1]  # twenty bits that always agree
    both = bits.T.astype(float) @ bits
    parts = simhash.correlated_parts(4000, both, 3)
    assert any(set(range(20)) <= set(p) for p in parts)
    assert sorted(b for p in parts for b in p) == list(range(64))
    skewed = np.full(64, 0.5)
    skewed[:21] = 0.001
    _, thresholds = simhash.allocate_thresholds(10**6, skewed, [list(range(21)), list(range(21, 42)), list(range(42, 64))], 2)
    assert sum(thresholds) == 0 and thresholds[0] == -1

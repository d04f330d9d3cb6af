"""Near-duplicate documents by SimHash, with candidates from a generalised pigeonhole search.

The 64 bits of a fingerprint are split into parts, each with a threshold of its
own; with thresholds that add up to ``distance - parts + 1``, two fingerprints
within ``distance`` bits are within the threshold of at least one part, so
probing the parts finds every link. Correlated bits are grouped into one
part, as they tell documents apart badly wherever they are, and a dynamic
program gives each part the threshold (or none) that keeps the number of
candidates lowest, estimated from the bit rates of all fingerprints. Candidates
are verified by their full bit distance.

Fingerprints are searched once each, however many documents share them. In a
bucket with more than ``bucket_limit`` fingerprints, links are found through
common near neighbours: two fingerprints are within ``distance`` exactly if some
value is within half the distance of both, so each fingerprint is listed under
the values around it and linked to one other per value, never to all.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.arrays import utf8_rows
from mercata.operators.graph import connected_components
from mercata.session import materialize

BITS = 64


def fingerprint_text(data: bytes, shingle: int) -> bytes:
    """The fingerprint's eight bytes: majority of the bits of all shingle hashes (XXH64, seed 42)."""
    words = data.lower().split()
    if not words:
        return bytes(8)
    text, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    width = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1]])[: len(words) - width + 1].tolist()
    pieces = map(text.__getitem__, map(slice, starts, (ends[width - 1 :] - 1).tolist()))
    hashes = b"".join(map(xxhash.xxh64_digest, pieces, repeat(42)))
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 255 * 8):  # 255 rows of bits can be summed in single bytes
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8, min(255 * 8, len(hashes) - at), at))
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint8)
    return np.packbits(2 * ones > len(starts)).tobytes()


def simhash(text: Column, shingle: int) -> Column:
    """SimHash of a text as ``bigint``; null and wordless texts give zero."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        made = b"".join(fingerprint_text(data.tobytes(), shingle) for data in utf8_rows(texts))
        return pa.array(np.frombuffer(made, dtype=">i8").astype(np.int64))

    return fingerprints(text)


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have each pair of bits set; only these 64 x 64 sums reach the driver."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy().astype(">i8").view(np.uint8)
            bits = np.unpackbits(values).reshape(-1, BITS).astype(np.float32)
            total += bits.T @ bits
            rows += len(bits)
        yield pa.record_batch([pa.array([rows]), pa.array([total.ravel().astype(np.int64).tolist()])], names=["n", "both"])

    parts = prints.select("fingerprint").mapInArrow(sums, "n bigint, both array<bigint>")
    rows = parts.select("n", F.posexplode("both").alias("at", "both")).groupBy("at").agg(F.sum("n").alias("n"), F.sum("both").alias("both"))
    both, n = np.zeros(BITS * BITS), 0
    for row in rows.collect():
        both[row["at"]], n = row["both"], row["n"]
    return n, both.reshape(BITS, BITS)


def correlated_parts(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into equal parts, each grown from the bit that correlates most with those left."""
    rate = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(rate * (1 - rate), 1e-9))
    bond = np.abs(both / max(n, 1) - np.outer(rate, rate)) / np.outer(spread, spread)
    left, out = set(range(BITS)), []
    for k in range(parts, 0, -1):
        rest = sorted(left)
        part = [max(rest, key=lambda b: bond[b, rest].sum())]
        left.remove(part[0])
        while len(part) < math.ceil((len(left) + len(part)) / k):
            part.append(max(sorted(left), key=lambda b: bond[b, part].sum()))
            left.remove(part[-1])
        out.append(sorted(part))
    return out


def allocate_thresholds(n: int, rates: np.ndarray, parts: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """The cheapest thresholds that add up to ``distance - parts + 1``; -1 leaves a part out."""
    costs = []
    for part in parts:
        apart = np.ones(1)  # chances that two fingerprints differ in 0, 1, ... bits of the part
        for b in part:
            differ = 2 * rates[b] * (1 - rates[b])
            apart = np.convolve(apart, [1 - differ, differ])
        probes = np.cumsum([math.comb(len(part), t) for t in range(distance + 1)])
        costs.append([0.0, *(n * n / 2 * np.cumsum(apart)[: distance + 1] + n * probes[: len(apart)])])
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (paid, chosen) in best.items():
            for t, more in enumerate(cost, start=-1):
                if used + t not in step or paid + more < step[used + t][0]:
                    step[used + t] = paid + more, [*chosen, t]
        best = step
    return best[distance - len(parts) + 1]


def plan_search(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The parts to probe, with their thresholds, over all useful numbers of parts."""
    rates = np.diag(both) / max(n, 1)
    plans = []
    for count in range(1, distance + 2):
        parts = correlated_parts(n, both, count)
        plans.append((*allocate_thresholds(n, rates, parts, distance), parts))
    _, thresholds, parts = min(plans, key=lambda p: p[0])
    return [(part, t) for part, t in zip(parts, thresholds) if t >= 0]


def mask(bits: Iterable[int]) -> int:
    """The signed 64-bit number that has just these bits set; bit 0 is the highest."""
    value = sum(1 << (BITS - 1 - b) for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def masks(bits: list[int], most: int) -> list[int]:
    """All numbers with up to ``most`` of the given bits set."""
    return [mask(chosen) for k in range(most + 1) for chosen in combinations(bits, k)]


def _around(prints: DataFrame, flips: list[int], name: str) -> DataFrame:
    """Every fingerprint beside each value that the flips make of it."""
    values = F.transform(F.array(*[F.lit(m).cast("bigint") for m in flips]), lambda m: F.col("fingerprint").bitwiseXOR(m))
    return prints.select("fingerprint", F.explode(values).alias(name))


def near_links(prints: DataFrame, distance: int, bucket_limit: int = 64) -> DataFrame:
    """(src, dst) links that connect all distinct ``fingerprint`` values within ``distance`` bits of each other."""
    plan = plan_search(*bit_statistics(prints), distance)
    links, crowded = [], []
    for part, threshold in plan:
        own = F.lit(mask(part)).cast("bigint")
        index = prints.select(F.col("fingerprint").alias("other"), F.col("fingerprint").bitwiseAND(own).alias("value"))
        probes = _around(prints, masks(part, threshold), "probe").select("fingerprint", F.col("probe").bitwiseAND(own).alias("value"))
        sizes = index.groupBy("value").agg(F.count(F.lit(1)).alias("size"))
        small, large = sizes.filter(F.col("size") <= bucket_limit), sizes.filter(F.col("size") > bucket_limit)
        close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= distance
        pairs = probes.join(small.filter("size > 1" if threshold == 0 else "true").select("value"), "value").join(index, "value")
        links.append(pairs.filter(close & (F.col("fingerprint") > F.col("other"))).select("fingerprint", "other"))
        if threshold:
            links.append(pairs.filter(close & (F.col("fingerprint") < F.col("other"))).select("other", "fingerprint"))
        crowded.append(probes.join(large, "value", "left_semi").select("fingerprint"))
    rest = crowded[0]
    for more in crowded[1:]:
        rest = rest.union(more)
    rest = materialize(rest.distinct(), "crowded-fingerprints")
    every = list(range(BITS))
    hubs = _around(rest, masks(every, distance // 2), "value").groupBy("value").agg(F.min("fingerprint").alias("hub"))
    spokes = _around(rest, masks(every, distance - distance // 2), "value").join(hubs, "value")
    links.append(spokes.filter("fingerprint != hub").select("fingerprint", "hub").distinct())
    out = links[0]
    for more in links[1:]:
        out = out.union(more)
    return out.toDF("src", "dst")


def near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text", bucket_limit: int = 64
) -> DataFrame:
    """(id, text_hash, fingerprint, component, component_id) of every document; near copies share a component.

    Texts are compared in lower case (A to Z), by runs of ``shingle`` words.
    ``component_id`` is the smallest id that links of at most ``distance``
    differing bits reach. Texts without words, null included, have the
    fingerprint zero and are linked like any other. Rows with a repeated id
    are judged one by one; null ids never name a component unless it has no
    other. An empty table gives an empty one.
    """
    text = F.col(f"`{text_col}`").cast("string")
    prints = materialize(
        docs.select(F.col(f"`{id_col}`").alias(id_col), F.hash(text).alias("text_hash"), simhash(text, shingle).alias("fingerprint")),
        "fingerprints",
    )
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(id_col).alias("least")), "distinct-fingerprints")
    groups = connected_components(distinct.select(F.col("fingerprint").alias("node")), near_links(distinct, distance, bucket_limit))
    groups = materialize(groups.join(distinct, groups["node"] == distinct["fingerprint"]).select("fingerprint", "component", "least"), "groups")
    names = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints.join(groups.join(names, "component").select("fingerprint", "component", "component_id"), "fingerprint").select(
        id_col, "text_hash", "fingerprint", "component", "component_id"
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **search: int) -> DataFrame:
    """The document with the smallest id of every group of near copies, with all its columns, whatever their names."""
    def key(value: Column) -> Column:
        return F.coalesce(value.cast("bigint"), F.lit(2**63 - 1)).alias("_key")

    found = near_duplicates(docs.select(F.col(f"`{id_col}`").alias("_id"), F.col(f"`{text_col}`").alias("_text")), id_col="_id", text_col="_text", **search)
    first = found.groupBy("component").agg(F.min(F.struct(key(F.col("_id")), "text_hash")).alias("first")).select("first.*")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        key(F.col(f"`{id_col}`")),
        F.hash(F.col(f"`{text_col}`").cast("string")).alias("text_hash"),
    )
    return rows.join(first, ["_key", "text_hash"], "left_semi").dropDuplicates(["_key", "text_hash"]).select("row.*")


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

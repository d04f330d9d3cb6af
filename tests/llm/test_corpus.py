"""Archives, test items and source mixing over small tables that the tests make up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercata.llm import decontamination, mixing, warc
from mercata.session import new_work_dir


@pytest.mark.parametrize("split_bytes", [997, 1 << 24])
def test_archives_round_trip(spark, split_bytes):
    rng = random.Random(1)
    noise = bytes(rng.randrange(256) for _ in range(5000))  # holds no pattern, so it stays long when packed
    payloads = [None, b"", b"short", b"short", noise, noise, b"a" * 100, b"a" * 100, b"a" * 100, b"\x1f\x8b\x08 not a member" * 99]
    payloads += [noise[k:] + warc.MAGIC for k in range(150)]
    rows = [(k, f"http://x/{k}\r\nForged: 1" if k % 2 else None, "2024-01-01T00:00:00Z", p) for k, p in enumerate(payloads)]
    records = spark.createDataFrame(rows, "record_id bigint, uri string, date string, payload binary").repartition(3)
    folder = new_work_dir(spark, "archive-test")
    warc.write_warc(warc.mark_revisits(records), folder)
    got = {int(r.record_id): r for r in warc.read_warc(spark, folder, split_bytes).collect()}
    assert len(got) == len(payloads)
    first = {}
    for k, p in enumerate(payloads):
        p = p or b""
        target = first.setdefault(p, k) if len(p) >= 100 else k
        assert (got[k].record_type, got[k].refers_to) == (("response", None) if target == k else ("revisit", str(target)))
        assert got[k].payload_bytes == len(p) and bytes(got[k].payload) == (p if target == k else b"")
        assert got[k].payload_digest == got[target].payload_digest


def test_several_ranges_in_one_task_and_missing_folders(spark):
    folder = new_work_dir(spark, "archive-ranges")
    assert warc.read_warc(spark, folder).count() == 0
    rows = [(k, f"http://x/{k}", "2024-01-01T00:00:00Z", str(k).encode() * 50) for k in range(60)]
    warc.write_warc(warc.mark_revisits(spark.createDataFrame(rows, "record_id bigint, uri string, date string, payload binary")), folder)
    read = warc.read_warc(spark, folder, split_bytes=500, most_tasks=2)
    assert sorted(int(r.record_id) for r in read.collect()) == list(range(60))


def test_alignment_matches_plain_dynamic_program():
    rng = np.random.default_rng(5)
    for _ in range(30):
        a, b = rng.integers(0, 4, rng.integers(1, 12)), rng.integers(0, 4, rng.integers(1, 25))
        score = np.zeros((len(a) + 1, len(b) + 1))
        for i in range(len(a)):
            for j in range(len(b)):
                fit = 1 if a[i] == b[j] else -decontamination.PENALTY
                score[i + 1, j + 1] = max(0, score[i, j] + fit, score[i, j + 1] - decontamination.PENALTY, score[i + 1, j] - decontamination.PENALTY)
        assert decontamination.align(a, b)[0] == score.max() <= decontamination.most_score(a, b)


@pytest.mark.parametrize("block", [7, 20_000])
def test_copied_and_edited_items_are_found(spark, documents, block):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(500)]
    items = [rng.choices(words, k=25) for _ in range(20)]
    rows, expected = [(900, None), (901, ""), (902, "w1 w2")], set()
    for i, item in enumerate(items):
        edited = [w for k, w in enumerate(item) if k != 7]
        edited[12:13] = ["changed", "and", "added"]
        for k, passage in enumerate((item, edited, [w.upper() + "," for w in item])):
            rows.append((10 * i + k, " ".join([*rng.choices(words, k=80), *passage, *rng.choices(words, k=50)])))
            expected.add((10 * i + k, i))
        rows.append((10 * i + 5, " ".join(rng.choices(words, k=400))))
    rows += [(2000 + k, rows[3][1]) for k in range(50)]  # one item in many documents
    expected |= {(2000 + k, 0) for k in range(50)}
    asked = spark.createDataFrame([*((i, " ".join(w)) for i, w in enumerate(items)), (98, None), (99, "two words")], "item_id bigint, text string")
    found = decontamination.find_test_items(documents(rows), asked, block=block).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    clean = decontamination.remove_test_items(documents(rows), asked)
    assert {r.doc_id for r in clean.collect()} == {i for i, _ in rows} - {i for i, _ in expected}
    assert decontamination.find_test_items(documents([]), asked).count() == 0
    assert decontamination.find_test_items(documents(rows), asked.filter("false")).count() == 0


def test_one_edited_copy_in_many_documents_is_found(spark, documents):
    rng = random.Random(9)
    item = [f"w{i}" for i in range(40)]
    edited = [f"changed{i}" if i % 5 == 4 else w for i, w in enumerate(item)]
    short = ["a", "b", "c", "d", "e"]  # one run of three words survives in its copy
    other = lambda n: [f"other{rng.randrange(500)}" for _ in range(n)]
    rows = [(k, " ".join([*other(60), *edited, *other(60), "a", "b", "c", "x", "e", *other(20)])) for k in range(50)]
    rows += [(100 + k, " ".join([*other(60), *item[:3], *other(60)])) for k in range(50)]
    asked = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short))], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.find_test_items(documents(rows), asked).collect()}
    assert found == {(k, i): score for k in range(50) for i, score in ((1, pytest.approx(28.5 / 40)), (2, pytest.approx(3.5 / 5)))}


def test_short_items_and_items_without_spaces_are_found(spark, documents):
    items = [(1, "Photosynthesis?"), (2, "Avogadro constant"), (3, "yes"), (4, "光合作用在哪种细胞器中进行"), (5, "พืชสังเคราะห์ด้วยแสงที่ไหน")]
    rows = [
        (1, "On photosynthesis, and more"),
        (2, "the avogadro  constant is"),
        (3, "yes it is"),
        (4, "avogadro's constant"),
        (5, "Yes."),
        (6, "请问光合作用在哪种细胞器中进行呢"),
        (7, "光和影在哪种画中"),
        (8, "ถามว่าพืชสังเคราะห์ด้วยแสงที่ไหนครับ"),
        (9, None),
    ]
    found = decontamination.find_test_items(documents(rows), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r.doc_id, r.item_id, r.score) for r in found} == {(1, 1, 1.0), (2, 2, 1.0), (5, 3, 1.0), (6, 4, 1.0), (8, 5, 1.0)}


def test_items_of_common_words_match_as_if_every_pair_was_aligned(spark, documents):
    rng = random.Random(12)
    words = ["the", "of", "a", "in", "is", "to", "it", "cell", "on", "by"]
    items = [(k, " ".join(rng.choices(words, k=rng.randint(6, 16)))) for k in range(120)]
    rows = [(k, " ".join([*rng.choices(words, k=rng.randint(0, 15)), rng.choice(items)[1]])) for k in range(150)]
    found = decontamination.find_test_items(documents(rows), spark.createDataFrame(items, "item_id bigint, text string"), least=0.7).collect()
    codes = {w: k for k, w in enumerate(words)}
    plain = {i: np.array([codes[w] for w in t.split()]) for i, t in rows + [(1000 + i, t) for i, t in items]}
    want = {(d, i) for d, _ in rows for i, _ in items if decontamination.align(plain[1000 + i], plain[d])[0] >= 0.7 * len(plain[1000 + i])}
    assert {(r.doc_id, r.item_id) for r in found} == want
    assert len(want) > 150


def test_excerpts_of_long_items_are_found(spark, documents):
    item, other = [f"w{i}" for i in range(600)], [f"other{i}" for i in range(100)]
    rows = [(n, " ".join([*other, *item[200 : 200 + n], *other])) for n in (20, 49, 50, 250)]
    found = decontamination.find_test_items(documents(rows), spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string"))
    assert {r.doc_id: (r.score, r.stop) for r in found.collect()} == {n: (pytest.approx(n / 600), 100 + n) for n in (50, 250)}


def plain_targets(sizes, weights, most):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    total, full = sum(sizes.values()), set()
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in sizes if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / free for s in sizes}
        over = {s for s in sizes if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def test_a_large_document_on_the_edge_does_not_end_the_search(spark):
    sizes = {"a": [3000, *[75] * 40], "b": [5000] * 3, "c": [4000, 1500, 100, 30]}
    for turn in range(3):  # ids decide where on the scale a document stands
        rows = [(100 * turn + k, "w " * n, s, 0) for s, own in sizes.items() for k, n in enumerate(own)]
        mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int"), weights=(1, 9, 1)).collect()
        taken, target = Counter(), {r.source: r.target for r in mixed}
        for r in mixed:
            taken[r.source] += r.size * r.copies
        assert abs(taken["a"] - target["a"]) <= 0.05 * target["a"], (turn, taken, target)


def test_mix_meets_targets(spark):
    rng = random.Random(8)
    shares = {"a": 900, "b": 30, "é": 300, "Z": 60, None: 200, "empty": 3}
    rows = [(k, "w " * rng.randint(0, 40) if s != "empty" else None, s, 7) for s, n in shares.items() for k in range(n)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int")
    mixed = mixing.mix_sources(docs).collect()
    assert sorted(map(tuple, mixing.mix_sources(docs.repartition(5)).collect()), key=repr) == sorted(map(tuple, mixed), key=repr)
    sizes, taken = Counter(), Counter()
    for r in mixed:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        assert 0 <= r.copies <= 3
    targets = plain_targets(sizes, (1, 2, 3), 3)
    for r in mixed:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    assert all(abs(taken[s] - targets[s]) <= 40 for s in sizes)
    assert mixing.mix_sources(docs.filter("false")).count() == 0
    assert mixing.mix_sources(docs.filter("text is null")).agg(F.sum("copies")).first()[0] is not None

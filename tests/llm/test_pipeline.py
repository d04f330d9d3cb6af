"""The corpus pipeline over a small folder that the test makes up."""

from __future__ import annotations

import random

import corpus_pipeline
from mercata.session import new_work_dir

OWN = ("_id", "_key", "text_hash", "kept", "spans", "n_bytes")


def test_columns_of_any_name_pass_through(spark):
    rng = random.Random(4)
    words = [f"word{i}" for i in range(3000)]
    passage = " ".join(rng.choices(words, k=60))
    item = " ".join(rng.choices(words, k=20))
    texts = [f"{' '.join(rng.choices(words, k=80))}\n{passage if k < 3 else ''}" for k in range(12)]
    texts += [texts[5], f"{' '.join(rng.choices(words, k=40))} {item}"]
    rows = [(k, t, "en", "web", len(t), *[f"{c}{k}" for c in OWN]) for k, t in enumerate(texts)]
    folder = new_work_dir(spark, "made-up-corpus")
    kinds = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(rows, f"{kinds}, {', '.join(f'{c} string' for c in OWN)}").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(5)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(out) == set(range(12))
    assert sum(passage in r.text for r in out.values()) == 1 and passage in out[0].text
    for k, r in out.items():
        assert tuple(r[c] for c in OWN) == tuple(f"{c}{k}" for c in OWN)

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from isobar.llm.text import read_documents, stored


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A documents table made up for the test: clean texts, copies, near copies, and texts with invented insults."""
    rng, rows, labels = random.Random(3), [], []
    for i in range(240):
        words = [f"w{rng.randrange(3000)}" for _ in range(200)]
        if i % 4 == 0:
            words[::40] = ["grubling", "snorpy", "blatherskull", "snorpy", "grubling"]
        rows.append((i, " ".join(words), "en", f"s{i % 3}"))
        labels.append((i, 1, int(i % 4 == 0)))
        if i % 10 == 1:
            rows += [(1000 + i, "  ".join(words), "en", "s1"), (2000 + i, " ".join(words[:-1] + words[-1:] * 2), "en", "s2")]
    rows += [(5000, None, None, None), (5001, "", "en", None), (5001, "", "en", None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = [(*r, len(r[1] or ""), "extra") for r in rows]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint, row_id string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_takes_effect(spark, folder):
    docs = read_documents(spark, folder)
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        before = docs.columns
        docs = stored(stage(spark, docs, folder), "stage")
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
        assert docs.columns == (before if name != "token ids" else ["doc_id", "ids"])
    clean = [i for i in range(240) if i % 4]
    copies = [i for i in range(240) if i % 10 == 1 and i % 4]
    near = [2000 + i for i in copies]
    assert kept[0] == sorted([*clean, *(1000 + i for i in copies), *near, 5000, 5001, 5001])
    assert kept[1] == sorted([*clean, *near, 5000])
    assert set(clean) | {5000} <= set(kept[2]) < set(kept[1])
    assert 0.6 * len(kept[2]) < len(kept[3]) < len(kept[2])
    assert kept[4] == kept[3]


def test_empty_table(spark, folder, tmp_path):
    read_documents(spark, folder).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from isobar.llm import quality as ql


def made_up(n, seed):
    """Texts made up for the test: every third one is shouted, full of signs, or one line over and over."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        text = ". ".join(" ".join(f"wo{rng.randrange(900)}rd" for _ in range(9)) for _ in range(8))
        if i % 3 == 0:
            text = [text.upper(), text.replace(" ", "$$ "), (text[:60] + "\n") * 9][i % 9 // 3]
        rows.append((i, text))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    docs = spark.createDataFrame(made_up(450, 1), "doc_id bigint, text string")
    return ql.fit(docs, spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(450)], "doc_id bigint, quality int"))


def test_unseen_texts_are_told_apart(documents, model):
    docs = documents(made_up(180, 2)).withColumn("digits", F.lit("clash"))
    scored = {r.doc_id: r.score for r in ql.quality(docs, model).collect()}
    assert all((scored[i] >= 0.7) == (i % 3 > 0) for i in range(180))
    assert 0 < len(model.rules) < 60


def test_rules_follow_every_path():
    tree = """Tree 0 (weight 1.0):
    If (feature 0 <= 1.5)
     If (feature 1 <= 2.0E-4)
      Predict: 0.0
     Else (feature 1 > 2.0E-4)
      Predict: 1.0
    Else (feature 0 > 1.5)
     Predict: 1.0"""
    low, high = ("a", True, 1.5), ("a", False, 1.5)
    assert ql.tree_rules(tree, ["a", "b"]) == {(low,), (high,), (low, ("b", True, 2e-4)), (low, ("b", False, 2e-4))}


def test_odd_rows_and_missing_labels(spark, documents, model):
    odd = documents([(1, None), (None, ""), (2, "x " * 100_000), (2, "x")])
    assert all(0 <= r.score <= 1 for r in ql.quality(odd, model).collect())
    assert ql.quality(documents([]), model).count() == 0
    unlabelled = ql.fit(odd, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert {r.score for r in ql.quality(odd, unlabelled).collect()} == {0.5}

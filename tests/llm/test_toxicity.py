from __future__ import annotations

import math
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from isobar.llm import toxicity as tx


def made_up(n=400, seed=6):
    """Texts made up for the test; every fourth one carries one of three invented insults."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"w{rng.randrange(500)}" for _ in range(60)]
        if i % 4 == 0:
            words[rng.randrange(60)] = rng.choice(["grubling", "snorpy", "blatherskull"]) + rng.choice(["", "s", "!"])
        rows.append((i, " ".join(words)))
    return rows


@pytest.fixture(scope="module")
def index(spark):
    docs = spark.createDataFrame(made_up(), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(5, None), (None, 1), (5, 0)], "doc_id bigint, toxic int")
    return tx.fit(docs, labels)


def test_nearest_equals_comparing_with_every_example(index):
    weights = dict(zip(index.terms.tolist(), index.weights.tolist()))

    def vector(text):
        own = {t: c * weights[t] for t, c in zip(*(x.tolist() for x in tx.hashed_terms(text.encode()))) if t in weights}
        norm = math.sqrt(sum(w * w for w in own.values()))
        return {t: w / norm for t, w in own.items()}

    texts = dict(made_up())
    vectors = [vector(texts[i]) for i in index.ids]
    for _, text in made_up(20, seed=7):
        own = vector(text)
        want = sorted((sum(own.get(t, 0) * w for t, w in v.items()) for v in vectors), reverse=True)[:7]
        assert np.allclose([c for c, _ in index.nearest([text.encode()], 7)[0]], want, atol=1e-5)


def test_every_term_of_every_example_is_indexed(index):
    for _, text in made_up():
        assert np.isin(tx.hashed_terms(text.encode())[0], index.terms).all()
    assert index.nearest([b"w1 w2"], 3)[0]


def test_unseen_texts_are_told_apart(spark, documents, index):
    rows = made_up(200, seed=8)
    docs = documents(rows).withColumn("score", F.lit("clash"))
    scored = {r.doc_id: r for r in tx.toxicity(docs, index).collect()}
    assert all((scored[i].score >= 0.3) == (i % 4 == 0) for i, _ in rows)
    assert all(e.cosine > 0 and e.label in (0, 1) for r in scored.values() for e in r.evidence)
    clean = tx.without_toxic(docs, index)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [i for i, _ in rows if i % 4]


def test_remembered_scores_take_little_memory(index):
    texts = [text.encode() for _, text in made_up(2000, seed=9)]
    index.nearest(texts, 15)
    tracemalloc.start()
    index.scores(texts, 15, 1.0)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 1000 * len(texts)


def test_odd_rows_and_missing_labels(spark, documents, index):
    made = documents(made_up()).withColumns({"label": F.lit("clash"), "toxic": F.lit("clash")})
    assert tx.fit(made, spark.createDataFrame([(0, 1), (1, 0)], "doc_id bigint, toxic int")).ids == [0, 1]
    size = len(made_up()[0][1].encode())
    assert len(tx.fit(made, spark.createDataFrame([(i, 1) for i in range(9)], "doc_id bigint, toxic int"), max_bytes=3 * size + 20).ids) in (2, 3)
    odd = documents([(1, None), (1, ""), (None, "grubling " * 20000), (2, "w1 w2")])
    scores = {(r.doc_id, len(r.evidence) > 0): r.score for r in tx.toxicity(odd, index).collect()}
    assert scores[None, True] > 0.3 > scores[1, False]
    assert tx.toxicity(documents([]), index).count() == 0
    none = tx.fit(odd, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert {r.score for r in tx.toxicity(odd, none).collect()} == {0.0}

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from isobar.llm import language_model as lm


def tokens(text):
    return [*re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def made_up(n, seed):
    """Sentences made up for the test, in which each word has few successors."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        word, words = rng.randrange(50), []
        for _ in range(rng.randrange(40)):
            words.append(f"W{word}")
            word = (word * 7 + rng.randrange(3)) % 50
        rows.append((i, " ".join(words)))
    return rows


@pytest.mark.parametrize("common_words", [2**20, 10, 0])
def test_base_scores_are_exact(spark, documents, common_words):
    train = made_up(300, 1) + [(900, "once Ä twice"), (901, None)]
    rows = made_up(100, 2) + [(500, "once never seen Ä"), (501, None), (501, ""), (None, "w1 \t W1"), (502, "w3 " * 100_000)]
    counts = Counter(t for _, text in train for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    docs = documents(rows).select(F.struct("doc_id", F.crc32(F.coalesce("text", F.lit("")))).alias("key"), "text", F.lit(1).alias("n_known"))
    got = lm.language_scores(docs, documents(train), common_words=common_words).collect()
    want = []
    for i, text in rows:
        own = [counts[t] for t in tokens(text)]
        base = sum(math.log10((c + 1) / (total + 1 * (distinct + 1))) for c in own)
        want.append((i or -1, len(own), sum(c > 0 for c in own), round(base, 4)))
    assert sorted((r.key.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in got) == sorted(want)
    assert {r.train_tokens for r in got} == {total}
    held_out = [r for r in got if r.key.doc_id is not None and r.key.doc_id < 100]
    assert sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)


def test_filter_returns_the_quantised_counts(documents):
    train = made_up(300, 1)
    texts = [lm.word_hashes((t or "").encode()) for _, t in train]
    orders, _ = lm.grams(texts)
    hashes, counts = np.unique(np.concatenate([o[o != 0] for o in orders]), return_counts=True)
    model = lm.CountFilter.of(lm.filter_slices(documents(train), 16).toArrow(), 16)
    steps = model.steps(hashes)
    assert (steps >= lm.steps_of(counts)).all()
    assert np.mean(steps == lm.steps_of(counts)) > 0.95
    assert np.mean(model.steps(lm.mixed(hashes)) > 0) < 0.05


def test_a_filter_too_large_to_broadcast_loses_nothing(documents, monkeypatch):
    monkeypatch.setattr(lm, "PORTION_BYTES", 1000)
    monkeypatch.setattr(lm, "ASKED_AT_ONCE", 100)
    train = documents(made_up(300, 1))
    docs = documents([*made_up(100, 2), (500, None), (501, "never seen Ä")]).withColumnRenamed("doc_id", "key")
    whole, sliced = ({r.key: r for r in lm.language_scores(docs, train, max_broadcast_bytes=most).collect()} for most in (2**26, 2048))
    assert whole == sliced


def test_rows_picked_to_learn_from_count_like_a_table_of_their_own(documents, monkeypatch):
    monkeypatch.setattr(lm, "PORTION_BYTES", 1000)
    docs = documents([*made_up(300, 1), (500, None), (501, "never seen Ä")]).withColumn("key", F.col("doc_id"))
    learn = F.col("doc_id") % 7 != 2
    apart, picked, whole = (
        {r.key: r for r in lm.language_scores(docs, training, max_broadcast_bytes=most).collect()}
        for training, most in ((docs.where(learn), 0), (learn, 0), (learn, 2**26))
    )
    assert apart == picked == whole


def test_large_filters_send_each_text_and_its_ngrams_once(documents, monkeypatch):
    docs = documents(made_up(300, 1)).withColumn("key", F.col("doc_id"))
    frames, keep = [], lm.stored
    monkeypatch.setattr(lm, "stored", lambda frame, label: frames.append((label, frame)) or keep(frame, label))
    lm.language_scores(docs, F.col("doc_id") % 7 != 2, max_broadcast_bytes=0)
    plan = dict(frames)["scored"]
    plan.collect()
    steps = plan._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert steps.count("ReusedExchange") == 1
    assert steps.count("- Exchange hashpartitioning") == 3


def test_nothing_to_learn_from_or_to_score(documents):
    some, none = documents([(1, "a b")]).withColumn("key", F.lit(1)), documents([]).withColumn("key", F.lit(1))
    row = lm.language_scores(some, none).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0.0, 0.0)
    assert lm.language_scores(none, some).count() == 0

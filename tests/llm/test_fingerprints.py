from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from isobar.llm import fingerprints as fp


def plain_phrases(words):
    """Phrase set by the definition: the longest phrase seen before plus one word."""
    seen, now = set(), ()
    for w in words:
        now += (w,)
        if now not in seen:
            seen.add(now)
            now = ()
    return seen | ({now} if now else set())


def test_next_document_and_edited_text(spark, documents):
    rng = random.Random(8)
    texts = {i * 3: " ".join(rng.choices("alpha beta gamma delta é ñu".split(), k=rng.randrange(0, 90))) for i in range(150)}
    docs = documents([*texts.items()]).withColumn("chunk", F.lit("clash")).withColumn("place", F.lit("clash"))
    got = {r.doc_id: r for r in fp.fingerprint_stability(docs).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(got) == sorted(texts)
    for i, after in zip(order, [*order[1:], order[0]]):
        text, third = texts[i], len(texts[i]) // 3
        changed = text[: len(text) - third] + texts[after][:third]
        own, new, following = (fp.fingerprint(t) for t in (text, changed, texts[after]))
        r = got[i]
        assert (r.n_chars, r.edited_text, r.fingerprint, r.edited_fingerprint) == (len(text), changed, fp.as_text(own), fp.as_text(new))
        assert (r.near_edited, r.near_next) == (fp.likeness(own, new), fp.likeness(own, following))


def test_likeness_estimates_shared_phrases():
    rng = random.Random(2)
    gaps = []
    for _ in range(60):
        words = [f"w{rng.randrange(400)}" for _ in range(900)]
        other = words[:600] + [f"w{rng.randrange(400)}" for _ in range(300)]
        a, b = plain_phrases(words), plain_phrases(other)
        gaps.append(fp.likeness(fp.fingerprint(" ".join(words)), fp.fingerprint(" ".join(other))) - len(a & b) / len(a | b))
    assert abs(np.mean(gaps)) < 0.03


def test_odd_rows(spark, documents):
    assert fp.fingerprint_stability(documents([])).count() == 0
    alone = fp.fingerprint_stability(documents([(5, "only one here")])).first()
    assert (alone.edited_text, alone.near_next) == ("only one only", 1.0)
    rows = fp.fingerprint_stability(documents([(1, None), (1, "a"), (1, "a"), (None, ""), (2, "x" * 100_000)])).collect()
    assert len(rows) == 5
    assert len({r.fingerprint for r in rows if r.n_chars == 0}) == 1

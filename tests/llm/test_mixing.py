from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from isobar.llm import mixing


def plain_share(budget, children):
    """Fill children by weight, passing on what a full one leaves. children: name -> (weight, capacity)."""
    given, open_ = {}, dict(children)
    while open_:
        level = (budget - sum(given.values())) / sum(w for w, _ in open_.values())
        full = {n: c for n, (w, c) in open_.items() if c <= w * level}
        if not full:
            return given | {n: w * level for n, (w, _) in open_.items()}
        given |= full
        open_ = {n: x for n, x in open_.items() if n not in full}
    return given


def test_budget_flows_down_the_tree(spark):
    rng = random.Random(1)
    leaves = [(d, la, f"s{s}", rng.choice([5, 50, 500, 5000])) for d in ("a", "b") for la in ("x", "y", "z") for s in range(4)]
    weights = {"domain": {"a": 3.0, "b": 1.0}, "lang": {"x": 2.0, "y": 1.0}}
    frame = spark.createDataFrame(leaves, "domain string, lang string, source string, capacity bigint")
    for budget in (100, 3000, 12000, 10**6):
        got = {(r.domain, r.lang, r.source): r.budget for r in mixing.leaf_budgets(frame, ["domain", "lang", "source"], weights, F.lit(budget)).collect()}
        held = defaultdict(int)
        for d, la, s, c in leaves:
            for node in ((d,), (d, la), (d, la, s)):
                held[node] += c
        top = plain_share(budget, {(d,): (weights["domain"][d], held[d,]) for d in ("a", "b")})
        for d, b in top.items():
            for la, b2 in plain_share(b, {(*d, x): (weights["lang"].get(x, 1.0), held[(*d, x)]) for x in ("x", "y", "z")}).items():
                for s, b3 in plain_share(b2, {n: (1.0, c) for n, c in held.items() if len(n) == 3 and n[:2] == la}).items():
                    assert got[s] == pytest.approx(b3)


@pytest.mark.parametrize("epochs", [1, 3])
def test_each_leaf_keeps_to_its_budget(spark, documents, epochs):
    rng = random.Random(2)
    rows = [(i, " ".join(["word"] * rng.randrange(1, 60)), rng.choice(["en", "de"]), "big" if i % 3 else f"s{i % 5}") for i in range(900)]
    docs = documents(rows).withColumn("epoch", F.lit("clash")).withColumn("tokens", F.lit(0))
    got = mixing.mix_sources(docs, token_share=0.6, epochs=epochs).collect()
    assert set(got[0].doc.asDict()) == set(docs.columns)
    size = {i: len(t.split()) + 1 for i, t, *_ in rows}
    leaf, taken, budget = defaultdict(list), defaultdict(list), {}
    for i, _, la, s in rows:
        leaf[la, s].append(i)
    for r in got:
        assert r.tokens == size[r.doc.doc_id]
        taken[r.doc.lang, r.doc.source].append((r.epoch, r.doc.doc_id))
        budget[r.doc.lang, r.doc.source] = r.budget
    for name, chosen in taken.items():
        assert len(set(chosen)) == len(chosen)
        used = sum(size[i] for _, i in chosen)
        assert used <= budget[name] + 1e-6
        if used < epochs * sum(size[i] for i in leaf[name]):
            assert used > budget[name] - 60
        last = max(e for e, _ in chosen)
        assert all(sum(e == x for e, _ in chosen) == len(leaf[name]) for x in range(last))
    assert sum(size[r.doc.doc_id] for r in got) > 0.55 * sum(size.values())
    again = mixing.mix_sources(docs.repartition(3), token_share=0.6, epochs=epochs).collect()
    assert sorted((r.epoch, r.doc.doc_id) for r in again) == sorted((r.epoch, r.doc.doc_id) for r in got)


def test_nulls_repeats_and_empty_table(spark, documents):
    odd = documents([(1, None, None, None), (1, None, None, None), (None, "", "en", None), (2, "a | b | c", "en", "s")])
    assert mixing.mix_sources(odd, token_share=1.0).count() == 4
    assert mixing.mix_sources(documents([])).count() == 0

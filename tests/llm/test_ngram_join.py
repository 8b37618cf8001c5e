from __future__ import annotations

import random
import re
from itertools import combinations

from pyspark.sql import functions as F

from isobar.llm import ngram_join


def plain_set(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def plain_components(rows):
    sets = {i: plain_set(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, j in combinations(sorted(sets), 2):
        a, b = sets[i], sets[j]
        if a and b and 100 * len(a & b) >= 90 * len(a | b):
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


def test_matches_comparing_all_pairs(spark, documents):
    """Groups of edited copies with similarities around the bound, with and without their original."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(4000)]
    texts = ["", None, " \t", "One", "one", "one two", "ONE\ttwo", "two one", "a a a a a", "a a a", "Ä b c", "ä b c"]
    for size in (12, 30, 60, 150, 150, 400):
        base = [rng.choice(words) for _ in range(size)]
        texts += [" ".join(base)] * rng.choice([0, 2])
        for _ in range(25):
            own = list(base)
            for _ in range(rng.randrange(1 + size // 60, 3 + size // 35)):
                at = rng.randrange(len(own))
                own[at : at + rng.choice([0, 1, 1])] = [rng.choice(words)] * rng.choice([0, 1, 1])
            texts.append(" ".join(own))
    licence = " ".join(rng.choice(words) for _ in range(60))  # a passage that many documents share
    texts += [f"{licence} {' '.join(rng.choice(words) for _ in range(rng.choice([1, 4, 7, 30])))}" for _ in range(60)]
    texts.append(" ".join(rng.choice(words) for _ in range(50_000)))
    rng.shuffle(texts)
    rows = list(enumerate(texts, 1))
    docs = documents(rows).withColumns({"set": F.lit("clash"), "digest": F.lit(1), "row": F.lit(1)})
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_components(docs).collect()}
    want = plain_components(rows)
    assert len({c for _, c in want.values()}) < len(rows) - 40
    assert got == want


def test_empty_repeated_and_missing_ids(spark, documents):
    assert ngram_join.ngram_components(documents([])).count() == 0
    docs = documents([(4, "same text here"), (4, "same text here"), (None, "same text here"), (None, "quite other words"), (9, None), (9, None)])
    got = sorted(tuple(-1 if v is None else v for v in r) for r in ngram_join.ngram_components(docs).collect())
    assert got == [(-1, 1, -1), (-1, 1, 4), (4, 1, 4), (4, 1, 4), (9, 0, 9), (9, 0, 9)]


def test_whole_sets_are_read_only_for_close_pairs(spark, documents, monkeypatch):
    """Copies with five words changed each: too far apart to link, yet they share rare n-grams."""
    rows = []
    for i in range(1, 21):
        words = [f"w{k}" for k in range(300)]
        for k in range(5):
            words[10 + 58 * k + 2 * i] = f"own{i}x{k}"
        rows.append((i, " ".join(words)))
    read, whole_sets = [], ngram_join.whole_sets

    def counted(docs, *rest):
        read.append(docs.count())
        return whole_sets(docs, *rest)

    monkeypatch.setattr(ngram_join, "whole_sets", counted)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_components(documents(rows)).collect()}
    assert got == plain_components(rows) == {i: (298, i) for i in range(1, 21)}
    assert sum(read) == 0

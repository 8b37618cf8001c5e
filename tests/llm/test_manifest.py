from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from isobar.llm import manifest as mf

COLUMNS = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(digests):
    """Top of a plain tree and each leaf's siblings, level by level."""
    beside = [[] for _ in digests]
    held = [[i] for i in range(len(digests))]
    while len(digests) > 1:
        tops, below = [], []
        for at in range(0, len(digests), 16):
            run = digests[at : at + 16]
            for k in range(len(run)):
                for i in held[at + k]:
                    beside[i].append("".join(run[:k] + run[k + 1 :]))
            tops.append(sha("".join(run)))
            below.append([i for h in held[at : at + 16] for i in h])
        digests, held = tops, below
    return digests[0], ["".join(b) for b in beside]


def plain(rows):
    """(doc_id, leaf, subroot, root, siblings) of every row."""
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(((r[0] is not None, r[0] or 0), leaf(r), r[0]))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    made = {s: (sorted(groups[s], key=lambda x: x[:2]),) for s in names}
    made = {s: (own, *tree([d for _, d, _ in own])) for s, (own,) in made.items()}
    root, above = tree([made[s][1] for s in names])
    return sorted(
        ((i, d, top, root, sha(b + above[k])) for k, s in enumerate(names) for own, top, beside in [made[s]] for (_, d, i), b in zip(own, beside)),
        key=str,
    )


def got(docs, **received):
    made = mf.manifest(docs, received)
    return made.select("doc_id", "leaf", "subroot", "root", F.sha2(mf.siblings(F.col("path")), 256).alias("proof"), "folded_root")


def test_matches_a_plain_tree(spark):
    rng = random.Random(4)
    rows = []
    for source, n in {"big": 700, None: 17, "": 16, "é": 1, "B": 2, "b": 33, "10:x": 5}.items():
        rows += [(rng.randrange(10**6), source, rng.choice(["en", None]), n, rng.choice(["Some TEXT", "", None, "ü" * 300])) for _ in range(n)]
    rows += [(None, "b", None, None, None), (7, "b", "en", 1, "same"), (7, "b", "en", 1, "same"), (7, "b", "en", 1, "other"), (1, "long", "en", 1, "x y " * 50_000)]
    docs = spark.createDataFrame(rows, COLUMNS).withColumns({"rank": F.lit("clash"), "digest": F.lit(1), "group": F.lit(2)})
    made = got(docs).collect()
    assert sorted((tuple(r)[:5] for r in made), key=str) == plain(rows)
    assert all(r.folded_root == r.root for r in made)


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    rows = [(i, f"s{i % 3}", "en", 1, "Text" if i % 2 else "text") for i in range(100)]
    docs = spark.createDataFrame(rows, COLUMNS)
    for r in got(docs, text=F.lower("text")).collect():
        assert (r.folded_root == r.root) == (r.doc_id % 2 == 0)


def test_small_tables(spark):
    assert got(spark.createDataFrame([], COLUMNS)).count() == 0
    one = (1, "a", "en", 4, "text")
    only = got(spark.createDataFrame([one], COLUMNS)).first()
    assert only.leaf == only.subroot == only.root == only.folded_root == leaf(one) and only.proof == sha("")

from __future__ import annotations

import random
import re
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from isobar.llm import components, simhash


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest id reachable, from all pairs."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(sorted(prints), 2):
        if bin(prints[i] ^ prints[j]).count("1") <= 2:
            a, b = find(i), find(j)
            root[max(a, b)] = min(a, b)
    return {i: find(i) for i in prints}


def test_matches_all_pairs_on_made_up_texts(spark, documents):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = ["", None, "One", "one two", " \t\n", "Straße ÄRGER é", "a b c " * 400]
    for _ in range(40):
        base = [rng.choice(words) for _ in range(rng.choice([30, 300, 900]))]
        texts += [" ".join(base)] * 2
        for _ in range(4):
            base = list(base)
            base[rng.randrange(len(base))] = rng.choice(words)
            texts.append(" ".join(base))
    rows = list(enumerate(texts, 1))
    docs = documents(rows).withColumn("fingerprint", F.lit("clash")).withColumn("key", F.lit(1))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    classes = plain_components(prints)
    assert got == {i: (f"{prints[i]:016x}", classes[i]) for i in prints}

    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(classes.values()))


def test_links_join_all_fingerprints_within_two_bits(spark):
    rng = random.Random(9)
    prints = set()
    for _ in range(30):
        at = rng.getrandbits(64)
        for _ in range(12):
            prints.add(at)
            for _ in range(rng.choice([1, 2, 2, 3])):
                at ^= 1 << rng.randrange(64)
    prints |= {0, 1, 3, 2**64 - 1, 2**63, 7 << 61}
    signed = {p - 2**64 if p >= 2**63 else p for p in prints}
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint bigint")
    roots = {r.fingerprint: r.root for r in simhash.near_duplicate_groups(frame).collect()}
    want = plain_components({p: p % 2**64 for p in signed})
    assert {p: roots.get(p, p) for p in signed} == want


def test_links_broadcast_no_table(spark, monkeypatch):
    """20,000 pairs of fingerprints reach over a million grid cells, which must not pass through the driver."""
    steps, stored = [], simhash.stored
    monkeypatch.setattr(simhash, "stored", lambda frame, label: steps.append(frame) or stored(frame, label))
    prints = stored(spark.range(20_000).selectExpr("explode(array(xxhash64(id), xxhash64(id) ^ 1)) AS fingerprint"), "prints")
    steps.append(simhash.links(prints))
    assert steps[-1].count() == 20_000
    for step in steps:
        plan = step._jdf.queryExecution().executedPlan()
        plan.execute().count()
        assert "BroadcastExchange" not in plan.toString()


def test_long_chain_is_one_component(spark):
    edges = spark.range(1, 200).selectExpr("id AS a", "id - 1 AS b")
    assert {r.root for r in components.components(edges).collect()} == {0}


def test_empty_repeated_and_missing_ids(spark, documents):
    assert simhash.near_duplicates(documents([])).count() == 0
    assert simhash.one_per_group(documents([])).count() == 0
    docs = documents([(4, "same text here"), (4, "same text here"), (None, "same text here"), (None, "other words entirely different")])
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect() if r.component_id)
    assert got == [(0, 4), (4, 4), (4, 4)]
    assert sorted(r.doc_id or 0 for r in simhash.one_per_group(docs).collect()) == [0, 4]

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from isobar.llm import spelling


def plain_words(rows, one_in=31):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % one_in == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    return {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts, times=10):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_matches_comparing_all_words(spark, documents):
    rng = random.Random(2)
    words = ["necessary", "separate", "aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "Straßenübergang", "À la carte", "committee", "abcabcabc", "abcabcab"]
    texts = []
    for _ in range(300):
        word = rng.choice(words[: rng.choice([2, 4, 10])])
        for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
            at = rng.randrange(len(word) + 1)
            word = word[:at] + rng.choice(["", "a", "é", "S"]) + word[at + rng.choice([0, 1]) :]
        texts.append(f"{word} x-{word}, {rng.choice(words)}1{word}")
    texts += [None, "", "123 ЖЖЖЖЖЖЖЖ 日本", "necessary " * 5000, "q" * 20_000, "q" * 19_999 + " " + "q" * 19_999 + " " + "q" * 20_000]
    rows = [*enumerate(texts), (None, "necessary separate"), (3, "necessary separate"), (3, "necessary separate")]
    docs = documents(rows).withColumn("word", F.lit("clash")).withColumn("n", F.lit("clash"))
    found = spelling.vocabulary(docs, slip_one_in=31)
    counts = plain_words(rows)
    assert {r.word: r.n for r in found.collect()} == counts
    assert {tuple(r) for r in spelling.spelling_variants(found).collect()} == plain_variants(counts)


def test_words_whose_endings_are_swapped(spark):
    """Made-up words: after "yr" and "yu" the same letters lead to different endings."""
    counts = {f"mor{rest}": n for n, rest in enumerate(["yrqq", "yrqr", "yusz", "yuzi", "yuzz"], 2)}
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint").coalesce(1)
    assert {tuple(r) for r in spelling.spelling_variants(words).collect()} == plain_variants(counts)


def test_forms_are_followed_to_the_last(spark):
    words = [("wonderful", 5000), ("wonderfull", 300), ("wonderfulll", 20), ("wonderfullll", 2), ("alonely", 4), ("elsewhere", 9), ("elsewhera", 9)]
    found = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(words, "word string, n bigint")).collect()}
    assert {w: r.root for w, r in found.items() if r.root != w} == dict.fromkeys(["wonderfull", "wonderfulll", "wonderfullll"], "wonderful")
    assert found["wonderfulll"].form == "wonderfull" and found["elsewhere"].form is None and found["elsewhere"].n_near == 1


def test_empty_table(spark, documents):
    assert spelling.spelling_variants(spelling.vocabulary(documents([]))).count() == 0

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from isobar.llm import exact_duplicates as ed


def test_groups_match_a_dictionary(spark, documents):
    long = "word " * 30000
    texts = ["a b", "a  b", "a\t\r\n b", "a b ", "", None, " ", "x" * 64, "x" * 64, "x" * 65, "x" * 64 + "y", long, long + "z", long.replace(" ", "\n"), "Ä b", "Ä b", "a b"]
    texts += [f"shared beginning of many texts that is longer than one digit of sixty-four bytes {i % 7}" for i in range(40)]
    rows = [(100 - i, t) for i, t in enumerate(texts)]
    docs = documents(rows).withColumn("group", F.lit("clash")).withColumn("row_id", F.lit(1))
    groups = defaultdict(list)
    plain = {i: re.sub("[\x20\x09-\x0d]+", " ", t or "") for i, t in rows}
    for i, t in plain.items():
        groups[t].append(i)
    got = {r.doc_id: tuple(r)[1:] for r in ed.exact_duplicates(docs).collect()}
    assert got == {
        i: (min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in plain.items()
    }
    kept = ed.without_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(g) for g in groups.values())


def test_repeated_rows_missing_ids_and_empty_table(spark, documents):
    docs = documents([(7, "same"), (7, "same"), (None, "same"), (None, "alone")])
    rows = ed.exact_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in rows) == [(0, 0, 1, True), (0, 7, 3, False), (7, 7, 3, False), (7, 7, 3, True)]
    assert sorted(r.text for r in ed.without_exact_duplicates(docs).collect()) == ["alone", "same"]
    assert ed.exact_duplicates(documents([])).count() == 0
    assert ed.without_exact_duplicates(documents([])).count() == 0

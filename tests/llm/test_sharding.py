from __future__ import annotations

import random
import zlib

from isobar.llm import sharding


def test_shards_follow_the_running_total(spark, documents):
    rng = random.Random(3)
    rows = [(rng.randrange(10**12), "é" * rng.choice([0, 3, 40, 700])) for _ in range(600)] + [(1, None), (None, "no id"), (5, "twice"), (5, "twice")]
    got = sharding.balanced_shards(documents(rows), 16).collect()
    assert len(got) == len(rows)
    sizes = {(i, zlib.crc32((t or "").encode())): len((t or "").encode()) + 1 for i, t in rows}
    assert all(sizes[r.doc_id, r.text_crc32] == r.size for r in got)
    ordered = sorted(got, key=lambda r: (r.shard, r.slot))
    ids = [r.doc_id or 0 for r in ordered]
    assert ids == sorted(ids)
    total, at = sum(r.size for r in got), 0
    for r in ordered:
        assert r.shard == (2 * at + r.size) * 16 // (2 * total)
        at += r.size
    for s in range(16):
        assert [r.slot for r in ordered if r.shard == s] == list(range(sum(r.shard == s for r in got)))


def test_few_rows_and_none(spark, documents):
    assert [(r.shard, r.slot) for r in sharding.balanced_shards(documents([(1, "only")]), 16).collect()] == [(8, 0)]
    assert sharding.balanced_shards(documents([]), 16).count() == 0

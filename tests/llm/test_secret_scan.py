from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from isobar.llm import secret_scan as ss

# Every key below is made up for the test.
KEY = "q7Zp2Xv9Lm4Rt8Ks1Wd6Hy3B"


def plain_spans(text):
    """Known formats by the longest run at each place, shorter ones dropped afterwards."""
    found = []
    for kind, pattern, part, least in (
        ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
        ("access", r"AKIA[A-Z0-9]+", 0, 18),
        ("hex", r"[0-9a-f]+", 0, 16),
    ):
        found += [(m.start(), m.end(), kind) for m in re.finditer(pattern, text, re.A) if len(m[part]) >= least]
    return ss.spelled(found)


def test_known_formats(documents):
    rng = random.Random(3)
    parts = ["token", "=", ":", " ", '"', "API_KEY", "apikey", "é", "deadbeef" * 3, "AKIA" + "B7" * 8, "AKIAB", "secret", KEY, "word", "0123456789abcde", "f", "\n", "paſſwd="]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(40)))) for i in range(400)]
    docs = documents(rows).withColumn("spans", F.lit("clash"))
    got = {r.doc_id: r for r in ss.scan_secrets(docs, b"").collect()}
    for i, text in rows:
        assert got[i].base_spans == plain_spans(text)
        assert set(filter(None, got[i].base_spans.split(","))) <= set(got[i].spans.split(","))
        assert got[i].n_hex == plain_spans(text).count("hex")


def test_only_what_compression_cannot_explain_is_new():
    dictionary = b"default_client_name_v2 example_private_key_id_1"
    assert ss.novel_spans(f"the private key is {KEY} for now", dictionary)
    assert not ss.novel_spans("the private key is example_private_key_id_1 for now", dictionary)
    assert not ss.novel_spans("credential aaaaaaaaaaaa1aaaaaaaaaaaa here", dictionary)
    assert not ss.novel_spans(f"an ordinary sentence with {KEY} in it", dictionary)


def test_dictionary_holds_what_many_documents_share(documents):
    shared = [(i, f"bearer common_client_id_77 and {KEY[i % 20:]}{i}xx{i * 7919}") for i in range(60)]
    assert b"common_client_id_77" in ss.identifier_dictionary(documents(shared))


def test_a_key_pasted_into_many_documents_stays_new(documents):
    texts = [f"note {i}: the bearer {KEY} and common_client_id_77" for i in range(60)]
    dictionary = ss.identifier_dictionary(documents([*enumerate(texts), *((100 + i, "token my_copied_name_5") for i in range(60))]))
    assert KEY.encode() not in dictionary and b"my_copied_name_5" not in dictionary
    assert b"common_client_id_77" in dictionary
    assert ss.novel_spans(texts[0], dictionary)


def test_each_sensitive_word_alone_starts_the_search(documents):
    words = ["password", "passwd", "secret", "token", "api_key", "api key", "apikey", "credential", "private_key", "private key", "bearer", "authorization", "access key", "access_key", "access-key"]
    assert all(ss.CONTEXT.fullmatch(w) for w in words)
    found = ss.scan_secrets(documents([(i, f"{w}: {KEY}") for i, w in enumerate(words)]), b"").collect()
    assert [r.n_novel for r in found] == [1] * len(words)


def test_keys_before_their_word_and_over_several_lines():
    rng = random.Random(5)
    lines = ["".join(rng.choices("ABCDEFGHabcdefgh0123456789+/", k=n)) for n in (64, 64, 64, 10)]
    made_up = "-----BEGIN PRIVATE KEY-----\n" + "\n".join(lines) + "\n-----END PRIVATE KEY-----\n"
    assert [made_up[s:e] for s, e, _ in ss.novel_spans(made_up, b"")] == ["\n".join(lines)]
    before = f"{KEY} is the password"
    assert [before[s:e] for s, e, _ in ss.novel_spans(before, b"")] == [KEY]
    assert not ss.novel_spans(f"{KEY} {'far away ' * 10} password {'far away ' * 10} {KEY}", b"")


def test_a_key_written_twice_is_new_in_both_places():
    assert len(ss.novel_spans(f"password={KEY}\nlogin with password '{KEY}'", b"")) == 2


def test_odd_rows(documents):
    rows = ss.scan_secrets(documents([(1, None), (1, ""), (None, "token=" + "a1" * 50_000)]), b"").collect()
    assert sorted(r.n_assign for r in rows) == [0, 0, 1]
    assert ss.scan_secrets(documents([]), b"").count() == 0

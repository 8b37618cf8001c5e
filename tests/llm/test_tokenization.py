from __future__ import annotations

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from isobar.llm import tokenization as tk


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def odd_texts():
    rng = random.Random(4)
    parts = ["don't", "we'll", "  ", "\n\n", " ", "\t", " ", " ", "é", "日本語", "<|endoftext|>", "<|endof", "text|>", "123", "a1b2", "...", "'", "s", "🙂", "naïve", "word", "zz"]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 600))) for _ in range(300)] + ["", None, "x" * 5000, " " * 3000, "日本" * 2000, "ab1" * 3000]


def test_round_trip_equals_the_library(spark, documents, library):
    rows = list(enumerate(odd_texts()))
    docs = documents(rows).withColumn("ids", F.lit("clash")).withColumn("key", F.lit(0))
    got = {r.doc_id: r for r in tk.decode(tk.encode(docs, os.environ["TOKENIZER_DIR"]), os.environ["TOKENIZER_DIR"]).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        want = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == want
        assert got[i].text == library.decode(want, skip_special_tokens=False) == (text or "")
    assert tk.encode(documents([]), os.environ["TOKENIZER_DIR"]).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "B", " ", "  ", "\n", "'s", "'", "7", "ß", "-", " ", "<|endoftext|>", "|", "<"]), max_size=200))
def test_cut_texts_encode_as_in_one_piece(parts):
    codec, data = tk.codec(os.environ["TOKENIZER_DIR"]), "".join(parts).encode()
    assert codec.encode(data).tolist() == codec.encode_whole(data)


def test_some_cuts_are_taken_back():
    codec = tk.codec(os.environ["TOKENIZER_DIR"])
    for text in odd_texts():
        codec.encode((text or "").encode())
    assert set(codec.joints.values()) == {True, False}

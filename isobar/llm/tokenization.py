"""Byte-pair encoding and decoding with reuse of repeated stretches of text.

Texts are cut where a rolling hash of the last bytes says so.  The cuts depend
on the content alone, so a passage that occurs in many documents yields the
same chunks wherever it stands, and a worker encodes a chunk once for as long
as it remembers it.  Cutting can change the tokens around a cut.  Every cut is
therefore checked: the words around it are encoded in one piece and in two, and
where the results differ the cut is taken back and its chunks are encoded as
one.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from isobar.llm.text import in_slices, map_arrow, map_texts

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How this vocabulary splits a text into words before merging bytes; part of its definition.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
WINDOW = 8
CUT_ONE_IN = 64
MOST_REMEMBERED = 100_000
#: Class of each byte: white space, letters (with all bytes of characters beyond ASCII), digits, other signs.
CLASSES = np.array([0 if c == 32 or 9 <= c <= 13 else 1 if c >= 128 or chr(c).isalpha() else 2 if chr(c).isdigit() else 3 for c in range(256)], np.uint8)


def cuts(data: bytes) -> list[tuple[int, int, int]]:
    """Content-defined cuts as (start, cut, end), where start and end enclose the words around the cut.

    A blank after a printable ASCII sign always begins a new word of the
    vocabulary's split pattern, so nothing beyond such a place can change the
    tokens before it.  ``start`` and ``end`` are the nearest such places, and
    at most one cut is made between two of them.
    """
    if len(data) <= WINDOW:
        return []
    raw = np.frombuffer(data, np.uint8)
    kinds = CLASSES[raw]
    places = np.flatnonzero(kinds[WINDOW:] != kinds[WINDOW - 1 : -1])
    windows = np.lib.stride_tricks.sliding_window_view(raw, WINDOW)
    hashes = np.ascontiguousarray(windows[places]).view("<u8").ravel() * np.uint64(0x9E3779B97F4A7C15)
    places = places[(hashes >> np.uint64(40)) % np.uint64(CUT_ONE_IN) == 0] + WINDOW
    blanks = np.flatnonzero((raw[1:] == 32) & (raw[:-1] > 32) & (raw[:-1] < 127)) + 1
    edges = np.concatenate(([0], blanks, [len(data)]))
    span, first = np.unique(np.searchsorted(edges, places, "right"), return_index=True)
    return list(zip(edges[span - 1].tolist(), places[first].tolist(), edges[span].tolist()))


class Codec:
    """Encodes and decodes texts chunk by chunk."""

    def __init__(self, folder: str) -> None:
        import tiktoken

        with open(os.path.join(folder, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        end = len(ranks)
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: end})
        self.bytes_of = [token for token, _ in sorted(ranks.items(), key=lambda x: x[1])] + [END_OF_TEXT.encode()]
        self.chunks: dict[bytes, bytes] = {}
        self.joints: dict[tuple[bytes, bytes], bool] = {}

    def encode_whole(self, data: bytes) -> list[int]:
        return self.encoding.encode(data.decode(), allowed_special="all")

    def _chunk(self, data: bytes) -> bytes:
        ids = self.chunks.get(data)
        if ids is None:
            if len(self.chunks) >= MOST_REMEMBERED:
                self.chunks.clear()
            ids = np.array(self.encode_whole(data), "<u2").tobytes()
            if len(data) < 4096:
                self.chunks[data] = ids
        return ids

    def _agrees(self, left: bytes, right: bytes) -> bool:
        """Whether the words around a cut get the same tokens in two pieces as in one."""
        if not left:
            return True
        agrees = self.joints.get((left, right))
        if agrees is None:
            if len(self.joints) >= MOST_REMEMBERED:
                self.joints.clear()
            agrees = self.encode_whole(left) + self.encode_whole(right) == self.encode_whole(left + right)
            self.joints[left, right] = agrees
        return agrees

    def encode(self, data: bytes) -> np.ndarray:
        """The text's token ids, the same as when it is encoded in one piece."""
        ids, begun = [], 0
        for start, cut, end in cuts(data):
            if self._agrees(data[start:cut], data[cut:end]):
                ids.append(self._chunk(data[begun:cut]))
                begun = cut
        ids.append(self._chunk(data[begun:]))
        return np.frombuffer(b"".join(ids), "<u2")

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def codec(folder: str) -> Codec:
    """The folder's codec, loaded once per Python worker."""
    return Codec(folder)


def encode(docs: DataFrame, tokenizer_dir: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each text.

    ``tokenizer_dir`` is a folder on every machine that holds the vocabulary
    file.  NULL and empty texts have no tokens.  The end-of-text mark is one
    token wherever its characters stand in a text.  Texts are encoded whole,
    whatever their length; repeated rows are encoded alike, other columns are
    ignored, and an empty table gives an empty result.
    """

    def per_batch(texts: list[bytes]) -> list:
        ids = [codec(tokenizer_dir).encode(t) for t in texts]
        offsets = np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int32)
        return [pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype(np.int32))]

    rows = docs.select(F.col(id_column).alias("key"), F.col(text_column).alias("text"))
    return map_texts(rows, per_batch, "ids array<int>").withColumnRenamed("key", "doc_id")


def decode(encoded: DataFrame, tokenizer_dir: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``text``, decoded from the ``ids`` of ``encoded``.

    Bytes that form no character, as in a token list cut in the middle of one,
    become replacement characters.  NULL ids give an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from_ids = codec(tokenizer_dir).decode
        for batch in in_slices(batches):
            lists = batch.column("ids").fill_null([])
            ids, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths())
            texts = [from_ids(part.tolist()).decode(errors="replace") for part in np.split(ids, ends)[: len(lists)]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    rows = encoded.select("doc_id", "ids")
    return map_arrow(rows, run, StructType([*rows.schema.fields, StructField("text", StringType())]))

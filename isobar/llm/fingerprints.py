"""Document fingerprints from Lempel-Ziv phrases.

Compressors of the Lempel-Ziv family read a text as phrases: each is the
longest one seen before plus the next symbol.  Texts that would help compress
each other share many phrases.  A document's fingerprint keeps the smallest
hashes of its phrase set, one for each of a fixed number of hash ranges; the
share of ranges on which two fingerprints agree estimates how alike the phrase
sets are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from isobar.llm.sharding import id_range
from isobar.llm.text import map_arrow

SLOTS = 64
SYMBOL_BYTES = 16
EMPTY = 2**32 - 1
MASK = 2**64 - 1


def symbols(text: bytes) -> list[bytes]:
    """Words of the text; a word of more than 16 bytes is several symbols."""
    found = text.split()
    if max(map(len, found), default=0) > SYMBOL_BYTES:
        found = [w[i : i + SYMBOL_BYTES] for w in found for i in range(0, len(w), SYMBOL_BYTES)]
    return found


class PhraseParser:
    """Phrases of a text, read from left to right; a copy can go on with another ending."""

    def __init__(self) -> None:
        self.phrases: set[int] = set()
        self.open = 0

    def copy(self) -> PhraseParser:
        other = PhraseParser()
        other.phrases, other.open = set(self.phrases), self.open
        return other

    def read(self, found: list[bytes]) -> PhraseParser:
        from xxhash import xxh64_intdigest

        phrases, phrase = self.phrases, self.open
        for symbol in map(xxh64_intdigest, found):
            phrase = ((phrase ^ symbol) * 0x9E3779B97F4A7C15 + 1) & MASK
            if phrase not in phrases:
                phrases.add(phrase)
                phrase = 0
        self.open = phrase
        return self

    def signature(self) -> np.ndarray:
        """The smallest hash in each range; a range without phrases borrows from the next one that has some."""
        slots = np.full(SLOTS, EMPTY, np.uint32)
        if self.phrases or self.open:
            hashes = np.fromiter({*self.phrases, self.open} - {0}, np.uint64)
            hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            hashes ^= hashes >> np.uint64(32)
            np.minimum.at(slots, (hashes >> np.uint64(58)).astype(np.int64), (hashes & np.uint64(EMPTY)).astype(np.uint32))
            filled = np.flatnonzero(slots != EMPTY)
            if len(filled):
                slots = slots[filled[np.searchsorted(filled, np.arange(SLOTS)) % len(filled)]]
        return slots


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of ranges with equal smallest hashes; two empty texts are alike."""
    return float(np.mean(a == b))


def fingerprint(text: str | None) -> np.ndarray:
    """Fingerprint of one text; NULL counts as empty."""
    return PhraseParser().read(symbols((text or "").encode())).signature()


def as_text(signature: np.ndarray) -> str:
    return signature.astype(">u4").tobytes().hex()


def in_id_order(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows of ``chunk``, ``borrowed``, ``doc_id``, ``text``, sorted by descending id within each chunk.

    Chunks are ranges of ids in one partition each.  A chunk ends with a
    ``borrowed`` copy of the first row of the chunk that follows it in
    descending order (the last chunk borrows the very first row), so every
    document meets its successor without a global sort in one task.
    """
    chunks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        F.coalesce(F.col(id_column).cast("bigint"), F.lit(-(2**63))).alias("place"),
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    rows = id_range(rows, "place", chunks).withColumnRenamed("range", "chunk")
    by_chunk = Window.orderBy("chunk")
    tops = rows.groupBy("chunk").agg(F.max("place").alias("place"))
    borrower = F.coalesce(F.lead("chunk").over(by_chunk), F.first("chunk").over(by_chunk))
    rows = rows.join(F.broadcast(tops.select("chunk", "place", borrower.alias("borrower"))), ["chunk", "place"], "left")
    own, lent = F.struct("chunk", F.lit(False).alias("borrowed")), F.struct(F.col("borrower").alias("chunk"), F.lit(True).alias("borrowed"))
    targets = F.when(F.col("borrower").isNull(), F.array(own)).otherwise(F.array(own, lent))
    placed = rows.select(F.explode(targets).alias("to"), "place", "doc_id", "text").select("to.*", "place", "doc_id", "text")
    placed = placed.repartitionById(chunks, F.col("chunk"))
    return placed.sortWithinPartitions("chunk", "borrowed", F.desc("place"), "text").select("chunk", "borrowed", "doc_id", "text")


class ReadText:
    """A parsed text whose last third can be replaced."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.third = len(text) // 3
        self.kept = text[: len(text) - self.third]
        head = self.kept.encode()
        self.whole_words = head.rfind(b" ") + 1
        self.start = PhraseParser().read(symbols(head[: self.whole_words]))
        self.signature = self.start.copy().read(symbols(text.encode()[self.whole_words :])).signature()

    def edited(self, following: str) -> tuple[str, np.ndarray]:
        """The text with its last third replaced by the start of another one, and its fingerprint."""
        text = self.kept + following[: self.third]
        return text, self.start.copy().read(symbols(text.encode()[self.whole_words :])).signature()


RESULT = (
    "doc_id bigint, n_chars bigint, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def fingerprint_stability(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's fingerprint, set against an edited version and against the next document.

    The edited text ends with the beginning of the next document (by descending
    id; after the last comes the first) in place of its last third.  Returns
    ``doc_id``, ``n_chars``, ``edited_text``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (0 to 1).  NULL
    texts are empty; documents without an id come last; equal ids are ordered
    by text.  A single document follows itself.  An empty table gives an empty
    result.
    """

    schema = to_arrow_schema(StructType.fromDDL(RESULT))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, place = None, None
        for batch in batches:
            made = []
            for chunk, borrowed, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("chunk", "borrowed", "doc_id", "text"))):
                if borrowed and (place is None or place[0] != chunk):
                    continue  # a further copy of the borrowed row, where its id repeats
                now = ReadText(text)
                if place and place[0] == chunk:
                    changed_text, changed = held.edited(text)
                    near = likeness(held.signature, changed), likeness(held.signature, now.signature)
                    made.append((place[1], len(held.text), changed_text, as_text(held.signature), as_text(changed), *near))
                held, place = now, None if borrowed else (chunk, doc_id)
            columns = zip(*made) if made else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return map_arrow(in_id_order(docs, id_column, text_column), run, RESULT)

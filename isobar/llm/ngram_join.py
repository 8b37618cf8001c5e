"""Documents whose sets of word n-grams overlap almost wholly, by Jaccard similarity.

Two sets that similar must share a token among the first few of each, whatever
order all tokens are put in.  The first order here puts rare tokens first:
documents meet at a shared token of their beginnings, and its places there
bound how much can follow, which rules most pairs out.  A short sketch of each
set gives a least number of tokens that only one of a pair has, which rules out
most of the others.  A pair must also share a beginning under every other order
before the whole sets are compared.

Only the groups of linked documents are asked for, so pairs that are linked
already need no comparison.  First every token's documents are compared with
the one of them that has the most common tokens: the least edited of a group of
copies.  Then only pairs from different groups are left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.llm.components import components
from isobar.llm.text import in_slices, map_arrow, stored, text_bytes

#: Tokens are counted by the first bits of their hash, in slices that are added up apart.
COUNTER_BITS, SLICE_BITS = 24, 17
SLICES = 2 ** (COUNTER_BITS - SLICE_BITS)
#: Odd factors that put equally frequent tokens into a different order each.
ORDERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
#: Bits of a set's sketch.
SKETCH_BITS = 2048
FURTHER = [f"beginning_{k}" for k in range(1, len(ORDERS))]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(29)


def tokens_of(text: bytes, words_each: int) -> np.ndarray:
    """Hashes of the distinct n-grams of words, ascending; of fewer words the whole sequence, of none nothing."""
    from xxhash import xxh3_64_intdigest

    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(len(words), words_each)
    made = np.full(len(words) - length + 1 if length else 0, length, np.uint64)
    for i in range(length):
        made = _mixed(made * np.uint64(3) + hashes[i : i + len(made)])
    return np.unique(made)


def sketch(tokens: np.ndarray) -> np.ndarray:
    """For each value of a token's last bits, whether an odd number of tokens has it.

    A token that only one of two sets has changes one bit, so the sets differ
    in at least as many tokens as their sketches in bits.
    """
    odd = np.bincount((tokens % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def token_levels(docs: DataFrame, words_each: int) -> np.ndarray:
    """How frequent tokens are in all documents: twice the binary logarithm of their count.

    Tokens share 2**24 counters, so the result has 16 MB whatever the input.
    Two tokens of one counter count as equally frequent, which can cost
    comparisons but no result.
    """
    import zstandard

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held, size = np.zeros(2**COUNTER_BITS, np.uint32), [], 0

        def add() -> None:
            if held:
                at, n = np.unique(np.concatenate(held), return_counts=True)
                total[at] += n.astype(np.uint32)
                held.clear()

        for batch in batches:
            for text in text_bytes(batch.column("text")):
                held.append((tokens_of(text, words_each) >> np.uint64(64 - COUNTER_BITS)).astype(np.uint32))
                size += len(held[-1])
                if size > 2**21:
                    add()
                    size = 0
        add()
        pack = zstandard.ZstdCompressor(level=1).compress
        parts = [pack(part.tobytes()) for part in total.reshape(SLICES, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], ["slice", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for part, counts in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
                own = np.frombuffer(unpack(counts), np.uint32)
                totals[part] = totals[part] + own if part in totals else own.astype(np.uint64)
        levels = [np.log2(np.maximum(t, 1)) * 2 for t in totals.values()]
        packed = pa.array([level.astype(np.uint8).tobytes() for level in levels], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), packed], ["slice", "levels"])

    counts = map_arrow(docs.select("text"), count, "slice int, counts binary").repartition("slice")
    made = {r.slice: r.levels for r in map_arrow(counts, add_up, "slice int, levels binary").collect()}
    return np.frombuffer(b"".join(made.get(i, bytes(2**SLICE_BITS)) for i in range(SLICES)), np.uint8)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)))


class TokenOrders:
    """Puts the tokens of a set into each of the orders."""

    def __init__(self, levels: np.ndarray, percent: int) -> None:
        self.levels, self.percent = levels, percent

    def level(self, tokens: np.ndarray) -> np.ndarray:
        return self.levels[tokens >> np.uint64(64 - COUNTER_BITS)]

    def beginning(self, tokens: np.ndarray, order: int) -> np.ndarray:
        """The tokens of which two similar sets must share one."""
        length = len(tokens) * (100 - self.percent) // 100 + 1
        key = self.level(tokens).astype(np.uint64) << np.uint64(56) | tokens * np.uint64(ORDERS[order]) >> np.uint64(8)
        return tokens[np.argsort(key, kind="stable")[:length]]


def beginnings(docs: DataFrame, orders: Broadcast, words_each: int) -> DataFrame:
    """Per document ``size`` and ``digest`` of its token set, ``common`` (mean level of its tokens), ``sketch`` and its ``first`` tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh128_digest

        for batch in in_slices(batches):
            sets = [tokens_of(text, words_each) for text in text_bytes(batch.column("text"))]
            columns = [
                batch.column("doc_id"),
                pa.array([len(t) for t in sets], pa.int64()),
                pa.array([xxh128_digest(t.tobytes()) for t in sets], pa.binary()),
                pa.array([float(orders.value.level(t).mean()) if len(t) else 0.0 for t in sets], pa.float32()),
                _lists([sketch(t) for t in sets]),
                _lists([orders.value.beginning(t, 0) for t in sets]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "digest", "common", "sketch", "first"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_arrow(docs.select("doc_id", "text"), run, f"doc_id {id_type}, size bigint, digest binary, common float, sketch array<bigint>, first array<bigint>")


def whole_sets(docs: DataFrame, orders: Broadcast, words_each: int) -> DataFrame:
    """Per document the ``digest`` of its token set, all its ``tokens``, and its ``beginnings`` by the further orders."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh128_digest

        for batch in in_slices(batches):
            sets = [tokens_of(text, words_each) for text in text_bytes(batch.column("text"))]
            further = [_lists([orders.value.beginning(t, k) for t in sets]) for k in range(1, len(ORDERS))]
            columns = [pa.array([xxh128_digest(t.tobytes()) for t in sets], pa.binary()), _lists(sets), *further]
            yield pa.RecordBatch.from_arrays(columns, ["digest", "tokens", *FURTHER])

    return map_arrow(docs.select("text"), run, "digest binary, tokens array<bigint>" + "".join(f", {c} array<bigint>" for c in FURTHER))


def _can_overlap(percent: int) -> Column:
    """Whether what follows the shared token of ``a`` and ``b`` can still be enough."""
    left = F.least(F.expr("a.size - a.place"), F.expr("b.size - b.place"))
    return left * (100 + percent) >= (F.col("a.size") + F.col("b.size")) * percent


@dataclass
class Sets:
    """The distinct token sets of some documents, and the way to tell which of them are similar."""

    docs: DataFrame
    prints: DataFrame
    """``set``, ``doc_id``, ``size``, ``digest``, ``common``, ``sketch`` and ``first`` of each distinct set."""
    orders: Broadcast
    words_each: int
    percent: int

    def compared(self, pairs: DataFrame) -> DataFrame:
        """The pairs ``a``, ``b`` that are similar: first by their sketches, then by the further orders, last by their whole sets.

        Only the texts of documents in these pairs are read again.
        """
        for side in "ab":
            pairs = pairs.join(self.prints.select(F.col("set").alias(side), F.col("size").alias(f"size_{side}"), F.col("sketch").alias(f"sketch_{side}")), side)
        apart = reduce(add, [F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_BITS // 64)])
        both = F.col("size_a") + F.col("size_b")
        pairs = stored(pairs.where((both - apart) * (100 + self.percent) >= both * 2 * self.percent).select("a", "b"), "pairs")
        asked = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()
        asked = stored(asked.join(self.prints.select("set", "doc_id", "digest"), "set"), "asked")
        again = self.docs.alias("d").join(asked.select("doc_id").distinct().alias("w"), F.expr("d.doc_id <=> w.doc_id"), "left_semi")
        whole = whole_sets(again, self.orders, self.words_each).groupBy("digest").agg(*[F.first(c).alias(c) for c in ("tokens", *FURTHER)])
        whole = stored(whole.join(asked.select("set", "digest"), "digest").drop("digest"), "whole-sets")

        for side in "ab":
            pairs = pairs.join(whole.select(F.col("set").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in FURTHER]), side)
        pairs = stored(pairs.where(reduce(and_, [F.arrays_overlap(f"{c}_a", f"{c}_b") for c in FURTHER])).select("a", "b"), "candidates")
        for side in "ab":
            pairs = pairs.join(whole.select(F.col("set").alias(side), F.col("tokens").alias(f"tokens_{side}")), side)
        overlap = F.size(F.array_intersect("tokens_a", "tokens_b"))
        enough = overlap * (100 + self.percent) >= (F.size("tokens_a") + F.size("tokens_b")) * self.percent
        return stored(pairs.where(enough).select("a", "b"), "links")

    def groups(self) -> DataFrame:
        """``node`` and ``root`` for every set that is linked to another one."""
        places = self.prints.select("set", F.posexplode("first").alias("place", "token"))
        shared = places.groupBy("token").count().where("count > 1").select("token")
        places = places.join(shared, "token").join(self.prints.select("set", "size", "common"), "set")
        places = stored(places, "places")

        ends = F.least("a.set", "b.set").alias("a"), F.greatest("a.set", "b.set").alias("b")
        hubs = places.groupBy("token").agg(F.max(F.struct("common", "set", "size", "place")).alias("b"))
        stars = places.select("token", F.struct("set", "size", "place").alias("a")).join(hubs, "token").where("a.set <> b.set")
        links = self.compared(stars.where(_can_overlap(self.percent)).select(*ends).distinct())

        groups = components(links).select(F.col("node").alias("set"), "root")
        places = places.join(groups, "set", "left").select("token", "set", "size", "place", F.coalesce("root", "set").alias("root"))
        places = stored(places, "grouped-places")
        mixed = places.groupBy("token").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most").select("token")
        places = places.join(mixed, "token")
        apart = (F.col("a.token") == F.col("b.token")) & (F.col("a.root") < F.col("b.root")) & _can_overlap(self.percent)
        rest = places.alias("a").join(places.alias("b"), apart).select(*ends).distinct()
        return components(links.union(self.compared(rest)))


def ngram_components(docs: DataFrame, words_each: int = 3, percent: int = 90) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    A document's set holds its distinct n-grams of ``words_each`` words (A-Z in
    lower case, split at ASCII white space), or the whole sequence if it has
    fewer words.  Two documents link when their sets' Jaccard similarity is at
    least ``percent`` in a hundred; ``component_id`` is the smallest id that is
    reached over links.  A document that is NULL or has no words has an empty
    set and links with nothing.  NULL ids are passed over when the smallest is
    taken.  Repeated rows are returned as often as they come, other columns are
    ignored, and an empty table gives an empty result.

    Tokens are 64-bit hashes.  Documents of a group whose similarity lies just
    below the bound are told apart by the places of their shared tokens, a
    comparison of two numbers, never by writing out their pairs.
    """
    docs = docs.select("doc_id", "text")
    orders = docs.sparkSession.sparkContext.broadcast(TokenOrders(token_levels(docs, words_each), percent))
    prints = stored(beginnings(docs, orders, words_each).withColumn("row", F.monotonically_increasing_id()), "beginnings")
    groups = prints.where("size > 0").groupBy("digest").agg(F.min("row").alias("row"), F.min("doc_id").alias("least"))
    groups = stored(groups, "equal-sets")
    sets = stored(prints.join(groups.select("row"), "row").withColumnRenamed("row", "set"), "sets")
    linked = Sets(docs, sets, orders, words_each, percent).groups()

    named = groups.join(linked.withColumnRenamed("node", "row"), "row", "left").select("digest", "least", F.coalesce("root", "row").alias("root"))
    named = stored(named, "named")
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    named = named.join(least, "root").select("digest", "component_id")
    own = F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return prints.select("doc_id", "size", "digest").join(named, "digest", "left").select("doc_id", F.col("size").alias("n_shingles"), own.alias("component_id"))

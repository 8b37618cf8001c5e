"""Toxicity by the nearest labelled examples.

A bounded sample of labelled texts becomes an inverted index of all their terms:
words, and word beginnings so that inflected forms meet.  Blocks of similar
examples know the largest weight of each term, so a text is compared only with
blocks that can still hold a nearer neighbour.  The neighbours are those of
largest TF-IDF cosine among all examples.  Terms that speak for the label weigh
more the less likely chance explains them, so one telling word counts among
hundreds of ordinary ones.  The neighbours vote with their cosine as weight,
and a prior vote keeps weak evidence near the base rate.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate, chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.llm.text import in_slices, map_arrow, map_texts, remainder, stored, text_bytes

PREFIXES = (4, 5, 6, 7, 8)
REPEATS = (2, 4, 8)
#: Parts, by range of term hashes, in which the index is put together.
PARTS = 64
#: Examples in a block, and texts that are compared at once.
BLOCK, TEXTS_AT_ONCE = 128, 250
#: Texts whose terms are looked up at once.
TEXTS_LOOKED_UP = 50
#: A term is frequent if more than one example in so many has it.
FREQUENT = 20
#: Cosine and example of a neighbour, as scores remember it.
NEIGHBOUR = np.dtype("f8,i4")
#: Every character that is no letter, digit or part of one becomes a blank; A-Z become lower case.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def word_and_beginnings(word: bytes) -> tuple[bytes, ...]:
    """A word and its beginnings, each marked by a star."""
    return word, *(word[:n] + b"*" for n in PREFIXES if len(word) >= n)


def repeated(hashes: np.ndarray, times: int) -> np.ndarray:
    """Hashes of the terms that stand for so many occurrences of the given ones."""
    return (hashes ^ np.uint64(times)) * np.uint64(0x9E3779B97F4A7C15)


_known: dict[bytes, np.ndarray] = {}


def word_terms(word: bytes) -> np.ndarray:
    """Hashes of a word and of its beginnings, remembered for the next text."""
    from xxhash import xxh64_intdigest

    if len(_known) >= 200_000:
        _known.clear()
    _known[word] = np.array([xxh64_intdigest(t) for t in word_and_beginnings(word)], np.uint64)
    return _known[word]


def forget_words() -> None:
    """Free the remembered words at the end of a task; the worker lives on and needs the memory for others."""
    _known.clear()


def hashed_terms(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each term of the text, ascending, and one plus the logarithm of its count.

    Terms are words and word beginnings.  One that occurs at least 2, 4 or 8
    times is also a term with that mark: a beginning that anyone may use once
    can be telling when it keeps coming.
    """
    words = Counter(text.translate(LETTERS).split())
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0, np.float32)
    own = [found if (found := _known.get(w)) is not None else word_terms(w) for w in words]
    hashes, place = np.unique(np.concatenate(own), return_inverse=True)
    counts = np.bincount(place, np.repeat(np.fromiter(words.values(), np.int64, len(words)), [len(t) for t in own]))
    marked = [repeated(hashes[counts >= n], n) for n in REPEATS]
    counts = np.concatenate((counts, np.ones(sum(map(len, marked)))))
    hashes = np.concatenate((hashes, *marked))
    order = np.argsort(hashes)
    return hashes[order], (1 + np.log(counts[order])).astype(np.float32)


class TermLookup:
    """Finds the terms of texts in an index by their words, which are remembered for the next texts."""

    def __init__(self, terms: np.ndarray) -> None:
        self.terms = terms
        self.marked = [self._find(repeated(terms, n)) for n in REPEATS]
        self._forget()

    def _forget(self) -> None:
        self.numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.places, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each hash among the terms, or -1."""
        if not len(self.terms):
            return np.full(len(hashes), -1, np.int32)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at, -1).astype(np.int32)

    def _learn(self, words: list[bytes]) -> None:
        from xxhash import xxh64_intdigest

        own = [word_and_beginnings(w) for w in words]
        at = self._find(np.fromiter(map(xxh64_intdigest, chain.from_iterable(own)), np.uint64))
        found = np.concatenate(([0], np.cumsum(at >= 0)))[np.cumsum([len(t) for t in own])]
        self.ends = np.concatenate((self.ends, self.ends[-1] + found))
        self.places = np.concatenate((self.places, at[at >= 0]))

    def find(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What :func:`hashed_terms` gives, for terms in the index: text, place and one plus the logarithm of the count, by text."""
        words = [Counter(t.translate(LETTERS).split()) for t in texts]
        if len(self.numbers) >= 200_000:
            self._forget()
        number = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), np.int64)
        if new := len(self.numbers) - len(self.ends) + 1:
            self._learn([*islice(reversed(self.numbers), new)][::-1])
        times = np.fromiter(chain.from_iterable(w.values() for w in words), np.int64)
        owner, at = spread(self.ends[number], self.ends[number + 1] - self.ends[number])
        text = np.repeat(np.arange(len(texts)), [len(w) for w in words])
        key = text[owner] * len(self.terms) + self.places[at]
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.concatenate((key[:1] >= 0, key[1:] != key[:-1])))
        counts = np.add.reduceat(times[owner][order], first) if len(first) else first
        text, place = np.divmod(key[first], max(len(self.terms), 1))
        found = [(text, place, 1 + np.log(counts))]
        for n, marked in zip(REPEATS, self.marked):
            own = np.flatnonzero(counts >= n)
            own = own[marked[place[own]] >= 0]
            found.append((text[own], marked[place[own]], np.ones(len(own))))
        text, place, counts = (np.concatenate(c) for c in zip(*found))
        order = np.argsort(text, kind="stable")
        return text[order], place[order], counts[order].astype(np.float32)


def number_kind(most: int) -> np.dtype:
    """The smallest type that numbers so many things."""
    return np.min_scalar_type(most)


@dataclass
class ExampleIndex:
    """Inverted index of all terms of the labelled examples."""

    ids: list
    labels: np.ndarray
    base_rate: float
    terms: np.ndarray  # hashes in ascending order
    weights: np.ndarray  # of the terms
    starts: np.ndarray  # where each term's postings begin, and the end of the last
    examples: np.ndarray  # postings: the example
    counts: np.ndarray  # postings: which of the levels the term's count there has
    levels: np.ndarray  # one plus the logarithm of each count that occurs
    lengths: np.ndarray  # of the examples' weighted vectors
    memo: dict = field(default_factory=dict)
    made: Blocks | None = None

    @staticmethod
    def build(ids: list, labels: list[int], base_rate: float, parts: list[dict]) -> ExampleIndex:
        """``parts``: packed terms, weights, sizes, examples and counts, by ascending terms."""
        kinds = {"terms": np.uint64, "weights": np.float32, "sizes": np.int32, "examples": number_kind(len(ids))}
        terms, weights, sizes, examples = (np.frombuffer(b"".join(p[c] for p in parts), kind) for c, kind in kinds.items())
        counts = [np.zeros(0, np.float32), *(np.frombuffer(p["counts"], np.float32) for p in parts)]
        levels = np.unique(np.concatenate([np.unique(c) for c in counts]))
        counts = np.concatenate([np.searchsorted(levels, c).astype(number_kind(len(levels))) for c in counts])
        starts = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
        index = ExampleIndex(ids, np.array(labels, float), base_rate, terms, weights, starts, examples, counts, levels, np.zeros(len(ids)))
        for own, held in index.weighted():
            index.lengths += np.bincount(examples[own], held.astype(float) ** 2, len(ids))
        index.lengths = np.sqrt(index.lengths)
        return index

    def weighted(self) -> Iterator[tuple[slice, np.ndarray]]:
        """The postings' weighted counts, those of some terms at a time to save memory."""
        for at in range(0, len(self.terms), 2**16):
            starts = self.starts[at : at + 2**16 + 1]
            own = slice(starts[0], starts[-1])
            yield own, np.repeat(self.weights[at : at + 2**16], np.diff(starts)) * self.levels[self.counts[own]]

    def __getstate__(self) -> dict:
        """The arrays travel compressed, without remembered scores."""
        import zstandard

        pack = zstandard.ZstdCompressor(level=3).compress
        state = {**self.__dict__, "memo": {}, "made": None}
        return {k: (v.dtype.str, pack(v.tobytes())) if isinstance(v, np.ndarray) else v for k, v in state.items()}

    def __setstate__(self, state: dict) -> None:
        import zstandard

        unpack = zstandard.ZstdDecompressor().decompress
        self.__dict__.update({k: np.frombuffer(unpack(v[1]), v[0]) if isinstance(v, tuple) else v for k, v in state.items()})

    def blocks(self) -> Blocks:
        """The index in blocks of similar examples, made once in every process that searches it."""
        if self.made is None:
            self.made = Blocks(self)
        return self.made

    def nearest(self, texts: list[bytes], k: int) -> list[list[tuple[float, int]]]:
        """Per text the ``k`` examples of largest cosine as (cosine, example), ties by example number."""
        found = []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            found += self.blocks().nearest(texts[start : start + TEXTS_AT_ONCE], k) if self.ids else [[]] * len(texts[start : start + TEXTS_AT_ONCE])
        return found

    def scores(self, texts: list[bytes], k: int, prior_votes: float) -> list[tuple[float, np.ndarray]]:
        """Per text the probability of the label and the neighbours it rests on, packed for :meth:`evidence`."""
        from xxhash import xxh128_digest

        keys = [xxh128_digest(t) for t in texts]
        new = {key: t for key, t in zip(keys, texts) if key not in self.memo}
        if len(self.memo) >= 20_000:
            self.memo.clear()
            new = dict(zip(keys, texts))
        for key, top in zip(new, self.nearest(list(new.values()), k)):
            votes = sum(c for c, _ in top) + prior_votes
            score = (sum(c * self.labels[e] for c, e in top) + prior_votes * self.base_rate) / votes if top else self.base_rate
            self.memo[key] = float(score), np.array(top, NEIGHBOUR)
        return [self.memo[key] for key in keys]

    def evidence(self, neighbours: np.ndarray) -> list[dict]:
        """Id, cosine and label of each neighbour."""
        return [{"doc_id": self.ids[e], "cosine": c, "label": int(self.labels[e])} for c, e in neighbours.tolist()]


class Blocks:
    """The index laid out in blocks of examples, each with the largest share of every frequent term.

    The shares of rare terms are added up over their postings.  With the
    largest shares of the frequent ones they give a limit for all cosines of a
    block.  Each text is compared with its most promising blocks first, and
    then only with those whose limit is above its ``k``-th best cosine so far,
    so the result is that of comparing it with every example.
    """

    def __init__(self, index: ExampleIndex) -> None:
        n = len(index.ids)
        self.lookup = TermLookup(index.terms)
        self.weights, self.starts = index.weights, index.starts
        self.sizes = sizes = np.diff(index.starts)
        # Each posting in 8 bytes that are read at once: the example's place below, its share above.
        self.postings = np.empty(len(index.examples), np.int64)
        places, shares = self.postings.view("<i4")[::2], self.postings.view("<f4")[1::2]
        lengths = np.maximum(index.lengths, 1e-9)
        for own, held in index.weighted():
            shares[own] = held / lengths[index.examples[own]]
        frequent = np.flatnonzero(sizes * FREQUENT > n)
        self.row = np.full(len(sizes), -1, np.int32)
        self.row[frequent] = np.arange(len(frequent))
        table = np.zeros((len(frequent), -(-n // BLOCK) * BLOCK), np.float32)
        for row, (start, end) in zip(table, zip(index.starts[frequent], index.starts[frequent + 1])):
            row[index.examples[start:end]] = shares[start:end]
        self.order = self._similar_together(table[:, :n])
        places[:] = np.argsort(self.order).astype(np.int32)[index.examples]
        self.tables = np.zeros((table.shape[1] // BLOCK, len(frequent), BLOCK), np.float32)
        for b, block in enumerate(self.tables):
            own = self.order[b * BLOCK : (b + 1) * BLOCK]
            block[:, : len(own)] = table[:, own]
        self.largest = np.ascontiguousarray(self.tables.max(axis=2).T) if len(self.tables) else np.zeros((len(frequent), 0), np.float32)

    @staticmethod
    def _similar_together(table: np.ndarray) -> np.ndarray:
        """An order of the examples by the directions in which they differ most, found by repeated multiplication."""
        axes = np.random.default_rng(0).standard_normal((table.shape[1], 3)).astype(np.float32)
        for _ in range(8 if table.size else 0):
            axes = table.T @ (table @ (axes - axes.mean(axis=0)))
            axes = np.linalg.qr(axes - axes.mean(axis=0))[0]
        return np.lexsort((axes[:, -1], *(axes > 0).T)) if axes.shape[1] else np.arange(table.shape[1])

    def nearest(self, texts: list[bytes], k: int) -> list[list[tuple[float, int]]]:
        blocks, width = len(self.tables), len(self.tables) * BLOCK
        asked = np.zeros((len(texts), len(self.largest)), np.float32)
        cosines = np.zeros((len(texts), width), np.float32)
        for begun in range(0, len(texts), TEXTS_LOOKED_UP):
            text, at, counts = self.lookup.find(texts[begun : begun + TEXTS_LOOKED_UP])
            own = counts * self.weights[at]
            own /= np.sqrt(np.bincount(text, own.astype(float) ** 2))[text]
            row = self.row[at]
            often = row >= 0
            asked[begun + text[often], row[often]] = own[often]
            text, at, own = text[~often], at[~often], own[~often]
            edges = np.searchsorted(text, np.arange(TEXTS_LOOKED_UP + 1))
            for i in np.unique(text).tolist():
                terms = slice(edges[i], edges[i + 1])
                size = self.sizes[at[terms]]
                where = np.repeat(self.starts[at[terms] + 1] - np.cumsum(size), size) + np.arange(size.sum())
                postings = self.postings.take(where, mode="clip")
                shares = np.repeat(own[terms], size) * postings.view("<f4")[1::2]
                cosines[begun + i] = np.bincount(postings & 0xFFFFFFFF, shares, width)
        limits = asked @ self.largest + cosines.reshape(len(texts), blocks, BLOCK).max(axis=2)

        open_blocks = np.ones((len(texts), blocks), bool)
        first = np.argsort(-limits, axis=1)[:, : -(-k // BLOCK) + 1]
        now = np.zeros_like(open_blocks)
        np.put_along_axis(now, first, True, axis=1)
        best = np.full((len(texts), width), -1, np.float32)
        for _ in range(2):
            for b in np.flatnonzero(now.any(axis=0)).tolist():
                rows, own = np.flatnonzero(now[:, b]), slice(b * BLOCK, (b + 1) * BLOCK)
                if 2 * len(rows) > len(texts):
                    rows = slice(None)
                best[rows, own] = cosines[rows, own] + asked[rows] @ self.tables[b]
            open_blocks &= ~now
            least = np.partition(best, -k, axis=1)[:, -k] if width > k else np.full(len(texts), -1, np.float32)
            now = open_blocks & (limits + 1e-5 >= least[:, None])
        return [self._top(row, k) for row in best]

    def _top(self, cosines: np.ndarray, k: int) -> list[tuple[float, int]]:
        cosines = cosines[: len(self.order)].astype(float).round(6)
        least = np.partition(cosines, -k)[-k] if len(cosines) > k else 0
        hits = np.flatnonzero((cosines >= least) & (cosines > 0))
        return sorted(((float(cosines[h]), int(self.order[h])) for h in hits), key=lambda x: (-x[0], x[1]))[:k]


def spread(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each range its number, as often as it is long, and all the places in it."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[owner]


def labelled_sample(labels: DataFrame, label: str, most: int) -> DataFrame:
    """Up to ``most`` labelled ids, chosen by hash, as ``doc_id`` and ``label``; a repeated id counts once."""
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    return known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_examples: int = 4000, max_bytes: int = 2**26) -> ExampleIndex:
    """Index up to ``max_examples`` labelled documents, of ``max_bytes`` in all, with all their terms.

    The sample is drawn by hash and bounded, so the index stays small whatever
    the corpus holds.  Equal texts count once when terms are weighed.  A term's
    weight is its inverse document frequency, times what it tells about the
    label where it speaks for it.  Rows without an id are no examples; without
    any labelled example the index is empty.
    """
    sample = F.broadcast(labelled_sample(labels, label, max_examples))
    examples = docs.select("doc_id", "text").join(sample, "doc_id").select(F.struct("doc_id", "label").alias("key"), "text").dropDuplicates(["key"])
    examples = stored(examples, "examples")
    text = F.coalesce("text", F.lit(""))
    rows = examples.select("key.*", F.sha2(text, 256).alias("digest"), F.octet_length(text).alias("size")).orderBy(F.xxhash64("key.doc_id")).collect()
    rows = sorted((r for r, total in zip(rows, accumulate(r["size"] for r in rows)) if total <= max_bytes), key=lambda r: r.doc_id)
    if not any(r.label for r in rows):
        return ExampleIndex.build([], [], 0.0, [])
    numbers = {r.doc_id: k for k, r in enumerate(rows)}
    firsts: dict[str, int] = {}
    once, hit = np.zeros(len(rows)), np.zeros(len(rows))
    for k, r in enumerate(rows):
        first = firsts.setdefault(r.digest, k)
        once[first], hit[first] = 1, max(hit[first], r.label)
    kind = number_kind(len(rows))
    total, rate = once.sum(), hit.sum() / once.sum()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 2000):
            batch = batch.filter(pa.array([i in numbers for i in batch.column("doc_id").to_pylist()], pa.bool_()))
            if not batch.num_rows:
                continue
            own = [hashed_terms(t) for t in text_bytes(batch.column("text"))]
            hashes, counts = (np.concatenate(c) for c in zip(*own))
            number = np.repeat([numbers[i] for i in batch.column("doc_id").to_pylist()], [len(h) for h, _ in own]).astype(kind)
            order = np.argsort(hashes)
            found, sizes = np.unique(hashes, return_counts=True)
            by_term, by_posting = ((h // np.uint64(2**64 // PARTS)).astype(np.int32) for h in (found, hashes[order]))
            for p in np.unique(by_term):
                packed = [c[by_term == p].tobytes() for c in (found, sizes.astype(np.int32))]
                packed += [c[order][by_posting == p].tobytes() for c in (number, counts.astype(np.float32))]
                yield pa.RecordBatch.from_pydict({"part": pa.array([p], pa.int32()), **{c: [v] for c, v in zip(("terms", "sizes", "examples", "counts"), packed)}})
        forget_words()

    def weigh(part: pa.Table) -> pa.Table:
        kinds = {"terms": np.uint64, "sizes": np.int32, "examples": kind, "counts": np.float32}
        hashes, sizes, number, counts = (np.frombuffer(b"".join(part.column(c).to_pylist()), k) for c, k in kinds.items())
        hashes = np.repeat(hashes, sizes)
        order = np.lexsort((number, hashes))
        hashes, number, counts = hashes[order], number[order], counts[order]
        found, starts, sizes = np.unique(hashes, return_index=True, return_counts=True)
        n, hits = np.add.reduceat(once[number], starts), np.add.reduceat(hit[number], starts)
        misses = n - hits
        with np.errstate(divide="ignore", invalid="ignore"):
            evidence = 2 * (hits * np.log(hits / (n * rate)) + np.where(misses > 0, misses * np.log(misses / (n * (1 - rate))), 0))
        weights = np.log(1 + total / n) * (1 + np.where(hits > n * rate, evidence, 0))
        made = {"terms": found, "weights": weights.astype(np.float32), "sizes": sizes.astype(np.int32), "examples": number, "counts": counts}
        return pa.table({"part": part.column("part")[:1], **{c: pa.array([v.tobytes()], pa.binary()) for c, v in made.items()}})

    parts = map_arrow(examples.select("key.doc_id", "text"), split, "part int, terms binary, sizes binary, examples binary, counts binary")
    made = "part int, terms binary, weights binary, sizes binary, examples binary, counts binary"
    parts = parts.groupBy("part").applyInArrow(weigh, made).toArrow().sort_by("part").to_pylist()
    return ExampleIndex.build([r.doc_id for r in rows], [r.label for r in rows], float(rate), parts)


def toxicity(docs: DataFrame, index: ExampleIndex, neighbours: int = 15, prior_votes: float = 1.0) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``evidence``, the neighbours with id, cosine and label.

    A text with none of the index's terms (empty and NULL texts too) gets the
    share of labelled texts among all examples and no evidence.  Without any
    labelled example every score is 0.  Repeated rows are scored alike, other
    columns are ignored, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def per_batch(texts: list[bytes]) -> list:
        scored = shared.value.scores(texts, neighbours, prior_votes)
        return [[s for s, _ in scored], [shared.value.evidence(n) for _, n in scored]]

    fields = "score double, evidence array<struct<doc_id: bigint, cosine: double, label: int>>"
    return map_texts(docs.select(F.col("doc_id").alias("key"), "text"), per_batch, fields).withColumnRenamed("key", "doc_id")


def without_toxic(docs: DataFrame, index: ExampleIndex, threshold: float = 0.3, neighbours: int = 15, prior_votes: float = 1.0) -> DataFrame:
    """The documents that score below ``threshold``, all columns kept."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = text_bytes(batch.column("text"))
            yield batch.filter(pa.array([s < threshold for s, _ in shared.value.scores(texts, neighbours, prior_votes)], pa.bool_()))

    return map_arrow(docs, run, docs.schema)


def held_out(column: str = "doc_id") -> Column:
    """Whether a document is kept from learning, by a checksum of its id."""
    return remainder(column, 4) == 2

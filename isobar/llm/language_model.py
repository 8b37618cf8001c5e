"""Language-model scores from a log-frequency Bloom filter.

The n-grams of the training texts are counted, and each count is rounded to a
step on a logarithmic scale.  An n-gram on step ``q`` enters a Bloom filter ``q``
times, marked 1 to ``q``.  To read a count, the filter is asked for the n-gram
with mark 1, then 2, and so on until it says no; the last yes gives the step.
The filter takes a few bits per n-gram, and smoothed probabilities are computed
from such probes alone.

The filter is built in slices of bounded size, one for each range of n-gram
hashes, and holds every n-gram: more text means more slices.  A filter of up to
``max_broadcast_bytes`` travels to the workers whole.  With a larger one, the
n-grams of the texts travel once: the task that builds a slice from them also
looks them up in it, and only the counts go back to the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.llm.text import in_slices, map_arrow, stored, text_bytes

ORDER = 3
STEP = 1.5
PROBES = 5
BITS_PER_ENTRY = 8
END = np.uint64(0x51ED270B9F6C2A35)
STARTS = np.array([0x2545F4914F6CDD1D, 0x5851F42D4C957F2D], np.uint64)[2 - (ORDER - 1) :]
TOKENS_AT_ONCE = 200_000
GRAMS_AT_ONCE = 3_000_000
#: Text bytes whose n-grams are looked up together, and n-grams that one slice is asked for at most.
PORTION_BYTES = 2**23
ASKED_AT_ONCE = 2**22


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all of them."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word of the text in lower case (A-Z only), and one for its end."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    hashes = np.empty(len(words) + 1, np.uint64)
    hashes[:-1] = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    hashes[-1] = END
    return hashes


def in_portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of the batches with their texts' word hashes, about 200,000 words at a time."""
    for batch in in_slices(batches):
        begun, held, size = 0, [], 0
        for i, text in enumerate(text_bytes(batch.column("text"))):
            held.append(word_hashes(text))
            size += len(held[-1])
            if size >= TOKENS_AT_ONCE:
                yield batch.slice(begun, i + 1 - begun), held
                begun, held, size = i + 1, [], 0
        if held:
            yield batch.slice(begun), held


def grams(texts: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """n-gram hashes of each order that end at each position, and a mask of the true words.

    Every text is led by its start marks, so each word has a full history.  At
    positions without enough history the hash is that of no real n-gram.
    """
    padded = np.concatenate([np.concatenate((STARTS, t)) for t in texts])
    lengths = np.array([len(t) + ORDER - 1 for t in texts])
    place = np.arange(len(padded)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    orders = [mixed(padded)]
    for n in range(1, ORDER):
        longer = np.zeros_like(padded)
        longer[1:] = mixed(orders[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) + padded[1:] + np.uint64(n))
        longer[place < n] = 0
        orders.append(longer)
    return orders, place >= ORDER - 1


def steps_of(counts: np.ndarray) -> np.ndarray:
    """The logarithmic step of each count: 1 for 1, then one more for each factor of 1.5."""
    return 1 + np.floor(np.log(counts) / np.log(STEP) + 1e-9).astype(np.int64)


def count_at(steps: np.ndarray) -> np.ndarray:
    """The count a step stands for; step 0 means unseen."""
    return np.where(steps > 1, STEP ** (steps - 0.5), steps)


def bit_walk(keys: np.ndarray, mark: int) -> tuple[np.ndarray, np.ndarray]:
    """First bit and stride of the walk that stands for each key with a mark, to be taken modulo the slice's bits."""
    h = mixed(keys + np.uint64(mark * 0xD1B54A32D192ED03 % 2**64))
    return h & np.uint64(0xFFFFFFFF), (h >> np.uint64(32)) | np.uint64(1)


@dataclass
class CountFilter:
    """Quantised n-gram counts, sliced by hash."""

    starts: np.ndarray  # first byte of each slice
    bits: np.ndarray  # bits in each slice, 0 for an empty one
    data: np.ndarray

    @staticmethod
    def of(rows: pa.Table, slices: int) -> CountFilter:
        """The filter whose slices are given as ``slice`` and ``bits``."""
        rows = rows.sort_by("slice")
        sizes = np.zeros(slices, np.int64)
        sizes[rows.column("slice").to_numpy()] = [len(b.as_buffer()) for b in rows.column("bits")]
        data = np.concatenate([np.zeros(1, np.uint8), *(np.frombuffer(b.as_buffer(), np.uint8) for b in rows.column("bits"))])
        return CountFilter(1 + np.cumsum(sizes) - sizes, sizes * 8, data)

    def steps(self, hashes: np.ndarray) -> np.ndarray:
        """The step of each n-gram's count."""
        return self.steps_in(*split_hash(hashes, len(self.bits)))

    def steps_in(self, slice_of: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The step of each key's count in its slice, by asking for mark after mark."""
        found = np.zeros(len(keys), np.int64)
        alive = np.flatnonzero(self.bits[slice_of] > 0)
        mark = 0
        while len(alive):
            mark += 1
            at, stride = bit_walk(keys[alive], mark)
            for _ in range(PROBES):
                own = slice_of[alive]
                place = at % self.bits[own].astype(np.uint64)
                held = (self.data[self.starts[own] + (place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
                alive, at, stride = alive[held], at[held] + stride[held], stride[held]
            found[alive] = mark
        return found


@dataclass
class Scorer:
    """What the workers need besides n-gram counts to score texts."""

    tokens: int
    distinct: int
    trust: float
    word: np.ndarray  # hashes of the common words, sorted
    n: np.ndarray  # and their counts

    def log10_words(self, texts: list[np.ndarray], steps: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """log10 probability of each word of the texts, end marks included.

        ``steps`` gives the step of each of the texts' distinct n-gram hashes,
        which it gets in ascending order.  The share of a history's
        continuations is blended with the estimate of the next shorter history,
        which counts as ``trust`` observations; at the bottom stands the word's
        own frequency with one added to each count.
        """
        orders, words = grams(texts)
        hashes, back = np.unique(np.concatenate(orders), return_inverse=True)
        counts = count_at(steps(hashes))[back].reshape(ORDER, -1)
        chance = (counts[0] + 1) / (self.tokens + self.distinct + 1)
        for n in range(1, ORDER):
            history = np.concatenate(([0.0], counts[n - 1][:-1]))
            chance = (np.minimum(counts[n], history) + self.trust * chance) / (history + self.trust)
        return np.log10(chance[words])

    def rows(self, keys: pa.Array, texts: list[np.ndarray], steps: Callable[[np.ndarray], np.ndarray]) -> dict[str, pa.Array]:
        """Columns for each text: its length, what the common words tell, the score, and the other words."""
        lengths = np.array([len(t) for t in texts])
        firsts = np.cumsum(lengths) - lengths
        hashes = np.concatenate(texts).view(np.int64)
        at = np.searchsorted(self.word, hashes)
        at[at == len(self.word)] = 0
        hit = self.word[at] == hashes if len(self.word) else np.zeros(len(hashes), bool)
        logs = np.zeros(len(hashes))
        logs[hit] = np.log10(self.n[at[hit]] + 1.0)
        rare = np.concatenate(([0], np.cumsum(~hit)))
        offsets = rare[np.concatenate((firsts, [len(hashes)]))].astype(np.int32)
        return {
            "key": keys,
            "n_tokens": pa.array(lengths, pa.int64()),
            "common": pa.array(np.add.reduceat(hit.astype(np.int64), firsts), pa.int64()),
            "logs": pa.array(np.add.reduceat(logs, firsts)),
            "score": pa.array(np.add.reduceat(self.log10_words(texts, steps), firsts)),
            "rare": pa.ListArray.from_arrays(offsets, hashes[~hit]),
        }


def split_hash(hashes: np.ndarray, slices: int) -> tuple[np.ndarray, np.ndarray]:
    """Slice and 32-bit key of each hash; slices ascend with the hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64), hashes & np.uint64(0xFFFFFFFF)


def squeezed(values: np.ndarray) -> bytes:
    """Pack 32-bit numbers, most of them small: all first bytes, then all second ones, and so on, compressed."""
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.ZstdCompressor(level=1).compress(planes)


def unsqueezed(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def places(hashes: np.ndarray, slices: int) -> np.ndarray:
    """Slice and key of each hash in one number."""
    own, keys = split_hash(hashes, slices)
    return own.astype(np.uint64) << np.uint64(32) | keys


def by_slice(found: np.ndarray, counts: np.ndarray, slices: int, portion: int | None) -> pa.Table:
    """Sorted places and their counts as one row for each slice.

    Keys are kept as the steps from one to the next: ``low`` has their lower
    halves, which no compression shortens, and ``high`` the upper ones.
    """
    keys = found & np.uint64(0xFFFFFFFF)
    edges = np.searchsorted(found, np.arange(slices + 1, dtype=np.uint64) << np.uint64(32))
    full = np.flatnonzero(np.diff(edges))
    steps = np.diff(keys, prepend=np.uint64(0))
    steps[edges[full]] = keys[edges[full]]
    cut = [slice(edges[s], edges[s + 1]) for s in full]
    columns = {
        "slice": pa.array(full, pa.int32()),
        "portion": pa.array([portion] * len(full), pa.int64()),
        "low": pa.array([steps[c].astype("<u2").tobytes() for c in cut], pa.binary()),
        "high": pa.array([squeezed(steps[c] >> np.uint64(16)) for c in cut], pa.binary()),
        "counts": pa.array([squeezed(counts[c]) for c in cut], pa.binary()),
    }
    return pa.table(columns)


GRAM_COLUMNS = "slice int, portion bigint, low binary, high binary, counts binary"


def keys_and_counts(part: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """The keys of each row of one slice, and the counts of all of them in a row."""
    low, high, counts = (part.column(c).to_pylist() for c in ("low", "high", "counts"))
    keys = [np.cumsum(np.frombuffer(a, "<u2") + (unsqueezed(b).astype(np.uint64) << np.uint64(16)), dtype=np.uint64) for a, b in zip(low, high)]
    return keys, np.concatenate([unsqueezed(c) for c in counts])


def slice_bits(keys: np.ndarray, n: np.ndarray) -> bytes:
    """The filter's slice for distinct keys with their counts."""
    steps = steps_of(n)
    bits = -(-int(steps.sum()) * BITS_PER_ENTRY // 64) * 64
    marked = np.zeros(bits, bool)
    for mark in range(1, int(steps.max(initial=0)) + 1):
        at, stride = bit_walk(keys[steps >= mark], mark)
        for _ in range(PROBES):
            marked[(at % np.uint64(bits)).astype(np.int64)] = True
            at = at + stride
    return np.packbits(marked, bitorder="little").tobytes()


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n`` over all rows of ``text``, stored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes in in_portions(batches):
            words, n = np.unique(np.concatenate(hashes), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    parts = map_arrow(texts.select("text"), run, "word bigint, n bigint")
    return stored(parts.groupBy("word").agg(F.sum("n").alias("n")), "words")


def gram_counts(texts: DataFrame, slices: int) -> DataFrame:
    """The counted n-grams of all rows of ``text``, packed by slice; ``portion`` is NULL."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(held: list[np.ndarray]) -> list[pa.RecordBatch]:
            return by_slice(*np.unique(places(np.concatenate(held), slices), return_counts=True), slices, None).to_batches()

        held, size = [], 0
        for _, texts in in_portions(batches):
            for n, hashes in enumerate(grams(texts)[0]):
                held.append(hashes[hashes != 0] if n else hashes)
                size += len(held[-1])
            if size >= GRAMS_AT_ONCE:
                yield from packed(held)
                held, size = [], 0
        if held:
            yield from packed(held)

    return map_arrow(texts.select("text"), count, GRAM_COLUMNS)


def filter_slices(texts: DataFrame, slices: int) -> DataFrame:
    """Count the n-grams of all rows of ``text``; the filter's slices as ``slice`` and ``bits``, stored."""

    def build(part: pa.Table) -> pa.Table:
        keys, n = keys_and_counts(part)
        keys, back = np.unique(np.concatenate(keys), return_inverse=True)
        made = slice_bits(keys, np.bincount(back, weights=n))
        return pa.table({"slice": part.column("slice")[:1], "bits": pa.array([made], pa.binary())})

    return stored(gram_counts(texts, slices).groupBy("slice").applyInArrow(build, "slice int, bits binary"), "filter")


def scored_at_slices(keyed: DataFrame, others: DataFrame | None, size: int, slices: int, scorer: Broadcast, made: str) -> DataFrame:
    """Score texts with a filter of any size: each slice is built from its n-grams and answers for them at once.

    ``keyed`` has ``key``, ``text`` and ``learn``, which tells whether the text
    is counted; ``others`` has further texts to count.  Texts of ``size`` bytes
    in all are dealt into portions of about 8 MB.  No step holds more than a
    portion, or the n-grams of one slice, in memory.
    """
    portion = F.pmod(F.xxhash64("key.row"), F.lit(1 + size // PORTION_BYTES))
    dealt = stored(keyed, "keyed").withColumn("portion", portion)

    def ask(part: pa.Table) -> pa.Table:
        texts = [word_hashes(t) for t in text_bytes(part.column("text"))]
        learn = np.repeat(part.column("learn").to_numpy(), [len(t) + ORDER - 1 for t in texts])
        hashes = np.concatenate(grams(texts)[0])
        found, back = np.unique(places(hashes, slices), return_inverse=True)
        counts = np.bincount(back, weights=np.tile(learn, ORDER) & (hashes != 0))
        return by_slice(found, counts, slices, part.column("portion")[0].as_py())

    def answer(part: pa.Table) -> pa.Table:
        keys, n = keys_and_counts(part)
        ends = np.cumsum([len(k) for k in keys])
        keys, back = np.unique(np.concatenate(keys), return_inverse=True)
        n = np.bincount(back, weights=n)
        bits = np.frombuffer(slice_bits(keys[n > 0], n[n > 0]), np.uint8)
        own = CountFilter(np.zeros(1, np.int64), np.array([len(bits) * 8]), bits)
        steps = own.steps_in(np.zeros(len(keys), np.int64), keys)[back]
        steps = pa.array([squeezed(s) for s in np.split(steps, ends[:-1])], pa.binary())
        found = pa.table({"portion": part.column("portion"), "slice": part.column("slice"), "steps": steps})
        return found.filter(found.column("portion").is_valid())

    def score(part: pa.Table, answers: pa.Table) -> pa.Table:
        steps = np.concatenate([unsqueezed(s) for s in answers.sort_by("slice").column("steps").to_pylist()]).astype(np.int64)
        texts = [word_hashes(t) for t in text_bytes(part.column("text"))]
        return pa.table(scorer.value.rows(part.column("key"), texts, lambda hashes: steps[np.unique(places(hashes, slices), return_inverse=True)[1]]))

    asked = dealt.groupBy("portion").applyInArrow(ask, GRAM_COLUMNS)
    if others is not None:
        asked = asked.union(gram_counts(others, slices))
    answers = asked.groupBy("slice").applyInArrow(answer, "portion bigint, slice int, steps binary")
    return dealt.groupBy("portion").cogroup(answers.groupBy("portion")).applyInArrow(score, made)


def language_scores(
    docs: DataFrame, training: DataFrame | Column, trust: float = 50.0, max_broadcast_bytes: int = 2**24, common_words: int = 2**20
) -> DataFrame:
    """Score each text by its words' own frequencies and by the n-gram model.

    ``docs`` has ``key`` and ``text``.  ``training`` has ``text``, or is a
    condition that picks the rows of ``docs`` to learn from, whose n-grams are
    then counted and looked up in one go.  Returns
    ``key`` with ``n_tokens`` (words and one end mark), ``n_known`` (of these,
    seen in training), ``train_tokens``, ``base_score`` (log10 probability by
    exact word counts, one added to each) and ``score`` (log10 probability by
    the model).  NULL and empty texts consist of their end.  Without training
    texts nothing is known and both scores stay finite.  Repeated rows are
    scored alike, and an empty table gives an empty result.

    The ``common_words`` most frequent words travel to the workers; counts of
    the others are joined to the texts that use them.  ``max_broadcast_bytes``
    decides how the n-gram filter is consulted, not what it holds.
    """
    spark = docs.sparkSession
    picked = isinstance(training, Column)
    learn = F.coalesce(training, F.lit(False)) if picked else F.lit(False)
    learnt = docs.where(training) if picked else training
    words = word_counts(learnt)
    level = F.floor(F.log2("n") * 8).cast("int")
    levels = words.groupBy(level.alias("level")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).orderBy(F.desc("level")).collect()
    tokens, distinct = sum(r.n for r in levels), sum(r.words for r in levels)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = max(16, -(-tokens * ORDER // 2**20), size // 2 // ASKED_AT_ONCE)

    least, room = 10**6, common_words
    for r in levels:
        room -= r.words
        if room < 0:
            break
        least = r.level
    common = words.where(level >= least).toArrow().sort_by("word")
    known = common.column("word").to_numpy(), common.column("n").to_numpy()
    scorer = spark.sparkContext.broadcast(Scorer(tokens, distinct, trust, *known))

    kind = docs.schema["key"].dataType.simpleString()
    keyed = docs.select(F.struct(F.monotonically_increasing_id().alias("row"), F.col("key").alias("own")).alias("key"), "text", learn.alias("learn"))
    made = f"key struct<row: bigint, own: {kind}>, n_tokens bigint, common bigint, logs double, score double, rare array<bigint>"
    # An occurrence adds one entry at most.
    if tokens * ORDER * BITS_PER_ENTRY // 8 <= max_broadcast_bytes:
        model = spark.sparkContext.broadcast(CountFilter.of(filter_slices(learnt, slices).toArrow(), slices))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, texts in in_portions(batches):
                yield pa.RecordBatch.from_pydict(scorer.value.rows(rows.column("key"), texts, model.value.steps))

        scored = map_arrow(keyed.drop("learn"), run, made)
    else:
        scored = scored_at_slices(keyed, None if picked else training, size, slices, scorer, made)
    scored = stored(scored, "scored")

    rest = scored.select("key.row", F.explode("rare").alias("word")).join(words, "word")
    rest = rest.groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    zero = F.lit(0.0)
    return scored.withColumn("row", F.col("key.row")).join(rest, "row", "left").select(
        F.col("key.own").alias("key"),
        "n_tokens",
        (F.col("common") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", zero) - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias("base_score"),
        "score",
    )

"""Spelling variants: words one edit apart, grouped under the form most people write.

The vocabulary becomes an acceptor: states joined by letters, where words with
a common ending share their last states.  A second machine copies its input
but for one letter that it inserts, drops or replaces.  The acceptor, this
machine and the acceptor again, run as one, accept exactly the pairs of words
that are one edit apart.

The initial states split the work.  Two words one edit apart agree on their
first half or on their second half, so every word is dealt to the group of
either half, and each group has an initial state of its own from which only
the other half is left to read (backwards where the second half is shared).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.language_model import mixed
from isobar.llm.text import map_arrow, stored, text_bytes

#: Bytes of Latin-1 text: letters stay, A-Z become lower case, all else becomes a blank.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))
#: Distinct words that a task holds before it passes their counts on.
HELD_WORDS = 500_000
#: Words whose acceptor is built at once; a larger group stays whole.
WORDS_AT_ONCE = 100_000


def runs_of_letters(text: bytes) -> list[bytes]:
    """Maximal runs of a-z, A-Z and U+00C0 to U+00FF in Latin-1, A-Z in lower case."""
    return text.decode("utf-8", "replace").encode("latin-1", "replace").translate(LETTERS).split()


def with_slips(words: list[bytes], doc_id: int | None, one_in: int) -> list[bytes]:
    """The words, each ``one_in``-th of them (by a checksum of id and word) without one of its letters."""
    start = crc32(f"{'' if doc_id is None else doc_id}:".encode())
    sums = np.fromiter((crc32(w if w.isascii() else w.decode("latin-1").encode(), start) for w in words), np.uint32, len(words))
    for i in np.flatnonzero(sums % one_in == 0).tolist():
        at = int(sums[i]) % len(words[i])
        words[i] = words[i][:at] + words[i][at + 1 :]
    return words


def vocabulary(docs: DataFrame, least_letters: int = 7, least_count: int = 2, slip_one_in: int | None = None) -> DataFrame:
    """``word`` and ``n``, its number of occurrences, for words of enough letters that occur often enough.

    ``slip_one_in`` drops a letter from about one in so many words first, which
    puts known misspellings into the texts to measure against.
    """

    def table(counts: Counter) -> pa.RecordBatch:
        words = [w.decode("latin-1") for w in counts]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch.column("text"))):
                words = [w for w in runs_of_letters(text) if len(w) >= least_letters]
                if slip_one_in:
                    words = [w for w in with_slips(words, doc_id, slip_one_in) if len(w) >= least_letters]
                counts.update(words)
                if len(counts) >= HELD_WORDS:
                    yield table(counts)
                    counts = Counter()
        yield table(counts)

    counted = map_arrow(docs.select("doc_id", "text"), run, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _spread(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each range its number, as often as it is long, and all the places in it."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[owner]


class Acceptor:
    """The minimised acceptor of words that come sorted within numbered groups."""

    def __init__(self, groups: np.ndarray, words: list[bytes]) -> None:
        letters = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        begins = np.cumsum(lengths) - lengths

        # A tree first: level by level, words with the same beginning share a node.
        node, active, count, depth = groups.copy(), np.arange(len(words)), int(groups[-1]) + 1, 0
        firsts = [np.flatnonzero(np.diff(groups, prepend=-1))]
        ends, levels = [], []
        while len(active):
            done = lengths[active] == depth
            ends.append(node[active[done]])
            active = active[~done]
            if not len(active):
                break
            keys = node[active] * 256 + letters[begins[active] + depth]
            new = np.diff(keys, prepend=-1) != 0
            target = count + np.cumsum(new) - 1
            levels.append((keys[new] // 256, keys[new] % 256, target[new]))
            firsts.append(active[new])
            node[active] = target
            count += int(new.sum())
            depth += 1
        first = np.concatenate(firsts)
        final = np.zeros(count, bool)
        final[np.concatenate(ends)] = True

        # Nodes from which the same endings are left become one state; 64 bits stand for a set of endings.
        left = np.where(final, np.uint64(0x9E3779B97F4A7C15), np.uint64(0))
        for source, letter, target in reversed(levels):
            heads = np.flatnonzero(np.diff(source, prepend=-1))
            left[source[heads]] += np.add.reduceat(mixed(left[target] + mixed(letter.astype(np.uint64))), heads)
        _, chosen, self.state = np.unique(left, return_index=True, return_inverse=True)
        source, letter, target = (np.concatenate(c) if levels else np.zeros(0, np.int64) for c in (zip(*levels) if levels else [[]] * 3))
        kept = chosen[self.state[source]] == source
        source, letter, target = source[kept], letter[kept], target[kept]
        order = np.argsort(self.state[source] * 256 + letter)
        source, target = source[order], target[order]
        self.keys = self.state[source] * 256 + letter[order]  # the transitions: state and letter, ascending
        self.target = self.state[target]
        self.skipped = first[target] - first[source]  # words of the source state that come before the target's
        self.final = final[chosen]
        self.first = first
        bounds = np.searchsorted(self.keys, np.arange(len(chosen) + 1) * 256)
        self.starts, self.sizes = bounds[:-1], np.diff(bounds)

    def one_edit_apart(self) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all pairs of words of a group with one letter inserted, dropped or replaced."""
        owner = self.keys // 256
        # The edit, at every state: two different letters read at once, or one letter read on one side only.
        one, other = _spread(np.arange(len(owner)) + 1, self.starts[owner] + self.sizes[owner] - np.arange(len(owner)) - 1)
        at = np.concatenate((owner[one], owner))
        a, b = np.concatenate((self.target[one], self.target)), np.concatenate((self.target[other], owner))
        i, j = np.concatenate((self.skipped[one], self.skipped)), np.concatenate((self.skipped[other], np.zeros_like(owner)))
        found = []
        # What follows the edit is read alike on both sides.
        while len(at):
            both = self.final[a] & self.final[b]
            found.append((at[both], i[both], j[both]))
            pair, step = _spread(self.starts[a], self.sizes[a])
            wanted = b[pair] * 256 + self.keys[step] % 256
            match = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            same = self.keys[match] == wanted
            pair, step, match = pair[same], step[same], match[same]
            at, i, j = at[pair], i[pair] + self.skipped[step], j[pair] + self.skipped[match]
            a, b = self.target[step], self.target[match]
        at, i, j = (np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        # Every way that leads to the edited state puts other beginnings before the same pairs.
        nodes = np.argsort(self.state, kind="stable")
        bounds = np.searchsorted(self.state[nodes], np.arange(len(self.final) + 1))
        pair, place = _spread(bounds[at], bounds[at + 1] - bounds[at])
        base = self.first[nodes[place]]
        pairs = np.unique(np.stack((base + i[pair], base + j[pair]), axis=1), axis=0)
        return pairs[:, 0], pairs[:, 1]


def _near_in_groups(rows: list[tuple]) -> pa.RecordBatch:
    """Near words among sorted rows of ``letters``, ``forward``, ``shared``, ``rest`` and ``n``."""
    letters, forward, shared, rest, n = zip(*rows)
    words = [s + r if f else r[::-1] + s for f, s, r in zip(forward, shared, rest)]
    new = [True, *((a[:3] != b[:3]) for a, b in zip(rows, rows[1:]))]
    a, b = Acceptor(np.cumsum(new) - 1, [r.encode("latin-1") for r in rest]).one_edit_apart()
    sizes, least = np.fromiter(map(len, words), np.int64, len(words)), np.array(letters)
    kept = np.minimum(sizes[a], sizes[b]) == least[a]  # two words with a letter more meet in the groups of their own length
    a, b = a[kept], b[kept]
    # Where both halves are shared, the letter more lies between them; the groups of first halves have that pair.
    twice = [not forward[x] and sizes[x] != sizes[y] and words[x][: letters[x] // 2] == words[y][: letters[x] // 2] for x, y in zip(a.tolist(), b.tolist())]
    kept = ~np.array(twice, bool)
    a, b = np.concatenate((a[kept], b[kept])), np.concatenate((b[kept], a[kept]))
    counts, place = np.array(n), np.empty(len(words), np.int64)
    place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((place[b], -counts[b], a))
    a, b = a[order], b[order]
    heads = np.flatnonzero(np.diff(a, prepend=-1))
    columns = {
        "word": pa.array([words[i] for i in a[heads].tolist()], pa.string()),
        "n_near": pa.array(np.diff(heads, append=len(a)), pa.int64()),
        "form_n": pa.array(counts[b[heads]], pa.int64()),
        "form": pa.array([words[i] for i in b[heads].tolist()], pa.string()),
    }
    return pa.RecordBatch.from_pydict(columns)


def near_words(words: DataFrame, least_letters: int = 7) -> DataFrame:
    """``word``, ``n_near``, and the near word of largest ``n`` as ``form`` and ``form_n``; words with none are left out.

    ``words`` has distinct ``word`` (Latin-1 letters) and ``n``.  A group's
    size is bounded by the words that can be written with the other half of
    the letters, whatever the number of texts.
    """
    size = F.char_length("word")
    by_length = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("letters")).where(F.col("letters") >= least_letters)
    half = F.expr("letters div 2")
    first = F.struct(F.lit(True).alias("forward"), F.substring("word", F.lit(1), half).alias("shared"), F.substring("word", half + 1, size).alias("rest"))
    second = F.struct(
        F.lit(False).alias("forward"),
        F.substring("word", size - (F.col("letters") - half) + 1, size).alias("shared"),
        F.reverse(F.substring("word", F.lit(1), size - (F.col("letters") - half))).alias("rest"),
    )
    dealt = by_length.select("letters", F.explode(F.array(first, second)).alias("half"), "n").select("letters", "half.*", "n")
    dealt = dealt.repartition("letters", "forward", "shared").sortWithinPartitions("letters", "forward", "shared", "rest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if len(held) >= WORDS_AT_ONCE and row[:3] != held[-1][:3]:
                    yield _near_in_groups(held)
                    held = []
                held.append(row)
        if held:
            yield _near_in_groups(held)

    found = map_arrow(dealt, run, "word string, n_near bigint, form_n bigint, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), F.col("form").alias("form")))
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where its forms lead in the end, for rows of ``word`` and ``form``.

    The way is doubled until no word gets further.  Each form occurs many times
    more often than its word, so the ways are short.
    """
    now = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = now.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        longer = stored(longer, "roots")
        if longer.where("moved").isEmpty():
            return longer.select("word", "root")
        now = longer.select("word", "root")


def spelling_variants(words: DataFrame, least_letters: int = 7, times: int = 10) -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` is a ``vocabulary``.  Two words are near if one letter inserted,
    dropped or replaced turns one into the other; ``n_near`` counts a word's
    near words.  ``form`` is the near word of largest ``n`` (ties: the smallest
    in code-point order) if it occurs at least ``times`` as often, else NULL.
    ``root`` follows the forms to the last one; without a form it is the word
    itself.  Texts that are NULL or hold no such word add nothing, and an empty
    vocabulary gives an empty result.
    """
    words = stored(words.select("word", "n"), "vocabulary")
    near = words.join(near_words(words, least_letters), "word", "left")
    leads = F.col("form_n") >= F.col("n") * times
    near = near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *[F.when(leads, F.col(c)).alias(c) for c in ("form", "form_n")])
    near = stored(near, "near-words")
    found = near.join(roots(near.where("form IS NOT NULL")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

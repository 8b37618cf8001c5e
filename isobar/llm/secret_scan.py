"""Secrets in texts: known key formats, and strings that compression cannot explain.

Known formats are found by pattern.  Beyond them, every longer string that
stands near a word like ``password`` or ``private key`` is a candidate.  What
it costs to compress the string on top of its surroundings, with a dictionary
of the corpus's own identifiers at hand, tells how new it is: prose, code and
repeated names cost next to nothing, a random key costs almost its full length.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.text import map_texts

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: A text without any of these holds no assignment and no sensitive context.
HINTS = (b"passw", b"secret", b"token", b"api", b"credential", b"private", b"bearer", b"auth", b"access", b"akia")
CONTEXT = re.compile(r"password|passwd|secret|token|api[_ -]?key|credential|private[_ -]?key|bearer|authorization|access[_ -]?key", re.I | re.A)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.-]{12,}")
#: Words and short numbers with separators between them; keys mix letters and digits within a piece.
IDENTIFIER = re.compile(r"[=.-]*[A-Za-z]{2,}(?:[+/_=.-]+(?:[A-Za-z]{2,}|[0-9]{1,4}))*[=.-]*")
#: What goes on after the first line of a key: full lines, and a shorter one before the END line.
KEY_LINES = re.compile(r"(?:\r?\n[A-Za-z0-9+/=]{40,}(?=\r?\n|\Z))*(?:\r?\n[A-Za-z0-9+/=]+(?=\r?\n-----END))?")
REACH = 64
SURROUNDINGS = 512
#: Compressed bytes per character from which a string counts as new: random hexadecimal takes about 0.5.
LEAST_NOVELTY = 0.45


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each string in a known format."""
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return spans


def candidates(text: str) -> list[tuple[int, int]]:
    """Strings of 12 or more key characters within 64 characters of a sensitive word, before or after it.

    A key of several lines is one string.
    """
    found = []
    contexts = [m.span() for m in CONTEXT.finditer(text)]
    done = 0
    for (_, begin), (end, _) in zip([(0, -REACH), *contexts], [*contexts, (len(text) + REACH, 0)] if contexts else []):
        for m in CANDIDATE.finditer(text, max(begin, done, 0), end):
            if m.start() >= done and (m.start() < begin + REACH or m.end() > end - REACH):
                done = KEY_LINES.match(text, m.end()).end()
                found.append((m.start(), done))
    return found


@functools.lru_cache(maxsize=4)
def _compressor(dictionary: bytes):
    import zstandard

    primed = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=6, dict_data=primed, write_checksum=False, write_content_size=False, write_dict_id=False)


def novelty(text: str, start: int, end: int, dictionary: bytes) -> float:
    """Compressed bytes that the string adds to its surroundings, per character.

    Other places with the same string do not count as surroundings.
    """
    pack = _compressor(dictionary).compress
    own, reach = text[start:end].strip("=.-"), SURROUNDINGS + end - start
    before = text[max(0, start - reach) : start].replace(own, "")[-SURROUNDINGS:].encode()
    after = text[end : end + reach].replace(own, "")[:SURROUNDINGS].encode()
    return (len(pack(after + before + text[start:end].encode())) - len(pack(after + before))) / (end - start)


def novel_spans(text: str, dictionary: bytes) -> list[tuple[int, int, str]]:
    """Candidates with letters and digits that the dictionary and their surroundings do not explain."""
    return [
        (s, e, "novel")
        for s, e in candidates(text)
        if re.search("[0-9]", text[s:e]) and re.search("[A-Za-z]", text[s:e]) and novelty(text, s, e, dictionary) >= LEAST_NOVELTY
    ]


def spelled(spans: Iterable[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))))


def identifier_dictionary(docs: DataFrame, text_column: str = "text", size: int = 2000) -> bytes:
    """The identifiers near sensitive words that most distinct texts share, commonest last, plus the sensitive words.

    Only strings spelled from words and short numbers enter, so a leaked key
    stays new however many texts repeat it.  Counted over all texts; at most ``size`` strings of up to 64 characters are
    kept, so the dictionary stays below 130 KB.
    """

    def per_batch(texts: list[bytes]) -> list:
        found = []
        for raw in texts:
            low = raw.lower()
            text = raw.decode() if any(h in low for h in HINTS) else ""
            found.append(sorted({text[s:e] for s, e in candidates(text) if e - s <= 64 and IDENTIFIER.fullmatch(text, s, e)}))
        return [found]

    strings = map_texts(docs.select(F.xxhash64(text_column).alias("key"), F.col(text_column).alias("text")), per_batch, "strings array<string>")
    counts = strings.select("key", F.explode("strings").alias("string")).distinct().groupBy("string").agg(F.count("*").alias("n"))
    common = counts.where("n >= 50").orderBy(F.desc("n"), "string").limit(size).collect()
    words = "password passwd secret token api_key apikey credential private_key bearer authorization access_key = :"
    return "\n".join([*(r.string for r in reversed(common)), words]).encode()


def scan_secrets(docs: DataFrame, dictionary: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, counts ``n_assign``, ``n_access``, ``n_hex``, ``n_novel``, and the spans.

    ``base_spans`` lists the known formats and ``spans`` everything, as
    ``kind:start:end`` in code points, ordered by start.  A string may be
    listed under several kinds.  NULL and empty texts have no spans.  Texts are
    scanned whole, repeated rows alike; other columns are ignored, and an empty
    table gives an empty result.
    """

    def per_batch(texts: list[bytes]) -> list:
        rows = []
        for raw in texts:
            text, low = raw.decode(), raw.lower()
            known = known_spans(text) if any(h in low for h in HINTS) else [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
            new = novel_spans(text, dictionary) if any(h in low for h in HINTS) else []
            kinds = [k for _, _, k in known]
            rows.append((*(kinds.count(k) for k in KINDS[:3]), len(new), spelled(known), spelled(known + new)))
        return [list(c) for c in zip(*rows)]

    fields = "n_assign bigint, n_access bigint, n_hex bigint, n_novel bigint, base_spans string, spans string"
    return map_texts(docs.select(F.col(id_column).alias("key"), F.col(text_column).alias("text")), per_batch, fields).withColumnRenamed("key", "doc_id")

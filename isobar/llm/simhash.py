"""Near duplicates by SimHash: fingerprints that differ in few bits are linked.

A text's fingerprint is the bitwise majority of its shingles' hashes.  The
search for close fingerprints works on a small embedding: the 64 bits are cut
into segments, and a fingerprint is placed at the vector of its segments' bit
counts.  One differing bit moves that point by one step along one axis, so the
Manhattan distance of two points never exceeds the number of differing bits
and close fingerprints lie in the same or in nearby grid cells.  The range
join on that grid keeps the few fingerprints that have any company; those are
then compared bit by bit.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.llm.components import components
from isobar.llm.text import map_texts, stored, with_row_ids

SEGMENTS, SEGMENT_BITS = 16, 4
AXIS_BITS = 3


def fingerprint_bits(text: bytes, shingle_words: int) -> int:
    """SimHash of one text as an unsigned 64-bit number; a text without words has 0."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle_words:
        return xxh64_intdigest(line, 42)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - shingle_words + 1].tolist()
    ends = ends[shingle_words - 1 :].tolist()
    total = np.zeros(64, np.int64)
    for i in range(0, len(starts), 65536):
        hashes = [xxh64_intdigest(line[s:e], 42) for s, e in zip(starts[i : i + 65536], ends[i : i + 65536])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(total * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(rows: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``key`` and signed 64-bit ``fingerprint`` for rows of ``key`` and ``text``."""

    def per_batch(texts: list[bytes]) -> list:
        return [np.array([fingerprint_bits(t, shingle_words) for t in texts], np.uint64).view(np.int64)]

    return map_texts(rows, per_batch, "fingerprint bigint")


def _segment(bits: Column, i: int) -> Column:
    return F.bit_count(F.shiftrightunsigned(bits, i * SEGMENT_BITS).bitwiseAND(F.lit(2**SEGMENT_BITS - 1)))


def grid_cell(bits: Column) -> Column:
    """The bit counts of all segments, packed into one number."""
    cell = F.lit(0).cast("long")
    for i in range(SEGMENTS):
        cell = cell + F.shiftleft(_segment(bits, i).cast("long"), i * AXIS_BITS)
    return cell


def _nearby_cells(cell: Column) -> Column:
    """The cell itself and every cell one step away, NULL where a step leaves the grid.

    Position 0 is the cell itself, 1 + i a step up on axis i and
    1 + SEGMENTS + i a step down.
    """
    count = [F.shiftrightunsigned(cell, i * AXIS_BITS).bitwiseAND(F.lit(2**AXIS_BITS - 1)) for i in range(SEGMENTS)]
    up = [F.when(count[i] < SEGMENT_BITS, cell + F.lit(1 << i * AXIS_BITS)) for i in range(SEGMENTS)]
    down = [F.when(count[i] > 0, cell - F.lit(1 << i * AXIS_BITS)) for i in range(SEGMENTS)]
    return F.array(cell, *up, *down)


def links(distinct: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints at most two bits apart.

    Two such fingerprints always have a common midpoint at most one bit from
    either.  Both therefore reach the midpoint's grid cell in one step, which
    is what the range join looks for.  The exact check then asks for the
    midpoint itself: whoever shares one is linked to its smallest fingerprint.
    No pair of a group is written out, so a group of any size costs one row
    per fingerprint and midpoint.

    All joins are merge joins: each cell has up to 33 nearby ones, which the
    planner does not foresee when it picks a side to broadcast.
    """
    placed = stored(distinct.select("fingerprint", grid_cell(F.col("fingerprint")).alias("cell")), "fingerprints")
    cells = placed.groupBy("cell").agg(F.count("*").alias("held"))
    near = cells.select("cell", "held", F.posexplode(_nearby_cells(F.col("cell"))).alias("step", "meeting")).where("meeting IS NOT NULL")
    company = F.sum("held").over(Window.partitionBy("meeting"))
    shared = near.withColumn("company", company).where("company > 1").select("cell", "step")
    meeting = placed.join(shared.hint("merge"), "cell")

    # The midpoint is the fingerprint itself, or one bit of the stepped segment set (step up) or cleared (step down).
    midpoints = F.expr(f"""
        CASE WHEN step = 0 THEN array(fingerprint) ELSE
          transform(
            filter(
              transform(sequence(0, {SEGMENT_BITS - 1}), j -> shiftleft(1L, (step - 1) % {SEGMENTS} * {SEGMENT_BITS} + j)),
              bit -> ((fingerprint & bit) <> 0) = (step > {SEGMENTS})),
            bit -> fingerprint ^ bit)
        END""")
    reached = stored(meeting.select("fingerprint", F.explode(midpoints).alias("midpoint")), "midpoints")
    hubs = reached.groupBy("midpoint").agg(F.min("fingerprint").alias("hub"), F.count("*").alias("n")).where("n > 1")
    return reached.join(hubs.hint("merge"), "midpoint").where("fingerprint <> hub").select(F.col("fingerprint").alias("a"), F.col("hub").alias("b")).distinct()


def near_duplicate_groups(prints: DataFrame) -> DataFrame:
    """``fingerprint`` and ``root`` for every fingerprint that is linked to another one."""
    return components(links(prints.select("fingerprint").distinct())).withColumnRenamed("node", "fingerprint")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (hex) and ``component_id``.

    Texts link when their fingerprints differ in at most two bits; a document
    belongs to everything it reaches over such links, and ``component_id`` is
    the smallest id there.  NULL and blank texts have fingerprint zero and link
    like any other.  NULL ids are passed over when the smallest is taken; a
    group with no other id has a NULL ``component_id``.  Repeated rows are
    returned as often as they come, other columns are ignored, and an empty
    table gives an empty result.
    """
    rows = docs.select(F.col(id_column).alias("key"), F.col(text_column).alias("text"))
    prints = stored(fingerprints(rows, shingle_words), "prints")
    grouped = prints.groupBy("fingerprint").agg(F.min("key").alias("least"))
    roots = near_duplicate_groups(prints)
    grouped = stored(grouped.join(roots.hint("merge"), "fingerprint", "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")), "groups")
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = grouped.join(least.hint("merge"), "root").select("fingerprint", "component_id")
    return prints.join(named.hint("merge"), "fingerprint").select(
        F.col("key").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3) -> DataFrame:
    """The documents with one row left of each group of near duplicates, all columns kept.

    The row with the smallest id stays (rows without an id come last; of
    repeated ids one row stays).
    """
    rows = with_row_ids(docs, F.struct("*").alias("doc"))
    doc = F.col("doc")
    keyed = rows.select(F.struct("row_id", doc[id_column].alias("id")).alias("key"), doc[text_column].alias("text"))
    prints = stored(fingerprints(keyed, shingle_words), "prints")
    roots = near_duplicate_groups(prints)
    first = F.min(F.struct(F.col("key.id").isNull(), F.col("key.id"), F.col("key.row_id").alias("row_id")))
    held = prints.groupBy("fingerprint").agg(first.alias("first"), F.count("*").alias("n")).join(roots.hint("merge"), "fingerprint", "left")
    held = stored(held.select("fingerprint", "first", "n", F.coalesce("root", "fingerprint").alias("root")), "groups")
    several = held.groupBy("root").agg(F.min("first").alias("first"), F.sum("n").alias("n")).where("n > 1").select("root", "first.row_id")
    stays = held.select("fingerprint", "root").join(several.hint("merge"), "root").select("fingerprint", F.col("row_id").alias("stays"))
    # The rows that go are few as a rule; the texts then stay where they are.
    gone = prints.join(stays.hint("merge"), "fingerprint").where("key.row_id <> stays").select("key.row_id")
    return rows.join(stored(gone, "gone"), "row_id", "left_anti").select("doc.*")

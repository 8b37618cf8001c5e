"""Contiguous shards of near equal byte size.

The documents are ordered by id.  Ranges of ids are totalled first, and the
running total of those totals says where each range begins in the whole, so
every document's global byte position is known without any task seeing more
than one range.  The shards are cut at equal steps of that position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.llm.text import stored


def id_range(rows: DataFrame, column: str, ranges: int) -> DataFrame:
    """Add ``range``: rows with a larger value never get a smaller range; NULL gets 0."""
    steps = [i / ranges for i in range(1, ranges)]
    cuts = rows.agg(F.percentile_approx(column, steps, F.lit(max(10_000, 20 * ranges)))).first()[0] or []
    cuts = F.array(*[F.lit(c) for c in sorted(set(cuts))]).cast("array<bigint>")
    place = F.size(F.filter(cuts, lambda cut: cut < F.col(column)))
    return rows.withColumn("range", F.coalesce(place, F.lit(0)))


def balanced_shards(docs: DataFrame, shards: int = 16, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 length plus one for its separator (a NULL text
    has size 1).  Shard ``s`` holds the documents whose byte position, taken at
    their middle, falls into the ``s``-th of ``shards`` equal parts of the
    whole, so shards are contiguous in id order and differ by at most about one
    document.  ``slot`` counts the documents of a shard from 0.  Equal ids are
    ordered by checksum and size; rows without an id come first.  Every row is
    placed, repeated ones too.  Other columns are ignored, and an empty table
    gives an empty result.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    sizes = docs.select(
        F.col(id_column).alias("doc_id"), (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    sizes = stored(sizes, "sizes")
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = id_range(sizes, "doc_id", ranges)

    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("range").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    starts = totals.select(
        "range",
        F.coalesce(F.sum("size").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("size").over(Window.partitionBy()).alias("all_bytes"),
    )
    inside = Window.partitionBy("range").orderBy("doc_id", "text_crc32", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.select("*", F.sum("size").over(inside).alias("end"), F.row_number().over(inside).alias("nth")).join(F.broadcast(starts), "range")
    twice_middle = 2 * (F.col("bytes_before") + F.col("end")) - F.col("size")
    placed = placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.floor(twice_middle.cast("double") * shards / (2 * F.col("all_bytes"))).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("nth")).alias("position"),
    )
    placed = stored(placed, "placed")
    firsts = placed.groupBy("shard").agg(F.min("position").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot")
    )

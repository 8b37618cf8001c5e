"""Exact duplicates by splitting texts on successive bytes, most significant first.

All texts start in one group.  Each level reads the next stretch of bytes as
one digit and splits every group by it.  A text that is alone in its group is
unique and leaves; texts that end together are equal.  Only what is left goes
on, with the bytes not read yet.  Equality rests on the bytes themselves, never
on a digest.  A digit is 64 bytes wide at first and 16 times wider at each
level, so even a text of many megabytes is done after a few levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.llm.text import ASCII_SPACE, stored, with_row_ids

FIRST_DIGIT_BYTES = 64
WIDER_BY = 16


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one blank; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), ASCII_SPACE, " ")


def equal_rows(rows: DataFrame) -> DataFrame:
    """``row_id`` and ``group`` for every row whose ``text`` another row has too.

    ``group`` is the smallest ``row_id`` among the rows of equal text.
    """
    active = rows.select("row_id", F.lit(0).cast("bigint").alias("prefix"), F.col("text").cast("binary").alias("rest"))
    found, width = [], FIRST_DIGIT_BYTES
    while True:
        split = active.select(
            "row_id",
            "prefix",
            F.substring("rest", 1, width).alias("digit"),
            (F.octet_length("rest") <= width).alias("ended"),
            F.when(F.octet_length("rest") > width, F.substring("rest", width + 1, 2**31 - 1)).alias("rest"),
        )
        shared = split.groupBy("prefix", "digit", "ended").agg(F.min("row_id").alias("group"), F.count("*").alias("n")).where("n > 1")
        level = stored(split.join(shared, ["prefix", "digit", "ended"]).select("row_id", "group", "ended", "rest"), "level")
        found.append(level.where("ended").select("row_id", "group"))
        active = level.where("NOT ended").select("row_id", F.col("group").alias("prefix"), "rest")
        if active.isEmpty():
            break
        width *= WIDER_BY
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def _keepers(rows: DataFrame) -> DataFrame:
    """Per group of equal texts: its size and the row that stays, by smallest id then first row."""
    order = F.struct(F.col("id").isNull(), F.col("id").alias("id"), F.col("row_id").alias("row_id"))
    return rows.groupBy("group").agg(F.min(order).alias("stays"), F.count("*").alias("group_size"))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they agree after each run of ASCII white space is
    replaced by one blank; NULL counts as empty.  The row with the smallest id
    stays; rows without an id come last, and of rows that repeat an id one
    stays.  ``text_sha256`` describes the normalised text and takes no part in
    the comparison.  Other columns are ignored; an empty table gives an empty
    result.
    """
    rows = with_row_ids(docs, F.col(id_column).alias("id"), normalised(F.col(text_column)).alias("text"))
    members = stored(equal_rows(rows).join(rows.select("row_id", "id"), "row_id"), "members")
    groups = members.join(_keepers(members), "group").select("row_id", "stays", "group_size")
    own = rows.select("row_id", "id", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"))
    return own.join(groups, "row_id", "left").select(
        F.col("id").alias("doc_id"),
        F.when(F.col("stays").isNull(), F.col("id")).otherwise(F.col("stays.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
        F.coalesce(F.col("stays.row_id") == F.col("row_id"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def without_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with one row left of each group of equal texts, all columns kept."""
    rows = with_row_ids(docs, F.struct("*").alias("doc"))
    doc = F.col("doc")
    members = equal_rows(rows.select("row_id", normalised(doc[text_column]).alias("text")))
    members = stored(members.join(rows.select("row_id", doc[id_column].alias("id")), "row_id"), "members")
    dropped = members.join(_keepers(members).select("group", "stays"), "group").where("row_id <> stays.row_id")
    return rows.join(dropped.select("row_id"), "row_id", "left_anti").select("doc.*")

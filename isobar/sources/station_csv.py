"""Landed station CSV files whose headers differ, read with columns matched by name per file.

Station files of one year do not share a layout: optional groups such as
``AA1`` are present in some files only, and the column order can differ.
Spark's CSV reader binds columns by position, so one read over all files
would put one file's value under another file's column.

This reader keeps each file's first line as its header in a small table, joins
the records with it by file, and takes every column from the place that its
file's header gives it.  A quoted value may hold commas, quotes and line
breaks, so each file is read from its start by one task.  Neither records nor
file names pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.operators.decode import RAW_COLUMNS
from isobar.session import run_folder

# A doubled quote inside a quoted field stands for one; blanks are part of the value.
CSV_OPTIONS = {"escape": '"', "multiLine": "true", "header": "false", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _lines(spark: SparkSession, path: str, glob: str) -> DataFrame:
    text = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", glob).text(path)
    return text.select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("start"), "value")


def file_headers(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """``file_path``, first line ``header`` and its field names ``fields``, for every file that has lines."""
    firsts = _lines(spark, path, glob).where("start = 0").withColumn("nth", F.monotonically_increasing_id())
    headers = firsts.groupBy("file_path").agg(F.min_by("value", "nth").alias("header"))
    names = F.transform(F.split("header", ","), lambda name: F.regexp_replace(name, r'^[\s\x{FEFF}"]+|[\s"]+$', ""))
    return headers.withColumn("fields", names)


def read_station_csv(
    spark: SparkSession, path: str, columns: tuple[str, ...] = RAW_COLUMNS, glob: str = "*.csv",
    needed: tuple[str, ...] = (),
) -> DataFrame:
    """All station CSV files under ``path`` as text columns ``columns``, matched by name per file.

    Adds ``file_path`` (the file each record came from).  Every value stays
    text, blanks included; an empty field reads as NULL, as CSV cannot tell the
    two apart.  A column that a file lacks is NULL.  Empty files and records
    without any value add nothing.  Raises ``ValueError``, naming the files,
    when a file's first line names none of ``columns`` or lacks one of
    ``needed``, so no file is left out unseen.
    """
    folder = run_folder(spark, "headers")
    file_headers(spark, path, glob).write.parquet(folder)
    headers = spark.read.schema("file_path string, header string, fields array<string>").parquet(folder)
    known, asked = (F.array(*(F.lit(c) for c in names)).cast("array<string>") for names in (columns, needed))
    unnamed = [r.file_path for r in headers.where(~F.arrays_overlap("fields", known)).select("file_path").limit(5).collect()]
    if unnamed:
        raise ValueError(f"no header with a known column in {unnamed}")
    lacking = headers.select("file_path", F.array_except(asked, "fields").alias("lacks")).where("size(lacks) > 0").limit(5).collect()
    if lacking:
        raise ValueError("; ".join(f"{r.file_path} lacks {', '.join(r.lacks)}" for r in lacking))
    width = headers.agg(F.max(F.size("fields"))).first()[0] or 1
    places = headers.select("file_path", *(F.array_position("fields", c).cast("int").alias(f"at_{c}") for c in columns))
    fields = [F.col(f"f{i}") for i in range(width)]
    read = spark.read.options(recursiveFileLookup=True, pathGlobFilter=glob, **CSV_OPTIONS)
    records = read.schema(", ".join(f"f{i} string" for i in range(width))).csv(path)
    records = records.select(F.col("_metadata.file_path").alias("file_path"), F.array(*fields).alias("values"))
    records = records.where(F.exists("values", lambda v: F.trim(v) != "")).join(places, "file_path")
    named = {c: F.when(F.col(f"at_{c}") > 0, F.get("values", F.col(f"at_{c}") - 1)) for c in columns}
    # The header is the record whose known columns all hold their own names.
    header = F.lit(True)
    for c, value in named.items():
        header = header & ((F.col(f"at_{c}") == 0) | (F.btrim(F.coalesce(value, F.lit("")), F.lit(' \t"\ufeff')) == c))
    return records.where(~header).select("file_path", *(value.alias(c) for c, value in named.items()))

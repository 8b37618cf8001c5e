"""The landing area on a file system: its listing and the record checksum of its files.

``landed_listing`` lists the files under the landing root from the file
system's metadata (file contents are not read);
``file_record_counts`` counts, per file, the lines naming ``FM-12`` or
``FM-15`` anywhere, straight from the text of the files, independently of
the CSV parser.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.operators.audit import CHECKSUM_MARKERS, running_total

LISTING_SCHEMA = "file_path string, folder string, file_name string, size_bytes long, modified_at timestamp_ntz"


def relative_path(path_col, root: str):
    """The part of a file URI below the landing root, e.g. ``yearly_files_csv/2024/x.csv``."""
    base = root.rstrip("/").split("/")[-1]
    return F.concat(F.lit(base + "/"), F.regexp_extract(path_col, r".*?/" + base + r"/(.*)$", 1))


def landed_listing(spark: SparkSession, root: str) -> DataFrame:
    """One row per file under ``root``: path relative to the root's parent, folder, name, size, time.

    The listing comes from the Hadoop file system, as Spark's own file index
    gets it, so zero-byte files are included (the ``binaryFile`` source skips
    them).  Only file metadata is read, never contents.
    """
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(base, True)
    entries = []
    while it.hasNext():
        st = it.next()
        mtime = _dt.datetime.fromtimestamp(st.getModificationTime() / 1000, _dt.timezone.utc).replace(tzinfo=None)
        entries.append((st.getPath().toString(), int(st.getLen()), mtime))
    # Modification times as naive UTC, whatever the session's zone.
    files = spark.createDataFrame(entries, "path string, length long, mtime timestamp_ntz")
    rel = relative_path(F.col("path"), root)
    parts = F.split(rel, "/")
    folder = F.when(F.size(parts) > 2, F.element_at(parts, -2)).otherwise(F.lit(""))
    return files.select(
        rel.alias("file_path"),
        folder.alias("folder"),
        F.element_at(parts, -1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("mtime").alias("modified_at"),
    )


def year_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the four-digit folders under ``root`` that hold a file, in order; their files are not gone through."""
    base = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [s.getPath() for s in fs.listStatus(base) if s.isDirectory()]
    return sorted(f.getName() for f in folders if re.fullmatch("[0-9]{4}", f.getName()) and fs.listFiles(f, True).hasNext())


def file_record_counts(spark: SparkSession, year_dir: str) -> DataFrame:
    """Per ``*.csv`` file of one year folder: matching lines ``n`` and the running total by name.

    Files without any line (zero bytes) report 0: the file list comes from the
    listing, the counts from a text scan, joined on the file name.
    """
    lines = (
        spark.read.option("pathGlobFilter", "*.csv").text(year_dir)
        .select(F.col("_metadata.file_name").alias("file_name"), "value")
    )
    match = None
    for m in CHECKSUM_MARKERS:
        c = F.col("value").contains(m)
        match = c if match is None else match | c
    counts = lines.groupBy("file_name").agg(F.count_if(match).alias("n"))
    names = landed_listing(spark, year_dir).where(F.col("file_name").endswith(".csv")).select("file_name")
    per_file = names.join(counts, "file_name", "left").select(
        "file_name", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )
    return running_total(per_file, "file_name", "n", "running")

"""Shared parts of the corpus operators: reading, row keys, and Arrow maps over texts."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from isobar.session import run_folder

_shipped: set[str] = set()

ASCII_SPACE = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame to a new folder on the shared store and read it back.

    What follows starts from files: a lost executor costs no recomputation of
    the earlier steps, and values made at run time (row ids) stay as written.
    """
    path = run_folder(frame.sparkSession, label)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def with_row_ids(docs: DataFrame, *columns: Column) -> DataFrame:
    """The given columns with a ``row_id`` that tells even identical rows apart, stored."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row_id"), *columns), "rows")


def remainder(column: str, divisor: int) -> Column:
    """crc32 of the column's text, modulo ``divisor``; a NULL counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % divisor


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, once per application.

    Workers then need no installed copy and no search path of their own.
    """
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        root = Path(__file__).resolve().parents[1]
        archive = Path(tempfile.mkdtemp(prefix="isobar-package-")) / "isobar.zip"
        with zipfile.ZipFile(archive, "w") as out:
            for source in sorted(root.rglob("*.py")):
                out.write(source, source.relative_to(root.parent))
        context.addPyFile(str(archive))
        _shipped.add(context.applicationId)


def map_arrow(frame: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """``frame.mapInArrow`` with this package on the workers."""
    ship_package(frame.sparkSession)
    return frame.mapInArrow(run, schema)


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a NULL is an empty text."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is made from them stays small too."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_texts(rows: DataFrame, per_batch: Callable[[list[bytes]], list], fields: str) -> DataFrame:
    """Replace ``text`` by the columns that ``per_batch`` makes from a list of texts.

    ``rows`` has the columns ``key`` (any type) and ``text``; the result has
    ``key`` and ``fields`` (a DDL string).  ``per_batch`` returns one list or
    array per field.
    """
    made = StructType.fromDDL(fields)
    schema = StructType([rows.schema["key"], *made.fields])
    names, types = made.names, [to_arrow_type(f.dataType) for f in made.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            if batch.num_rows:
                columns = per_batch(text_bytes(batch.column("text")))
                arrays = [c if isinstance(c, pa.Array) else pa.array(c, type=t) for c, t in zip(columns, types)]
                yield pa.RecordBatch.from_arrays([batch.column("key"), *arrays], ["key", *names])

    return map_arrow(rows.select("key", "text"), run, schema)

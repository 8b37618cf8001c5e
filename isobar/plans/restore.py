"""Put a year of the fact table back as its snapshot holds it."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from isobar.operators.decode import FACT_COLUMNS
from isobar.plans import warehouse as wh_plan
from isobar.plans.upsert import table_exists
from isobar.plans.warehouse import Warehouse


class SnapshotError(ValueError):
    """A snapshot that cannot stand for its year."""


def restore_year(spark: SparkSession, wh: Warehouse, year, snapshot: str | None = None) -> dict:
    """Replace one year of the fact table by its snapshot, ids and load times included.

    ``snapshot`` is the year's own by default.  One that is missing, lacks a
    column or holds a row of another year (or without a date) raises
    ``SnapshotError`` before anything changes.  Its ids are reserved first, so
    no later load hands them out again.  Each month's present rows stay until
    the restored ones are complete; months that the snapshot lacks are emptied.
    Other years are not touched, and restoring twice equals restoring once.
    """
    y = wh_plan._check_year(year)
    path = snapshot or wh.snapshot(y)
    if not table_exists(spark, path):
        raise SnapshotError(f"no snapshot at {path}")
    held = spark.read.parquet(path)
    lacking = [c for c in FACT_COLUMNS if c not in held.columns]
    if lacking:
        raise SnapshotError(f"the snapshot at {path} lacks {', '.join(lacking)}")
    rows = held.select(*FACT_COLUMNS)
    own = F.year("date") == y
    months = rows.groupBy(own.alias("own"), F.month("date").alias("month")).agg(F.max("id").alias("top"), F.count("*").alias("n")).collect()
    if foreign := sum(r.n for r in months if not r.own):
        raise SnapshotError(f"the snapshot at {path} holds {foreign} rows dated outside {y}")
    top = max((r.top or 0 for r in months), default=0)
    if top >= wh_plan._next_id(spark, wh):
        wh_plan._write_id_mark(spark, wh, top)
    wh_plan.write_months(rows, wh)
    restored = {(y, r.month) for r in months}
    stale = sorted(m for m in set(wh_plan._partition_months(spark, wh)) - restored if m[0] == y)
    for yy, mm in stale:
        wh_plan._empty_partition(spark, wh, yy, mm)
    return {"restored": sorted(restored), "emptied": stale, "rows": sum(r.n for r in months)}

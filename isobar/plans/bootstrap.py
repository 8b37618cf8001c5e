"""Build a whole warehouse from the landing area: tables, dimensions, every year of facts, and the mart."""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.operators.audit import CHECKSUM_MARKERS
from isobar.plans import mart, versions
from isobar.plans import warehouse as wh_plan
from isobar.plans.lookup_files import load_dimension_files
from isobar.plans.refresh import refresh_year_from_files
from isobar.plans.upsert import table_exists
from isobar.plans.warehouse import LoadBlockedError, Warehouse
from isobar.sources.landing import year_folders

JOURNAL_SCHEMA = "year string, status string, reason string"
LOADED, LEFT_OUT = "loaded", "left out"


def load_journal(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """What became of each year: ``loaded``, or ``left out`` with the reason."""
    path = f"{wh.root}/bootstrap_journal"
    return spark.read.schema(JOURNAL_SCHEMA).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], JOURNAL_SCHEMA)


def load_report(spark: SparkSession, wh: Warehouse, landing: str) -> DataFrame:
    """Per year of the journal, the reports its landed files name (``file_records``) against the rows loaded."""
    lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(landing)
    named = reduce(or_, [F.col("value").contains(marker) for marker in CHECKSUM_MARKERS])
    year = F.element_at(F.split("_metadata.file_path", "/"), -2).alias("year")
    records = lines.where(named).groupBy(year).agg(F.count("*").alias("file_records"))
    rows = wh_plan.read_facts(spark, wh, with_partitions=True).groupBy(F.col("obs_year").cast("string").alias("year")).agg(F.count("*").alias("loaded_rows"))
    found = load_journal(spark, wh).join(records, "year", "left").join(rows, "year", "left")
    return found.fillna(0, ["file_records", "loaded_rows"])


def bootstrap(
    spark: SparkSession, wh: Warehouse, landing: str, history: str, regions: str, zones: str,
    loaded_at: _dt.datetime | None = None, database: str = "weather",
) -> DataFrame:
    """Load everything the landing area holds and return the stored pressure-change mart.

    ``landing`` has one folder of station CSV files a year; the other paths are
    the delivered lookup files.  Each year that is done is noted in a journal,
    so a run that stopped goes on with the next one, and a further run only
    renews the dimensions and the mart.  A year with a kept line that cannot be
    decoded is left out whole and named in the journal with its reason; the
    warehouse's ``load_report`` sets each year's files against its rows.  The
    observations, the dimensions and the mart (``pressure_change_mart``) are
    tables of ``database``.
    """
    wh_plan.create_tables(spark, wh, database)
    load_dimension_files(spark, wh, history, regions, zones, loaded_at)
    done = {r.year for r in load_journal(spark, wh).select("year").collect()}
    for year in (y for y in year_folders(spark, landing) if y not in done):
        status, reason = LOADED, None
        try:
            refresh_year_from_files(spark, wh, landing, year, loaded_at, snapshot=False)
        except LoadBlockedError as error:
            status, reason = LEFT_OUT, str(error)
        note = spark.createDataFrame([(year, status, reason)], JOURNAL_SCHEMA)
        note.coalesce(1).write.mode("append").parquet(f"{wh.root}/bootstrap_journal")
    versions.publish(spark, versions.write_version(load_report(spark, wh, landing), f"{wh.root}/load_report"))

    places, areas = (wh_plan.read_dimension(spark, wh, name) for name in ("locations", "regions"))
    path, table = versions.new_version(spark, f"{wh.root}/mart"), f"{database}.{mart.DEFAULT_TABLE}"
    stored = mart.build_and_store(spark, wh_plan.read_facts(spark, wh), places, areas, path, table)
    wh_plan.refresh_catalog(spark, wh, database)
    return stored

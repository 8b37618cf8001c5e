"""Reload only what changed: the station-years whose landed file is newer than their facts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions.times import parse_obs_time
from isobar.operators.decode import BAD_LINES_SQL, DECODE_OBSERVATIONS_SQL, FACT_COLUMNS, bad_lines, decode_observations
from isobar.plans import versions
from isobar.plans import warehouse as wh_plan
from isobar.plans.upsert import staged
from isobar.plans.warehouse import Warehouse


def changed_station_years(files: DataFrame, facts: DataFrame) -> DataFrame:
    """``file_path``, ``station_of_file`` and ``year`` of station files that were never loaded or changed since.

    A station's file of a year is ``<year>/<station>.csv``.  It counts as
    changed when the fact table has no row of that station dated in that year,
    or when it was modified after the latest load of those rows.
    """
    name = F.regexp_extract("file_name", r"^([^.]+)\.csv$", 1)
    own = files.where(F.col("folder").rlike("^[0-9]{4}$") & (name != ""))
    own = own.select("file_path", name.alias("station"), F.col("folder").cast("int").alias("year"), "modified_at")
    loaded = facts.groupBy("station", F.year("date").alias("year")).agg(F.max("timestamp").alias("loaded"))
    newer = F.col("loaded").isNull() | (F.col("modified_at") > F.col("loaded"))
    return own.join(loaded, ["station", "year"], "left").where(newer).select("file_path", F.col("station").alias("station_of_file"), "year")


def reload_changed_files(
    spark: SparkSession, wh: Warehouse, files: DataFrame, reports: DataFrame, loaded_at: _dt.datetime | None = None
) -> dict:
    """Replace the facts of every changed station-year by the decoded lines of its file.

    ``reports`` holds landed lines with their ``file_path``.  Only lines of the
    file's own station dated in its own year are loaded; a station-year without
    any ends up without rows.  A file with a kept line that cannot be decoded
    is named in the warehouse's ``unloadable_files`` table and its station-year
    left as it was.  All other rows keep their ids and load times.

    Only months that hold old or new rows of these station-years are written.
    Their rows are put together in a folder of their own first, so the old ones
    stay until the new ones are complete.
    """
    staging, month = f"{wh.root}/staging", F.col("obs_year") * 100 + F.col("obs_month")
    facts = wh_plan.read_facts(spark, wh, with_partitions=True)
    with staged(changed_station_years(files, facts), staging) as changed:
        lines = reports.join(changed, "file_path")
        unloadable = versions.write_version(bad_lines(lines).select("file_path").distinct(), f"{wh.root}/unloadable_files")
        versions.publish(spark, unloadable)
        unloadable = spark.read.schema("file_path string").parquet(unloadable)
        due = changed.join(unloadable, "file_path", "left_anti")
        lines = lines.join(unloadable, "file_path", "left_anti")
        lines = lines.where((F.col("STATION") == F.col("station_of_file")) & (F.year(parse_obs_time("DATE")) == F.col("year")))

        fresh = wh_plan.with_load_columns(decode_observations(lines), wh, loaded_at)
        with staged(fresh, staging) as fresh:
            keys = due.select(F.col("station_of_file").alias("station"), F.col("year").alias("obs_year")).distinct()
            touched = facts.join(keys, ["station", "obs_year"], "left_semi").select(month.alias("m")).union(fresh.select(month))
            touched = [r.m for r in touched.distinct().collect()]
            others = facts.where(month.isin(touched)).join(keys, ["station", "obs_year"], "left_anti")
            with staged(others.select(*FACT_COLUMNS).union(fresh.select(*FACT_COLUMNS)), staging) as rows:
                wh_plan.write_months(rows, wh)
                held = {r.m for r in rows.select((F.year("date") * 100 + F.month("date")).alias("m")).distinct().collect()}
        emptied = sorted((m // 100, m % 100) for m in set(touched) - held)
        for y, m in emptied:
            wh_plan._empty_partition(spark, wh, y, m)
        return {"station_years": due.count(), "unloadable": unloadable.count(), "months": len(touched), "emptied": emptied}


# The fact table after such a reload for DuckDB, without ids; ``{loaded_at}`` stands for the load time.
RELOAD_CHANGED_SQL = f"""
WITH files AS (
  SELECT file_path, regexp_extract(file_name, '^([^.]+)\\.csv$', 1) AS station, CAST(folder AS INT) AS year, modified_at
  FROM landed_files WHERE regexp_full_match(folder, '[0-9]{{{{4}}}}') AND regexp_matches(file_name, '^[^.]+\\.csv$')
), held AS (SELECT station, year(date) AS year, max(timestamp) AS loaded FROM obs_warehouse GROUP BY ALL),
due AS (
  SELECT f.* FROM files f LEFT JOIN held h ON h.station = f.station AND h.year = f.year
  WHERE (loaded IS NULL OR modified_at > loaded) AND file_path NOT IN (SELECT file_path FROM ({BAD_LINES_SQL.replace("{", "{{").replace("}", "}}")}))
), lines AS (
  SELECT r.* FROM station_reports r JOIN due d ON r.file_path = d.file_path AND r.STATION = d.station AND left(r.DATE, 4) = CAST(d.year AS VARCHAR)
)
SELECT o.* EXCLUDE (id) FROM obs_warehouse o ANTI JOIN due d ON o.station = d.station AND year(o.date) = d.year
UNION ALL
SELECT *, TIMESTAMP '{{loaded_at}}' FROM ({DECODE_OBSERVATIONS_SQL.replace("{", "{{").replace("}", "}}").replace("FROM station_reports", "FROM lines")})
"""

"""Refresh entry point: ingest a year, replace a period, export and audit it.

Run from the command line::

    python -m isobar.plans.refresh --landing <folder with one folder of station CSV files a year> \\
        --warehouse <warehouse root> --year 2024 [--month 9] [--loaded-at 2025-01-15T00:00:00]

``--data`` takes a folder of ready-made Parquet tables instead of ``--landing``.
The process exits non-zero when an argument is invalid (nothing changes) or
when any step fails.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.operators import audit
from isobar.operators.decode import RAW_COLUMNS, bad_lines
from isobar.plans import warehouse as wh_plan
from isobar.plans.versions import publish
from isobar.session import load_time
from isobar.sources.landing import landed_listing, relative_path
from isobar.sources.station_csv import read_station_csv


def refresh_period(
    spark: SparkSession,
    wh: wh_plan.Warehouse,
    reports: DataFrame,
    files: DataFrame,
    year,
    month=None,
    loaded_at: _dt.datetime | None = None,
) -> dict:
    """Ingest year ``year``, replace the year or ``month``, export the year snapshot and audit.

    Arguments are checked before anything runs.  The audit tables
    (``checksum_vs_loaded`` for the year and the unloaded files of the year)
    are written under the warehouse's ``audit`` folder.
    """
    y = wh_plan._check_year(year)
    m = wh_plan._check_month(month)
    loaded_at = loaded_at or _dt.datetime.now().replace(microsecond=0)
    version, raw = wh_plan.stage_raw_year(spark, wh, reports, y)
    # The period is loaded from the raw year just ingested: one partition, not every landed line.
    result = wh_plan.replace_period(spark, wh, raw, y, m, loaded_at)
    publish(spark, version)
    wh_plan.export_year_snapshot(spark, wh, y)
    # Only the year's files, lines and fact partition are audited.
    facts = wh_plan.read_facts(spark, wh, with_partitions=True).where(F.col("obs_year") == y)
    files = files.where(F.col("folder") == str(y))
    checks = audit.checksum_vs_loaded(files, wh_plan.lines_of_years(reports, [y]), facts)
    checks.write.mode("overwrite").parquet(f"{wh.root}/audit/checksum_vs_loaded/year={y}")
    unloaded = audit.unloaded_files(files, facts)
    unloaded.write.mode("overwrite").parquet(f"{wh.root}/audit/unloaded_files/year={y}")
    result["checksum"] = [r.asDict() for r in spark.read.parquet(f"{wh.root}/audit/checksum_vs_loaded/year={y}").collect()]
    return result


#: Columns that every station file must have; ``AA1`` is missing where no precipitation was measured.
NEEDED_COLUMNS = tuple(c for c in RAW_COLUMNS if c != "AA1")


def landed_lines(spark: SparkSession, landing: str, year) -> DataFrame:
    """One year's lines from the CSV files under ``landing``/``year``; no other year's folder is looked at."""
    root = landing.rstrip("/")
    lines = read_station_csv(spark, f"{root}/{wh_plan._check_year(year)}", needed=NEEDED_COLUMNS)
    return lines.withColumn("file_path", relative_path(F.col("file_path"), root))


def landed_year(spark: SparkSession, landing: str, year) -> tuple[DataFrame, DataFrame]:
    """One year's lines and file list from the CSV files under ``landing``/``year``, with the same file paths in both."""
    return landed_lines(spark, landing, year), landed_listing(spark, landing.rstrip("/")).where(F.col("folder") == str(year))


def refresh_year_from_files(
    spark: SparkSession, wh: wh_plan.Warehouse, landing: str, year, loaded_at: _dt.datetime | None = None,
    snapshot: bool = True,
) -> dict:
    """Replace one year of the raw and the fact table by what its station files hold, and store its ``snapshot``.

    The files are read once, into the raw year's next version; everything after
    that reads the version.  A file that lacks a needed column, or any kept line
    that cannot be decoded, stops the run while the old year is still in place.
    Running it again gives the same rows.
    """
    version, raw = wh_plan.stage_raw_year(spark, wh, landed_lines(spark, landing, year), year)
    bad = bad_lines(raw.withColumn("file_path", F.lit(None).cast("string"))).drop("file_path").limit(5).collect()
    if bad:
        raise wh_plan.LoadBlockedError(f"undecodable kept lines in {year}: {[r.asDict() for r in bad]}")
    result = wh_plan.replace_period(spark, wh, raw, year, None, loaded_at)
    publish(spark, version)
    if snapshot:
        wh_plan.export_year_snapshot(spark, wh, year)
    return result


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--landing", help="folder with one folder of station CSV files a year")
    source.add_argument("--data", help="folder of the landed tables")
    parser.add_argument("--warehouse", required=True, help="warehouse root folder")
    parser.add_argument("--year", required=True)
    parser.add_argument("--month", default=None)
    parser.add_argument("--loaded-at", default=None)
    args = parser.parse_args(argv)
    try:
        wh_plan._check_year(args.year)
        wh_plan._check_month(args.month)
    except ValueError as err:
        print(f"refresh: {err}", file=sys.stderr)
        return 2
    from isobar.sources.tables import Tables

    spark = SparkSession.builder.appName("isobar-refresh").getOrCreate()
    try:
        if args.landing:
            reports, files = landed_year(spark, args.landing, args.year)
        else:
            reports, files = Tables(spark, args.data).reports, Tables(spark, args.data).files
        result = refresh_period(
            spark, wh_plan.Warehouse(args.warehouse), reports, files, args.year, args.month,
            load_time(args.loaded_at),
        )
    except Exception as err:  # any failed step fails the process
        print(f"refresh failed: {err}", file=sys.stderr)
        return 1
    print(result)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Audits of the loads against the landing area.

The landing area holds one CSV file per station and year under
``yearly_files_csv/<year>/<station>.csv``.  The audits list what is landed,
what the fact table holds, what was never loaded, and how many records each
file should have produced (a record count independent of the parser: every
line naming ``FM-12`` or ``FM-15`` anywhere counts).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from isobar.functions.keys import is_station_csv, station_from_file_name

# Text the record checksum looks for anywhere in a line.
CHECKSUM_MARKERS = ("FM-12", "FM-15")


def landed_inventory(files: DataFrame) -> DataFrame:
    """Landed station files as (year, station): four-character year folders and CSV names.

    ``x.csv.gz`` counts (its second dot-separated part is ``csv``); names without
    a dot, other folders and zero-byte files are handled as the listing says.
    """
    return files.where(is_station_csv("folder", "file_name")).select(
        F.col("folder").alias("year"),
        station_from_file_name("file_name").alias("station"),
        "file_name",
        "size_bytes",
    )


def loaded_station_years(facts: DataFrame) -> DataFrame:
    """Distinct (year, station) pairs of the fact table as text, with their row counts, sorted."""
    return (
        facts.groupBy(F.year("date").cast("string").alias("year"), "station")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("year", "station")
    )


def unloaded_files(files: DataFrame, facts: DataFrame) -> DataFrame:
    """Landed station files whose (year, station) has no fact row, with the total on every row."""
    return without_facts(landed_inventory(files), facts)


def without_facts(landed: DataFrame, facts: DataFrame) -> DataFrame:
    """Rows of ``landed`` whose (year, station) has no fact row, with their total on every row.

    A hash anti-join against the distinct loaded pairs; pairs loaded without a
    file do not appear.  The total is a global count attached as a scalar.
    """
    loaded = facts.select(F.year("date").cast("string").alias("year"), "station").distinct()
    missing = landed.join(loaded, ["year", "station"], "left_anti").select("year", "station")
    total = missing.agg(F.count(F.lit(1))).scalar()
    return missing.select("year", "station", total.cast("long").alias("unloaded_total"))


def unloaded_file_count(files: DataFrame, facts: DataFrame) -> DataFrame:
    """Per year folder, the number of landed station files never loaded."""
    loaded = facts.select(F.year("date").cast("string").alias("year"), "station").distinct()
    missing = landed_inventory(files).join(loaded, ["year", "station"], "left_anti")
    return missing.groupBy("year").agg(F.count(F.lit(1)).alias("files"))


def download_manifest(files: DataFrame, year: str, base_url: str) -> DataFrame:
    """The archive address and local path to fetch again for each station file held for ``year``."""
    held = landed_inventory(files).where(F.col("year") == year)
    return held.select(
        "station",
        F.concat(F.lit(base_url), F.lit(year), F.lit("/"), F.col("station"), F.lit(".csv")).alias("url"),
        F.concat(F.lit(f"yearly_files_csv/{year}/"), F.col("station"), F.lit(".csv")).alias("filename"),
    )


def _text_columns(reports: DataFrame) -> list[str]:
    return [f.name for f in reports.schema.fields if f.dataType.simpleString() == "string"]


def names_record(reports: DataFrame) -> Column:
    """True when any text column of a line contains one of the checksum markers."""
    hits = [F.coalesce(F.col(c).contains(m), F.lit(False)) for c in _text_columns(reports) for m in CHECKSUM_MARKERS]
    return reduce(lambda a, b: a | b, hits)


def _file_counts(files: DataFrame, reports: DataFrame) -> DataFrame:
    """Matching lines per landed file path (files without lines are absent here)."""
    return reports.groupBy("file_path").agg(F.count_if(names_record(reports)).alias("n"))


def yearly_record_checksum(files: DataFrame, reports: DataFrame, year: str) -> DataFrame:
    """Per landed CSV file of ``year``: matching lines and the running total in file-name order.

    Files with no line report 0, since the file list comes from the listing.
    The running total is a window over the year's file list (one row per
    file), not over the lines.
    """
    year_files = files.where((F.col("folder") == year) & F.col("file_name").endswith(".csv")).select(
        "file_path", "file_name"
    )
    counts = _file_counts(files, reports.where(F.col("file_path").startswith(f"yearly_files_csv/{year}/")))
    per_file = year_files.join(counts, "file_path", "left").select(
        "file_name", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )
    return running_total(per_file, "file_name", "n", "running")


def running_total(df: DataFrame, name_col: str, value_col: str, out: str, prefix_chars: int = 3) -> DataFrame:
    """Running sum of ``value_col`` in byte order of ``name_col``, without a single-task window.

    Names are grouped by their first ``prefix_chars`` characters (byte order of
    prefixes agrees with byte order of names); each group gets its running sum
    from a window partitioned by the prefix, plus the total of all earlier
    prefixes from the small per-prefix table.
    """
    prefix = F.substring(F.col(name_col), 1, prefix_chars).cast("binary")
    rows = df.withColumn("_pfx", prefix)
    within = Window.partitionBy("_pfx").orderBy(F.col(name_col).cast("binary")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    rows = rows.withColumn(out, F.sum(value_col).over(within))
    totals = rows.groupBy("_pfx").agg(F.sum(value_col).alias("_t"))
    before = Window.orderBy("_pfx").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pfx", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_before"))
    return (
        rows.join(F.broadcast(offsets), "_pfx")
        .withColumn(out, (F.col(out) + F.col("_before")).cast("long"))
        .drop("_pfx", "_before")
    )


def checksum_totals(checksum: DataFrame) -> DataFrame:
    """File count and total record count of a yearly checksum."""
    return checksum.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("n"), F.lit(0)).alias("records"))


def checksum_vs_loaded(files: DataFrame, reports: DataFrame, facts: DataFrame) -> DataFrame:
    """Per four-digit year folder: files, expected records from the files, rows loaded, and whether they agree."""
    folders = files.where(F.col("folder").rlike(r"^\d{4}$"))
    csv_files = folders.where(F.col("file_name").endswith(".csv")).select("folder", "file_path")
    counts = _file_counts(files, reports)
    expected = (
        csv_files.join(counts, "file_path", "left")
        .groupBy("folder")
        .agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("n"), F.lit(0)).alias("expected"))
    )
    years = folders.select("folder").distinct()
    loaded = facts.groupBy(F.year("date").cast("string").alias("folder")).agg(F.count(F.lit(1)).alias("loaded"))
    out = years.join(expected, "folder", "left").join(loaded, "folder", "left")
    return out.select(
        F.col("folder").alias("year"),
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        F.coalesce("expected", F.lit(0)).cast("long").alias("expected"),
        F.coalesce("loaded", F.lit(0)).cast("long").alias("loaded"),
    ).withColumn("ok", F.col("expected") == F.col("loaded"))


LANDED_INVENTORY_SQL = """
SELECT folder AS year, split_part(file_name, '.', 1) AS station, file_name, size_bytes
FROM landed_files
WHERE length(folder) = 4 AND len(string_split(file_name, '.')) >= 2 AND string_split(file_name, '.')[2] = 'csv'
"""

LOADED_STATION_YEARS_SQL = """
SELECT CAST(year(date) AS VARCHAR) AS year, station, count(*) AS rows
FROM obs_warehouse GROUP BY 1, 2 ORDER BY 1, 2
"""

UNLOADED_FILES_SQL = f"""
WITH inv AS ({LANDED_INVENTORY_SQL}),
     loaded AS (SELECT DISTINCT CAST(year(date) AS VARCHAR) AS year, station FROM obs_warehouse),
     m AS (SELECT year, station FROM inv WHERE NOT EXISTS
           (SELECT 1 FROM loaded l WHERE l.year = inv.year AND l.station = inv.station))
SELECT year, station, (SELECT count(*) FROM m) AS unloaded_total FROM m
"""

UNLOADED_FILE_COUNT_SQL = f"""
WITH u AS ({UNLOADED_FILES_SQL})
SELECT year, count(*) AS files FROM u GROUP BY year
"""


def download_manifest_sql(year: str, base_url: str) -> str:
    return f"""
SELECT station, '{base_url}' || '{year}' || '/' || station || '.csv' AS url,
       'yearly_files_csv/{year}/' || station || '.csv' AS filename
FROM ({LANDED_INVENTORY_SQL}) WHERE year = '{year}'
"""


_MATCH_SQL = "(concat_ws('|', {cols}) LIKE '%FM-12%' OR concat_ws('|', {cols}) LIKE '%FM-15%')"


def _match_sql(text_columns: list[str]) -> str:
    cols = ", ".join(f"coalesce({c}, '')" for c in text_columns)
    return _MATCH_SQL.format(cols=cols)


def yearly_record_checksum_sql(year: str, text_columns: list[str]) -> str:
    return f"""
WITH f AS (SELECT file_path, file_name FROM landed_files WHERE folder = '{year}' AND file_name LIKE '%.csv'),
     c AS (SELECT file_path, count(*) FILTER (WHERE {_match_sql(text_columns)}) AS n FROM station_reports GROUP BY 1),
     p AS (SELECT file_name, coalesce(n, 0) AS n FROM f LEFT JOIN c USING (file_path))
SELECT file_name, n, sum(n) OVER (ORDER BY CAST(file_name AS BLOB) ROWS UNBOUNDED PRECEDING) AS running FROM p
"""


def checksum_vs_loaded_sql(text_columns: list[str]) -> str:
    return f"""
WITH y AS (SELECT DISTINCT folder FROM landed_files WHERE regexp_matches(folder, '^\\d{{4}}$')),
     f AS (SELECT folder, file_path FROM landed_files WHERE regexp_matches(folder, '^\\d{{4}}$') AND file_name LIKE '%.csv'),
     c AS (SELECT file_path, count(*) FILTER (WHERE {_match_sql(text_columns)}) AS n FROM station_reports GROUP BY 1),
     e AS (SELECT folder, count(*) AS files, coalesce(sum(n), 0) AS expected FROM f LEFT JOIN c USING (file_path) GROUP BY 1),
     l AS (SELECT CAST(year(date) AS VARCHAR) AS folder, count(*) AS loaded FROM obs_warehouse GROUP BY 1)
SELECT y.folder AS year, coalesce(files, 0) AS files, CAST(coalesce(expected, 0) AS BIGINT) AS expected,
       coalesce(loaded, 0) AS loaded, coalesce(expected, 0) = coalesce(loaded, 0) AS ok
FROM y LEFT JOIN e USING (folder) LEFT JOIN l USING (folder)
"""


# Text columns of a landed station line (every column but the landing time).
LINE_TEXT_COLUMNS = [
    "file_path", "STATION", "DATE", "SOURCE", "LATITUDE", "LONGITUDE", "ELEVATION", "NAME", "REPORT_TYPE",
    "CALL_SIGN", "QUALITY_CONTROL", "WND", "CIG", "VIS", "TMP", "DEW", "SLP", "AA1", "REM",
]

# Checksum of the default refresh year, and the per-year comparison, for DuckDB.
YEARLY_RECORD_CHECKSUM_SQL = yearly_record_checksum_sql("2024", LINE_TEXT_COLUMNS)
CHECKSUM_VS_LOADED_SQL = checksum_vs_loaded_sql(LINE_TEXT_COLUMNS)
DOWNLOAD_MANIFEST_SQL = download_manifest_sql("2024", "https://www.ncei.noaa.gov/data/global-hourly/access/")

"""The warehouse: a Parquet fact table partitioned by observation year and month.

Layout under a warehouse root (a shared folder on the cluster):

``observations/obs_year=Y/obs_month=M/``   the fact table
``raw/year=Y/v.../``                        the raw yearly table (11 text columns), in versions
``snapshots/year=Y/``                       clean one-year exports
``dimensions/<name>/v.../``                 locations, regions, time_zones, in versions
``id_high_water/``                          the highest fact id reserved, one small file a load
``quarantine/``                             kept lines that cannot be decoded
``staging/``                                decoded lines of a running replace

A period replace writes the new rows first, with dynamic partition overwrite,
so a failed run leaves the old rows in place: the new partitions only become
visible when the write job commits.  Months of the period that the new data
no longer has are then overwritten with zero rows.  The two steps are not one
transaction, but rerunning the replace repairs any state an interruption left
(see :func:`resume_period_replace`).  Raw years and dimensions are replaced in
one step (see :mod:`isobar.plans.versions`).
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions.keys import file_extension_part, file_name_of_path, year_folder_of_path
from isobar.functions.times import ntz_literal, parse_obs_time
from isobar.operators.decode import (
    FACT_COLUMNS,
    RAW_COLUMNS,
    bad_lines,
    decode_observations,
    is_undecoded,
)
from isobar.plans.upsert import staged
from isobar.plans.versions import current_version, publish, read_current, write_version

PARTITIONS = ("obs_year", "obs_month")
RAW_SCHEMA = ", ".join(f"`{c}` string" for c in RAW_COLUMNS)


class LoadBlockedError(RuntimeError):
    """A load found kept lines that cannot be decoded and changed nothing."""


def _check_year(year) -> int:
    text = str(year)
    if len(text) != 4 or not text.isdigit():
        raise ValueError(f"year must be four digits, got {year!r}")
    return int(text)


def _check_month(month) -> int | None:
    if month is None:
        return None
    m = int(month)
    if not 1 <= m <= 12:
        raise ValueError(f"month must be 1-12, got {month!r}")
    return m


@dataclass(frozen=True)
class Warehouse:
    """Paths of one warehouse root."""

    root: str

    @property
    def facts(self) -> str:
        return f"{self.root}/observations"

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def snapshot(self, year: int) -> str:
        return f"{self.root}/snapshots/year={year}"

    def dimension(self, name: str) -> str:
        return f"{self.root}/dimensions/{name}"


def _with_partitions(df: DataFrame) -> DataFrame:
    return df.withColumn("obs_year", F.year("date")).withColumn("obs_month", F.month("date"))


def _clustered(rows: DataFrame) -> DataFrame:
    """Range-partition rows by (year, month, station) before a partitioned write.

    Each writer task then holds a contiguous run of months, so a month is
    written as a few files instead of one file per task, and a large month is
    still split over several tasks by the range sampler (never one task per
    month).  Rows of a station sit together, which helps station filters.
    """
    return rows.repartitionByRange(*PARTITIONS, "station")


def adopt_fact_table(facts: DataFrame, wh: Warehouse) -> None:
    """Write an existing fact table into the warehouse layout (a one-time migration)."""
    (
        _clustered(_with_partitions(facts.select(*FACT_COLUMNS)))
        .write.mode("overwrite")
        .partitionBy(*PARTITIONS)
        .parquet(wh.facts)
    )
    spark = facts.sparkSession
    top = read_facts(spark, wh).agg(F.max("id")).first()[0]
    _write_id_mark(spark, wh, int(top or 0))


def _write_months(laid_out: DataFrame, wh: Warehouse) -> None:
    laid_out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).parquet(wh.facts)


def write_months(rows: DataFrame, wh: Warehouse) -> None:
    """Write fact rows in place of the months they cover; other months stay.

    The months' old rows go when the write commits, not before.
    """
    _write_months(_clustered(_with_partitions(rows)), wh)


def read_facts(spark: SparkSession, wh: Warehouse, with_partitions: bool = False) -> DataFrame:
    """The fact table; no rows while nothing has been loaded into its folder."""
    df = spark.read.schema(TABLE_COLUMNS["observations"]).parquet(wh.facts)
    return df if with_partitions else df.select(*FACT_COLUMNS)


def _id_mark(wh: Warehouse) -> str:
    return f"{wh.root}/id_high_water"


def _write_id_mark(spark: SparkSession, wh: Warehouse, top: int) -> None:
    """Reserve all fact ids up to ``top``, in a file of its own; a stopped write leaves the earlier ones readable."""
    spark.createDataFrame([(int(top),)], "max_id long").coalesce(1).write.mode("append").parquet(_id_mark(wh))


def _next_id(spark: SparkSession, wh: Warehouse) -> int:
    """The first id of the next load: one past the highest reserved one.

    Without a reservation (a warehouse written by other tools), the id column
    of the table is scanned once.
    """
    from isobar.plans.upsert import table_exists

    top = None
    if table_exists(spark, _id_mark(wh)):
        top = spark.read.schema("max_id long").parquet(_id_mark(wh)).agg(F.max("max_id")).first()[0]
    if top is None and table_exists(spark, wh.facts):
        top = read_facts(spark, wh).agg(F.max("id")).first()[0]
    return int(top or 0) + 1


def with_load_columns(rows: DataFrame, wh: Warehouse, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Decoded rows as fact rows, ready to write by month: with new ids, one load time, and their partition.

    The ids are reserved before any row is written, so a load that stops half
    way never shares them with the next one.  They take 2^33 numbers per
    partition of the rows.
    """
    first_id = _next_id(rows.sparkSession, wh)
    _write_id_mark(rows.sparkSession, wh, first_id + (rows.rdd.getNumPartitions() << 33))
    ids = F.lit(first_id).cast("long") + F.monotonically_increasing_id()
    loaded_at = loaded_at or _dt.datetime.now().replace(microsecond=0)
    return _clustered(_with_partitions(rows.select(ids.alias("id"), *FACT_COLUMNS[1:-1], ntz_literal(loaded_at).alias("timestamp"))))


def _partition_months(spark: SparkSession, wh: Warehouse) -> list[tuple[int, int]]:
    """The (year, month) partitions present in the fact table, from the folder listing."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(wh.facts)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for ystat in fs.listStatus(root):
        yname = ystat.getPath().getName()
        if not (ystat.isDirectory() and yname.startswith("obs_year=")):
            continue
        for mstat in fs.listStatus(ystat.getPath()):
            mname = mstat.getPath().getName()
            if mstat.isDirectory() and mname.startswith("obs_month="):
                found.append((int(yname.split("=")[1]), int(mname.split("=")[1])))
    return found


def _empty_partition(spark: SparkSession, wh: Warehouse, year: int, month: int) -> None:
    """Overwrite one month partition with zero rows."""
    schema = read_facts(spark, wh).schema
    (
        spark.createDataFrame([], schema)
        .write.mode("overwrite")
        .parquet(f"{wh.facts}/obs_year={year}/obs_month={month}")
    )


def quarantine_bad_lines(reports: DataFrame, wh: Warehouse) -> int:
    """Write the undecodable kept lines to the quarantine table; return how many there are."""
    bad = bad_lines(reports)
    bad.write.mode("overwrite").parquet(wh.quarantine)
    return reports.sparkSession.read.parquet(wh.quarantine).count()


def lines_of_years(reports: DataFrame, years: list) -> DataFrame:
    """Lines of the files in the given year folders.

    The year is also asked for as a part of the path, which the scan can check
    itself; the exact test takes the path apart, which it cannot.
    """
    years = [str(y) for y in years]
    named = F.lit(False)
    for y in years:
        named = named | F.col("file_path").contains(f"{y}/")
    return reports.where(named & year_folder_of_path("file_path").isin(years))


def replace_period(
    spark: SparkSession,
    wh: Warehouse,
    reports: DataFrame,
    year,
    month=None,
    loaded_at: _dt.datetime | None = None,
) -> dict:
    """Replace one year, or one month of a year, of the fact table with freshly decoded lines.

    Rows dated outside the period are never touched.  Refuses to run, changing
    nothing, when a kept line of the period cannot be decoded.  Returns the
    months written and emptied.
    """
    y = _check_year(year)
    m = _check_month(month)
    months = [(y, mm) for mm in range(1, 13)] if m is None else [(y, m)]
    result = replace_months(spark, wh, reports, months, loaded_at)
    result.update({"year": y, "month": m})
    return result


def replace_months(
    spark: SparkSession,
    wh: Warehouse,
    reports: DataFrame,
    months: list[tuple[int, int]],
    loaded_at: _dt.datetime | None = None,
    skip_blocked: bool = False,
) -> dict:
    """Replace several (year, month) periods in one pass: one decode, one partition swap.

    Each month takes the kept lines of its year's files dated in that month.
    ``reports`` is either landed lines with their ``file_path`` or the raw
    yearly table (``year`` plus the eleven text columns, see :func:`read_raw_year`),
    whose year partitions are then read alone.
    A month with undecodable kept lines blocks the whole run, changing
    nothing; with ``skip_blocked`` such months are left as they are instead
    and reported under ``blocked``, and the other months are replaced.  The
    undecodable lines, those without a readable date too, then go to quarantine.
    """
    months = sorted({(_check_year(y), _check_month(m)) for y, m in months})
    if not months:
        return {"written": [], "emptied": [], "blocked": [], "loaded_at": loaded_at}
    loaded_at = loaded_at or _dt.datetime.now().replace(microsecond=0)
    keys = [y * 100 + m for y, m in months]
    years = sorted({str(y) for y, _ in months})
    if "file_path" not in reports.columns:
        # Lines from the raw yearly table: its partition column is the year folder.
        reports = reports.where(F.col("year").isin(years)).withColumn("file_path", F.concat(F.lit("raw/"), F.col("year"), F.lit("/lines")))
    scope = lines_of_years(reports, years)
    month_key = F.year("date") * 100 + F.month("date")
    in_period = F.substring("DATE", 1, 7).isin([f"{y:04d}-{m:02d}" for y, m in months])
    asked = scope.where(in_period | parse_obs_time("DATE").isNull())
    decoded = decode_observations(asked.withColumn("_folder", year_folder_of_path("file_path")), keep=("_folder",))
    # Lines are decoded once; the checks and the range-partitioned write, which reads its rows twice, start from the result.
    with staged(decoded, f"{wh.root}/staging") as rows:
        # The months the new data covers, and how many lines would block the
        # load (bad and dated in a replaced month, or undatable).
        own_year = F.col("_folder") == F.year("date").cast("string")
        month_checks = (
            rows.groupBy(F.year("date").alias("y"), F.month("date").alias("m"), own_year.alias("own_year"))
            .agg(F.count_if(is_undecoded()).alias("bad"))
            .collect()
        )
        blocked = sorted({(r.y, r.m) for r in month_checks if r.bad and r.y is not None})
        undatable = any(r.bad for r in month_checks if r.y is None)
        if (blocked or undatable) and skip_blocked:
            quarantine_bad_lines(scope, wh)
        elif blocked or undatable:
            bad = bad_lines(scope).withColumn("_t", parse_obs_time("DATE"))
            bad = bad.where(F.col("_t").isNull() | (F.year("_t") * 100 + F.month("_t")).isin(keys)).drop("_t")
            sample = [r.asDict() for r in bad.limit(5).collect()]
            raise LoadBlockedError(f"undecodable kept lines for {blocked or months}: {sample}")
        if blocked:
            months = [ym for ym in months if ym not in set(blocked)]
            keys = [y * 100 + m for y, m in months]
            if not months:
                return {"written": [], "emptied": [], "blocked": blocked, "loaded_at": loaded_at}
        written = {(r.y, r.m) for r in month_checks if r.y is not None and r.own_year and (r.y, r.m) in set(months)}
        _write_months(with_load_columns(rows.where(month_key.isin(keys) & own_year), wh, loaded_at), wh)
    stale = sorted(set(_partition_months(spark, wh)) & set(months) - written)
    for yy, mm in stale:
        _empty_partition(spark, wh, yy, mm)
    return {"written": sorted(written), "emptied": stale, "blocked": blocked, "loaded_at": loaded_at}


def resume_period_replace(
    spark: SparkSession, wh: Warehouse, reports: DataFrame, year, month=None, loaded_at=None
) -> dict:
    """Finish or redo a period replace that stopped part way.

    An interrupted run can leave new rows beside old ones, old rows partly
    removed, or nothing done.  A replace rewrites every month of the period
    whole, so running it again always ends in the state of one clean run.
    The report says what the period looked like before the restart.
    """
    y = _check_year(year)
    m = _check_month(month)
    facts = read_facts(spark, wh, with_partitions=True).where(F.col("obs_year") == y)
    if m is not None:
        facts = facts.where(F.col("obs_month") == m)
    loads = facts.groupBy("timestamp").count().collect()
    state = "clean" if len(loads) <= 1 else "mixed"
    result = replace_period(spark, wh, reports, y, m, loaded_at)
    result["found"] = state
    result["load_times_found"] = len(loads)
    return result


def export_year_snapshot(spark: SparkSession, wh: Warehouse, year) -> DataFrame:
    """Write one year of the fact table, all columns, as a Parquet snapshot; return it read back."""
    y = _check_year(year)
    return write_snapshot(spark, wh, y, read_facts(spark, wh, with_partitions=True).where(F.col("obs_year") == y))


def write_snapshot(spark: SparkSession, wh: Warehouse, year, rows: DataFrame) -> DataFrame:
    """Store fact rows as the year's snapshot and return it read back."""
    path = wh.snapshot(_check_year(year))
    rows.select(*FACT_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def year_raw_lines(reports: DataFrame, year) -> DataFrame:
    """Lines of one year's landed station CSV files as the raw yearly table (year + 11 text columns)."""
    y = str(_check_year(year))
    name = file_name_of_path("file_path")
    lines = lines_of_years(reports, [y]).where(file_extension_part(name) == "csv")
    present = set(reports.columns)
    cols = [F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in RAW_COLUMNS]
    return lines.select(F.lit(y).alias("year"), *cols)


def stage_raw_year(spark: SparkSession, wh: Warehouse, reports: DataFrame, year) -> tuple[str, DataFrame]:
    """Write one year's lines as the next version of its raw table: the version to publish, and its rows."""
    y = str(_check_year(year))
    version = write_version(year_raw_lines(reports, y).drop("year"), f"{wh.raw}/year={y}")
    return version, _raw_rows(spark.read.schema(RAW_SCHEMA).parquet(version), y)


def ingest_year(spark: SparkSession, wh: Warehouse, reports: DataFrame, year) -> DataFrame:
    """Consolidate one year's lines into the raw table, replacing only that year, in one step."""
    version, rows = stage_raw_year(spark, wh, reports, year)
    publish(spark, version)
    return rows


def _raw_rows(rows: DataFrame, year: str) -> DataFrame:
    return rows.select(F.lit(year).alias("year"), *RAW_COLUMNS)


def read_raw_year(spark: SparkSession, wh: Warehouse, year) -> DataFrame:
    """One year of the raw table; no rows for a year never ingested."""
    y = str(_check_year(year))
    return _raw_rows(read_current(spark, f"{wh.raw}/year={y}", RAW_SCHEMA), y)


def stage_dimension(
    wh: Warehouse, name: str, rows: DataFrame, loaded_at: _dt.datetime | None = None, id_column: str = "id"
) -> str:
    """Write a dimension's next version, with a surrogate key and one load time on every row; return what to publish."""
    loaded_at = loaded_at or _dt.datetime.now().replace(microsecond=0)
    keyed = rows.select(
        (F.monotonically_increasing_id() + 1).alias(id_column), *rows.columns,
        ntz_literal(loaded_at).alias("timestamp"),
    )
    return write_version(keyed, wh.dimension(name))


def read_dimension(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    """The current rows of a dimension; none for one never loaded."""
    return read_current(spark, wh.dimension(name), TABLE_COLUMNS[name])


def replace_dimension(
    spark: SparkSession, wh: Warehouse, name: str, rows: DataFrame, loaded_at: _dt.datetime | None = None,
    id_column: str = "id",
) -> DataFrame:
    """Replace a dimension whole, in one step: a load that fails leaves the old rows."""
    publish(spark, stage_dimension(wh, name, rows, loaded_at, id_column))
    return read_dimension(spark, wh, name)


def extend_dimension(
    spark: SparkSession, wh: Warehouse, name: str, rows: DataFrame, loaded_at: _dt.datetime | None = None,
    id_column: str = "id",
) -> DataFrame:
    """Add rows to a dimension in one step, leaving its other rows, ids and load times as they are; return the new ones."""
    loaded_at = loaded_at or _dt.datetime.now().replace(microsecond=0)
    held = read_dimension(spark, wh, name)
    last = held.agg(F.max(id_column)).first()[0] or 0
    added = rows.select(
        (F.monotonically_increasing_id() + last + 1).alias(id_column), *rows.columns,
        ntz_literal(loaded_at).alias("timestamp"),
    )
    publish(spark, write_version(held.unionByName(added), wh.dimension(name)))
    return read_dimension(spark, wh, name).where(F.col(id_column) > last)


def rewrite_facts(spark: SparkSession, keep: DataFrame, target: Warehouse) -> DataFrame:
    """Write ``keep`` as the whole fact table of ``target`` (a new root) and return it read back."""
    adopt_fact_table(keep, target)
    return read_facts(spark, target)


# The raw yearly table of the default refresh year for DuckDB: lines of the year's station CSV files.
INGEST_YEAR_SQL = """
SELECT '2024' AS year, STATION, DATE, SOURCE, REPORT_TYPE, WND, CIG, VIS, TMP, DEW, SLP, AA1 FROM station_reports
WHERE string_split(file_path, '/')[-2] = '2024' AND string_split(string_split(file_path, '/')[-1], '.')[2] = 'csv'
"""

RAW_YEAR_VIEW_SQL = f"SELECT REPORT_TYPE AS report_type, count(*) AS lines FROM ({INGEST_YEAR_SQL}) GROUP BY 1"


# Column definitions of the warehouse tables.
TABLE_COLUMNS = {
    "observations": (
        "id BIGINT, station STRING, date TIMESTAMP_NTZ, source STRING, report_type STRING, wnd DOUBLE, "
        "cig DOUBLE, vis DOUBLE, tmp DOUBLE, dew DOUBLE, slp DOUBLE, prp DOUBLE, timestamp TIMESTAMP_NTZ, "
        "obs_year INT, obs_month INT"
    ),
    "locations": (
        "location_id BIGINT, station STRING, usaf STRING, wban STRING, station_name STRING, ctry STRING, "
        "state STRING, icao STRING, lat DOUBLE, lon DOUBLE, elevation DOUBLE, begin TIMESTAMP_NTZ, "
        "end TIMESTAMP_NTZ, timestamp TIMESTAMP_NTZ"
    ),
    "regions": "id BIGINT, state STRING, region STRING, sub_region STRING, tz_abbreviation STRING, timestamp TIMESTAMP_NTZ",
    "time_zones": (
        "id BIGINT, abbreviation STRING, time_zone_name STRING, utc_offset INT, utc_offset_text STRING, "
        "timestamp TIMESTAMP_NTZ"
    ),
}


def create_tables(spark: SparkSession, wh: Warehouse, database: str = "weather") -> list[str]:
    """Register the four warehouse tables in the catalog if absent, over the warehouse's folders.

    The tables are external Parquet tables, so dropping one never removes data.
    After a load, :func:`refresh_catalog` brings them up to date.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    facts = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(wh.facts)
    facts.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(facts)
    made = []
    for name, cols in TABLE_COLUMNS.items():
        if name != "observations" and current_version(spark, wh.dimension(name)) is None:
            publish(spark, write_version(spark.createDataFrame([], cols), wh.dimension(name)))
        location = wh.facts if name == "observations" else current_version(spark, wh.dimension(name))
        partitioned = " PARTITIONED BY (obs_year, obs_month)" if name == "observations" else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{name} ({cols}) USING parquet{partitioned} LOCATION '{location}'"
        )
        made.append(f"{database}.{name}")
    return made


def refresh_catalog(spark: SparkSession, wh: Warehouse, database: str = "weather") -> None:
    """Point the tables at the rows last loaded: new months of the fact table, current versions of the dimensions."""
    spark.sql(f"MSCK REPAIR TABLE {database}.observations SYNC PARTITIONS")
    for name in TABLE_COLUMNS:
        if name != "observations":
            spark.sql(f"ALTER TABLE {database}.{name} SET LOCATION '{current_version(spark, wh.dimension(name))}'")
        spark.catalog.refreshTable(f"{database}.{name}")

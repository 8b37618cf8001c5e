"""Data-quality profiles of the raw lines, the history list and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from isobar.functions.keys import year_folder_of_path
from isobar.functions.packed import packed_text
from isobar.functions.times import parse_obs_time, seconds_index
from isobar.operators.decode import (
    MEASURES,
    OBSERVATION_COLUMNS,
    bad_line_reason,
    bad_lines,
    decode_observations,
    is_kept_type,
)
from isobar.operators.dimensions import CLEAN_LOCATIONS_SQL
from isobar.operators.sequence import DEFAULT_BLOCK_ROWS, ordered_lags

# Missing-value codes of the archive, per measurement: (field, part index, code).
MISSING_CODES = {
    "wnd": ("WND", 3, "9999"),
    "cig": ("CIG", 0, "99999"),
    "vis": ("VIS", 0, "999999"),
    "tmp": ("TMP", 0, "+9999"),
    "dew": ("DEW", 0, "+9999"),
    "slp": ("SLP", 0, "99999"),
    "prp": ("AA1", 1, "9999"),
}


def duplicate_report_audit(reports: DataFrame) -> DataFrame:
    """Groups of lines sharing station, time and report type, split into exact copies and conflicts.

    Lines are first collapsed to distinct versions with their multiplicity, so
    a group of many copies is a single pre-aggregated row before the group-by.
    """
    version_cols = [c for c in reports.columns if c != "landed_at"]
    versions = reports.groupBy(*version_cols).agg(F.count(F.lit(1)).alias("_copies"))
    groups = versions.groupBy("STATION", "DATE", "REPORT_TYPE").agg(
        F.sum("_copies").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_distinct("SOURCE").alias("sources"),
    )
    return groups.where(F.col("lines") > 1).select(
        F.col("STATION").alias("station"),
        F.col("DATE").alias("date"),
        F.col("REPORT_TYPE").alias("report_type"),
        F.col("lines").cast("long"),
        F.col("distinct_lines").cast("long"),
        F.col("sources").cast("long"),
        (F.col("distinct_lines") > 1).alias("conflicting"),
    )


def missing_code_profile(reports: DataFrame) -> DataFrame:
    """Per station and year of kept lines: how often each measurement carries its missing code."""
    kept = reports.where(is_kept_type())
    counts = [
        F.count_if(F.coalesce(packed_text(field, idx) == code, F.lit(False))).alias(f"{m}_missing")
        for m, (field, idx, code) in MISSING_CODES.items()
    ]
    return kept.groupBy(
        F.col("STATION").alias("station"), F.year(parse_obs_time("DATE")).alias("year")
    ).agg(F.count(F.lit(1)).alias("lines"), *counts)


def late_line_arrivals(reports: DataFrame) -> DataFrame:
    """Per month of observation: kept lines, those landed after the month ended, worst delay."""
    kept = reports.where(is_kept_type()).select(
        "STATION", parse_obs_time("DATE").alias("obs"), "landed_at"
    )
    month_end = F.add_months(F.trunc(F.to_date("obs"), "month"), 1)
    late = F.col("landed_at") >= month_end
    delay_days = F.floor((seconds_index("landed_at") - seconds_index("obs")) / 86_400)
    return kept.groupBy(F.year("obs").alias("year"), F.month("obs").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late"),
        F.max(delay_days).cast("long").alias("max_delay_days"),
        F.count_distinct(F.when(late, F.col("STATION"))).alias("stations_late"),
    )


def out_of_period_lines(reports: DataFrame) -> DataFrame:
    """Lines whose observation year differs from the year folder of their file."""
    file_year = year_folder_of_path("file_path")
    line_year = F.substring("DATE", 1, 4)
    return reports.where(file_year != line_year).select(
        "file_path",
        F.col("STATION").alias("station"),
        F.col("DATE").alias("date"),
        F.col("REPORT_TYPE").alias("report_type"),
        file_year.alias("file_year"),
        line_year.alias("line_year"),
    )


def report_type_mix(reports: DataFrame) -> DataFrame:
    """Raw lines per station, year (first four characters of DATE), report type and source."""
    return reports.groupBy(
        F.col("STATION").alias("station"),
        F.substring("DATE", 1, 4).alias("year"),
        F.col("REPORT_TYPE").alias("report_type"),
        F.col("SOURCE").alias("source"),
    ).agg(F.count(F.lit(1)).alias("lines"))


def history_period_mismatch(reports: DataFrame, locations: DataFrame) -> DataFrame:
    """Stations reporting outside their history period, or without a valid history record."""
    seen = (
        reports.where(is_kept_type())
        .groupBy(F.col("STATION").alias("station"))
        .agg(F.min(parse_obs_time("DATE")).alias("first_report"), F.max(parse_obs_time("DATE")).alias("last_report"))
    )
    period = locations.groupBy("station").agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
    joined = seen.join(period, "station", "left")
    outside = (
        F.col("begin").isNull()
        | (F.col("first_report") < F.col("begin"))
        | (F.col("last_report") > F.col("end") + F.expr("INTERVAL 1 DAY"))
    )
    return joined.where(outside).select("station", "first_report", "last_report", "begin", "end")


def warehouse_drift(reports: DataFrame, facts: DataFrame) -> DataFrame:
    """Per station and month: held rows against a fresh decode of today's files.

    ``matched`` is the multiset intersection of the two sides on the decoded
    values (NULLs equal); a month is stale when counts differ or not every
    fresh row is held.  Both sides are stacked with a side marker and counted
    per distinct value row in one aggregation (no join), so repeated rows on
    either side cost one combined row per task.
    """
    values = ["date", "report_type", "source"] + list(MEASURES)
    fresh = decode_observations(reports).select("station", *values, F.lit(1).alias("_f"), F.lit(0).alias("_h"))
    held = facts.select("station", *values, F.lit(0).alias("_f"), F.lit(1).alias("_h"))
    per_value = fresh.unionByName(held).groupBy("station", *values).agg(
        F.sum("_f").alias("_f"), F.sum("_h").alias("_h")
    )
    out = per_value.groupBy("station", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum("_f").cast("long").alias("fresh"),
        F.sum("_h").cast("long").alias("held"),
        F.sum(F.least("_f", "_h")).cast("long").alias("matched"),
    )
    return out.withColumn("stale", (F.col("fresh") != F.col("held")) | (F.col("matched") < F.col("fresh")))


def loadable_rows(reports: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The rows a reload would bring in: decodable kept lines dated in the year of their file's folder."""
    return decode_observations(_in_their_year(reports).where(bad_line_reason().isNull()), keep)


def _in_their_year(reports: DataFrame) -> DataFrame:
    return reports.where(year_folder_of_path("file_path") == F.year(parse_obs_time("DATE")).cast("string"))


def monthly_reload_plan(reports: DataFrame, held: DataFrame) -> DataFrame:
    """Months whose held rows differ from a fresh decode of today's files, largest drift first.

    Rows match when station, time, source, type and all measurements are equal,
    each row with one other at most.  ``missing`` counts fresh rows without a
    match, ``surplus`` held rows without one, ``drift`` both.  ``blocked``
    counts the month's lines that cannot be decoded and would stop its reload.
    Rows without a date belong to no month.

    Both sides are counted per distinct row in one aggregation, without a join.
    Only the months are ranked in one task.
    """
    values = list(OBSERVATION_COLUMNS)
    none, one = F.lit(0), F.lit(1)
    fresh = loadable_rows(reports).select(*values, one.alias("_f"), none.alias("_h"))
    stacked = fresh.unionByName(held.select(*values, none.alias("_f"), one.alias("_h")))
    rows = stacked.where(F.col("date").isNotNull()).groupBy(*values).agg(F.sum("_f").alias("_f"), F.sum("_h").alias("_h"))
    months = rows.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum("_f").alias("fresh"),
        F.sum("_h").alias("held"),
        F.sum(F.greatest(F.col("_f") - F.col("_h"), none)).alias("missing"),
        F.sum(F.greatest(F.col("_h") - F.col("_f"), none)).alias("surplus"),
    ).withColumn("drift", F.col("missing") + F.col("surplus")).where(F.col("drift") > 0)
    time = parse_obs_time("DATE")
    blocked = (
        bad_lines(_in_their_year(reports))
        .groupBy(F.year(time).alias("year"), F.month(time).alias("month"))
        .agg(F.count(one).alias("blocked"))
    )
    order = Window.orderBy(F.desc("drift"), "year", "month")
    return months.join(blocked, ["year", "month"], "left").select(
        F.row_number().over(order).alias("priority"), "year", "month", "fresh", "held", "missing", "surplus", "drift",
        F.coalesce("blocked", none.cast("long")).alias("blocked"),
    )


def station_outage_gaps(reports: DataFrame, min_hours: int = 3, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Gaps longer than ``min_hours`` between consecutive distinct hourly report times of a station."""
    times = (
        reports.where(F.col("REPORT_TYPE") == "FM-15")
        .select(F.col("STATION").alias("station"), parse_obs_time("DATE").alias("gap_end"))
        .where(F.col("gap_end").isNotNull())
        .distinct()
    )
    lagged = ordered_lags(times, "station", ["gap_end"], ["gap_end"], [1], block_rows)
    gap_seconds = seconds_index("gap_end") - seconds_index("gap_end_lag1")
    return lagged.where(gap_seconds > min_hours * 3600).select(
        "station",
        F.col("gap_end_lag1").alias("gap_start"),
        "gap_end",
        (gap_seconds / 3600.0).alias("gap_hours"),
    )


def duplicate_report_audit_sql(columns: list[str]) -> str:
    cols = ", ".join(c for c in columns if c != "landed_at")
    return f"""
WITH v AS (SELECT STATION, DATE, REPORT_TYPE, SOURCE, count(*) AS copies FROM station_reports GROUP BY {cols}),
     g AS (SELECT STATION, DATE, REPORT_TYPE, sum(copies) AS lines, count(*) AS distinct_lines,
                  count(DISTINCT SOURCE) AS sources FROM v GROUP BY 1, 2, 3)
SELECT STATION AS station, DATE AS date, REPORT_TYPE AS report_type, CAST(lines AS BIGINT) AS lines,
       distinct_lines, sources, distinct_lines > 1 AS conflicting
FROM g WHERE lines > 1
"""


REPORT_TYPE_MIX_SQL = """
SELECT STATION AS station, substr(DATE, 1, 4) AS year, REPORT_TYPE AS report_type, SOURCE AS source, count(*) AS lines
FROM station_reports GROUP BY 1, 2, 3, 4
"""

OUT_OF_PERIOD_LINES_SQL = """
SELECT file_path, STATION AS station, DATE AS date, REPORT_TYPE AS report_type,
       string_split(file_path, '/')[-2] AS file_year, substr(DATE, 1, 4) AS line_year
FROM station_reports WHERE string_split(file_path, '/')[-2] <> substr(DATE, 1, 4)
"""

MISSING_CODE_PROFILE_SQL = """
SELECT STATION AS station, CAST(year(strptime(DATE, '%Y-%m-%dT%H:%M:%S')) AS INTEGER) AS year, count(*) AS lines,
       count(*) FILTER (WHERE string_split(WND, ',')[4] = '9999') AS wnd_missing,
       count(*) FILTER (WHERE string_split(CIG, ',')[1] = '99999') AS cig_missing,
       count(*) FILTER (WHERE string_split(VIS, ',')[1] = '999999') AS vis_missing,
       count(*) FILTER (WHERE string_split(TMP, ',')[1] = '+9999') AS tmp_missing,
       count(*) FILTER (WHERE string_split(DEW, ',')[1] = '+9999') AS dew_missing,
       count(*) FILTER (WHERE string_split(SLP, ',')[1] = '99999') AS slp_missing,
       count(*) FILTER (WHERE len(string_split(AA1, ',')) >= 2 AND string_split(AA1, ',')[2] = '9999') AS prp_missing
FROM station_reports WHERE REPORT_TYPE IN ('FM-12', 'FM-15')
GROUP BY 1, 2
"""

LATE_LINE_ARRIVALS_SQL = """
WITH k AS (SELECT STATION, CAST(strptime(DATE, '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS obs, landed_at
           FROM station_reports WHERE REPORT_TYPE IN ('FM-12', 'FM-15'))
SELECT CAST(year(obs) AS INTEGER) AS year, CAST(month(obs) AS INTEGER) AS month, count(*) AS lines,
       count(*) FILTER (WHERE landed_at >= date_trunc('month', obs) + INTERVAL 1 MONTH) AS late,
       CAST(max(floor(epoch(landed_at - obs) / 86400)) AS BIGINT) AS max_delay_days,
       count(DISTINCT CASE WHEN landed_at >= date_trunc('month', obs) + INTERVAL 1 MONTH THEN STATION END) AS stations_late
FROM k GROUP BY 1, 2
"""

STATION_OUTAGE_GAPS_SQL = """
WITH t AS (SELECT DISTINCT STATION AS station, CAST(strptime(DATE, '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS d
           FROM station_reports WHERE REPORT_TYPE = 'FM-15'),
     l AS (SELECT station, lag(d) OVER (PARTITION BY station ORDER BY d) AS gap_start, d AS gap_end FROM t)
SELECT station, gap_start, gap_end, epoch(gap_end - gap_start) / 3600.0 AS gap_hours
FROM l WHERE gap_start IS NOT NULL AND epoch(gap_end - gap_start) > 3 * 3600
"""

DUPLICATE_REPORT_AUDIT_SQL = duplicate_report_audit_sql(
    ["file_path", "STATION", "DATE", "SOURCE", "LATITUDE", "LONGITUDE", "ELEVATION", "NAME", "REPORT_TYPE",
     "CALL_SIGN", "QUALITY_CONTROL", "WND", "CIG", "VIS", "TMP", "DEW", "SLP", "AA1", "REM", "landed_at"]
)

HISTORY_PERIOD_MISMATCH_SQL = f"""
WITH locations AS ({CLEAN_LOCATIONS_SQL}),
     seen AS (SELECT STATION AS station, min(CAST(strptime(DATE, '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP)) AS first_report,
                     max(CAST(strptime(DATE, '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP)) AS last_report
              FROM station_reports WHERE REPORT_TYPE IN ('FM-12', 'FM-15') GROUP BY 1),
     period AS (SELECT station, min("begin") AS "begin", max("end") AS "end" FROM locations GROUP BY 1)
SELECT s.station, first_report, last_report, "begin", "end"
FROM seen s LEFT JOIN period p USING (station)
WHERE "begin" IS NULL OR first_report < "begin" OR last_report > "end" + INTERVAL 1 DAY
"""


def _drift_sql() -> str:
    from isobar.operators.decode import DECODE_OBSERVATIONS_SQL

    vals = "date, report_type, source, wnd, cig, vis, tmp, dew, slp, prp"
    return f"""
WITH f AS (SELECT station, {vals}, count(*) AS n FROM ({DECODE_OBSERVATIONS_SQL}) GROUP BY ALL),
     h AS (SELECT station, {vals}, count(*) AS n FROM obs_warehouse GROUP BY ALL),
     j AS (SELECT coalesce(f.station, h.station) AS station, coalesce(f.date, h.date) AS date,
                  coalesce(f.n, 0) AS fn, coalesce(h.n, 0) AS hn
           FROM f FULL OUTER JOIN h ON f.station IS NOT DISTINCT FROM h.station AND f.date IS NOT DISTINCT FROM h.date
             AND f.report_type IS NOT DISTINCT FROM h.report_type AND f.source IS NOT DISTINCT FROM h.source
             AND f.wnd IS NOT DISTINCT FROM h.wnd AND f.cig IS NOT DISTINCT FROM h.cig AND f.vis IS NOT DISTINCT FROM h.vis
             AND f.tmp IS NOT DISTINCT FROM h.tmp AND f.dew IS NOT DISTINCT FROM h.dew AND f.slp IS NOT DISTINCT FROM h.slp
             AND f.prp IS NOT DISTINCT FROM h.prp)
SELECT station, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(sum(fn) AS BIGINT) AS fresh, CAST(sum(hn) AS BIGINT) AS held, CAST(sum(least(fn, hn)) AS BIGINT) AS matched,
       sum(fn) <> sum(hn) OR sum(least(fn, hn)) < sum(fn) AS stale
FROM j GROUP BY 1, 2, 3
"""


WAREHOUSE_DRIFT_SQL = _drift_sql()

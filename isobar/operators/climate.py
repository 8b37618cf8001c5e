"""Climate summaries per station, region and period, and approximate counts over raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from isobar.functions.times import parse_obs_time, truncate_to_hour
from isobar.operators.decode import decode_observations
from isobar.operators.enrich import plausible_rows, with_station_region

# Values produced by converting the archive's missing-value codes.
MISSING_TMP = 1831.82
MISSING_WND = 2236.72
MISSING_SLP = 295.3
MISSING_PRP = 39.37


def daily_temperature_extremes(reports: DataFrame) -> DataFrame:
    """Daily highest and lowest temperature and highest dew point per station (missing codes left out)."""
    obs = decode_observations(reports)
    tmp = F.when(F.col("tmp") != MISSING_TMP, F.col("tmp"))
    dew = F.when(F.col("dew") != MISSING_TMP, F.col("dew"))
    return (
        obs.groupBy("station", F.to_date("date").alias("day"))
        .agg(
            F.max(tmp).alias("tmp_max"),
            F.min(tmp).alias("tmp_min"),
            F.max(dew).alias("dew_max"),
            F.count(tmp).alias("readings"),
        )
        .where(F.col("readings") > 0)
    )


def monthly_station_climate(reports: DataFrame) -> DataFrame:
    """Monthly means per station from hourly reports, ignoring converted missing codes."""
    obs = decode_observations(reports).where(F.col("report_type") == "FM-15")

    def valid(c: str, code: float):
        return F.when(F.col(c) != code, F.col(c))

    return obs.groupBy("station", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg(valid("tmp", MISSING_TMP)).alias("tmp_mean"),
        F.avg(valid("dew", MISSING_TMP)).alias("dew_mean"),
        F.avg(valid("wnd", MISSING_WND)).alias("wnd_mean"),
        F.avg(valid("slp", MISSING_SLP)).alias("slp_mean"),
        F.sum(valid("prp", MISSING_PRP)).alias("prp_total"),
    )


def station_year_completeness(reports: DataFrame) -> DataFrame:
    """Share of the hours of each station-year that have at least one hourly report."""
    rows = (
        reports.where(F.col("REPORT_TYPE") == "FM-15")
        .select(F.col("STATION").alias("station"), parse_obs_time("DATE").alias("t"))
        .where(F.col("t").isNotNull())
    )
    per_year = rows.groupBy("station", F.year("t").alias("year")).agg(
        F.count_distinct(truncate_to_hour("t")).alias("hours_with_report"),
        F.min("t").alias("first_report"),
        F.max("t").alias("last_report"),
    )
    leap = ((F.col("year") % 4 == 0) & (F.col("year") % 100 != 0)) | (F.col("year") % 400 == 0)
    hours = F.when(leap, F.lit(8784)).otherwise(F.lit(8760))
    return per_year.select(
        "station", "year", F.col("hours_with_report").cast("long"), hours.alias("hours_in_year"),
        (F.col("hours_with_report") / hours).alias("completeness"), "first_report", "last_report",
    )


def region_monthly_precipitation(facts: DataFrame, locations: DataFrame, regions: DataFrame) -> DataFrame:
    """Monthly precipitation totals and wet-report share per region and sub-region."""
    rows = with_station_region(plausible_rows(facts).select("station", "date", "prp"), locations, regions)
    return rows.groupBy("region", "sub_region", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("prp") > 0).alias("wet"),
        F.sum("prp").alias("prp_total"),
        F.count_distinct("station").alias("stations"),
    )


def monthly_departure_from_normal(facts: DataFrame) -> DataFrame:
    """Each station's monthly mean pressure and temperature, and how far they lie from its normals.

    Rows are the plausible hourly ones.  The normal of a calendar month is the
    plain mean of that month's means over all years, so a year with few readings
    weighs as much as any other.  Missing temperatures are left out; a month
    without any has no temperature mean and no departure.
    """
    tmp = F.when(F.col("tmp") != MISSING_TMP, F.col("tmp"))
    months = plausible_rows(facts).groupBy(
        "station", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(F.count(F.lit(1)).alias("readings"), F.avg("slp").alias("slp_mean"), F.avg(tmp).alias("tmp_mean"))
    same_month = Window.partitionBy("station", "month")
    return months.select(
        "*",
        F.count("slp_mean").over(same_month).cast("int").alias("years"),
        F.avg("slp_mean").over(same_month).alias("slp_normal"),
        F.avg("tmp_mean").over(same_month).alias("tmp_normal"),
    ).select(
        "station", "year", "month", "readings", "years",
        "slp_mean", "slp_normal", (F.col("slp_mean") - F.col("slp_normal")).alias("slp_departure"),
        "tmp_mean", "tmp_normal", (F.col("tmp_mean") - F.col("tmp_normal")).alias("tmp_departure"),
    )


def approx_distinct_stations_per_day(reports: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Distinct reporting stations per day and report type (HyperLogLog++, ``rsd`` relative error)."""
    return reports.groupBy(F.substring("DATE", 1, 10).alias("day"), F.col("REPORT_TYPE").alias("report_type")).agg(
        F.approx_count_distinct("STATION", rsd).alias("stations"),
        F.count(F.lit(1)).alias("lines"),
    )


def heavy_hitter_stations(reports: DataFrame, share: float = 0.01) -> DataFrame:
    """Stations delivering at least ``share`` of all raw lines.

    Counts per station are a partial aggregation (a hot station costs one
    combined row per task), and the total is a scalar subquery.
    """
    per_station = reports.groupBy(F.col("STATION").alias("station")).agg(F.count(F.lit(1)).alias("lines"))
    total = reports.agg(F.count(F.lit(1))).scalar()
    return per_station.where(F.col("lines") >= total * F.lit(share))


STATION_YEAR_COMPLETENESS_SQL = """
WITH t AS (SELECT STATION AS station, CAST(strptime(DATE, '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS t
           FROM station_reports WHERE REPORT_TYPE = 'FM-15')
SELECT station, CAST(year(t) AS INTEGER) AS year, count(DISTINCT date_trunc('hour', t)) AS hours_with_report,
       CASE WHEN (year(t) % 4 = 0 AND year(t) % 100 <> 0) OR year(t) % 400 = 0 THEN 8784 ELSE 8760 END AS hours_in_year,
       count(DISTINCT date_trunc('hour', t)) / CASE WHEN (year(t) % 4 = 0 AND year(t) % 100 <> 0) OR year(t) % 400 = 0 THEN 8784 ELSE 8760 END AS completeness,
       min(t) AS first_report, max(t) AS last_report
FROM t GROUP BY station, year(t)
"""


def _decoded_sql() -> str:
    from isobar.operators.decode import DECODE_OBSERVATIONS_SQL

    return DECODE_OBSERVATIONS_SQL


DAILY_TEMPERATURE_EXTREMES_SQL = f"""
WITH d AS ({_decoded_sql()})
SELECT station, CAST(date AS DATE) AS day,
       max(tmp) FILTER (WHERE tmp <> 1831.82) AS tmp_max, min(tmp) FILTER (WHERE tmp <> 1831.82) AS tmp_min,
       max(dew) FILTER (WHERE dew <> 1831.82) AS dew_max, count(tmp) FILTER (WHERE tmp <> 1831.82) AS readings
FROM d GROUP BY 1, 2 HAVING count(tmp) FILTER (WHERE tmp <> 1831.82) > 0
"""

MONTHLY_STATION_CLIMATE_SQL = f"""
WITH d AS ({_decoded_sql()})
SELECT station, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(*) AS reports,
       avg(tmp) FILTER (WHERE tmp <> 1831.82) AS tmp_mean, avg(dew) FILTER (WHERE dew <> 1831.82) AS dew_mean,
       avg(wnd) FILTER (WHERE wnd <> 2236.72) AS wnd_mean, avg(slp) FILTER (WHERE slp <> 295.3) AS slp_mean,
       sum(prp) FILTER (WHERE prp <> 39.37) AS prp_total
FROM d WHERE report_type = 'FM-15' GROUP BY 1, 2, 3
"""

HEAVY_HITTER_STATIONS_SQL = """
SELECT STATION AS station, count(*) AS lines FROM station_reports GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM station_reports)
"""


def _region_monthly_sql() -> str:
    from isobar.operators.enrich import _enriched_sql

    rows = _enriched_sql("o.report_type = 'FM-15' AND o.slp BETWEEN 20.0 AND 35.0 AND o.prp <= 10.0")
    return f"""
SELECT region, sub_region, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS reports, count(*) FILTER (WHERE prp > 0) AS wet, sum(prp) AS prp_total,
       count(DISTINCT station) AS stations
FROM ({rows}) GROUP BY 1, 2, 3, 4
"""


REGION_MONTHLY_PRECIPITATION_SQL = _region_monthly_sql()


# Aviation flight-category limits: ceiling in feet, visibility in statute miles.
FLIGHT_CATEGORY_LIMITS = (("LIFR", 500, 1.0), ("IFR", 1000, 3.0), ("MVFR", 3000, 5.0))
FEET_PER_METRE = 3.28084
METRES_PER_MILE = 1609.344
UNLIMITED_CEILING_CODE = 22000
MISSING_CEILING_CODE = 99999
MISSING_VISIBILITY_CODE = 999999


def flight_category_mix(reports: DataFrame) -> DataFrame:
    """Monthly mix of flight categories per station from hourly reports.

    Ceiling (``CIG`` part 0, metres; 22000 means no ceiling) and visibility
    (``VIS`` part 0, metres) are read from the raw groups at full precision.
    A report is LIFR below 500 ft or 1 mile, IFR below 1000 ft or 3 miles,
    MVFR at most 3000 ft or 5 miles, VFR otherwise; UNKNOWN when either value
    is missing.  Counts are per station, year and month of hourly reports.
    """
    from isobar.functions.packed import packed_part

    rows = reports.where(F.col("REPORT_TYPE") == "FM-15").select(
        F.col("STATION").alias("station"), parse_obs_time("DATE").alias("t"),
        packed_part("CIG", 0).alias("_cig_m"), packed_part("VIS", 0).alias("_vis_m"),
    )
    cig_ft = F.when(F.col("_cig_m") == UNLIMITED_CEILING_CODE, F.lit(None)).otherwise(
        F.col("_cig_m") * FEET_PER_METRE
    )
    vis_mi = F.col("_vis_m") / METRES_PER_MILE
    unknown = (
        F.col("_cig_m").isNull() | F.col("_vis_m").isNull()
        | (F.col("_cig_m") == MISSING_CEILING_CODE) | (F.col("_vis_m") == MISSING_VISIBILITY_CODE)
    )
    category = F.when(unknown, F.lit("UNKNOWN"))
    for name, ceiling, vis in FLIGHT_CATEGORY_LIMITS[:2]:
        category = category.when(F.coalesce(cig_ft < ceiling, F.lit(False)) | (vis_mi < vis), F.lit(name))
    name, ceiling, vis = FLIGHT_CATEGORY_LIMITS[2]
    category = category.when(F.coalesce(cig_ft <= ceiling, F.lit(False)) | (vis_mi <= vis), F.lit(name))
    category = category.otherwise(F.lit("VFR"))
    tagged = rows.where(F.col("t").isNotNull()).withColumn("category", category)
    return tagged.groupBy("station", F.year("t").alias("year"), F.month("t").alias("month")).agg(
        F.count(F.lit(1)).alias("reports"),
        *[F.count_if(F.col("category") == c).alias(c.lower()) for c in ("VFR", "MVFR", "IFR", "LIFR", "UNKNOWN")],
    )


FLIGHT_CATEGORY_MIX_SQL = """
WITH r AS (SELECT STATION AS station, CAST(strptime(DATE, '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS t,
                  TRY_CAST(string_split(CIG, ',')[1] AS DOUBLE) AS c, TRY_CAST(string_split(VIS, ',')[1] AS DOUBLE) AS v
           FROM station_reports WHERE REPORT_TYPE = 'FM-15'),
     k AS (SELECT station, t,
                  CASE WHEN c IS NULL OR v IS NULL OR c = 99999 OR v = 999999 THEN 'UNKNOWN'
                       WHEN (c <> 22000 AND c * 3.28084 < 500) OR v / 1609.344 < 1 THEN 'LIFR'
                       WHEN (c <> 22000 AND c * 3.28084 < 1000) OR v / 1609.344 < 3 THEN 'IFR'
                       WHEN (c <> 22000 AND c * 3.28084 <= 3000) OR v / 1609.344 <= 5 THEN 'MVFR'
                       ELSE 'VFR' END AS cat FROM r WHERE t IS NOT NULL)
SELECT station, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, count(*) AS reports,
       count(*) FILTER (WHERE cat = 'VFR') AS vfr, count(*) FILTER (WHERE cat = 'MVFR') AS mvfr,
       count(*) FILTER (WHERE cat = 'IFR') AS ifr, count(*) FILTER (WHERE cat = 'LIFR') AS lifr,
       count(*) FILTER (WHERE cat = 'UNKNOWN') AS unknown
FROM k GROUP BY 1, 2, 3
"""

MONTHLY_DEPARTURE_SQL = f"""
WITH m AS (SELECT station, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(*) AS readings,
                  avg(slp) AS slp_mean, avg(tmp) FILTER (WHERE tmp <> {MISSING_TMP}) AS tmp_mean
           FROM obs_warehouse WHERE report_type = 'FM-15' AND slp BETWEEN 20.0 AND 35.0 AND prp <= 10.0 GROUP BY 1, 2, 3),
     n AS (SELECT station, month, CAST(count(*) AS INTEGER) AS years, avg(slp_mean) AS slp_normal, avg(tmp_mean) AS tmp_normal
           FROM m GROUP BY 1, 2)
SELECT m.station, year, m.month, readings, years, slp_mean, slp_normal, slp_mean - slp_normal AS slp_departure,
       tmp_mean, tmp_normal, tmp_mean - tmp_normal AS tmp_departure
FROM m JOIN n ON m.station IS NOT DISTINCT FROM n.station AND m.month IS NOT DISTINCT FROM n.month
"""

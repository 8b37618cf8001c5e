"""Fact rows fit for pressure analysis, and their station, region and zone context."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.operators.decode import FACT_COLUMNS
from isobar.operators.dimensions import CLEAN_LOCATIONS_SQL

# Plausibility bounds of the pressure analyses: hourly reports only, sea-level
# pressure within 20 to 35 inHg inclusive, precipitation at most 10 inches.
MART_REPORT_TYPES = ("FM-15",)
SLP_BOUNDS = (20.0, 35.0)
PRP_MAX = 10.0

# Dimension sides with at most this many rows are broadcast to the fact rows.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, limit_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it below ``limit_rows``.

    Above the limit the join falls back to a shuffle join, which adaptive
    execution may still convert or split for skew at run time.
    """
    return F.broadcast(df) if df.count() <= limit_rows else df


def plausible_rows(facts: DataFrame) -> DataFrame:
    """Hourly reports with plausible pressure and precipitation; NULL fails.

    This removes the converted missing codes (295.3 inHg, 39.37 in).  The
    filters are plain comparisons, so they reach the Parquet scan.
    """
    lo, hi = SLP_BOUNDS
    return facts.where(
        F.col("report_type").isin(*MART_REPORT_TYPES)
        & F.col("slp").between(lo, hi)
        & (F.col("prp") <= PRP_MAX)
    )


def with_station_region(
    facts: DataFrame, locations: DataFrame, regions: DataFrame, check_sizes: bool = True
) -> DataFrame:
    """Inner join of fact rows to locations on station, then to regions on state.

    Text is compared exactly.  Unknown stations or states drop; a key present
    twice gives one row per match.  Adds ``station_name, state, region,
    sub_region, tz_abbreviation``.
    """
    loc = locations.select("station", "station_name", "state")
    reg = regions.select("state", "region", "sub_region", "tz_abbreviation")
    if check_sizes:
        loc = broadcast_if_small(loc)
        reg = broadcast_if_small(reg)
    return facts.join(loc, "station").join(reg, "state")


def enrich_station_region(facts: DataFrame, locations: DataFrame, regions: DataFrame) -> DataFrame:
    return with_station_region(facts, locations, regions).select(
        "id", "station", "date", "slp", "station_name", "state", "region", "sub_region"
    )


def calendar_parts(facts: DataFrame) -> DataFrame:
    """Year, month, day and hour of each observation time as stored (no zone shift)."""
    return facts.select(
        "id",
        "date",
        F.year("date").alias("rdg_year"),
        F.month("date").alias("rdg_month"),
        F.dayofmonth("date").alias("rdg_day"),
        F.hour("date").alias("rdg_hour"),
    )


def local_standard_time(
    facts: DataFrame, locations: DataFrame, regions: DataFrame, time_zones: DataFrame
) -> DataFrame:
    """Each matched reading's local standard time from its region's zone offset.

    ``time_zones`` is the cleaned dimension (integer ``utc_offset``).  Rows whose
    region has no known zone drop.
    """
    tz = broadcast_if_small(time_zones.select(F.col("abbreviation").alias("tz_abbreviation"), "utc_offset"))
    rows = with_station_region(facts, locations, regions).join(tz, "tz_abbreviation")
    local = F.col("date") + F.make_dt_interval(hours=F.col("utc_offset"))
    return rows.select(
        "id", "station", "date", "tz_abbreviation", "utc_offset",
        local.alias("local_time"), F.hour(local).alias("local_hour"),
    )


def orphan_stations(facts: DataFrame, locations: DataFrame, regions: DataFrame) -> DataFrame:
    """Stations whose fact rows the mart loses: no location, or no region for any location state."""
    counts = facts.groupBy("station").agg(F.count(F.lit(1)).alias("rows"))
    reg_states = regions.select(F.col("state").alias("_rstate")).distinct()
    loc = (
        locations.select("station", "state")
        .join(broadcast_if_small(reg_states), F.col("state") == F.col("_rstate"), "left")
        .groupBy("station")
        .agg(F.max(F.col("_rstate").isNotNull()).alias("_has_region"))
    )
    joined = counts.join(loc, "station", "left")
    reason = (
        F.when(F.col("_has_region").isNull(), F.lit("no_location"))
        .when(~F.col("_has_region"), F.lit("no_region"))
    )
    return joined.select("station", reason.alias("reason"), F.col("rows").cast("long")).where(
        F.col("reason").isNotNull()
    )


PLAUSIBLE_ROWS_SQL = f"""
SELECT {", ".join(FACT_COLUMNS)} FROM obs_warehouse
WHERE report_type = 'FM-15' AND slp BETWEEN 20.0 AND 35.0 AND prp <= 10.0
"""

OBSERVATION_CALENDAR_PARTS_SQL = """
SELECT id, date, CAST(year(date) AS INTEGER) AS rdg_year, CAST(month(date) AS INTEGER) AS rdg_month,
       CAST(day(date) AS INTEGER) AS rdg_day, CAST(hour(date) AS INTEGER) AS rdg_hour
FROM obs_warehouse
"""


def _enriched_sql(fact_filter: str) -> str:
    return f"""
WITH locations AS ({CLEAN_LOCATIONS_SQL})
SELECT o.*, l.station_name, l.state, r.region, r.sub_region, r.tz_abbreviation
FROM obs_warehouse o JOIN locations l ON o.station = l.station JOIN state_regions r ON l.state = r.state
WHERE {fact_filter}
"""


ENRICH_STATION_REGION_SQL = f"""
SELECT id, station, date, slp, station_name, state, region, sub_region FROM ({_enriched_sql("true")})
"""

LOCAL_STANDARD_TIME_SQL = f"""
WITH e AS ({_enriched_sql("true")}),
     c AS (SELECT abbreviation, regexp_replace(replace(utc_offset, 'UTC', ''), '\\s', '', 'g') AS t FROM tz_abbreviations),
     z AS (SELECT abbreviation,
                  CAST(CASE WHEN left(t, 1) = '-' THEN -1 ELSE 1 END * CAST(regexp_extract(t, '^[+-]?(\\d+)$', 1) AS INTEGER) AS INTEGER) AS utc_offset
           FROM c)
SELECT e.id, e.station, e.date, e.tz_abbreviation, z.utc_offset,
       e.date + to_hours(z.utc_offset) AS local_time, CAST(hour(e.date + to_hours(z.utc_offset)) AS INTEGER) AS local_hour
FROM e JOIN z ON e.tz_abbreviation = z.abbreviation
"""

ORPHAN_STATIONS_SQL = f"""
WITH locations AS ({CLEAN_LOCATIONS_SQL}),
     c AS (SELECT station, count(*) AS rows FROM obs_warehouse GROUP BY station),
     l AS (SELECT l.station, bool_or(r.state IS NOT NULL) AS has_region
           FROM locations l LEFT JOIN (SELECT DISTINCT state FROM state_regions) r ON l.state = r.state GROUP BY l.station)
SELECT c.station, CASE WHEN l.station IS NULL THEN 'no_location' ELSE 'no_region' END AS reason, c.rows
FROM c LEFT JOIN l ON c.station = l.station
WHERE l.station IS NULL OR NOT l.has_region
"""

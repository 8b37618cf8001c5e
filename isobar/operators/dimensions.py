"""The station, region and time-zone dimensions.

``locations``  cleaned station history, keyed by the 11-character station key.
``regions``    the state to region lookup, loaded as delivered.
``time_zones`` abbreviations with their offsets as signed whole hours.

All three are small next to the fact table but still computed as distributed
DataFrames; joins against them are broadcast only behind a size check
(see :mod:`isobar.operators.enrich`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from isobar.functions.keys import station_key
from isobar.functions.offsets import offset_clean_text, offset_hours
from isobar.functions.packed import number
from isobar.functions.times import parse_history_date, parse_obs_time, seconds_index
from isobar.functions.units import meters_to_feet
from isobar.operators.decode import is_kept_type

LOCATION_COLUMNS = (
    "station", "usaf", "wban", "station_name", "ctry", "state", "icao",
    "lat", "lon", "elevation", "begin", "end",
)
REGION_COLUMNS = ("state", "region", "sub_region", "tz_abbreviation")


def station_keys(history: DataFrame) -> DataFrame:
    """Each history line's station key, with ``usaf`` and ``wban`` as given; repeats kept."""
    return history.select("usaf", "wban", station_key("usaf", "wban").alias("station"))


def clean_locations(history: DataFrame) -> DataFrame:
    """Station history cleaned into the locations dimension.

    A line is kept when latitude, longitude and elevation parse as numbers and
    both dates are real ``yyyyMMdd`` dates; other lines are dropped silently.
    Repeated lines and repeated keys stay.  Missing text becomes ``''``.
    Elevation is converted from metres to feet (``-0999.9`` stays as data).
    """
    lat = number("lat")
    lon = number("lon")
    elev = number("elev_m")
    out = history.select(
        station_key("usaf", "wban").alias("station"),
        F.col("usaf"),
        F.col("wban"),
        F.coalesce(F.col("station_name"), F.lit("")).alias("station_name"),
        F.coalesce(F.col("ctry"), F.lit("")).alias("ctry"),
        F.coalesce(F.col("state"), F.lit("")).alias("state"),
        F.coalesce(F.col("icao"), F.lit("")).alias("icao"),
        lat.alias("lat"),
        lon.alias("lon"),
        meters_to_feet(elev).alias("elevation"),
        parse_history_date("begin_date").alias("begin"),
        parse_history_date("end_date").alias("end"),
    )
    return out.dropna(subset=["lat", "lon", "elevation", "begin", "end"])


def load_regions(state_regions: DataFrame) -> DataFrame:
    """The regions dimension: the four lookup fields exactly as delivered."""
    return state_regions.select(*REGION_COLUMNS)


def clean_time_zones(zones: DataFrame) -> DataFrame:
    """Abbreviations with the cleaned offset text (``'- 5'``) and signed integer hours."""
    return zones.select(
        "abbreviation",
        "time_zone_name",
        offset_hours("utc_offset").alias("utc_offset"),
        offset_clean_text("utc_offset").alias("utc_offset_text"),
    )


def normalized_offsets(zones: DataFrame) -> DataFrame:
    """Free-form offset text rewritten as ``sign blank hours``."""
    return zones.select("abbreviation", "utc_offset", offset_clean_text("utc_offset").alias("utc_offset_clean"))


def repeated_station_keys(history: DataFrame) -> DataFrame:
    """History keys on more than one line: they multiply fact rows in joins.

    ``names`` counts distinct station names; ``exact_copies`` is lines minus
    distinct lines.  Lines are first collapsed with their multiplicity so that
    a key repeated many times never needs one task to hold its lines.
    """
    cols = history.columns
    versions = history.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    keyed = versions.withColumn("station", station_key("usaf", "wban"))
    return (
        keyed.groupBy("station")
        .agg(
            F.sum("_copies").alias("lines"),
            F.count_distinct("station_name").alias("names"),
            (F.sum("_copies") - F.count(F.lit(1))).alias("exact_copies"),
        )
        .where(F.col("lines") > 1)
        .select("station", F.col("lines").cast("long"), F.col("names").cast("long"),
                F.col("exact_copies").cast("long"))
    )


def region_problems(state_regions: DataFrame, zones: DataFrame) -> DataFrame:
    """Lookup lines with at least one problem, repeats kept.

    ``problem`` lists, in this order, those that apply: ``repeated`` (another
    line is identical), ``conflict`` (another line has the same state but
    differs), ``blank`` (stray leading or trailing blanks), ``case`` (region
    or sub-region not upper case) and ``unknown_zone`` (time zone NULL or not
    a known abbreviation).
    """
    ident = Window.partitionBy(*REGION_COLUMNS)
    by_state = Window.partitionBy("state")
    known = zones.select(F.col("abbreviation").alias("_abbr")).distinct()
    lines = state_regions.select(*REGION_COLUMNS)
    flagged = (
        lines.join(_broadcast_if_small(known), F.col("tz_abbreviation") == F.col("_abbr"), "left")
        .withColumn("_same", F.count(F.lit(1)).over(ident))
        .withColumn("_state_lines", F.count(F.lit(1)).over(by_state))
    )

    def blank(c: str):
        return F.coalesce(F.col(c) != F.trim(F.col(c)), F.lit(False))

    def not_upper(c: str):
        return F.coalesce(F.col(c) != F.upper(F.col(c)), F.lit(False))

    checks = [
        ("repeated", F.col("_same") > 1),
        ("conflict", F.col("_state_lines") > F.col("_same")),
        ("blank", blank("state") | blank("region") | blank("sub_region")),
        ("case", not_upper("region") | not_upper("sub_region")),
        ("unknown_zone", F.col("tz_abbreviation").isNull() | F.col("_abbr").isNull()),
    ]
    problem = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return (
        flagged.withColumn("problem", problem)
        .where(F.size("problem") > 0)
        .select(*REGION_COLUMNS, "problem")
    )


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    from isobar.operators.enrich import broadcast_if_small

    return broadcast_if_small(df)


class RegionConflictError(ValueError):
    """The state to region lookup gives one state two different regions."""


def assert_no_region_conflicts(problems: DataFrame) -> None:
    """Stop a region load when any state is listed with conflicting lines."""
    conflicts = problems.where(F.array_contains("problem", "conflict")).select("state").distinct().limit(20)
    found = [r.state for r in conflicts.collect()]
    if found:
        raise RegionConflictError(f"conflicting lines for states: {found}")


def merge_locations(current: DataFrame, delivery: DataFrame) -> DataFrame:
    """Upsert a cleaned delivery into the current locations by station key.

    Every key in the delivery has all its current rows replaced by the
    delivery's rows for that key; keys absent from the delivery keep theirs.
    Merging the same delivery twice changes nothing.
    """
    keys = delivery.select(F.col("station").alias("_dkey")).distinct()
    kept = current.join(keys, current["station"] == keys["_dkey"], "left_anti")
    return kept.select(*LOCATION_COLUMNS).unionByName(delivery.select(*LOCATION_COLUMNS))


def missing_locations(reports: DataFrame, locations: DataFrame) -> DataFrame:
    """A location for each reporting station that ``locations`` lacks, from its own report lines.

    Every line repeats its station's description.  The latest line with a name
    and numeric coordinates counts; of lines equally late, the one landed last,
    then the smallest text.  A name reads ``'name, state country'``; parts that
    are absent become ``''``, as does the call sign ``icao``.  ``begin`` and
    ``end`` are the days of the first and last report.  Stations without a
    usable line get no row.

    The best line is an aggregate, so each task passes on one line a station.
    """
    known = locations.select(F.col("station").alias("_known")).distinct()
    lines = (
        reports.where(is_kept_type() & F.col("STATION").isNotNull())
        .withColumn("_date", parse_obs_time("DATE"))
        .where(F.col("_date").isNotNull())
        .join(_broadcast_if_small(known), F.col("STATION") == F.col("_known"), "left_anti")
    )

    def age(time: str):
        """Smaller for later times; lines without a time come last."""
        fraction = F.date_part(F.lit("SECOND"), F.col(time)) - F.second(time)
        return F.coalesce(-(seconds_index(time) + fraction), F.lit(10**12).cast("decimal(28,6)"))

    usable = (F.trim("NAME") != "") & F.greatest(
        number("LATITUDE").isNull(), number("LONGITUDE").isNull(), number("ELEVATION").isNull()
    ).eqNullSafe(False)
    line = F.struct(age("_date").alias("age"), age("landed_at").alias("landed"), "NAME", "LATITUDE", "LONGITUDE", "ELEVATION")
    stations = lines.groupBy(F.col("STATION").alias("station")).agg(
        F.min(F.when(usable, line)).alias("line"), F.min("_date").alias("first"), F.max("_date").alias("last")
    ).where(F.col("line").isNotNull())

    name = F.col("line.NAME")
    has_comma = F.contains(name, F.lit(","))
    place = F.filter(F.split(F.substring_index(name, ",", -1), r"\s+"), lambda word: word != "")
    words = F.when(has_comma, F.reverse(place))
    return stations.select(
        "station",
        F.substring("station", 1, 6).alias("usaf"),
        F.expr("substring(station, 7)").alias("wban"),
        F.when(has_comma, F.trim(F.regexp_extract(name, r"(?s)^(.*),", 1))).otherwise(name).alias("station_name"),
        F.coalesce(F.get(words, F.lit(0)), F.lit("")).alias("ctry"),
        F.coalesce(F.get(words, F.lit(1)), F.lit("")).alias("state"),
        F.lit("").alias("icao"),
        number("line.LATITUDE").alias("lat"),
        number("line.LONGITUDE").alias("lon"),
        meters_to_feet(number("line.ELEVATION")).alias("elevation"),
        F.to_date("first").cast("timestamp_ntz").alias("begin"),
        F.to_date("last").cast("timestamp_ntz").alias("end"),
    )


STATION_KEYS_SQL = """
SELECT usaf, wban,
       usaf || CASE WHEN length(wban) >= 5 THEN wban ELSE lpad(wban, 5, '0') END AS station
FROM station_history
"""

# Locations for DuckDB: parse, convert, drop lines with unparsable numbers or dates.
CLEAN_LOCATIONS_SQL = """
WITH p AS (
  SELECT usaf || CASE WHEN length(wban) >= 5 THEN wban ELSE lpad(wban, 5, '0') END AS station,
         usaf, wban,
         coalesce(station_name, '') AS station_name, coalesce(ctry, '') AS ctry,
         coalesce(state, '') AS state, coalesce(icao, '') AS icao,
         TRY_CAST(lat AS DOUBLE) AS lat, TRY_CAST(lon AS DOUBLE) AS lon,
         round(TRY_CAST(elev_m AS DOUBLE) * 3.28084::DOUBLE, 2) AS elevation,
         CASE WHEN regexp_matches(begin_date, '^\\d{8}$') THEN CAST(try_strptime(begin_date, '%Y%m%d') AS TIMESTAMP) END AS "begin",
         CASE WHEN regexp_matches(end_date, '^\\d{8}$') THEN CAST(try_strptime(end_date, '%Y%m%d') AS TIMESTAMP) END AS "end"
  FROM station_history)
SELECT * FROM p
WHERE lat IS NOT NULL AND lon IS NOT NULL AND elevation IS NOT NULL AND "begin" IS NOT NULL AND "end" IS NOT NULL
"""

# Locations of stations missing from the station list, for DuckDB.
MISSING_LOCATIONS_SQL = f"""
WITH known AS ({CLEAN_LOCATIONS_SQL}),
     k AS (SELECT *, CAST(try_strptime(DATE, '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS d FROM station_reports
           WHERE REPORT_TYPE IN ('FM-12', 'FM-15') AND STATION NOT IN (SELECT station FROM known)),
     span AS (SELECT STATION, min(d) AS first, max(d) AS last FROM k WHERE d IS NOT NULL GROUP BY STATION),
     best AS (SELECT * FROM k
              WHERE d IS NOT NULL AND trim(NAME) <> '' AND TRY_CAST(LATITUDE AS DOUBLE) IS NOT NULL
                AND TRY_CAST(LONGITUDE AS DOUBLE) IS NOT NULL AND TRY_CAST(ELEVATION AS DOUBLE) IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY STATION ORDER BY d DESC, landed_at DESC NULLS LAST,
                                         NAME, LATITUDE, LONGITUDE, ELEVATION) = 1),
     parts AS (SELECT *, CASE WHEN contains(NAME, ',')
                              THEN regexp_split_to_array(trim(string_split(NAME, ',')[-1]), '\\s+') END AS words FROM best)
SELECT STATION AS station, substr(STATION, 1, 6) AS usaf, substr(STATION, 7) AS wban,
       CASE WHEN words IS NULL THEN NAME ELSE trim(regexp_extract(NAME, '^(.*),', 1)) END AS station_name,
       coalesce(words[-1], '') AS ctry, coalesce(words[-2], '') AS state,
       CAST(LATITUDE AS DOUBLE) AS lat, CAST(LONGITUDE AS DOUBLE) AS lon,
       round(CAST(ELEVATION AS DOUBLE) * 3.28084::DOUBLE, 2) AS elevation,
       date_trunc('day', first)::TIMESTAMP AS "begin", date_trunc('day', last)::TIMESTAMP AS "end"
FROM parts JOIN span USING (STATION)
"""

LOAD_REGIONS_SQL = "SELECT state, region, sub_region, tz_abbreviation FROM state_regions"

NORMALIZED_OFFSETS_SQL = """
WITH c AS (SELECT abbreviation, utc_offset, regexp_replace(replace(utc_offset, 'UTC', ''), '\\s', '', 'g') AS t
           FROM tz_abbreviations)
SELECT abbreviation, utc_offset,
       CASE WHEN left(t, 1) = '-' THEN '-' ELSE '+' END || ' ' ||
       CAST(CAST(regexp_extract(t, '^[+-]?(\\d+)$', 1) AS INTEGER) AS VARCHAR) AS utc_offset_clean
FROM c
"""

CLEAN_TIME_ZONES_SQL = """
WITH c AS (SELECT abbreviation, time_zone_name, regexp_replace(replace(utc_offset, 'UTC', ''), '\\s', '', 'g') AS t
           FROM tz_abbreviations)
SELECT abbreviation, time_zone_name,
       CAST(CASE WHEN left(t, 1) = '-' THEN -1 ELSE 1 END * CAST(regexp_extract(t, '^[+-]?(\\d+)$', 1) AS INTEGER) AS INTEGER) AS utc_offset,
       CASE WHEN left(t, 1) = '-' THEN '-' ELSE '+' END || ' ' ||
       CAST(CAST(regexp_extract(t, '^[+-]?(\\d+)$', 1) AS INTEGER) AS VARCHAR) AS utc_offset_text
FROM c
"""

REPEATED_STATION_KEYS_SQL = """
WITH k AS (SELECT *, usaf || CASE WHEN length(wban) >= 5 THEN wban ELSE lpad(wban, 5, '0') END AS station
           FROM station_history),
     d AS (SELECT station, count(*) AS n FROM (SELECT DISTINCT * FROM k) GROUP BY station)
SELECT k.station, count(*) AS lines, count(DISTINCT station_name) AS names, count(*) - any_value(d.n) AS exact_copies
FROM k JOIN d USING (station)
GROUP BY k.station HAVING count(*) > 1
"""

REGION_PROBLEMS_SQL = """
WITH r AS (SELECT state, region, sub_region, tz_abbreviation,
                  count(*) OVER (PARTITION BY state, region, sub_region, tz_abbreviation) AS same,
                  count(*) OVER (PARTITION BY state) AS state_lines
           FROM state_regions),
     f AS (SELECT r.*, list_filter([
              CASE WHEN same > 1 THEN 'repeated' END,
              CASE WHEN state_lines > same THEN 'conflict' END,
              CASE WHEN coalesce(state <> trim(state) OR region <> trim(region) OR sub_region <> trim(sub_region), false) THEN 'blank' END,
              CASE WHEN coalesce(region <> upper(region) OR sub_region <> upper(sub_region), false) THEN 'case' END,
              CASE WHEN tz_abbreviation IS NULL OR tz_abbreviation NOT IN (SELECT abbreviation FROM tz_abbreviations) THEN 'unknown_zone' END
           ], lambda x: x IS NOT NULL) AS problem FROM r)
SELECT state, region, sub_region, tz_abbreviation, problem FROM f WHERE len(problem) > 0
"""

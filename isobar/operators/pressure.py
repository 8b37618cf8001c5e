"""Sea-level pressure change: the mart and the analyses built on it.

Pressure "change over 3, 6 and 24 readings" counts rows, not hours: after the
filters and joins, each station's rows are ordered by time (then pressure, then
id where present) and a reading is compared with the one 3, 6 or 24 rows
earlier.  Gaps stretch the interval and years are crossed.  Differences are
taken in decimal and rounded to 2 places; a row without history gets 0.0 in
the mart.  The lags go through :func:`isobar.operators.sequence.ordered_lags`,
which keeps a hot station spread over many tasks.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from isobar.functions.times import hour_index, hour_series, seconds_index, truncate_to_hour
from isobar.functions.units import exact_difference
from isobar.operators.enrich import plausible_rows, with_station_region
from isobar.operators.sequence import DEFAULT_BLOCK_ROWS, ordered_fill, ordered_lags

# Reading offsets of the pressure-change mart.
MART_LAGS = (3, 6, 24)

MART_COLUMNS = (
    "station", "station_name", "region", "sub_region", "state", "date",
    "rdg_year", "rdg_month", "rdg_day", "rdg_hour",
    "slp_3hr_diff", "slp_6hr_diff", "slp_24hr_diff",
)


def pressure_mart(
    facts: DataFrame,
    locations: DataFrame,
    regions: DataFrame,
    stations: Sequence[str] | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Each station's sea-level pressure change over 3, 6 and 24 earlier readings.

    Plausible hourly rows (optionally only ``stations``) are joined to their
    location and region, then lagged per station in (date, slp) order.
    """
    rows = plausible_rows(facts).select("station", "date", "slp")
    if stations:
        rows = rows.where(F.col("station").isin(*stations))
    joined = with_station_region(rows, locations, regions)
    # Rows a repeated key multiplies are equal in (date, slp); the names break
    # those ties so each copy always gets the same lags.
    order = ["date", "slp", "station_name", "state", "region", "sub_region"]
    lagged = ordered_lags(joined, "station", order, ["slp"], MART_LAGS, block_rows)
    diffs = [
        F.coalesce(exact_difference(F.col("slp"), F.col(f"slp_lag{k}")), F.lit(0.0)).alias(f"slp_{k}hr_diff")
        for k in MART_LAGS
    ]
    return lagged.select(
        "station", "station_name", "region", "sub_region", "state", "date",
        F.year("date").alias("rdg_year"),
        F.month("date").alias("rdg_month"),
        F.dayofmonth("date").alias("rdg_day"),
        F.hour("date").alias("rdg_hour"),
        *diffs,
    )


def pressure_lag_deltas(facts: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per station, slp minus the slp 3, 6 and 24 rows earlier over the whole fact table.

    Rows are ordered by date, slp, id; no filter; 0.0 without an earlier row.
    """
    rows = facts.select("id", "station", "date", "slp")
    lagged = ordered_lags(rows, "station", ["date", "slp", "id"], ["slp"], MART_LAGS, block_rows)
    return lagged.select(
        "id", "station", "date", "slp",
        *[F.coalesce(exact_difference(F.col("slp"), F.col(f"slp_lag{k}")), F.lit(0.0)).alias(f"d{k}")
          for k in MART_LAGS],
    )


def lag_features(facts: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Plausible rows with d3, d6, d24 computed over those rows (NULL without history)."""
    rows = plausible_rows(facts).select("id", "station", "date", "slp", "prp")
    lagged = ordered_lags(rows, "station", ["date", "slp", "id"], ["slp"], MART_LAGS, block_rows)
    return lagged.select(
        "id", "station", "date", "slp", "prp",
        *[exact_difference(F.col("slp"), F.col(f"slp_lag{k}")).alias(f"d{k}") for k in MART_LAGS],
    )


def station_daily_pressure(facts: DataFrame) -> DataFrame:
    """Daily pressure summary per station from plausible hourly readings."""
    return (
        plausible_rows(facts)
        .groupBy("station", F.to_date("date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("slp").alias("slp_min"),
            F.max("slp").alias("slp_max"),
            F.avg("slp").alias("slp_mean"),
            F.sum("prp").alias("prp_total"),
        )
        .select(
            "station", "day", "readings", "slp_min", "slp_max", "slp_mean",
            exact_difference(F.col("slp_max"), F.col("slp_min")).alias("slp_range"), "prp_total",
        )
    )


def region_daily_pressure_change(mart: DataFrame) -> DataFrame:
    """Per region, sub-region and day: stations, readings, mean and minimum 24-reading change, falls."""
    return mart.groupBy("region", "sub_region", F.to_date("date").alias("day")).agg(
        F.count_distinct("station").alias("stations"),
        F.count(F.lit(1)).alias("readings"),
        F.avg("slp_24hr_diff").alias("mean_24"),
        F.min("slp_24hr_diff").alias("min_24"),
        F.count_if(F.col("slp_3hr_diff") < 0).alias("falls"),
    )


def pressure_change_days(mart: DataFrame, change: float) -> DataFrame:
    """Days per station and year with a 24-reading change of ``-change`` or lower, and of ``change`` or higher.

    A day counts once however many of its readings changed that much, and can
    be both.  A station whose state has several regions appears under each,
    with the same counts.  Readings are reduced to days first, station by
    station, as the mart's lags already lie.
    """
    place = F.struct("region", "sub_region", "state")
    days = mart.groupBy("station", F.col("rdg_year").alias("year"), F.to_date("date").alias("day")).agg(
        F.max(F.col("slp_24hr_diff") <= -change).alias("fell"),
        F.max(F.col("slp_24hr_diff") >= change).alias("rose"),
        F.collect_set(place).alias("places"),
    )
    years = days.groupBy("station", "year").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if("fell").alias("fall_days"),
        F.count_if("rose").alias("rise_days"),
        F.array_distinct(F.flatten(F.collect_set("places"))).alias("places"),
    )
    return years.withColumn("place", F.explode("places")).select(
        "place.region", "place.sub_region", "place.state", "station", "year", "days", "fall_days", "rise_days",
        (F.col("fall_days") / F.col("days")).alias("fall_share"),
    )


def top_pressure_falls(mart: DataFrame, per_region: int = 10) -> DataFrame:
    """The steepest 3-reading pressure falls of each region (a top-k report).

    Candidates are cut to the top ``per_region`` per (region, station) first,
    a partial top-k that keeps a hot station or region from loading one task
    with all its rows; the final rank runs over those few candidates.
    """
    falls = mart.where(F.col("slp_3hr_diff") < 0).select("region", "station", "date", "slp_3hr_diff")
    order = [F.col("slp_3hr_diff").asc(), F.col("station").asc(), F.col("date").asc()]
    local = Window.partitionBy("region", "station", F.to_date("date")).orderBy(*order)
    cand = falls.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= per_region)
    per_station = Window.partitionBy("region", "station").orderBy(*order)
    cand = cand.withColumn("_r", F.row_number().over(per_station)).where(F.col("_r") <= per_region)
    w = Window.partitionBy("region").orderBy(*order)
    return (
        cand.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= per_region)
        .select("region", F.col("rank").cast("int"), "station", "date", "slp_3hr_diff")
    )


def precipitation_by_tendency(facts: DataFrame, band_width: float = 0.02,
                              block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Rain frequency and mean amount per band of 3-reading pressure change."""
    feats = lag_features(facts, block_rows).where(F.col("d3").isNotNull())
    band = F.round(F.floor(F.col("d3").cast("decimal(20,6)") / F.lit(band_width).cast("decimal(20,6)"))
                   * F.lit(band_width).cast("decimal(20,6)"), 2).cast("double")
    return (
        feats.groupBy(band.alias("band"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("prp") > 0).alias("wet"),
            F.avg("prp").alias("prp_mean"),
        )
        .select("band", "readings", "wet", (F.col("wet") / F.col("readings")).alias("wet_share"), "prp_mean")
    )


def pressure_variability_rank(mart: DataFrame, min_rows: int = 25) -> DataFrame:
    """Stations ranked within each region by mean absolute 24-reading change."""
    per_station = (
        mart.groupBy("region", "station")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg(F.abs("slp_24hr_diff")).alias("mean_abs_24"),
            F.stddev_samp("slp_24hr_diff").alias("sd_24"),
        )
        .where(F.col("readings") >= min_rows)
    )
    w = Window.partitionBy("region").orderBy(F.col("mean_abs_24").desc())
    return per_station.withColumn("rank", F.rank().over(w).cast("int")).select(
        "region", "station", "readings", "mean_abs_24", "sd_24", "rank"
    )


def pressure_change_quantiles(
    mart: DataFrame, quantiles: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of the 24-reading change per region (rank error within 1/accuracy)."""
    qs = list(quantiles)
    agg = mart.groupBy("region").agg(
        F.percentile_approx("slp_24hr_diff", qs, accuracy).alias("_values"),
        F.count(F.lit(1)).alias("readings"),
    )
    zipped = agg.select(
        "region", "readings",
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_values").alias("value"))).alias("_z"),
    )
    return zipped.select("region", F.col("_z.q").alias("q"), F.col("_z.value").alias("value"), "readings")


def time_based_change(facts: DataFrame, hours: Sequence[int] = MART_LAGS,
                      block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Pressure change over true clock intervals (an as-of lookup per interval).

    For each plausible row and each H: the same station's latest row dated at
    most H hours and at least 2H hours earlier (ties at one time: smallest slp);
    ``chg_H`` is the exact difference, NULL without such a row.

    Sources (one per station and time, the smallest slp) and probes (one per
    row and H, at time ``date - H``) are merged into one time line per station;
    a running fill carries the latest source to each probe.
    """
    rows = plausible_rows(facts).select("id", "station", "date", "slp")
    sources = rows.groupBy("station", "date").agg(F.min("slp").alias("_sslp"))
    src = sources.select(
        "station", F.col("date").alias("_t"), F.lit(0).alias("_kind"),
        F.lit(None).cast("long").alias("id"), F.lit(None).cast("int").alias("_h"),
        F.struct(F.col("date").alias("d"), F.col("_sslp").alias("s")).alias("_src"),
    )
    probes = rows.select(
        "station", "id", "date", "slp", F.explode(F.array(*[F.lit(h) for h in hours])).alias("_h")
    )
    prb = probes.select(
        "station", (F.col("date") - F.make_dt_interval(hours=F.col("_h"))).alias("_t"),
        F.lit(1).alias("_kind"), "id", "_h", F.lit(None).cast("struct<d:timestamp_ntz,s:double>").alias("_src"),
    )
    line = src.unionByName(prb)
    filled = ordered_fill(line, "station", ["_t", "_kind"], "_src", "_latest", True, block_rows)
    hits = filled.where(F.col("_kind") == 1).select(
        "id", "_h",
        F.when(F.col("_latest.d") >= F.col("_t") - F.make_dt_interval(hours=F.col("_h")), F.col("_latest.s"))
        .alias("_then"),
    )
    pivot = hits.groupBy("id").agg(*[F.max(F.when(F.col("_h") == h, F.col("_then"))).alias(f"_then{h}") for h in hours])
    return rows.join(pivot, "id", "left").select(
        "id", "station", "date",
        *[exact_difference(F.col("slp"), F.col(f"_then{h}")).alias(f"chg_{h}") for h in hours],
    )


def _hour_latest(facts: DataFrame) -> DataFrame:
    """Per station and clock hour, the latest plausible reading in it (ties: smallest slp)."""
    rows = plausible_rows(facts).select("station", "date", "slp")
    return rows.groupBy("station", truncate_to_hour("date").alias("hour")).agg(
        F.max_by(F.struct("date", "slp"), F.struct(F.col("date"), -F.col("slp"))).alias("_last")
    )


def _hour_grid(per_hour: DataFrame) -> DataFrame:
    """Every whole hour from each station's first to its last hour with a reading."""
    span = per_hour.groupBy("station").agg(F.min("hour").alias("_h0"), F.max("hour").alias("_h1"))
    return span.select(
        "station", F.explode(hour_series("_h0", "_h1")).alias("hour")
    )


def hourly_resampled_pressure(facts: DataFrame, carry_hours: int = 3) -> DataFrame:
    """Regular hourly series per station, carrying the last reading forward up to ``carry_hours``.

    Readings are first reduced to the latest one per station-hour, so each
    station's series has at most one row per hour whatever its raw volume; the
    grid is then filled with a window over those hours.
    """
    per_hour = _hour_latest(facts)
    grid = _hour_grid(per_hour).join(per_hour, ["station", "hour"], "left")
    w = Window.partitionBy("station").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.withColumn("_f", F.last("_last", ignorenulls=True).over(w))
    fresh = F.col("_f.date") >= F.col("hour") - F.make_dt_interval(hours=F.lit(carry_hours))
    age = F.floor((seconds_index("hour") + 3600 - seconds_index(F.col("_f.date"))) / 60)
    return filled.select(
        "station", "hour",
        F.when(fresh, F.col("_f.slp")).alias("slp"),
        F.when(fresh, age).cast("int").alias("age_minutes"),
    )


def gap_filled_hourly_pressure(facts: DataFrame, max_gap: int = 6) -> DataFrame:
    """Hourly series with gaps of up to ``max_gap`` hours filled by straight lines.

    Each station-hour takes its latest reading (ties: smallest slp); a run of
    at most ``max_gap`` empty hours between two values is interpolated and
    rounded to 2 places; longer runs and the ends stay NULL.
    """
    per_hour = _hour_latest(facts).select("station", "hour", F.col("_last.slp").alias("_v"))
    grid = _hour_grid(per_hour).join(per_hour, ["station", "hour"], "left")
    grid = grid.withColumn("_hi", hour_index("hour"))
    val = F.when(F.col("_v").isNotNull(), F.struct(F.col("_hi").alias("i"), F.col("_v").alias("v")))
    # Both fills are running frames (previous value in time order, next value in
    # reverse order), so each is one pass over the station's hours.
    back = Window.partitionBy("station").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.partitionBy("station").orderBy(F.col("hour").desc()).rowsBetween(Window.unboundedPreceding, 0)
    g = grid.withColumn("_p", F.last(val, ignorenulls=True).over(back)).withColumn(
        "_n", F.last(val, ignorenulls=True).over(ahead)
    )
    missing = F.col("_n.i") - F.col("_p.i") - 1
    k = F.col("_hi") - F.col("_p.i")
    interp = F.round(F.col("_p.v") + (F.col("_n.v") - F.col("_p.v")) * k / (missing + 1), 2)
    can_fill = F.col("_v").isNull() & F.col("_p").isNotNull() & F.col("_n").isNotNull() & (missing <= max_gap)
    return g.select(
        "station", "hour",
        F.when(F.col("_v").isNotNull(), F.col("_v")).when(can_fill, interp).alias("slp"),
        (F.col("_v").isNull() & can_fill).alias("filled"),
    )


def pressure_fall_episodes(facts: DataFrame, max_step_hours: int = 3, min_drop: float = 0.10,
                           block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Runs of consecutive falling readings per station, with start, end, steps and drop.

    A step falls when slp is below the previous row's and the rows are at most
    ``max_step_hours`` apart.  Runs are islands of falling steps: with ``g`` the
    row number in the station and ``f`` the number among falling rows, ``g - f``
    is constant along a run.  Both numbers come from balanced sequence
    operators, and the episodes from one aggregation.
    """
    from isobar.operators.sequence import global_row_number

    rows = plausible_rows(facts).select("id", "station", "date", "slp")
    order = ["date", "slp", "id"]
    lagged = ordered_lags(rows, "station", order, ["slp", "date"], [1], block_rows)
    lagged = global_row_number(lagged, "station", order, "_g", block_rows)
    falling = lagged.where(
        (F.col("slp") < F.col("slp_lag1"))
        & (F.col("date") <= F.col("date_lag1") + F.make_dt_interval(hours=F.lit(max_step_hours)))
    )
    falling = global_row_number(falling, "station", order, "_f", block_rows)
    runs = falling.groupBy("station", (F.col("_g") - F.col("_f")).alias("_island")).agg(
        F.min_by(F.struct("date_lag1", "slp_lag1"), "_g").alias("_first"),
        F.max_by(F.struct("date", "slp"), "_g").alias("_last"),
        F.count(F.lit(1)).alias("steps"),
    )
    drop = exact_difference(F.col("_first.slp_lag1"), F.col("_last.slp"))
    return runs.select(
        "station",
        F.col("_first.date_lag1").alias("start"),
        F.col("_last.date").alias("end"),
        F.col("steps").cast("int"),
        drop.alias("drop"),
    ).where(F.col("drop") >= min_drop)


def _mart_sql() -> str:
    from isobar.operators.enrich import _enriched_sql

    rows = _enriched_sql("o.report_type = 'FM-15' AND o.slp BETWEEN 20.0 AND 35.0 AND o.prp <= 10.0")
    diffs = ",\n       ".join(
        f"coalesce(CAST(round(CAST(slp AS DECIMAL(20,6)) - CAST(lag(slp, {k}) OVER w AS DECIMAL(20,6)), 2) AS DOUBLE), 0.0)"
        f" AS slp_{k}hr_diff"
        for k in MART_LAGS
    )
    return f"""
SELECT station, station_name, region, sub_region, state, date,
       CAST(year(date) AS INTEGER) AS rdg_year, CAST(month(date) AS INTEGER) AS rdg_month,
       CAST(day(date) AS INTEGER) AS rdg_day, CAST(hour(date) AS INTEGER) AS rdg_hour,
       {diffs}
FROM ({rows})
WINDOW w AS (PARTITION BY station ORDER BY date, slp, station_name, state, region, sub_region)
"""


# The pressure-change mart written for DuckDB: joins, filters, then three row lags.
PRESSURE_MART_SQL = _mart_sql()

PRESSURE_LAG_DELTAS_SQL = f"""
SELECT id, station, date, slp,
       {", ".join(f"coalesce(CAST(round(CAST(slp AS DECIMAL(20,6)) - CAST(lag(slp, {k}) OVER w AS DECIMAL(20,6)), 2) AS DOUBLE), 0.0) AS d{k}" for k in MART_LAGS)}
FROM obs_warehouse
WINDOW w AS (PARTITION BY station ORDER BY date, slp, id)
"""

STATION_DAILY_PRESSURE_SQL = """
SELECT station, CAST(date AS DATE) AS day, count(*) AS readings, min(slp) AS slp_min, max(slp) AS slp_max,
       avg(slp) AS slp_mean, CAST(round(CAST(max(slp) AS DECIMAL(20,6)) - CAST(min(slp) AS DECIMAL(20,6)), 2) AS DOUBLE) AS slp_range,
       sum(prp) AS prp_total
FROM obs_warehouse WHERE report_type = 'FM-15' AND slp BETWEEN 20.0 AND 35.0 AND prp <= 10.0
GROUP BY station, CAST(date AS DATE)
"""

REGION_DAILY_PRESSURE_CHANGE_SQL = f"""
SELECT region, sub_region, CAST(date AS DATE) AS day, count(DISTINCT station) AS stations, count(*) AS readings,
       avg(slp_24hr_diff) AS mean_24, min(slp_24hr_diff) AS min_24, count(*) FILTER (WHERE slp_3hr_diff < 0) AS falls
FROM ({PRESSURE_MART_SQL}) GROUP BY 1, 2, 3
"""

# Days with a change of 0.20 inHg or more, for DuckDB.
PRESSURE_CHANGE_DAYS_SQL = f"""
WITH m AS ({PRESSURE_MART_SQL}),
     y AS (SELECT station, rdg_year AS year, count(DISTINCT CAST(date AS DATE)) AS days,
                  count(DISTINCT CASE WHEN slp_24hr_diff <= -0.2 THEN CAST(date AS DATE) END) AS fall_days,
                  count(DISTINCT CASE WHEN slp_24hr_diff >= 0.2 THEN CAST(date AS DATE) END) AS rise_days
           FROM m GROUP BY 1, 2),
     p AS (SELECT DISTINCT region, sub_region, state, station, rdg_year AS year FROM m)
SELECT p.region, p.sub_region, p.state, station, year, days, fall_days, rise_days, fall_days / days AS fall_share
FROM p JOIN y USING (station, year)
"""

TOP_PRESSURE_FALLS_SQL = f"""
SELECT region, CAST(rank AS INTEGER) AS rank, station, date, slp_3hr_diff FROM (
  SELECT region, station, date, slp_3hr_diff,
         row_number() OVER (PARTITION BY region ORDER BY slp_3hr_diff, station, date) AS rank
  FROM ({PRESSURE_MART_SQL}) WHERE slp_3hr_diff < 0)
WHERE rank <= 10
"""

PRESSURE_VARIABILITY_RANK_SQL = f"""
WITH s AS (SELECT region, station, count(*) AS readings, avg(abs(slp_24hr_diff)) AS mean_abs_24,
                  stddev_samp(slp_24hr_diff) AS sd_24
           FROM ({PRESSURE_MART_SQL}) GROUP BY 1, 2 HAVING count(*) >= 25)
SELECT region, station, readings, mean_abs_24, sd_24,
       CAST(rank() OVER (PARTITION BY region ORDER BY mean_abs_24 DESC) AS INTEGER) AS rank
FROM s
"""

PRECIPITATION_BY_TENDENCY_SQL = """
WITH p AS (SELECT id, station, date, slp, prp FROM obs_warehouse
           WHERE report_type = 'FM-15' AND slp BETWEEN 20.0 AND 35.0 AND prp <= 10.0),
     d AS (SELECT prp, round(CAST(slp AS DECIMAL(20,6)) - CAST(lag(slp, 3) OVER (PARTITION BY station ORDER BY date, slp, id) AS DECIMAL(20,6)), 2) AS d3 FROM p)
SELECT CAST(floor(CAST(round(d3 * 100) AS BIGINT) / 2.0) * 2 / 100.0 AS DOUBLE) AS band, count(*) AS readings,
       count(*) FILTER (WHERE prp > 0) AS wet, count(*) FILTER (WHERE prp > 0) / count(*) AS wet_share, avg(prp) AS prp_mean
FROM d WHERE d3 IS NOT NULL GROUP BY 1
"""

_PLAUSIBLE = "SELECT id, station, date, slp, prp FROM obs_warehouse WHERE report_type = 'FM-15' AND slp BETWEEN 20.0 AND 35.0 AND prp <= 10.0"


def _then_sql(h: int) -> str:
    return f"""(SELECT q.slp FROM p q WHERE q.station = p.station
             AND q.date <= p.date - INTERVAL {h} HOUR AND q.date >= p.date - INTERVAL {2 * h} HOUR
             ORDER BY q.date DESC, q.slp ASC LIMIT 1)"""


# Clock-interval change for DuckDB: a correlated lookup per row and interval.
TIME_BASED_CHANGE_SQL = f"""
WITH p AS ({_PLAUSIBLE})
SELECT id, station, date,
       {", ".join(f"CAST(round(CAST(slp AS DECIMAL(20,6)) - CAST({_then_sql(h)} AS DECIMAL(20,6)), 2) AS DOUBLE) AS chg_{h}" for h in MART_LAGS)}
FROM p
"""

HOURLY_RESAMPLED_SQL = f"""
WITH p AS ({_PLAUSIBLE}),
     span AS (SELECT station, date_trunc('hour', min(date)) AS h0, date_trunc('hour', max(date)) AS h1 FROM p GROUP BY 1),
     grid AS (SELECT station, unnest(generate_series(h0, h1, INTERVAL 1 HOUR)) AS hour FROM span),
     pick AS (SELECT g.station, g.hour,
                     (SELECT struct_pack(d := q.date, s := q.slp) FROM p q WHERE q.station = g.station
                        AND q.date >= g.hour - INTERVAL 3 HOUR AND q.date < g.hour + INTERVAL 1 HOUR
                      ORDER BY q.date DESC, q.slp ASC LIMIT 1) AS r
              FROM grid g)
SELECT station, hour, r.s AS slp,
       CAST(floor(epoch(hour + INTERVAL 1 HOUR - r.d) / 60) AS INTEGER) AS age_minutes
FROM pick
"""

PRESSURE_FALL_EPISODES_SQL = f"""
WITH p AS ({_PLAUSIBLE}),
     o AS (SELECT *, lag(slp) OVER w AS prev_slp, lag(date) OVER w AS prev_date,
                  row_number() OVER w AS g FROM p WINDOW w AS (PARTITION BY station ORDER BY date, slp, id)),
     f AS (SELECT *, g - row_number() OVER (PARTITION BY station ORDER BY g) AS island
           FROM o WHERE slp < prev_slp AND date <= prev_date + INTERVAL 3 HOUR),
     e AS (SELECT station, arg_min(prev_date, g) AS "start", arg_min(prev_slp, g) AS s0,
                  arg_max(date, g) AS "end", arg_max(slp, g) AS s1, count(*) AS steps
           FROM f GROUP BY station, island)
SELECT station, "start", "end", CAST(steps AS INTEGER) AS steps,
       CAST(round(CAST(s0 AS DECIMAL(20,6)) - CAST(s1 AS DECIMAL(20,6)), 2) AS DOUBLE) AS "drop"
FROM e WHERE round(CAST(s0 AS DECIMAL(20,6)) - CAST(s1 AS DECIMAL(20,6)), 2) >= 0.10
"""

MART_STATION_LOOKUP_SQL = f"""
WITH top AS (SELECT station FROM obs_warehouse GROUP BY station ORDER BY count(*) DESC, station LIMIT 1)
SELECT * FROM ({PRESSURE_MART_SQL}) m WHERE m.station = (SELECT station FROM top)
"""


def mart_sql_over(facts_sql: str) -> str:
    """The mart SQL with the fact rows given by ``facts_sql`` instead of the fact table."""
    return PRESSURE_MART_SQL.replace("FROM obs_warehouse o", f"FROM ({facts_sql}) o")


def _month_reload_sql(year: int, month: int, loaded_at: str) -> str:
    from isobar.operators.decode import DECODE_OBSERVATIONS_SQL

    period = f"year(date) = {year} AND month(date) = {month}"
    lines = f"(SELECT * FROM station_reports WHERE string_split(file_path, '/')[-2] = '{year}')"
    fresh = DECODE_OBSERVATIONS_SQL.replace("FROM station_reports", f"FROM {lines} AS station_reports")
    cols = "station, date, source, report_type, wnd, cig, vis, tmp, dew, slp, prp"
    return f"""
SELECT {cols}, timestamp FROM obs_warehouse WHERE NOT ({period})
UNION ALL
SELECT {cols}, TIMESTAMP '{loaded_at}' AS timestamp FROM ({fresh}) WHERE {period}
"""


# The mart after a 2024-09 month replace, for DuckDB: a full rebuild over the replaced facts.
INCREMENTAL_MART_SQL = mart_sql_over(_month_reload_sql(2024, 9, "2025-01-15 00:00:00"))


def station_vs_sub_region(facts: DataFrame, locations: DataFrame, regions: DataFrame, min_days: int = 10
                          ) -> DataFrame:
    """How closely each station's daily mean pressure follows its sub-region's.

    A bounded way to compare places: instead of every pair of stations, each
    station is compared with the mean over its sub-region's stations of the
    daily means (the station included).  Daily means are plausible readings'
    ``slp_mean`` per station and day; a station takes each sub-region it is
    joined to.  ``corr`` is Pearson's over the days the station reports, NULL
    for a constant series; only stations with at least ``min_days`` days.
    All steps are partial aggregations.
    """
    daily = station_daily_pressure(facts).select("station", "day", "slp_mean")
    place = (
        with_station_region(daily.select("station").distinct(), locations, regions)
        .select("station", "sub_region").distinct()
    )
    rows = daily.join(place, "station")
    region_day = rows.groupBy("sub_region", "day").agg(
        F.avg("slp_mean").alias("_region_mean"), F.count(F.lit(1)).alias("_stations")
    )
    paired = rows.join(region_day, ["sub_region", "day"])
    out = paired.groupBy("sub_region", "station").agg(
        F.count(F.lit(1)).alias("days"),
        F.corr("slp_mean", "_region_mean").alias("corr"),
        F.avg("_stations").alias("mean_stations"),
    )
    return out.where(F.col("days") >= min_days)


def _enriched_sql_for_places() -> str:
    from isobar.operators.enrich import _enriched_sql

    return _enriched_sql("true")


STATION_VS_SUB_REGION_SQL = f"""
WITH daily AS (SELECT station, CAST(date AS DATE) AS day, avg(slp) AS slp_mean
               FROM obs_warehouse WHERE report_type = 'FM-15' AND slp BETWEEN 20.0 AND 35.0 AND prp <= 10.0
               GROUP BY 1, 2),
     place AS (SELECT DISTINCT station, sub_region FROM ({_enriched_sql_for_places()})),
     rows AS (SELECT d.*, p.sub_region FROM daily d JOIN place p USING (station)),
     rd AS (SELECT sub_region, day, avg(slp_mean) AS rm, count(*) AS n FROM rows GROUP BY 1, 2)
SELECT sub_region, station, count(*) AS days, corr(slp_mean, rm) AS corr, avg(n) AS mean_stations
FROM rows JOIN rd USING (sub_region, day) GROUP BY 1, 2 HAVING count(*) >= 10
"""

"""Runnable jobs over a data folder holding the landed tables.

Each job takes the Spark session and the folder of the landed tables (see
:mod:`isobar.sources.tables`) plus its own parameters, runs on Spark and
returns a DataFrame.  Jobs that write do so under a new run folder inside the
cluster's shared checkpoint root and return what they read back, so the
result shows what was stored.

Parameter defaults: the year 2024 and its month 9 are the periods the
warehouse refreshes by default; ``DEFAULT_LOAD_TIME`` is a fixed load time so
that repeated runs give identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.operators import audit, climate, decode, dimensions, enrich, facts, pressure, quality
from isobar.plans import mart as mart_plan
from isobar.plans import warehouse as wh_plan
from isobar.session import load_time, run_folder
from isobar.sources.tables import Tables

DEFAULT_YEAR = 2024
DEFAULT_MONTH = 9
DEFAULT_LOAD_TIME = "2025-01-15T00:00:00"
# Public archive of the hourly station files, one folder per year.
DEFAULT_ARCHIVE_URL = "https://www.ncei.noaa.gov/data/global-hourly/access/"


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _locations(t: Tables) -> DataFrame:
    return dimensions.clean_locations(t.history)


# ---------------------------------------------------------------- decoding

def kept_report_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the loaded report types (FM-12 and FM-15, exact text), all columns as landed."""
    return decode.kept_report_types(_t(spark, data_dir).reports).select("file_path", *decode.RAW_COLUMNS)


def decode_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept raw lines decoded into typed observations in US units."""
    return decode.decode_observations(_t(spark, data_dir).reports)


def validate_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad kept lines, written to the quarantine table of a new warehouse run and read back."""
    wh = wh_plan.Warehouse(run_folder(spark, "validate"))
    wh_plan.quarantine_bad_lines(_t(spark, data_dir).reports, wh)
    return spark.read.parquet(wh.quarantine)


def fact_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A deterministic id per decoded row: station, time and an ordinal among equal station-times."""
    obs = decode.decode_observations(_t(spark, data_dir).reports)
    return decode.with_fact_row_ids(obs).select("row_id", "station", "date", "report_type", "ordinal")


# ---------------------------------------------------------------- dimensions

def station_key_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station-list line's 11-character key, restoring WBAN's lost leading zeros."""
    return dimensions.station_keys(_t(spark, data_dir).history)


def normalize_utc_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone offset text rewritten as 'sign blank hours'."""
    return dimensions.normalized_offsets(_t(spark, data_dir).zones)


def load_station_locations(spark: SparkSession, data_dir: str, loaded_at=DEFAULT_LOAD_TIME) -> DataFrame:
    """Clean the station history and replace the locations dimension whole."""
    wh = wh_plan.Warehouse(run_folder(spark, "locations"))
    rows = _locations(_t(spark, data_dir))
    stored = wh_plan.replace_dimension(spark, wh, "locations", rows, load_time(loaded_at), "location_id")
    return stored.select(*dimensions.LOCATION_COLUMNS)


def recover_missing_locations(spark: SparkSession, data_dir: str, loaded_at=DEFAULT_LOAD_TIME) -> DataFrame:
    """Load the station list, then add a location for each reporting station it lacks; return the added ones."""
    t = _t(spark, data_dir)
    wh = wh_plan.Warehouse(run_folder(spark, "missing-locations"))
    time = load_time(loaded_at)
    listed = wh_plan.replace_dimension(spark, wh, "locations", _locations(t), time, "location_id")
    found = dimensions.missing_locations(t.reports, listed)
    added = wh_plan.extend_dimension(spark, wh, "locations", found, time, "location_id")
    return added.select(*[c for c in dimensions.LOCATION_COLUMNS if c != "icao"])


def load_state_regions(spark: SparkSession, data_dir: str, loaded_at=DEFAULT_LOAD_TIME,
                       stop_on_conflict: bool = False) -> DataFrame:
    """Replace the regions dimension whole with the lookup as delivered.

    With ``stop_on_conflict`` the load first validates the lookup and stops,
    changing nothing, when a state is listed with conflicting lines.
    """
    t = _t(spark, data_dir)
    if stop_on_conflict:
        dimensions.assert_no_region_conflicts(dimensions.region_problems(t.regions, t.zones))
    wh = wh_plan.Warehouse(run_folder(spark, "regions"))
    rows = dimensions.load_regions(t.regions)
    stored = wh_plan.replace_dimension(spark, wh, "regions", rows, load_time(loaded_at))
    return stored.select(*dimensions.REGION_COLUMNS)


def load_time_zones(spark: SparkSession, data_dir: str, loaded_at=DEFAULT_LOAD_TIME) -> DataFrame:
    """Clean the zone list, write it pipe-delimited, read that file back and load it."""
    from isobar.sources.delimited import read_clean_time_zones, write_clean_time_zones

    folder = run_folder(spark, "time-zones")
    write_clean_time_zones(_t(spark, data_dir).zones, f"{folder}/tz_clean")
    loaded = read_clean_time_zones(spark, f"{folder}/tz_clean")
    wh = wh_plan.Warehouse(folder)
    stored = wh_plan.replace_dimension(spark, wh, "time_zones", loaded, load_time(loaded_at))
    return stored.select("abbreviation", "time_zone_name", "utc_offset", "utc_offset_text")


def region_lookup_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup lines with problems: repeats, conflicting states, stray blanks, odd case, unknown zones."""
    t = _t(spark, data_dir)
    return dimensions.region_problems(t.regions, t.zones)


def repeated_station_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station keys listed more than once in the station list (they multiply fact rows in joins)."""
    return dimensions.repeated_station_keys(_t(spark, data_dir).history)


# ---------------------------------------------------------------- facts and mart

def plausible_mart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows fit for pressure analysis: hourly reports with plausible pressure and precipitation."""
    return enrich.plausible_rows(_t(spark, data_dir).facts)


def enrich_station_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with station name, state, region and sub-region from the dimensions."""
    t = _t(spark, data_dir)
    return enrich.enrich_station_region(t.facts, _locations(t), t.regions)


def observation_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, day and hour of each observation time as stored."""
    return enrich.calendar_parts(_t(spark, data_dir).facts)


def local_standard_time_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matched reading with its region's zone, offset and local standard time."""
    t = _t(spark, data_dir)
    return enrich.local_standard_time(t.facts, _locations(t), t.regions, dimensions.clean_time_zones(t.zones))


def orphan_station_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose fact rows the mart loses: no location, or no region for its state."""
    t = _t(spark, data_dir)
    return enrich.orphan_stations(t.facts, _locations(t), t.regions)


def pressure_mart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pressure-change mart computed from the fact table (not stored)."""
    t = _t(spark, data_dir)
    return pressure.pressure_mart(t.facts, _locations(t), t.regions)


def build_pressure_mart(spark: SparkSession, data_dir: str, stations: list[str] | None = None) -> DataFrame:
    """Drop and recreate the stored mart, clustered by station; return the stored rows."""
    t = _t(spark, data_dir)
    folder = run_folder(spark, "mart")
    return mart_plan.build_and_store(spark, t.facts, _locations(t), t.regions, f"{folder}/mart", stations=stations)


def pressure_lag_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, pressure minus the pressure 3, 6 and 24 rows earlier, over the whole fact table."""
    return pressure.pressure_lag_deltas(_t(spark, data_dir).facts)


def mart_station_lookup(spark: SparkSession, data_dir: str, station: str | None = None, table: str | None = None) -> DataFrame:
    """One station's rows from the stored mart; by default the station with the most fact rows.

    ``table`` names the mart's catalog table, which is only read.  Without it,
    a mart is built in a folder of this run.
    """
    t = _t(spark, data_dir)
    if station is None:
        top = (
            t.facts.groupBy("station").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("station").asc()).first()
        )
        station = top.station
    if table is not None:
        return mart_plan.lookup_station(spark.table(table), station)
    rows = pressure.pressure_mart(t.facts, _locations(t), t.regions)
    return mart_plan.lookup_station(mart_plan.write_mart(rows, run_folder(spark, "mart")), station)


def region_daily_pressure_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, sub-region and day: stations, readings, mean and lowest 24-reading change, falls."""
    return pressure.region_daily_pressure_change(pressure_mart_rows(spark, data_dir))


def pressure_change_days(spark: SparkSession, data_dir: str, change: float = 0.20) -> DataFrame:
    """Per station and year: days on which pressure fell or rose by ``change`` inHg or more over 24 readings."""
    return pressure.pressure_change_days(pressure_mart_rows(spark, data_dir), float(change))


def top_pressure_falls_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten steepest 3-reading pressure falls of each region."""
    return pressure.top_pressure_falls(pressure_mart_rows(spark, data_dir))


def pressure_variability_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations ranked within their region by mean absolute 24-reading change."""
    return pressure.pressure_variability_rank(pressure_mart_rows(spark, data_dir))


def approx_pressure_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the 24-reading change per region."""
    return pressure.pressure_change_quantiles(pressure_mart_rows(spark, data_dir))


def precipitation_by_pressure_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain frequency and mean amount per 0.02 inHg band of 3-reading change."""
    return pressure.precipitation_by_tendency(_t(spark, data_dir).facts)


def station_daily_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pressure summary per station from plausible hourly readings."""
    return pressure.station_daily_pressure(_t(spark, data_dir).facts)


def time_based_pressure_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pressure change against the latest reading 3, 6 and 24 clock hours earlier."""
    return pressure.time_based_change(_t(spark, data_dir).facts)


def hourly_resampled_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """A regular hourly pressure series per station, carrying a reading forward up to 3 hours."""
    return pressure.hourly_resampled_pressure(_t(spark, data_dir).facts)


def gap_filled_hourly_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pressure with gaps of up to 6 hours filled by straight lines."""
    return pressure.gap_filled_hourly_pressure(_t(spark, data_dir).facts)


def pressure_fall_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive falling readings per station, with start, end, steps and depth."""
    return pressure.pressure_fall_episodes(_t(spark, data_dir).facts)


def station_pressure_vs_sub_region_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each station's daily mean pressure follows its sub-region's."""
    t = _t(spark, data_dir)
    return pressure.station_vs_sub_region(t.facts, _locations(t), t.regions)


def region_monthly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly precipitation totals and wet share per region and sub-region."""
    t = _t(spark, data_dir)
    return climate.region_monthly_precipitation(t.facts, _locations(t), t.regions)


# ---------------------------------------------------------------- warehouse writes

def _fresh_warehouse(spark: SparkSession, data_dir: str, label: str) -> wh_plan.Warehouse:
    wh = wh_plan.Warehouse(run_folder(spark, label))
    wh_plan.adopt_fact_table(_t(spark, data_dir).facts, wh)
    return wh


def ingest_year_files(spark: SparkSession, data_dir: str, year=DEFAULT_YEAR) -> DataFrame:
    """Consolidate one year's station files into the raw yearly table (replacing that year only)."""
    wh = wh_plan.Warehouse(run_folder(spark, "ingest"))
    return wh_plan.ingest_year(spark, wh, _t(spark, data_dir).reports, year)


def raw_year_view_query(spark: SparkSession, data_dir: str, year=DEFAULT_YEAR) -> DataFrame:
    """Register the raw year as a session-wide view and count its lines per report type in SQL."""
    raw = ingest_year_files(spark, data_dir, year)
    view = f"raw_year_{int(year)}"
    raw.createOrReplaceGlobalTempView(view)
    return spark.sql(
        f"SELECT REPORT_TYPE AS report_type, count(*) AS lines FROM global_temp.{view} GROUP BY REPORT_TYPE"
    )


def reload_year_observations(spark: SparkSession, data_dir: str, year=DEFAULT_YEAR,
                             loaded_at=DEFAULT_LOAD_TIME) -> DataFrame:
    """Replace one year of the fact table, write its snapshot, and return the whole table."""
    wh = _fresh_warehouse(spark, data_dir, "reload-year")
    wh_plan.replace_period(spark, wh, _t(spark, data_dir).reports, year, None, load_time(loaded_at))
    wh_plan.export_year_snapshot(spark, wh, year)
    return wh_plan.read_facts(spark, wh)


def reload_month_observations(spark: SparkSession, data_dir: str, year=DEFAULT_YEAR, month=DEFAULT_MONTH,
                              loaded_at=DEFAULT_LOAD_TIME) -> DataFrame:
    """Replace one month of the fact table with freshly decoded lines; return the table."""
    wh = _fresh_warehouse(spark, data_dir, "reload-month")
    wh_plan.replace_period(spark, wh, _t(spark, data_dir).reports, year, month, load_time(loaded_at))
    return wh_plan.read_facts(spark, wh)


def publish_month_to_second_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None, year=DEFAULT_YEAR, month=DEFAULT_MONTH,
    loaded_at=DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Run the month replace against a second warehouse named by ``target``.

    ``target`` is a warehouse root folder; when not given, a new one is made
    and seeded with a copy of the current fact table.
    """
    if target is None:
        wh = _fresh_warehouse(spark, data_dir, "second-warehouse")
    else:
        wh = wh_plan.Warehouse(target)
    wh_plan.replace_period(spark, wh, _t(spark, data_dir).reports, year, month, load_time(loaded_at))
    return wh_plan.read_facts(spark, wh)


def export_year_snapshot(spark: SparkSession, data_dir: str, year=DEFAULT_YEAR) -> DataFrame:
    """Write one year of the fact table as a Parquet snapshot and return it."""
    wh = wh_plan.Warehouse(run_folder(spark, "export"))
    return wh_plan.write_snapshot(spark, wh, year, facts.period_slice(_t(spark, data_dir).facts, int(year)))


def period_slice(spark: SparkSession, data_dir: str, year=DEFAULT_YEAR, month=DEFAULT_MONTH) -> DataFrame:
    """One year, or one month of a year, of the fact table (a date range pushed to the scan)."""
    rows = facts.period_slice(_t(spark, data_dir).facts, int(year), int(month) if month else None)
    return rows.select("id", "station", "date", "report_type", "slp", "timestamp")


def dedupe_fact_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows a rerun appended twice (keeping each group's first load) and rewrite the table."""
    kept = facts.first_loads(_t(spark, data_dir).facts)
    target = wh_plan.Warehouse(run_folder(spark, "dedupe"))
    return wh_plan.rewrite_facts(spark, kept, target)


def incremental_mart_refresh(spark: SparkSession, data_dir: str, year=DEFAULT_YEAR, month=DEFAULT_MONTH,
                             loaded_at=DEFAULT_LOAD_TIME) -> DataFrame:
    """Build the mart, replace a month of facts, then refresh only the affected stations' mart rows."""
    t = _t(spark, data_dir)
    wh = _fresh_warehouse(spark, data_dir, "incremental-mart")
    locations = _locations(t)
    # A table of this run, so that the shared mart is never replaced.
    table = f"{mart_plan.DEFAULT_TABLE}_{wh.root.rsplit('-', 1)[1]}"
    mart_plan.build_and_store(spark, wh_plan.read_facts(spark, wh), locations, t.regions, f"{wh.root}/mart", table)
    y, m = int(year), int(month)

    def month_stations() -> DataFrame:
        return (
            wh_plan.read_facts(spark, wh, with_partitions=True)
            .where((F.col("obs_year") == y) & (F.col("obs_month") == m))
            .select("station").distinct()
        )

    # Stations of the month before the replace are kept in a written table, since
    # the replace rewrites the partitions they are read from.
    before_path = f"{wh.root}/affected_before"
    month_stations().write.parquet(before_path)
    wh_plan.replace_period(spark, wh, t.reports, y, m, load_time(loaded_at))
    affected = spark.read.parquet(before_path).unionByName(month_stations()).distinct()
    mart_plan.refresh_stations(
        spark, wh_plan.read_facts(spark, wh), locations, t.regions, affected, f"{wh.root}/mart_staging", table
    )
    return spark.table(table).select(*pressure.MART_COLUMNS)


def refresh_period_entry(spark: SparkSession, data_dir: str, year=DEFAULT_YEAR, month=None,
                         loaded_at=DEFAULT_LOAD_TIME) -> DataFrame:
    """Ingest the year, replace the period, export the year, audit it; return the fact table."""
    from isobar.plans.refresh import refresh_period

    t = _t(spark, data_dir)
    wh = _fresh_warehouse(spark, data_dir, "refresh")
    refresh_period(spark, wh, t.reports, t.files, year, month, load_time(loaded_at))
    return wh_plan.read_facts(spark, wh)


def reload_changed_station_files(spark: SparkSession, data_dir: str, loaded_at="2026-07-01T00:00:00") -> DataFrame:
    """Reload only the station-years whose file is newer than their facts or was never loaded; return the table."""
    from isobar.plans.station_files import reload_changed_files

    t = _t(spark, data_dir)
    wh = _fresh_warehouse(spark, data_dir, "changed-files")
    reload_changed_files(spark, wh, t.files, t.reports, load_time(loaded_at))
    return wh_plan.read_facts(spark, wh)


# ---------------------------------------------------------------- audits

def landed_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed station files as (year, station) pairs: year folders and CSV names only."""
    return audit.landed_inventory(_t(spark, data_dir).files)


def loaded_station_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (year, station) pairs the fact table holds, with row counts, sorted."""
    return audit.loaded_station_years(_t(spark, data_dir).facts)


def list_unloaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed station files whose year and station have no fact rows, with the total."""
    t = _t(spark, data_dir)
    return audit.unloaded_files(t.files, t.facts)


def unloaded_file_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year folder, the number of landed station files never loaded."""
    t = _t(spark, data_dir)
    return audit.unloaded_file_count(t.files, t.facts)


def download_manifest(spark: SparkSession, data_dir: str, year=DEFAULT_YEAR,
                      base_url: str = DEFAULT_ARCHIVE_URL) -> DataFrame:
    """Archive address and local path to fetch again for each station file held for a year."""
    return audit.download_manifest(_t(spark, data_dir).files, str(year), base_url)


def yearly_record_checksum(spark: SparkSession, data_dir: str, year=DEFAULT_YEAR) -> DataFrame:
    """Per CSV file of a year: lines naming FM-12 or FM-15 anywhere, with a running total.

    The per-file counts and the year's file count and record total are
    written as audit tables under a new run folder; the per-file table is
    returned.
    """
    t = _t(spark, data_dir)
    folder = run_folder(spark, "checksum")
    audit.yearly_record_checksum(t.files, t.reports, str(year)).write.parquet(f"{folder}/files")
    per_file = spark.read.parquet(f"{folder}/files")
    audit.checksum_totals(per_file).withColumn("year", F.lit(str(year))).write.parquet(f"{folder}/totals")
    return per_file


def checksum_vs_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year folder: records expected from the files against rows loaded."""
    t = _t(spark, data_dir)
    return audit.checksum_vs_loaded(t.files, t.reports, t.facts)


# ---------------------------------------------------------------- quality and climate

def duplicate_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of raw lines sharing station, time and report type: exact copies or conflicts."""
    return quality.duplicate_report_audit(_t(spark, data_dir).reports)


def missing_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year: how often each measurement carries its missing-value code."""
    return quality.missing_code_profile(_t(spark, data_dir).reports)


def late_line_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: kept lines landed after the month ended, which a month reload must pick up."""
    return quality.late_line_arrivals(_t(spark, data_dir).reports)


def out_of_period_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dated in a year other than their file's year folder."""
    return quality.out_of_period_lines(_t(spark, data_dir).reports)


def report_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines per station, year, report type and source."""
    return quality.report_type_mix(_t(spark, data_dir).reports)


def history_period_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations reporting outside their listed active period, or with no valid listing."""
    t = _t(spark, data_dir)
    return quality.history_period_mismatch(t.reports, _locations(t))


def warehouse_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month: held fact rows against a fresh decode of today's files."""
    t = _t(spark, data_dir)
    return quality.warehouse_drift(t.reports, t.facts)


def monthly_reload_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months whose fact rows differ from a fresh decode of today's files, largest drift first."""
    t = _t(spark, data_dir)
    return quality.monthly_reload_plan(t.reports, t.facts)


def station_outage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps longer than three hours between consecutive hourly reports of a station."""
    return quality.station_outage_gaps(_t(spark, data_dir).reports)


def daily_temperature_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperature and dew point extremes per station, missing codes left out."""
    return climate.daily_temperature_extremes(_t(spark, data_dir).reports)


def monthly_station_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly climate means per station from hourly reports, missing codes left out."""
    return climate.monthly_station_climate(_t(spark, data_dir).reports)


def monthly_departure_from_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's monthly mean pressure and temperature against its normal for that calendar month."""
    return climate.monthly_departure_from_normal(_t(spark, data_dir).facts)


def station_year_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the hours of each station-year that have an hourly report."""
    return climate.station_year_completeness(_t(spark, data_dir).reports)


def flight_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mix of aviation flight categories (VFR, MVFR, IFR, LIFR) per station from hourly reports."""
    return climate.flight_category_mix(_t(spark, data_dir).reports)


def approx_distinct_stations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting stations per day and report type."""
    return climate.approx_distinct_stations_per_day(_t(spark, data_dir).reports)


def heavy_hitter_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations delivering at least 1% of all raw lines."""
    return climate.heavy_hitter_stations(_t(spark, data_dir).reports)


# ---------------------------------------------------------------- models

def rain_after_pressure_fall_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of precipitation per plausible reading, learned on readings before 2024."""
    from isobar.operators.models import rain_probability

    return rain_probability(_t(spark, data_dir).facts)


def next_pressure_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pressure forecast 3, 6 and 24 readings ahead for every plausible reading."""
    from isobar.operators.models import pressure_forecast

    return pressure_forecast(_t(spark, data_dir).facts)


def reading_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded readings that break learned station norms: spikes, far-off values, out of bounds."""
    from isobar.operators.models import reading_anomalies

    return reading_anomalies(_t(spark, data_dir).reports)


def station_pressure_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations clustered by their daily pressure cycle and seasonal profile."""
    from isobar.operators.models import station_clusters

    return station_clusters(_t(spark, data_dir).facts)

"""Each query with a SQL statement of its result, compared with DuckDB on the sf0.01 tables."""

from __future__ import annotations

import pytest

from isobar.operators import audit, climate, decode, dimensions, enrich, facts, pressure, quality
from isobar.sources.tables import Tables
from tests.helpers import assert_same_bag


def _loc(t):
    return dimensions.clean_locations(t.history)


CASES = {
    "decode": (lambda t: decode.decode_observations(t.reports), decode.DECODE_OBSERVATIONS_SQL),
    "kept": (lambda t: decode.kept_report_types(t.reports).select("file_path", *decode.RAW_COLUMNS),
             decode.KEPT_REPORT_TYPES_SQL),
    "bad_lines": (lambda t: decode.bad_lines(t.reports), decode.BAD_LINES_SQL),
    "keys": (lambda t: dimensions.station_keys(t.history), dimensions.STATION_KEYS_SQL),
    "offsets": (lambda t: dimensions.normalized_offsets(t.zones), dimensions.NORMALIZED_OFFSETS_SQL),
    "locations": (lambda t: _loc(t), dimensions.CLEAN_LOCATIONS_SQL),
    "regions": (lambda t: dimensions.load_regions(t.regions), dimensions.LOAD_REGIONS_SQL),
    "zones": (lambda t: dimensions.clean_time_zones(t.zones), dimensions.CLEAN_TIME_ZONES_SQL),
    "repeated_keys": (lambda t: dimensions.repeated_station_keys(t.history), dimensions.REPEATED_STATION_KEYS_SQL),
    "plausible": (lambda t: enrich.plausible_rows(t.facts), enrich.PLAUSIBLE_ROWS_SQL),
    "enrich": (lambda t: enrich.enrich_station_region(t.facts, _loc(t), t.regions), enrich.ENRICH_STATION_REGION_SQL),
    "calendar": (lambda t: enrich.calendar_parts(t.facts), enrich.OBSERVATION_CALENDAR_PARTS_SQL),
    "local_time": (lambda t: enrich.local_standard_time(t.facts, _loc(t), t.regions,
                                                        dimensions.clean_time_zones(t.zones)),
                   enrich.LOCAL_STANDARD_TIME_SQL),
    "orphans": (lambda t: enrich.orphan_stations(t.facts, _loc(t), t.regions), enrich.ORPHAN_STATIONS_SQL),
    "mart": (lambda t: pressure.pressure_mart(t.facts, _loc(t), t.regions), pressure.PRESSURE_MART_SQL),
    "lag_deltas": (lambda t: pressure.pressure_lag_deltas(t.facts), pressure.PRESSURE_LAG_DELTAS_SQL),
    "daily_pressure": (lambda t: pressure.station_daily_pressure(t.facts), pressure.STATION_DAILY_PRESSURE_SQL),
    "region_daily": (lambda t: pressure.region_daily_pressure_change(pressure.pressure_mart(t.facts, _loc(t), t.regions)),
                     pressure.REGION_DAILY_PRESSURE_CHANGE_SQL),
    "top_falls": (lambda t: pressure.top_pressure_falls(pressure.pressure_mart(t.facts, _loc(t), t.regions)),
                  pressure.TOP_PRESSURE_FALLS_SQL),
    "variability": (lambda t: pressure.pressure_variability_rank(pressure.pressure_mart(t.facts, _loc(t), t.regions)),
                    pressure.PRESSURE_VARIABILITY_RANK_SQL),
    "tendency": (lambda t: pressure.precipitation_by_tendency(t.facts), pressure.PRECIPITATION_BY_TENDENCY_SQL),
    "first_loads": (lambda t: facts.first_loads(t.facts), facts.FIRST_LOADS_SQL),
    "inventory": (lambda t: audit.landed_inventory(t.files), audit.LANDED_INVENTORY_SQL),
    "loaded_years": (lambda t: audit.loaded_station_years(t.facts), audit.LOADED_STATION_YEARS_SQL),
    "unloaded": (lambda t: audit.unloaded_files(t.files, t.facts), audit.UNLOADED_FILES_SQL),
    "unloaded_count": (lambda t: audit.unloaded_file_count(t.files, t.facts), audit.UNLOADED_FILE_COUNT_SQL),
    "manifest": (lambda t: audit.download_manifest(t.files, "2024", "https://www.ncei.noaa.gov/data/global-hourly/access/"),
                 audit.DOWNLOAD_MANIFEST_SQL),
    "checksum": (lambda t: audit.yearly_record_checksum(t.files, t.reports, "2024"), audit.YEARLY_RECORD_CHECKSUM_SQL),
    "checksum_vs_loaded": (lambda t: audit.checksum_vs_loaded(t.files, t.reports, t.facts), audit.CHECKSUM_VS_LOADED_SQL),
    "duplicates": (lambda t: quality.duplicate_report_audit(t.reports), quality.DUPLICATE_REPORT_AUDIT_SQL),
    "missing_codes": (lambda t: quality.missing_code_profile(t.reports), quality.MISSING_CODE_PROFILE_SQL),
    "late_lines": (lambda t: quality.late_line_arrivals(t.reports), quality.LATE_LINE_ARRIVALS_SQL),
    "out_of_period": (lambda t: quality.out_of_period_lines(t.reports), quality.OUT_OF_PERIOD_LINES_SQL),
    "type_mix": (lambda t: quality.report_type_mix(t.reports), quality.REPORT_TYPE_MIX_SQL),
    "outages": (lambda t: quality.station_outage_gaps(t.reports), quality.STATION_OUTAGE_GAPS_SQL),
    "completeness": (lambda t: climate.station_year_completeness(t.reports), climate.STATION_YEAR_COMPLETENESS_SQL),
    "row_ids": (lambda t: decode.with_fact_row_ids(decode.decode_observations(t.reports))
                .select("row_id", "station", "date", "report_type", "ordinal"), decode.FACT_ROW_IDS_SQL),
    "time_based": (lambda t: pressure.time_based_change(t.facts), pressure.TIME_BASED_CHANGE_SQL),
    "hourly": (lambda t: pressure.hourly_resampled_pressure(t.facts), pressure.HOURLY_RESAMPLED_SQL),
    "episodes": (lambda t: pressure.pressure_fall_episodes(t.facts), pressure.PRESSURE_FALL_EPISODES_SQL),
    "flight": (lambda t: climate.flight_category_mix(t.reports), climate.FLIGHT_CATEGORY_MIX_SQL),
    "missing_locations": (lambda t: dimensions.missing_locations(t.reports, _loc(t)).drop("icao"),
                          dimensions.MISSING_LOCATIONS_SQL),
    "departure": (lambda t: climate.monthly_departure_from_normal(t.facts), climate.MONTHLY_DEPARTURE_SQL),
    "change_days": (lambda t: pressure.pressure_change_days(pressure.pressure_mart(t.facts, _loc(t), t.regions), 0.2),
                    pressure.PRESSURE_CHANGE_DAYS_SQL),
    "drift": (lambda t: quality.warehouse_drift(t.reports, t.facts), quality.WAREHOUSE_DRIFT_SQL),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_matches_sql(spark, sf001, case):
    build, sql = CASES[case]
    assert_same_bag(build(Tables(spark, sf001)), sf001, sql)


@pytest.mark.parametrize("case", ["decode", "mart", "lag_deltas", "duplicates", "checksum_vs_loaded", "outages",
                                  "missing_locations", "departure", "change_days"])
def test_matches_sql_on_odd_tables(spark, data_root, case):
    """The small copy with NULLs, repeated rows and repeated keys."""
    build, sql = CASES[case]
    assert_same_bag(build(Tables(spark, f"{data_root}/odd")), f"{data_root}/odd", sql)


@pytest.mark.parametrize("case", ["decode", "row_ids", "calendar", "local_time", "mart", "outages", "completeness",
                                  "late_lines", "time_based", "hourly", "episodes"])
def test_results_do_not_depend_on_the_session_zone(spark, sf001, case):
    """Observation times are naive: a session zone with DST changes must not move them."""
    build, sql = CASES[case]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same_bag(build(Tables(spark, sf001)), sf001, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)

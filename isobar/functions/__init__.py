"""Column expressions used by the jobs.  All are native Spark expressions."""

from isobar.functions.packed import packed_part, packed_text, precipitation_depth
from isobar.functions.units import (
    meters_to_feet,
    meters_to_miles,
    tenths_c_to_fahrenheit,
    tenths_hpa_to_inhg,
    tenths_mm_to_inches,
    tenths_mps_to_mph,
    round_half_up,
    exact_difference,
)
from isobar.functions.keys import station_key, station_from_file_name, year_folder_of_path
from isobar.functions.times import parse_obs_time, parse_history_date, hour_index, day_index

__all__ = [
    "packed_part",
    "packed_text",
    "precipitation_depth",
    "meters_to_feet",
    "meters_to_miles",
    "tenths_c_to_fahrenheit",
    "tenths_hpa_to_inhg",
    "tenths_mm_to_inches",
    "tenths_mps_to_mph",
    "round_half_up",
    "exact_difference",
    "station_key",
    "station_from_file_name",
    "year_folder_of_path",
    "parse_obs_time",
    "parse_history_date",
    "hour_index",
    "day_index",
]

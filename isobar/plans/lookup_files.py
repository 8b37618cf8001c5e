"""The three dimensions loaded from their delivered files, and the station directory they form."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.operators.dimensions import clean_locations, load_regions
from isobar.plans import versions
from isobar.plans.warehouse import Warehouse, read_dimension, stage_dimension
from isobar.sources.delimited import (
    read_clean_time_zones,
    read_region_lookup,
    read_station_history,
    read_time_zone_list,
    write_clean_time_zones,
)


def load_dimension_files(
    spark: SparkSession, wh: Warehouse, history: str, regions: str, zones: str, loaded_at: _dt.datetime | None = None
) -> None:
    """Replace locations, regions and time zones by what their files hold.

    ``history`` is the headed station list, ``regions`` the lookup without a
    header and ``zones`` the tab-delimited zone list, which is also written
    cleaned and pipe-delimited.  All three are read and written before the
    first of them is published, so a file that cannot be read, or holds no row
    at all, changes nothing.
    """
    delivered = {
        history: read_station_history(spark, history),
        regions: read_region_lookup(spark, regions),
        zones: read_time_zone_list(spark, zones),
    }
    for path, rows in delivered.items():
        if rows.isEmpty():
            raise ValueError(f"no rows in {path}")
    clean_list = versions.new_version(spark, f"{wh.root}/clean_time_zones")
    write_clean_time_zones(delivered[zones], clean_list)
    staged = [
        stage_dimension(wh, "locations", clean_locations(delivered[history]), loaded_at, "location_id"),
        stage_dimension(wh, "regions", load_regions(delivered[regions]), loaded_at),
        stage_dimension(wh, "time_zones", read_clean_time_zones(spark, clean_list), loaded_at),
    ]
    versions.publish(spark, clean_list, *staged)


def station_directory(locations: DataFrame, regions: DataFrame, zones: DataFrame) -> DataFrame:
    """Each location with its region and time zone: one row per match, NULL where there is none.

    Text is compared exactly and empty text matches nothing; empty text comes out as NULL.
    """
    place, region, zone = locations.alias("l"), regions.alias("r"), zones.alias("z")
    state = F.nullif(F.col("l.state"), F.lit("")) == F.col("r.state")
    abbreviation = F.nullif(F.col("r.tz_abbreviation"), F.lit("")) == F.col("z.abbreviation")
    found = place.join(region, state, "left").join(zone, abbreviation, "left")

    def text(column: str) -> Column:
        return F.nullif(F.col(column), F.lit("")).alias(column.split(".")[1])

    return found.select(
        *map(text, ("l.station", "l.station_name", "l.ctry", "l.state")), "l.lat", "l.lon", "l.elevation",
        *map(text, ("r.region", "r.sub_region", "r.tz_abbreviation", "z.time_zone_name")), "z.utc_offset",
    )


def loaded_station_directory(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The station directory of the dimensions as loaded."""
    return station_directory(*(read_dimension(spark, wh, name) for name in ("locations", "regions", "time_zones")))


# The station directory for DuckDB, over tables ``locations``, ``regions`` and ``time_zones``.
STATION_DIRECTORY_SQL = """
SELECT nullif(l.station, '') AS station, nullif(l.station_name, '') AS station_name, nullif(l.ctry, '') AS ctry,
  nullif(l.state, '') AS state, l.lat, l.lon, l.elevation, nullif(r.region, '') AS region,
  nullif(r.sub_region, '') AS sub_region, nullif(r.tz_abbreviation, '') AS tz_abbreviation,
  nullif(z.time_zone_name, '') AS time_zone_name, z.utc_offset
FROM locations l
LEFT JOIN regions r ON r.state = l.state AND l.state <> ''
LEFT JOIN time_zones z ON z.abbreviation = r.tz_abbreviation AND r.tz_abbreviation <> ''
"""

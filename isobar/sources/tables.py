"""The landed tables, read as Parquet from a data folder.

``station_reports``  one row per line of a landed station CSV file (packed, text).
``landed_files``     the directory listing of the landing area.
``station_history``  the archive's station list (text as published).
``state_regions``    state to region and time-zone lookup.
``tz_abbreviations`` time-zone abbreviations and their UTC offset text.
``obs_warehouse``    the decoded observation fact table from earlier loads.

Only the columns a plan uses are read: Catalyst prunes the Parquet scan and
pushes filters into it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "station_reports",
    "landed_files",
    "station_history",
    "state_regions",
    "tz_abbreviations",
    "obs_warehouse",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Tables:
    """Lazy access to the landed tables under one folder."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    @property
    def reports(self) -> DataFrame:
        return read_table(self.spark, self.root, "station_reports")

    @property
    def facts(self) -> DataFrame:
        return read_table(self.spark, self.root, "obs_warehouse")

    @property
    def history(self) -> DataFrame:
        return read_table(self.spark, self.root, "station_history")

    @property
    def regions(self) -> DataFrame:
        return read_table(self.spark, self.root, "state_regions")

    @property
    def zones(self) -> DataFrame:
        return read_table(self.spark, self.root, "tz_abbreviations")

    @property
    def files(self) -> DataFrame:
        return read_table(self.spark, self.root, "landed_files")

"""Finding stale months, and completing the station list from report lines, on small made-up lines."""

from __future__ import annotations

import datetime as dt

import pytest

from isobar.operators import dimensions, quality
from isobar.plans import warehouse as wh
from tests.helpers import bag

L = dt.datetime(2025, 1, 15)
SCHEMA = (
    "file_path string, STATION string, DATE string, SOURCE string, LATITUDE string, LONGITUDE string, ELEVATION string, "
    "NAME string, REPORT_TYPE string, WND string, CIG string, VIS string, TMP string, DEW string, SLP string, AA1 string, "
    "landed_at timestamp_ntz"
)


def _line(date, station="00000100001", kind="FM-15", tmp="+0100,1", folder=None, name="OLD PIER, MS US", place=("1.5", "-2", "10"),
          landed=dt.datetime(2024, 6, 1)):
    return (f"yearly_files_csv/{folder or date[:4]}/{station}.csv", station, date, "7", *place, name, kind, "270,1,N,0046,1",
            "22000,1,9,N", "016000,1,N,1", tmp, "+0050,1", "10130,1", None, landed)


@pytest.fixture()
def house(spark, scratch):
    return wh.Warehouse(f"{scratch}/wh")


def test_reload_plan(spark, house):
    lines = [
        *[_line("2024-01-05T00:00:00")] * 3,
        _line("2024-02-05T00:00:00"),
        _line("2024-02-05T01:00:00", tmp="broken,1"),
        _line("2024-03-05T00:00:00"),
        _line("2024-03-06T00:00:00", kind="SOD  "),
        _line("2023-12-31T23:00:00", folder="2024"),
        _line("not a time", folder="2024"),
    ]
    reports = spark.createDataFrame(lines, SCHEMA)
    january, march = _line("2024-01-05T00:00:00"), _line("2024-03-05T00:00:00")
    unknown = _line("2022-07-01T00:00:00")
    held = quality.loadable_rows(spark.createDataFrame([january, march, unknown], SCHEMA))
    got = [tuple(r) for r in quality.monthly_reload_plan(reports, held).orderBy("priority").collect()]
    assert got == [
        (1, 2024, 1, 3, 1, 2, 0, 2, 0),
        (2, 2022, 7, 0, 1, 0, 1, 1, 0),
        (3, 2024, 2, 1, 0, 1, 0, 1, 1),
    ]


def test_a_month_leaves_the_plan_once_reloaded(spark, house):
    reports = spark.createDataFrame([_line("2024-01-05T00:00:00")] * 2 + [_line("2024-02-05T00:00:00")], SCHEMA)
    wh.replace_period(spark, house, reports, 2024, 1, L)
    plan = quality.monthly_reload_plan(reports, wh.read_facts(spark, house)).collect()
    assert [(r.year, r.month, r.missing) for r in plan] == [(2024, 2, 1)]
    wh.replace_period(spark, house, reports, 2024, 2, L)
    assert quality.monthly_reload_plan(reports, wh.read_facts(spark, house)).count() == 0


def test_missing_locations(spark):
    late = "2024-05-02T10:00:00"
    lines = [
        _line("2024-05-01T10:00:00", "A", name="FIRST NAME, MS US"),
        _line(late, "A", name="LANDED EARLY, MS US", landed=dt.datetime(2024, 6, 1, 0, 0, 0, 1)),
        _line(late, "A", name="PIER, NORTH , MS  US ", landed=dt.datetime(2024, 6, 1, 0, 0, 0, 2)),
        _line("2024-05-03T10:00:00", "A", name=" "),
        _line("2024-05-04T10:00:00", "A", place=("x", "1", "1")),
        _line("2024-05-09T10:00:00", "A", kind="FM-16"),
        _line(late, "B", name="NO COMMA"),
        _line(late, "B", name="NO COMMB", landed=None),
        _line(late, "C", name="SHIP, US"),
        _line(late, "D", name=None),
        _line(late, "KNOWN"),
        _line("never", "E"),
        _line(late, None),
    ]
    known = spark.createDataFrame([("KNOWN",)], "station string")
    found = dimensions.missing_locations(spark.createDataFrame(lines, SCHEMA), known)
    got = {r.station: (r.station_name, r.state, r.ctry, r.begin.day, r.end.day) for r in found.collect()}
    assert got == {
        "A": ("PIER, NORTH", "MS", "US", 1, 4),
        "B": ("NO COMMA", "", "", 2, 2),
        "C": ("SHIP", "", "US", 2, 2),
    }


def test_added_locations_leave_the_others_unchanged(spark, house):
    columns = "station string, usaf string, wban string, station_name string, ctry string, state string, icao string, " \
              "lat double, lon double, elevation double, begin timestamp_ntz, end timestamp_ntz"
    listed = spark.createDataFrame([("A", "A", "", "PIER", "US", "MS", "", 1.0, 2.0, 3.0, L, L)] * 2, columns)
    before = bag(wh.replace_dimension(spark, house, "locations", listed, L, "location_id").collect())
    reports = spark.createDataFrame([_line("2024-05-01T10:00:00", "B")], SCHEMA)
    for expected in (1, 0):
        held = wh.read_dimension(spark, house, "locations")
        found = dimensions.missing_locations(reports, held)
        added = wh.extend_dimension(spark, house, "locations", found, dt.datetime(2025, 2, 1), "location_id")
        assert added.count() == expected
    after = wh.read_dimension(spark, house, "locations")
    assert bag(after.where("station = 'A'").collect()) == before
    assert after.count() == 3 and after.select("location_id").distinct().count() == 3

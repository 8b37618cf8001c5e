"""Golden values for decoding, station keys, history cleaning and offsets.

All input rows here are made up for the tests, in the archive's formats.
"""

from __future__ import annotations

import datetime as dt

import pytest

from isobar.operators.decode import bad_lines, decode_observations, kept_report_types
from isobar.operators.dimensions import clean_locations, clean_time_zones, normalized_offsets, station_keys

RAW_SCHEMA = (
    "file_path string, STATION string, DATE string, SOURCE string, REPORT_TYPE string, WND string, "
    "CIG string, VIS string, TMP string, DEW string, SLP string, AA1 string"
)


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def line(**kw):
    base = dict(
        file_path="yearly_files_csv/2024/72530094846.csv", STATION="72530094846", DATE="2024-09-01T00:51:00",
        SOURCE="7", REPORT_TYPE="FM-15", WND="270,1,N,0046,1", CIG="22000,1,9,N", VIS="016093,1,9,9",
        TMP="+0217,1", DEW="-0056,1", SLP="10132,1", AA1="01,0025,9,5",
    )
    base.update(kw)
    return tuple(base[k] for k in ("file_path", "STATION", "DATE", "SOURCE", "REPORT_TYPE", "WND", "CIG",
                                   "VIS", "TMP", "DEW", "SLP", "AA1"))


def test_decode_golden_row(spark):
    r = decode_observations(_raw(spark, [line()])).collect()[0]
    assert r.station == "72530094846"
    assert r.date == dt.datetime(2024, 9, 1, 0, 51)
    assert (r.wnd, r.cig, r.vis, r.tmp, r.dew, r.slp, r.prp) == (10.29, 13.67, 10.0, 71.06, 21.92, 29.92, 0.1)


def test_missing_codes_convert_as_data(spark):
    row = line(WND="999,9,9,9999,9", CIG="99999,9,9,N", VIS="999999,9,9,9", TMP="+9999,9", DEW="+9999,9",
               SLP="99999,9", AA1="01,9999,9,9")
    r = decode_observations(_raw(spark, [row])).collect()[0]
    assert (r.wnd, r.cig, r.vis, r.tmp, r.dew, r.slp, r.prp) == (2236.72, 62.14, 621.37, 1831.82, 1831.82, 295.3, 39.37)


@pytest.mark.parametrize("aa1", [None, "", "01"])
def test_precipitation_absent_is_zero(spark, aa1):
    r = decode_observations(_raw(spark, [line(AA1=aa1)])).collect()[0]
    assert r.prp == 0.0


def test_report_types_kept_exactly(spark):
    rows = [line(REPORT_TYPE=t) for t in ("FM-15", "FM-12", "FM-16", "SOD  ", "FM-15 ", "fm-15")]
    kept = kept_report_types(_raw(spark, rows)).select("REPORT_TYPE").collect()
    assert sorted(r.REPORT_TYPE for r in kept) == ["FM-12", "FM-15"]


def test_leading_zero_station_kept(spark):
    r = decode_observations(_raw(spark, [line(STATION="01001099999")])).collect()[0]
    assert r.station == "01001099999"


def test_observation_time_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        obs = decode_observations(_raw(spark, [line(DATE="2024-03-10T02:30:00")]))
        r = obs.collect()[0]
        hour = obs.selectExpr("hour(date) AS h").first().h
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert r.date == dt.datetime(2024, 3, 10, 2, 30)
    assert hour == 2


def test_bad_lines_report_first_failing_field(spark):
    rows = [
        line(),
        line(DATE="2024-13-01T00:00:00"),
        line(WND="999"),
        line(SLP=None),
        line(AA1="01,,9,5"),
        line(AA1="24,00T5,9,"),
        line(REPORT_TYPE="SOD  ", WND="999"),  # other report types are never reported
        line(WND="270,1,N", TMP="bad"),
    ]
    got = sorted(r.reason for r in bad_lines(_raw(spark, rows)).collect())
    assert got == ["AA1", "AA1", "DATE", "SLP", "WND", "WND"]


HISTORY_SCHEMA = (
    "usaf string, wban string, station_name string, ctry string, state string, icao string, "
    "lat string, lon string, elev_m string, begin_date string, end_date string"
)

# Made-up station list lines in the archive's layout.
HISTORY = [
    ("725300", "94846", "ALPHA", "US", "IL", "KAAA", "+41.960", "-087.932", "+0201.8", "19461001", "20240915"),
    ("725650", "3017", "BRAVO", "US", "CO", "KBBB", "+39.847", "-104.656", "+1650.2", "19940718", "20240915"),
    ("999999", "102", "CHARLIE", "US", "AK", None, "+66.562", "-159.004", "+0009.0", "20100101", "20240915"),
    ("010010", "99999", "DELTA", "NO", None, None, "+70.933", "-008.667", "-0999.9", "19310101", "20240915"),
    ("700001", "99999", "ECHO", "US", "AK", None, None, "", None, "20000101", "20010101"),
    ("700002", "99999", "FOXTROT", "US", "AK", None, "+60.0", "-150.0", "+0010.0", "20241301", "20250101"),
    ("700003", "1234567", "GOLF", "US", "AK", None, "+60.0", "-150.0", "+0010.0", "20000101", "20010101"),
]


def test_station_keys_pad_but_never_cut(spark):
    keys = {r.usaf + "/" + r.wban: r.station for r in station_keys(spark.createDataFrame(HISTORY, HISTORY_SCHEMA)).collect()}
    assert keys["725650/3017"] == "72565003017"
    assert keys["999999/102"] == "99999900102"
    assert keys["700003/1234567"] == "7000031234567"


def test_clean_locations(spark):
    rows = {r.station_name: r for r in clean_locations(spark.createDataFrame(HISTORY, HISTORY_SCHEMA)).collect()}
    assert set(rows) == {"ALPHA", "BRAVO", "CHARLIE", "DELTA", "GOLF"}
    assert rows["ALPHA"].station == "72530094846" and rows["ALPHA"].elevation == 662.07
    assert rows["BRAVO"].elevation == 5414.04
    assert rows["CHARLIE"].icao == "" and rows["CHARLIE"].elevation == 29.53
    assert rows["DELTA"].state == "" and rows["DELTA"].elevation == -3280.51
    assert rows["ALPHA"].begin == dt.datetime(1946, 10, 1)


ZONES = [
    ("A", "ZONE A", "UTC - 5"),
    ("B", "ZONE B", "UTC - 10"),
    ("C", "ZONE C", "UTC +10"),
    ("D", "ZONE D", "UTC + 10"),
    ("E", "ZONE E", "UTC -7"),
    ("F", "ZONE F", " UTC - 10"),
    ("G", "ZONE G", "UTC - 04"),
]


def test_offsets(spark):
    df = spark.createDataFrame(ZONES, "abbreviation string, time_zone_name string, utc_offset string")
    clean = {r.abbreviation: r.utc_offset_clean for r in normalized_offsets(df).collect()}
    assert clean == {"A": "- 5", "B": "- 10", "C": "+ 10", "D": "+ 10", "E": "- 7", "F": "- 10", "G": "- 4"}
    hours = {r.abbreviation: r.utc_offset for r in clean_time_zones(df).collect()}
    assert hours == {"A": -5, "B": -10, "C": 10, "D": 10, "E": -7, "F": -10, "G": -4}


def test_region_conflicts_stop_a_checked_load(spark):
    from isobar.operators.dimensions import RegionConflictError, assert_no_region_conflicts, region_problems

    # Made-up lookup lines: IL twice identical, GL with two sub-regions, one lower-case region.
    regions = spark.createDataFrame(
        [("IL", "MIDWEST", "EAST", "CST"), ("IL", "MIDWEST", "EAST", "CST"), ("GL", "SOUTH", "A", "CST"),
         ("GL", "SOUTH", "B", "CST"), ("PV", "west", "HIGH", None), ("KP ", "SOUTH", "C", "XXX")],
        "state string, region string, sub_region string, tz_abbreviation string",
    )
    zones = spark.createDataFrame([("CST", "CENTRAL", "UTC - 6")], "abbreviation string, time_zone_name string, utc_offset string")
    problems = {(r.state, r.sub_region): r.problem for r in region_problems(regions, zones).collect()}
    assert problems == {
        ("IL", "EAST"): ["repeated"], ("GL", "A"): ["conflict"], ("GL", "B"): ["conflict"],
        ("PV", "HIGH"): ["case", "unknown_zone"], ("KP ", "C"): ["blank", "unknown_zone"],
    }
    with pytest.raises(RegionConflictError):
        assert_no_region_conflicts(region_problems(regions, zones))


def test_period_and_load_time_literals_ignore_zones(spark, scratch):
    from isobar.operators.facts import period_slice
    from isobar.plans import warehouse as wh

    facts = spark.createDataFrame(
        [(1, "S", dt.datetime(2024, 9, 1, 0, 30), "7", "FM-15", 1.0, 1.0, 1.0, 1.0, 1.0, 30.0, 0.0, dt.datetime(2024, 9, 2))],
        "id long, station string, date timestamp_ntz, source string, report_type string, wnd double, cig double, "
        "vis double, tmp double, dew double, slp double, prp double, timestamp timestamp_ntz",
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert period_slice(facts, 2024, 9).count() == 1
        w = wh.Warehouse(f"{scratch}/w")
        wh.adopt_fact_table(facts, w)
        raw = _raw(spark, [line(DATE="2024-09-03T00:00:00")])
        wh.replace_period(spark, w, raw, 2024, 9, dt.datetime(2025, 1, 15))
        stamps = {r.timestamp for r in wh.read_facts(spark, w).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert stamps == {dt.datetime(2025, 1, 15)}


def test_flight_categories_at_their_limits(spark):
    from isobar.operators.climate import flight_category_mix

    cases = [
        ("22000,1,9,N", "016093,1,9,9"),  # no ceiling, 10 miles: VFR
        ("00914,1,9,N", "016093,1,9,9"),  # 2999 ft: MVFR
        ("00300,1,9,N", "016093,1,9,9"),  # 984 ft: IFR
        ("22000,1,9,N", "001000,1,9,9"),  # 0.62 miles: LIFR
        ("99999,9,9,N", "016093,1,9,9"),  # ceiling missing: UNKNOWN
        ("22000,1,9,N", "008046,1,9,9"),  # just under 5 miles: MVFR
    ]
    rows = [line(CIG=c, VIS=v, DATE=f"2024-09-01T0{i}:00:00") for i, (c, v) in enumerate(cases)]
    r = flight_category_mix(_raw(spark, rows)).first()
    assert (r.reports, r.vfr, r.mvfr, r.ifr, r.lifr, r.unknown) == (6, 1, 2, 1, 1, 1)


def test_parts_of_packed_fields(spark):
    from isobar.functions.packed import packed_text

    fields = ["a,b,c", "a,b,", ",,", "a,b", "", None]
    rows = spark.createDataFrame([(f,) for f in fields], "f string").select(*[packed_text("f", i) for i in range(4)]).collect()
    assert [tuple(r) for r in rows] == [
        ("a", "b", "c", None), ("a", "b", "", None), ("", "", "", None), ("a", "b", None, None), ("", None, None, None), (None,) * 4,
    ]


def test_only_plain_numbers_are_numbers(spark):
    from isobar.functions.packed import number

    texts = ["12", "+0217", "-1.5", "1e2", " 7 ", "12f", "12d", "NaN", "Infinity", "0x10", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(number("t")).collect()
    assert [r[0] for r in rows] == [12.0, 217.0, -1.5, 100.0, 7.0, *[None] * 7]

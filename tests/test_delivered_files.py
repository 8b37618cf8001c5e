"""Loads from delivered files: changed station files, lookups, a whole warehouse, and restoring a year.

Files and damaged rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from isobar.operators import dimensions, pressure
from isobar.operators.decode import FACT_COLUMNS, decode_observations
from isobar.plans import bootstrap, lookup_files, refresh, restore, station_files
from isobar.plans import warehouse as wh
from isobar.plans.refresh import refresh_year_from_files
from isobar.sources.landing import landed_listing, year_folders
from isobar.sources.tables import Tables
from tests.helpers import bag, duck_rows

L = dt.datetime(2026, 7, 1)
NO_ID = [c for c in FACT_COLUMNS if c != "id"]


@pytest.fixture()
def house(spark, sf0001, scratch):
    made = wh.Warehouse(f"{scratch}/wh")
    wh.adopt_fact_table(Tables(spark, sf0001).facts, made)
    return made


def test_changed_files_are_reloaded_and_the_rest_stays(spark, sf0001, house):
    t = Tables(spark, sf0001)
    result = station_files.reload_changed_files(spark, house, t.files, t.reports, L)
    rows = wh.read_facts(spark, house)
    _, want = duck_rows(sf0001, station_files.RELOAD_CHANGED_SQL.format(loaded_at=L.isoformat(sep=" ")))
    assert result["station_years"] > 0
    assert bag(rows.select(*NO_ID).collect()) == bag(want)
    assert rows.select("id").distinct().count() == rows.count()
    before = bag(rows.collect())
    station_files.reload_changed_files(spark, house, t.files, t.reports, L + dt.timedelta(days=1))
    assert bag(wh.read_facts(spark, house).collect()) == before


def test_a_changed_file_with_an_undecodable_line_is_named(spark, sf0001, house):
    t = Tables(spark, sf0001)
    due = station_files.changed_station_years(t.files, t.facts).join(t.reports.where("REPORT_TYPE = 'FM-15'"), "file_path")
    bad = due.select("file_path").orderBy("file_path").first()[0]
    reports = t.reports.withColumn("WND", F.when(F.col("file_path") == bad, "none").otherwise(F.col("WND")))
    before = wh.read_facts(spark, house).collect()
    assert station_files.reload_changed_files(spark, house, t.files, reports, L)["unloadable"] == 1
    year, station = bad.split("/")[-2], bad.split("/")[-1].split(".")[0]
    own = (F.col("station") == station) & (F.year("date") == int(year))
    assert bag(wh.read_facts(spark, house).where(own).collect()) == bag(r for r in before if r.station == station and str(r.date.year) == year)


def test_a_restored_year_is_its_snapshot(spark, sf0001, house):
    before = bag(wh.read_facts(spark, house).collect())
    wh.export_year_snapshot(spark, house, 2024)
    year = Tables(spark, sf0001).facts.where(F.year("date") == 2024)
    wh.write_months(year.limit(5).withColumns({"slp": F.lit(1.0), "id": F.col("id") + 10**12}), house)
    for m in range(6, 13):
        wh._empty_partition(spark, house, 2024, m)
    for _ in range(2):
        restore.restore_year(spark, house, 2024)
        assert bag(wh.read_facts(spark, house).collect()) == before
    assert wh._next_id(spark, house) > Tables(spark, sf0001).facts.agg(F.max("id")).first()[0]


def test_a_bad_snapshot_changes_nothing(spark, sf0001, house, scratch):
    facts = Tables(spark, sf0001).facts
    before = bag(wh.read_facts(spark, house).collect())
    facts.where(F.year("date") == 2024).drop("slp").write.parquet(f"{scratch}/lacking")
    facts.write.parquet(f"{scratch}/other-years")
    for path, message in (("missing", "no snapshot"), ("lacking", "lacks slp"), ("other-years", "dated outside 2024")):
        with pytest.raises(restore.SnapshotError, match=message):
            restore.restore_year(spark, house, 2024, f"{scratch}/{path}")
    assert bag(wh.read_facts(spark, house).collect()) == before


HISTORY = '''USAF,WBAN,STATION NAME,CTRY,STATE,ICAO,LAT,LON,ELEV(M),BEGIN,END
010010,3017,"DELTA, ""OLD""",US,IL,KDEL,+41.9,-087.9,+0201.8,20100101,20241231
010020,00001,NOWHERE,NO,,,+70.9,-008.6,+0009.0,20100101,20241231
'''


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as out:
        out.write(text)
    return path


@pytest.fixture()
def lookups(scratch):
    return (
        _write(f"{scratch}/files/history.csv", HISTORY),
        _write(f"{scratch}/files/regions.csv", "IL,MIDWEST,NORTH,CST\nIL,MIDWEST,SOUTH,\n"),
        _write(f"{scratch}/files/zones.csv", "ABBREVIATION\tNAME\tOFFSET\nCST\tCENTRAL STANDARD TIME\tUTC - 6\n"),
    )


def test_dimension_files_form_the_station_directory(spark, scratch, lookups):
    house = wh.Warehouse(f"{scratch}/new")
    lookup_files.load_dimension_files(spark, house, *lookups, L)
    rows = sorted((r.station, r.station_name, r.sub_region, r.tz_abbreviation, r.utc_offset) for r in lookup_files.loaded_station_directory(spark, house).collect() if r.state)
    assert rows == [("01001003017", 'DELTA, "OLD"', "NORTH", "CST", -6), ("01001003017", 'DELTA, "OLD"', "SOUTH", None, None)]
    before = bag(lookup_files.loaded_station_directory(spark, house).collect())
    assert sum(before.values()) == 3
    _write(lookups[0], HISTORY.replace("DELTA", "CHANGED"))
    for broken in (f"{scratch}/files/none.csv", _write(f"{scratch}/files/empty.csv", "")):
        with pytest.raises(Exception, match="none.csv|empty.csv"):
            lookup_files.load_dimension_files(spark, house, lookups[0], lookups[1], broken, L)
        assert bag(lookup_files.loaded_station_directory(spark, house).collect()) == before


def test_station_directory_equals_its_sql(spark, sf0001):
    import duckdb

    t = Tables(spark, sf0001)
    tables = {"locations": dimensions.clean_locations(t.history), "regions": t.regions, "time_zones": dimensions.clean_time_zones(t.zones)}
    held = duckdb.connect()
    for name, rows in tables.items():
        held.register(name, rows.toArrow())
    want = held.execute(lookup_files.STATION_DIRECTORY_SQL).fetchall()
    assert bag(lookup_files.station_directory(*tables.values()).collect()) == bag(want)


HEADER = "STATION,DATE,SOURCE,REPORT_TYPE,REM,WND,CIG,VIS,TMP,DEW,SLP"


def _report(date, wind="270,1,N,0046,1", slp=10132):
    return f'01001003017,{date},7,FM-15,"said ""FM-12"",\nthen left","{wind}","22000,1,9,N","016093,1,9,9","+0217,1","-0056,1","{slp},1"'


def test_a_stopped_bootstrap_goes_on(spark, scratch, lookups, monkeypatch):
    landing, house = f"{scratch}/yearly_files_csv", wh.Warehouse(f"{scratch}/new")
    for year in (2022, 2023, 2024):
        lines = [_report(f"{year}-01-01T{h:02}:00:00", slp=10100 + h + year - 2022) for h in range(5)] + [_report("2021-12-31T00:00:00")]
        _write(f"{landing}/{year}/01001003017.csv", "\n".join([HEADER, *lines]) + "\n")
        _write(f"{landing}/{year}/99999900001.csv", "")
    _write(f"{landing}/2020/01001003017.csv", f"{HEADER}\n{_report('2020-01-01T00:00:00')}\n{_report('2020-01-01T01:00:00', wind='999')}\n")
    run, seen = bootstrap.refresh_year_from_files, []

    def stop_at_2023(*args, **more):
        seen.append(args[3])
        if args[3] == "2023" and seen.count("2023") == 1:
            raise RuntimeError("stopped")
        return run(*args, **more)

    monkeypatch.setattr(bootstrap, "refresh_year_from_files", stop_at_2023)
    arguments = spark, house, landing, *lookups, L, "weather_bootstrap"
    with pytest.raises(RuntimeError, match="stopped"):
        bootstrap.bootstrap(*arguments)
    made = bootstrap.bootstrap(*arguments)
    assert seen == ["2020", "2022", "2023", "2023", "2024"]
    journal = {r.year: (r.status, r.file_records, r.loaded_rows) for r in bootstrap.load_report(spark, house, landing).collect()}
    assert journal["2020"] == (bootstrap.LEFT_OUT, 2, 0) and journal["2024"] == (bootstrap.LOADED, 6, 5)

    lines = spark.createDataFrame(
        [("01001003017", f"{y}-01-01T{h:02}:00:00", "7", "FM-15", "270,1,N,0046,1", "22000,1,9,N", "016093,1,9,9", "+0217,1", "-0056,1", f"{10100 + h + y - 2022},1", None)
         for y in (2022, 2023, 2024) for h in range(5)], "STATION string, DATE string, SOURCE string, REPORT_TYPE string, WND string, CIG string, VIS string, TMP string, DEW string, SLP string, AA1 string")
    places, areas = (spark.table(f"weather_bootstrap.{name}") for name in ("locations", "regions"))
    want = bag(pressure.pressure_mart(decode_observations(lines), places, areas).collect())
    assert bag(made.collect()) == want and sum(want.values()) == 30
    assert bag(bootstrap.bootstrap(*arguments).collect()) == want
    assert spark.table("weather_bootstrap.observations").count() == 15
    spark.sql("DROP DATABASE weather_bootstrap CASCADE")


def test_loading_a_year_does_not_list_other_years(spark, scratch, monkeypatch):
    landing, house = f"{scratch}/yearly_files_csv", wh.Warehouse(f"{scratch}/new")
    for year in (2023, 2024):
        _write(f"{landing}/{year}/01001003017.csv", f"{HEADER}\n{_report(f'{year}-01-01T00:00:00')}\n")
    os.makedirs(f"{landing}/2025")
    _write(f"{landing}/other/file.csv", "")
    assert year_folders(spark, landing) == ["2023", "2024"]
    listed = []
    monkeypatch.setattr(refresh, "landed_listing", lambda *a: listed.append(a) or landed_listing(*a))
    refresh_year_from_files(spark, house, landing, 2024, L, snapshot=False)
    assert wh.read_facts(spark, house).count() == 1 and not listed


def test_a_bad_file_keeps_the_old_year(spark, scratch):
    landing, house = f"{scratch}/yearly_files_csv", wh.Warehouse(f"{scratch}/new")
    path = _write(f"{landing}/2024/01001003017.csv", f"{HEADER}\n{_report('2024-01-01T00:00:00')}\n")
    refresh_year_from_files(spark, house, landing, 2024, L)
    before = bag(wh.read_facts(spark, house).collect()), bag(wh.read_raw_year(spark, house, 2024).collect())
    for text, message in ((f"{HEADER}\n{_report('2023-01-01T00:00:00', wind='12')}\n", "undecodable"), ("STATION,DATE\nA,2024-01-01T00:00:00\n", "lacks")):
        _write(path, text)
        with pytest.raises(ValueError if message == "lacks" else wh.LoadBlockedError, match=message):
            refresh_year_from_files(spark, house, landing, 2024, L)
        assert before == (bag(wh.read_facts(spark, house).collect()), bag(wh.read_raw_year(spark, house, 2024).collect()))
    assert sum(before[0].values()) == sum(before[1].values()) == 1

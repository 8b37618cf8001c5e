"""Streaming jobs: exactly once across a restart, late lines, quarantine.  All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from isobar.operators.decode import decode_observations
from isobar.operators.dimensions import clean_locations
from isobar.plans import warehouse as wh
from isobar.sources.tables import Tables
from isobar.streaming import jobs as stream

SCHEMA = (
    "file_path string, STATION string, DATE string, SOURCE string, REPORT_TYPE string, WND string, CIG string, "
    "VIS string, TMP string, DEW string, SLP string, AA1 string, landed_at timestamp_ntz"
)


def line(station, date, slp="10132,1", rtype="FM-15", wnd="270,1,N,0046,1", landed=None):
    landed = landed or dt.datetime.fromisoformat(date) + dt.timedelta(hours=2)
    return (f"yearly_files_csv/{date[:4]}/{station}.csv", station, date, "7", rtype, wnd, "22000,1,9,N",
            "016093,1,9,9", "+0217,1", "-0056,1", slp, None, landed)


FIRST = [
    line("A", "2024-09-01T00:00:00"),
    line("A", "2024-09-01T01:00:00", slp="10140,1"),
    line("A", "2024-09-01T01:00:00", slp="10140,1"),  # a true repeat stays repeated
    line("B", "2024-09-01T00:00:00", rtype="FM-12"),
    line("B", "2024-09-01T00:30:00", rtype="SOD  "),
]
SECOND = [
    line("A", "2024-09-01T02:00:00", slp="10150,1"),
    line("A", "2024-08-31T23:00:00", slp="10120,1", landed=dt.datetime(2024, 10, 20)),  # late and older
    line("B", "2024-09-01T03:00:00", wnd="999"),  # cannot be decoded
]


def _land(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(folder)


def test_decode_append_exactly_once_across_restart(spark, scratch):
    house = wh.Warehouse(f"{scratch}/wh")
    src, bad, ckpt = (f"{scratch}/{n}" for n in ("src", "bad", "ckpt"))

    def run():
        stream.run_until_caught_up(stream.start_decode_append(spark, src, spark.createDataFrame([], SCHEMA).schema, house, bad, ckpt))
        return wh.read_facts(spark, house)

    _land(spark, [line("B", "2024-09-01T00:30:00", rtype="SOD  ")], src)
    assert run().count() == 0
    _land(spark, FIRST, src)
    run()
    assert run().count() == 4
    _land(spark, SECOND, src)
    rows = run()
    assert rows.count() == rows.select("id").distinct().count() == 6
    assert [r.reason for r in spark.read.parquet(bad).collect()] == ["WND"]
    # A reload of the month replaces the streamed rows like any others.
    wh.replace_period(spark, house, spark.createDataFrame(FIRST[:1], SCHEMA), 2024, 9)
    assert sorted(r.date.month for r in wh.read_facts(spark, house).collect()) == [8, 9]


def test_a_batch_that_runs_again_adds_nothing(spark, scratch):
    house = wh.Warehouse(f"{scratch}/wh")
    rows = decode_observations(spark.createDataFrame(FIRST + SECOND[:2], SCHEMA))
    stream.append_once(rows, house, f"{scratch}/batches/0")
    before = wh.read_facts(spark, house).collect()
    # A run that stopped half way has moved one month's file and left the other.
    moved = glob.glob(f"{house.facts}/obs_year=2024/obs_month=8/part-*")[0]
    os.rename(moved, f"{scratch}/batches/0/obs_year=2024/obs_month=8/{os.path.basename(moved)}")
    for _ in range(2):
        stream.append_once(rows, house, f"{scratch}/batches/0")
        assert sorted(wh.read_facts(spark, house).collect()) == sorted(before)
    assert len(before) == 6


def test_mart_stream_starts_without_kept_lines(spark, scratch, sf0001):
    t = Tables(spark, sf0001)
    src, facts, mart, ckpt = (f"{scratch}/{n}" for n in ("src", "facts", "mart", "ckpt"))
    places = clean_locations(t.history)
    station = places.join(t.regions, "state").select("station").orderBy("station").first()[0]

    def run():
        stream.run_until_caught_up(stream.start_pressure_mart(
            spark, src, spark.createDataFrame([], SCHEMA).schema, places, t.regions, facts, mart, ckpt))

    _land(spark, [line(station, "2024-09-01T00:30:00", rtype="SOD  ")], src)
    run()
    _land(spark, [line(station, "2024-09-01T01:00:00")], src)
    run()
    assert {r.station for r in stream.read_streamed_mart(spark, mart).collect()} == {station}


def test_latest_reading_ignores_late_older_lines(spark, scratch):
    schema = spark.createDataFrame([], SCHEMA).schema
    src, table, ckpt = (f"{scratch}/{n}" for n in ("src", "latest", "ckpt"))
    _land(spark, FIRST, src)
    stream.run_until_caught_up(stream.start_latest_station_reading(spark, src, schema, table, ckpt))
    _land(spark, SECOND, src)
    stream.run_until_caught_up(stream.start_latest_station_reading(spark, src, schema, table, ckpt))
    got = {r.station: (r.date, r.slp) for r in spark.read.parquet(table).collect()}
    assert got["A"] == (dt.datetime(2024, 9, 1, 2), 29.97)
    assert got["B"][0] == dt.datetime(2024, 9, 1, 3)


def test_hourly_counts_update_with_late_lines(spark, scratch):
    schema = spark.createDataFrame([], SCHEMA).schema
    src, deltas, ckpt = (f"{scratch}/{n}" for n in ("src", "deltas", "ckpt"))
    _land(spark, FIRST, src)
    stream.run_until_caught_up(stream.start_hourly_report_counts(spark, src, schema, deltas, ckpt))
    _land(spark, [line("A", "2024-09-01T01:40:00", landed=dt.datetime(2024, 12, 1))], src)
    stream.run_until_caught_up(stream.start_hourly_report_counts(spark, src, schema, deltas, ckpt))
    got = {(r.station, r.hour): (r.reports, r.last_landed) for r in stream.hourly_report_counts(spark, deltas).collect()}
    assert got[("A", dt.datetime(2024, 9, 1, 1))] == (3, dt.datetime(2024, 12, 1))
    assert got[("B", dt.datetime(2024, 9, 1, 0))][0] == 1
    assert ("B", dt.datetime(2024, 9, 1, 0, 30)) not in got


def test_streamed_mart_equals_rebuild(spark, scratch):
    from isobar.operators.decode import decode_observations
    from isobar.operators.pressure import pressure_mart

    schema = spark.createDataFrame([], SCHEMA).schema
    loc = spark.createDataFrame([("A", "ALPHA", "IL"), ("B", "BRAVO", "IL")], "station string, station_name string, state string")
    reg = spark.createDataFrame([("IL", "MIDWEST", "EAST", "CST")], "state string, region string, sub_region string, tz_abbreviation string")
    src, facts, mart, ckpt = (f"{scratch}/{n}" for n in ("src", "facts", "mart", "ckpt"))
    rows = [line("A", f"2024-09-01T{h:02d}:00:00", slp=f"{10100 + 7 * h},1") for h in range(0, 12)]
    _land(spark, rows[::2], src)
    stream.run_until_caught_up(stream.start_pressure_mart(spark, src, schema, loc, reg, facts, mart, ckpt))
    _land(spark, rows[1::2], src)  # late lines in between shift every later lag
    stream.run_until_caught_up(stream.start_pressure_mart(spark, src, schema, loc, reg, facts, mart, ckpt))
    want = pressure_mart(decode_observations(spark.read.parquet(src)), loc, reg)
    got = stream.read_streamed_mart(spark, mart)
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.where(F.col("slp_3hr_diff") != 0).count() == 9


def test_unloaded_list_follows_later_loads(spark, scratch):
    listing = "folder string, file_name string, size_bytes long"
    src, sink, ckpt = (f"{scratch}/{n}" for n in ("files", "sink", "ckpt"))
    spark.createDataFrame([("2024", "A.csv", 10), ("2024", "B.csv", 10), ("notes", "C.csv", 10)], listing).write.parquet(src)
    schema = spark.read.parquet(src).schema
    stream.run_until_caught_up(stream.start_unloaded_file_watch(spark, src, schema, sink, ckpt))
    loaded = [("A", dt.datetime(2024, 1, 1)), ("B", dt.datetime(2024, 1, 1))]
    for known, left in ((0, ["A", "B"]), (1, ["B"]), (2, [])):
        facts = spark.createDataFrame(loaded[:known], "station string, date timestamp_ntz")
        rows = stream.unloaded_list(spark, sink, facts).collect()
        assert sorted((r.station, r.unloaded_total) for r in rows) == [(s, len(left)) for s in left]


def test_small_files_come_in_one_batch(spark, scratch):
    """Jobs revisit stored rows with every batch, so many small files must not mean many batches."""
    spark.range(0, 20, 1, 20).write.parquet(f"{scratch}/landed")
    sizes = []
    lines = stream.landed_stream(spark, f"{scratch}/landed", spark.range(1).schema)
    query = lines.writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count()))
    stream.run_until_caught_up([query.option("checkpointLocation", f"{scratch}/progress").trigger(availableNow=True).start()])
    assert sizes == [20]

"""Period replaces: results, idempotence, untouched periods, stale months, failed loads."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from isobar.operators.decode import DECODE_OBSERVATIONS_SQL, FACT_COLUMNS
from isobar.plans import warehouse as wh
from isobar.sources.tables import Tables
from tests.helpers import bag, duck_rows

L = dt.datetime(2025, 1, 15)
NO_ID = [c for c in FACT_COLUMNS if c != "id"]


def _expected_sql(year: int, month: int | None) -> str:
    period = f"year(date) = {year}" + (f" AND month(date) = {month}" if month else "")
    lines = f"(SELECT * FROM station_reports WHERE string_split(file_path, '/')[-2] = '{year}')"
    fresh = DECODE_OBSERVATIONS_SQL.replace("FROM station_reports", f"FROM {lines} AS station_reports")
    cols = ", ".join(NO_ID[:-1])
    return f"""
SELECT {cols}, timestamp FROM obs_warehouse WHERE NOT ({period})
UNION ALL
SELECT {cols}, TIMESTAMP '{L.isoformat(sep=" ")}' AS timestamp FROM ({fresh}) WHERE {period}
"""


@pytest.fixture()
def house(spark, sf001, scratch):
    w = wh.Warehouse(f"{scratch}/wh")
    wh.adopt_fact_table(Tables(spark, sf001).facts, w)
    return w


@pytest.mark.parametrize("month", [None, 9])
def test_replace_equals_statement(spark, sf001, house, month):
    wh.replace_period(spark, house, Tables(spark, sf001).reports, 2024, month, L)
    got = wh.read_facts(spark, house)
    _, want = duck_rows(sf001, _expected_sql(2024, month))
    assert bag(got.select(*NO_ID).collect()) == bag(want)
    assert got.select("id").distinct().count() == got.count()


def test_rerun_changes_nothing_and_other_years_stay(spark, sf001, house):
    reports = Tables(spark, sf001).reports
    before_other = bag(wh.read_facts(spark, house).where(F.year("date") != 2024).collect())
    wh.replace_period(spark, house, reports, 2024, None, L)
    first = bag(wh.read_facts(spark, house).select(*NO_ID).collect())
    wh.replace_period(spark, house, reports, 2024, None, L)
    facts = wh.read_facts(spark, house)
    assert bag(facts.select(*NO_ID).collect()) == first
    assert bag(facts.where(F.year("date") != 2024).collect()) == before_other


def test_months_in_turn_equal_the_year(spark, sf001, scratch):
    t = Tables(spark, sf001)
    a, b = wh.Warehouse(f"{scratch}/a"), wh.Warehouse(f"{scratch}/b")
    wh.adopt_fact_table(t.facts, a)
    wh.adopt_fact_table(t.facts, b)
    wh.replace_period(spark, a, t.reports, 2024, None, L)
    wh.replace_months(spark, b, t.reports, [(2024, m) for m in range(1, 13)], L)
    assert bag(wh.read_facts(spark, a).select(*NO_ID).collect()) == bag(wh.read_facts(spark, b).select(*NO_ID).collect())


RAW = (
    "file_path string, STATION string, DATE string, SOURCE string, REPORT_TYPE string, WND string, CIG string, "
    "VIS string, TMP string, DEW string, SLP string, AA1 string"
)


def _line(date, folder="2024", slp="10132,1", wnd="270,1,N,0046,1"):
    return (f"yearly_files_csv/{folder}/72530094846.csv", "72530094846", date, "7", "FM-15", wnd,
            "22000,1,9,N", "016093,1,9,9", "+0217,1", "-0056,1", slp, None)


def _facts(spark, rows):
    """Made-up earlier loads: one row in each of 2023-09, 2024-08 and 2024-09."""
    data = [
        (i + 1, "72530094846", d, "7", "FM-15", 1.0, 1.0, 1.0, 50.0, 40.0, 30.0, 0.0, dt.datetime(2024, 10, 1))
        for i, d in enumerate(rows)
    ]
    schema = ("id long, station string, date timestamp_ntz, source string, report_type string, wnd double, "
              "cig double, vis double, tmp double, dew double, slp double, prp double, timestamp timestamp_ntz")
    return spark.createDataFrame(data, schema)


START = [dt.datetime(2023, 9, 5), dt.datetime(2024, 8, 5), dt.datetime(2024, 9, 5)]


def test_year_replace_drops_months_without_new_rows(spark, scratch):
    w = wh.Warehouse(f"{scratch}/w")
    wh.adopt_fact_table(_facts(spark, START), w)
    reports = spark.createDataFrame([_line("2024-08-06T00:00:00")], RAW)
    wh.replace_period(spark, w, reports, 2024, None, L)
    dates = sorted(r.date for r in wh.read_facts(spark, w).collect())
    assert dates == [dt.datetime(2023, 9, 5), dt.datetime(2024, 8, 6)]


def test_out_of_year_line_never_touches_other_year(spark, scratch):
    w = wh.Warehouse(f"{scratch}/w")
    wh.adopt_fact_table(_facts(spark, START), w)
    reports = spark.createDataFrame([_line("2024-09-06T00:00:00"), _line("2023-12-31T23:00:00")], RAW)
    wh.replace_period(spark, w, reports, 2024, None, L)
    dates = sorted(r.date for r in wh.read_facts(spark, w).collect())
    assert dates == [dt.datetime(2023, 9, 5), dt.datetime(2024, 9, 6)]


def test_month_replace_keeps_other_months(spark, scratch):
    w = wh.Warehouse(f"{scratch}/w")
    wh.adopt_fact_table(_facts(spark, START), w)
    reports = spark.createDataFrame([_line("2024-09-07T00:00:00"), _line("2024-08-09T00:00:00")], RAW)
    wh.replace_period(spark, w, reports, 2024, 9, L)
    dates = sorted(r.date for r in wh.read_facts(spark, w).collect())
    assert dates == [dt.datetime(2023, 9, 5), dt.datetime(2024, 8, 5), dt.datetime(2024, 9, 7)]


def test_month_replace_reads_and_decodes_each_line_once(spark, scratch):
    w = wh.Warehouse(f"{scratch}/w")
    wh.adopt_fact_table(_facts(spark, START), w)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    lines = [_line(f"2024-09-{day:02d}T00:00:00") for day in range(1, 31)]
    wh.replace_period(spark, w, spark.createDataFrame(lines, RAW).mapInArrow(counted, RAW), 2024, 9, L)
    assert read.value == 30
    assert wh.read_facts(spark, w).where("month(date) = 9 and year(date) = 2024").count() == 30


def test_failed_load_keeps_old_rows(spark, scratch):
    w = wh.Warehouse(f"{scratch}/w")
    wh.adopt_fact_table(_facts(spark, START), w)
    before = bag(wh.read_facts(spark, w).collect())
    reports = spark.createDataFrame([_line("2024-09-07T00:00:00"), _line("2024-09-08T00:00:00", wnd="999")], RAW)
    with pytest.raises(wh.LoadBlockedError):
        wh.replace_period(spark, w, reports, 2024, 9, L)
    assert bag(wh.read_facts(spark, w).collect()) == before


@pytest.mark.parametrize("year,month", [("24", None), ("2024", 13), ("2024", 0)])
def test_bad_arguments_change_nothing(spark, scratch, year, month):
    w = wh.Warehouse(f"{scratch}/w")
    wh.adopt_fact_table(_facts(spark, START), w)
    reports = spark.createDataFrame([_line("2024-09-07T00:00:00")], RAW)
    with pytest.raises(ValueError):
        wh.replace_period(spark, w, reports, year, month, L)
    assert wh.read_facts(spark, w).count() == 3


def test_resume_after_interruption(spark, sf001, scratch):
    """Half-written new rows beside old ones, and old rows partly removed, end like one clean run."""
    t = Tables(spark, sf001)
    clean = wh.Warehouse(f"{scratch}/clean")
    wh.adopt_fact_table(t.facts, clean)
    wh.replace_period(spark, clean, t.reports, 2024, None, L)
    broken = wh.Warehouse(f"{scratch}/broken")
    wh.adopt_fact_table(t.facts.where(~((F.year("date") == 2024) & (F.month("date") <= 3))), broken)
    partial = wh.read_facts(spark, clean, with_partitions=True).where(
        (F.col("obs_year") == 2024) & (F.col("obs_month") >= 6)
    )
    partial.write.mode("append").partitionBy(*wh.PARTITIONS).parquet(broken.facts)
    result = wh.resume_period_replace(spark, broken, t.reports, 2024, None, L)
    assert result["found"] == "mixed"
    assert bag(wh.read_facts(spark, broken).select(*NO_ID).collect()) == bag(
        wh.read_facts(spark, clean).select(*NO_ID).collect()
    )


def test_export_snapshot_is_the_year(spark, sf001, house):
    snap = wh.export_year_snapshot(spark, house, 2024)
    facts = Tables(spark, sf001).facts.where(F.year("date") == 2024)
    assert bag(snap.collect()) == bag(facts.collect())


def test_ingest_year_keeps_eleven_text_columns(spark, sf001, scratch):
    w = wh.Warehouse(f"{scratch}/w")
    raw = wh.ingest_year(spark, w, Tables(spark, sf001).reports, 2024)
    _, want = duck_rows(sf001, """
        SELECT '2024', STATION, DATE, SOURCE, REPORT_TYPE, WND, CIG, VIS, TMP, DEW, SLP, AA1 FROM station_reports
        WHERE string_split(file_path, '/')[-2] = '2024' AND string_split(string_split(file_path, '/')[-1], '.')[2] = 'csv'
    """)
    assert bag(raw.collect()) == bag(want)
    again = wh.ingest_year(spark, w, Tables(spark, sf001).reports, 2023)
    assert again.count() > 0 and wh.read_raw_year(spark, w, 2024).count() == len(want)


def test_catalog_tables_follow_the_folders(spark, sf001, house):
    made = wh.create_tables(spark, house, database="weather_test")
    assert "weather_test.observations" in made
    wh.refresh_catalog(spark, house, "weather_test")
    assert spark.table("weather_test.observations").count() == Tables(spark, sf001).facts.count()
    wh.replace_period(spark, house, Tables(spark, sf001).reports, 2024, 9, L)
    wh.refresh_catalog(spark, house, "weather_test")
    assert spark.table("weather_test.observations").count() == wh.read_facts(spark, house).count()
    spark.sql("DROP DATABASE weather_test CASCADE")


def test_ids_stay_unique_over_many_loads(spark, sf001, house):
    reports = Tables(spark, sf001).reports
    for months in ([(2024, 9)], [(2024, 8), (2024, 9)], [(2023, 1), (2024, 9)]):
        wh.replace_months(spark, house, reports, months, L)
    facts = wh.read_facts(spark, house)
    assert facts.select("id").distinct().count() == facts.count()


def test_undatable_line_goes_to_quarantine_when_blocked_months_are_skipped(spark, scratch):
    w = wh.Warehouse(f"{scratch}/w")
    wh.adopt_fact_table(_facts(spark, START), w)
    reports = spark.createDataFrame([_line("2024-09-07T00:00:00"), _line("2024-13-45T00:00:00")], RAW)
    result = wh.replace_months(spark, w, reports, [(2024, 9)], L, skip_blocked=True)
    assert result["written"] == [(2024, 9)] and result["blocked"] == []
    assert [r.DATE for r in spark.read.parquet(w.quarantine).collect()] == ["2024-13-45T00:00:00"]


def test_ids_stay_unique_after_a_stopped_load(spark, scratch, monkeypatch):
    w = wh.Warehouse(f"{scratch}/w")
    wh.adopt_fact_table(_facts(spark, START), w)
    reports = spark.createDataFrame([_line("2024-08-06T00:00:00"), _line("2024-09-06T00:00:00")], RAW)

    def stop(rows):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(wh, "_clustered", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            wh.replace_period(spark, w, reports, 2024, 8, L)
    # A reservation that stopped half way leaves a folder without its file.
    os.makedirs(f"{w.root}/id_high_water/_temporary/0")
    wh.replace_period(spark, w, reports, 2024, 9, L)
    ids = [r.id for r in wh.read_facts(spark, w).collect()]
    assert len(ids) == len(set(ids)) == 3


def test_raw_year_without_lines_is_empty(spark, sf0001, scratch):
    warehouse = wh.Warehouse(f"{scratch}/raw-wh")
    reports = Tables(spark, sf0001).station_reports
    assert wh.ingest_year(spark, warehouse, reports, 2024).count() > 0
    assert wh.read_raw_year(spark, warehouse, 2019).count() == 0
    assert wh.ingest_year(spark, warehouse, reports.limit(0), 2024).count() == 0


def _failing(spark, rows):
    """Rows whose computation stops part way."""
    return rows.withColumn(rows.columns[0], F.when(F.rand() >= 0, F.raise_error(F.lit("source lost"))).otherwise(F.col(rows.columns[0])))


def test_a_failed_source_leaves_the_old_dimension_and_raw_year(spark, sf0001, scratch):
    w = wh.Warehouse(f"{scratch}/w")
    t = Tables(spark, sf0001)
    zones = t.zones.select("abbreviation", "time_zone_name")
    wh.replace_dimension(spark, w, "time_zones", zones, L)
    wh.ingest_year(spark, w, t.reports, 2024)
    before = bag(wh.read_dimension(spark, w, "time_zones").collect()), wh.read_raw_year(spark, w, 2024).count()
    with pytest.raises(Exception, match="source lost"):
        wh.replace_dimension(spark, w, "time_zones", _failing(spark, zones), L)
    with pytest.raises(Exception, match="source lost"):
        wh.ingest_year(spark, w, t.reports.withColumn("WND", F.raise_error(F.lit("source lost")).cast("string")), 2024)
    assert before == (bag(wh.read_dimension(spark, w, "time_zones").collect()), wh.read_raw_year(spark, w, 2024).count())
    assert before[0] and before[1]
    wh.replace_dimension(spark, w, "time_zones", zones.limit(2), L)
    assert wh.read_dimension(spark, w, "time_zones").count() == 2

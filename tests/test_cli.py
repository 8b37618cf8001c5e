"""The command-line runners."""

from __future__ import annotations

from pathlib import Path

from isobar.__main__ import _value, available_jobs, main
from isobar.plans import refresh, warehouse


def test_job_runner_writes_the_result(spark, sf0001, scratch, capsys):
    assert main(["--list"]) == 0
    assert "build_pressure_mart" in capsys.readouterr().out
    assert main(["station_daily_pressure", "--data", sf0001, "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() == available_jobs()["station_daily_pressure"](spark, sf0001).count()
    assert main(["no_such_job", "--data", sf0001, "--out", f"{scratch}/x"]) == 2


def test_refresh_rejects_bad_arguments_before_any_work(scratch):
    assert refresh.main(["--data", "unused", "--warehouse", f"{scratch}/wh", "--year", "24"]) == 2
    assert refresh.main(["--data", "unused", "--warehouse", f"{scratch}/wh", "--year", "2024", "--month", "13"]) == 2


def test_refresh_from_station_files(spark, scratch):
    """Made-up readings in three file layouts become fact rows; each value comes from the column its header names."""
    year = Path(scratch) / "landing" / "2024"
    year.mkdir(parents=True)
    groups = '"270,1,N,0046,1","22000,5,9,N","016093,5,9,5","+0100,1","+0050,1"'
    (year / "01001099999.csv").write_text(
        "STATION,DATE,SOURCE,REPORT_TYPE,WND,CIG,VIS,TMP,DEW,SLP,AA1\n"
        f'01001099999,2024-01-01T00:00:00,7,FM-15,{groups},"10100,1","01,0010,9,5"\n'
    )
    (year / "01002099999.csv").write_text(
        '"SLP","STATION","DATE","SOURCE","REPORT_TYPE","WND","CIG","VIS","TMP","DEW"\n'
        f'"10200,1","01002099999","2024-02-01T00:00:00","7","FM-12",{groups}\n'
    )
    (year / "01003099999.csv").write_text(
        "DATE,STATION,REPORT_TYPE,REM,SLP,WND,CIG,VIS,TMP,DEW,SOURCE\n"
        f'2024-03-01T00:00:00,01003099999,FM-15,"calm, ""clear""","10300,1",{groups},7\n'
    )
    (year / "01004099999.csv").write_text("")
    house = warehouse.Warehouse(f"{scratch}/wh")
    lines, files = refresh.landed_year(spark, f"{scratch}/landing", 2024)
    assert lines.count() == 3 and files.count() == 4
    result = refresh.refresh_period(spark, house, lines, files, 2024)
    assert result["written"] == [(2024, 1), (2024, 2), (2024, 3)]
    assert [(c["files"], c["expected"], c["loaded"], c["ok"]) for c in result["checksum"]] == [(4, 3, 3, True)]
    rows = {r.station: r for r in warehouse.read_facts(spark, house).collect()}
    assert sorted(rows) == ["01001099999", "01002099999", "01003099999"]
    assert rows["01001099999"].slp < rows["01002099999"].slp < rows["01003099999"].slp
    assert len({(r.wnd, r.cig, r.vis, r.tmp, r.dew) for r in rows.values()}) == 1


def test_parameters_keep_their_declared_kind(spark, sf0001, scratch):
    key = spark.read.parquet(f"{sf0001}/obs_warehouse.parquet").where("station LIKE '0%'").first().station
    assert main(["build_pressure_mart", "--data", sf0001, "--out", f"{scratch}/mart", "--param", f"stations={key},99999999999"]) == 0
    found = {r.station for r in spark.read.parquet(f"{scratch}/mart").select("station").distinct().collect()}
    assert found <= {key}
    assert _value(key, "str | None") == key
    assert _value(f"{key},2", "list[str] | None") == [key, "2"]
    assert _value("2024", "") == 2024

"""File round trips: the landing listing, the file checksum, delimited lookups and mixed CSV headers.

Every file here is made up for the test.
"""

from __future__ import annotations

import pytest

import os
from isobar.sources.landing import file_record_counts, landed_listing
from isobar.sources.station_csv import read_station_csv


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_listing_and_checksum(spark, scratch):
    root = f"{scratch}/yearly_files_csv"
    _write(f"{root}/2024/A.csv", '"STATION","REPORT_TYPE"\n"A","FM-15"\n"A","FM-12"\n"A","SOD  "\n')
    _write(f"{root}/2024/B.csv", "")
    _write(f"{root}/2024/C.csv", '"STATION","REPORT_TYPE","REM"\n"C","FM-16","AFTER FM-15"\n"C","FM-15",""\n"C","FM-15 ",""\n')
    _write(f"{root}/2024/README.txt", "notes FM-15\n")
    _write(f"{root}/2023/A.csv", '"STATION"\n"A"\n')
    listing = {r.file_path: r for r in landed_listing(spark, root).collect()}
    assert set(listing) == {
        "yearly_files_csv/2024/A.csv", "yearly_files_csv/2024/B.csv", "yearly_files_csv/2024/C.csv",
        "yearly_files_csv/2024/README.txt", "yearly_files_csv/2023/A.csv",
    }
    assert listing["yearly_files_csv/2024/B.csv"].size_bytes == 0
    assert listing["yearly_files_csv/2024/A.csv"].folder == "2024"
    got = [tuple(r) for r in file_record_counts(spark, f"{root}/2024").orderBy("file_name").collect()]
    assert got == [("A.csv", 2, 2), ("B.csv", 0, 2), ("C.csv", 3, 5)]


def test_station_csv_matched_by_name(spark, scratch):
    root = f"{scratch}/2024"
    _write(f"{root}/A.csv", 'STATION,DATE,SOURCE,REPORT_TYPE,WND,CIG,VIS,TMP,DEW,SLP,AA1\n'
                            'A,2024-01-01T00:00:00,7,FM-15,"1,1,N,0010,1","1,1","1,1","+0010,1","+0010,1","10100,1","01,0002,9,5"\n')
    _write(f"{root}/B.csv", '"AA1","SLP","STATION","DATE","SOURCE","REPORT_TYPE","WND","CIG","VIS","TMP","DEW"\n'
                            '"01,0003,9,5","10200,1","B","2024-01-02T00:00:00","7","FM-12","1,1,N,0020,1","2,1","2,1","+0020,1","+0020,1"\n')
    _write(f"{root}/C.csv", 'DATE,STATION,REPORT_TYPE,SLP,TMP,DEW,SOURCE,WND,VIS,CIG\n'
                            '2024-01-03T00:00:00,C,SOD  ,"10300,1","+0030,1","+0030,1",7,"1,1,N,0030,1","3,1","3,1"\n')
    rows = {r.STATION: r for r in read_station_csv(spark, root).collect()}
    assert rows["A"].AA1 == "01,0002,9,5" and rows["A"].SLP == "10100,1"
    assert rows["B"].AA1 == "01,0003,9,5" and rows["B"].SLP == "10200,1" and rows["B"].CIG == "2,1"
    assert rows["C"].AA1 is None and rows["C"].REPORT_TYPE == "SOD  " and rows["C"].CIG == "3,1"


def test_station_file_without_known_header_is_named(spark, scratch):
    _write(f"{scratch}/2024/A.csv", "STATION,DATE\nA,2024-01-01T00:00:00\n")
    assert [r.STATION for r in read_station_csv(spark, f"{scratch}/2024").collect()] == ["A"]
    _write(f"{scratch}/2024/B.csv", "B,2024-01-01T00:00:00\n")
    with pytest.raises(ValueError, match="B.csv"):
        read_station_csv(spark, f"{scratch}/2024")

"""Queries without a SQL statement, checked against plain-Python versions on small made-up readings."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from isobar.operators import decode, pressure
from isobar.operators.enrich import plausible_rows

H = dt.timedelta(hours=1)
FACT_SCHEMA = ("id long, station string, date timestamp_ntz, source string, report_type string, wnd double, "
               "cig double, vis double, tmp double, dew double, slp double, prp double, timestamp timestamp_ntz")


def r2(x: Decimal | float) -> float:
    return float(Decimal(str(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def _readings(seed=3):
    """Made-up fact rows: irregular times, equal times, gaps, implausible values and other report types."""
    rnd = random.Random(seed)
    rows = []
    rid = 0
    for st in ("S1", "S2", "S3"):
        t = dt.datetime(2023, 12, 31, 20, 5)
        for _ in range(160):
            t += rnd.choice([dt.timedelta(minutes=m) for m in (0, 20, 51, 60, 60, 60, 120, 400)])
            rid += 1
            slp = rnd.choice([round(29.5 + rnd.random(), 2)] * 8 + [295.3, 35.0, 20.0])
            prp = rnd.choice([0.0] * 5 + [0.02, 0.31, 39.37, 10.0])
            rtype = rnd.choice(["FM-15"] * 9 + ["FM-12"])
            rows.append((rid, st, t, "7", rtype, 5.0, 10.0, 10.0, 50.0, 40.0, slp, prp, dt.datetime(2024, 2, 1)))
    return rows


@pytest.fixture(scope="module")
def facts(spark):
    return spark.createDataFrame(_readings(), FACT_SCHEMA)


def _plausible(rows):
    return [r for r in rows if r[4] == "FM-15" and 20 <= r[10] <= 35 and r[11] <= 10]


def test_time_based_change(facts):
    rows = _plausible(_readings())
    want = {}
    for r in rows:
        out = []
        for h in (3, 6, 24):
            lo, hi = r[2] - 2 * h * H, r[2] - h * H
            cands = [c for c in rows if c[1] == r[1] and lo <= c[2] <= hi]
            if not cands:
                out.append(None)
                continue
            best = max(c[2] for c in cands)
            s = min(c[10] for c in cands if c[2] == best)
            out.append(r2(Decimal(str(r[10])) - Decimal(str(s))))
        want[r[0]] = tuple(out)
    got = {x.id: (x.chg_3, x.chg_6, x.chg_24) for x in pressure.time_based_change(facts, block_rows=40).collect()}
    assert got == want
    plain = {x.id: (x.chg_3, x.chg_6, x.chg_24) for x in pressure.time_based_change(facts).collect()}
    assert plain == want


def _hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


def test_hourly_resample(facts):
    rows = _plausible(_readings())
    want = {}
    for st in {r[1] for r in rows}:
        mine = [r for r in rows if r[1] == st]
        h, last = _hour(min(r[2] for r in mine)), _hour(max(r[2] for r in mine))
        while h <= last:
            cands = [r for r in mine if h - 3 * H <= r[2] < h + H]
            if cands:
                best = max(r[2] for r in cands)
                s = min(r[10] for r in cands if r[2] == best)
                want[(st, h)] = (s, int((h + H - best).total_seconds() // 60))
            else:
                want[(st, h)] = (None, None)
            h += H
    got = {(x.station, x.hour): (x.slp, x.age_minutes) for x in pressure.hourly_resampled_pressure(facts).collect()}
    assert got == want


def test_gap_fill(facts):
    rows = _plausible(_readings())
    want = {}
    for st in {r[1] for r in rows}:
        mine = [r for r in rows if r[1] == st]
        h, last = _hour(min(r[2] for r in mine)), _hour(max(r[2] for r in mine))
        hours, vals = [], []
        while h <= last:
            cands = [r for r in mine if h <= r[2] < h + H]
            if cands:
                best = max(r[2] for r in cands)
                vals.append(min(r[10] for r in cands if r[2] == best))
            else:
                vals.append(None)
            hours.append(h)
            h += H
        i = 0
        while i < len(vals):
            if vals[i] is not None:
                want[(st, hours[i])] = (vals[i], False)
                i += 1
                continue
            j = i
            while j < len(vals) and vals[j] is None:
                j += 1
            n = j - i
            for k in range(i, j):
                if i > 0 and j < len(vals) and n <= 6:
                    a, b = vals[i - 1], vals[j]
                    want[(st, hours[k])] = (r2(a + (b - a) * (k - i + 1) / (n + 1)), True)
                else:
                    want[(st, hours[k])] = (None, False)
            i = j
    got = {(x.station, x.hour): (x.slp, x.filled) for x in pressure.gap_filled_hourly_pressure(facts).collect()}
    assert got == want


def test_fall_episodes(facts):
    rows = sorted(_plausible(_readings()), key=lambda r: (r[1], r[2], r[10], r[0]))
    want = set()
    for st in {r[1] for r in rows}:
        mine = [r for r in rows if r[1] == st]
        i = 1
        while i < len(mine):
            def falls(j):
                return mine[j][10] < mine[j - 1][10] and mine[j][2] - mine[j - 1][2] <= 3 * H
            if falls(i):
                j = i
                while j + 1 < len(mine) and falls(j + 1):
                    j += 1
                start, end = mine[i - 1], mine[j]
                drop = r2(Decimal(str(start[10])) - Decimal(str(end[10])))
                if drop >= 0.10:
                    want.add((st, start[2], end[2], j - i + 1, drop))
                i = j + 1
            else:
                i += 1
    for block_rows in (10_000_000, 30):
        got = {tuple(x) for x in pressure.pressure_fall_episodes(facts, block_rows=block_rows).collect()}
        assert got == want


def test_lag_features_skip_missing_history(facts):
    feats = pressure.lag_features(facts).collect()
    assert len(feats) == plausible_rows(facts).count()
    firsts = [f for f in feats if f.d3 is None]
    assert len(firsts) == 3 * 3


def test_fact_row_ids(spark):
    raw = spark.createDataFrame(
        [
            ("f", "S", "2024-01-01T00:00:00", "7", "FM-15", "1,1,N,0010,1", "1,1", "1,1", "+0010,1", "+0010,1", "10100,1", None),
            ("f", "S", "2024-01-01T00:00:00", "7", "FM-15", "1,1,N,0010,1", "1,1", "1,1", "+0010,1", "+0010,1", "10100,1", None),
            ("f", "S", "2024-01-01T00:00:00", "4", "FM-15", "1,1,N,0010,1", "1,1", "1,1", "+0010,1", "+0010,1", "10100,1", None),
            ("f", "S", "2024-01-01T00:00:00", "7", "FM-12", "1,1,N,0010,1", "1,1", "1,1", "+0010,1", "+0010,1", "10100,1", None),
            ("f", "T", "2024-01-01T00:00:00", "7", "FM-15", "1,1,N,0010,1", "1,1", "1,1", "+0010,1", "+0010,1", "10100,1", None),
        ],
        "file_path string, STATION string, DATE string, SOURCE string, REPORT_TYPE string, WND string, CIG string, "
        "VIS string, TMP string, DEW string, SLP string, AA1 string",
    )
    obs = decode.decode_observations(raw)
    ids = decode.with_fact_row_ids(obs, chunk=1).collect()
    assert sorted(r.row_id for r in ids) == [
        "S|2024-01-01T00:00:00|1", "S|2024-01-01T00:00:00|2", "S|2024-01-01T00:00:00|3",
        "S|2024-01-01T00:00:00|4", "T|2024-01-01T00:00:00|1",
    ]
    by_ord = {r.ordinal: (r.report_type) for r in ids if r.station == "S"}
    assert by_ord[1] == "FM-12"


def test_mart_single_station_day(spark):
    """One made-up station day: filters before the window, inclusive bounds, row-based lags."""
    slps = [30.01, 29.99, 295.3, 29.95, 29.94, 29.92, 29.90, 29.88, 35.00, 20.00]
    types = ["FM-15"] * 4 + ["FM-12"] + ["FM-15"] * 5
    prps = [0, 0, 0, 0, 0, 0, 39.37, 10, 0, 0]
    day = dt.datetime(2024, 9, 1)
    facts = spark.createDataFrame(
        [(i, "72530094846", day + i * H, "7", types[i], 1.0, 1.0, 1.0, 1.0, 1.0, slps[i], float(prps[i]), day)
         for i in range(10)],
        FACT_SCHEMA,
    )
    loc = spark.createDataFrame([("72530094846", "ALPHA", "IL")], "station string, station_name string, state string")
    reg = spark.createDataFrame([("IL", "MIDWEST", "EAST NORTH CENTRAL", "CST")],
                                "state string, region string, sub_region string, tz_abbreviation string")
    got = {r.rdg_hour: (r.slp_3hr_diff, r.slp_6hr_diff, r.slp_24hr_diff)
           for r in pressure.pressure_mart(facts, loc, reg).collect()}
    assert got == {
        0: (0.0, 0.0, 0.0), 1: (0.0, 0.0, 0.0), 3: (0.0, 0.0, 0.0), 5: (-0.09, 0.0, 0.0),
        7: (-0.11, 0.0, 0.0), 8: (5.05, 0.0, 0.0), 9: (-9.92, -10.01, 0.0),
    }


def test_quantiles_within_rank_error(spark, sf001):
    from isobar.operators.dimensions import clean_locations
    from isobar.sources.tables import Tables

    t = Tables(spark, sf001)
    mart = pressure.pressure_mart(t.facts, clean_locations(t.history), t.regions)
    got = pressure.pressure_change_quantiles(mart).collect()
    values = {}
    for r in mart.select("region", "slp_24hr_diff").collect():
        values.setdefault(r.region, []).append(r.slp_24hr_diff)
    for r in got:
        v = sorted(values[r.region])
        n = len(v)
        assert r.readings == n
        import math

        exact = max(1, math.ceil(r.q * n))
        ranks = [i + 1 for i, x in enumerate(v) if x == r.value]
        assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * n)


def test_distinct_and_heavy_hitters(spark, sf001):
    from isobar.operators import climate
    from isobar.sources.tables import Tables

    reports = Tables(spark, sf001).reports
    exact = {(r.day, r.report_type): r.n for r in reports.groupBy(
        F.substring("DATE", 1, 10).alias("day"), F.col("REPORT_TYPE").alias("report_type")
    ).agg(F.count_distinct("STATION").alias("n")).collect()}
    for r in climate.approx_distinct_stations_per_day(reports).collect():
        assert abs(r.stations - exact[(r.day, r.report_type)]) <= 0.05 * exact[(r.day, r.report_type)] + 1
    n = reports.count()
    counts = {r.STATION: r["count"] for r in reports.groupBy("STATION").count().collect()}
    hitters = {r.station: r.lines for r in climate.heavy_hitter_stations(reports).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(hitters)
    assert all(counts[s] >= 0.009 * n and abs(c - counts[s]) <= 0.001 * n for s, c in hitters.items())


def test_first_loads_with_hot_group(spark):
    """A group of many made-up copies goes through the broadcast path and gives the same rows."""
    from isobar.operators.facts import first_loads

    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(40):
        rows.append((i, "S", base, "7", "FM-15", 1.0, 1.0, 1.0, 1.0, 1.0, 30.0, 0.0,
                     dt.datetime(2024, 2, 1) if i < 30 else dt.datetime(2024, 3, 1)))
    rows.append((100, "T", base, "7", "FM-15", 1.0, 1.0, 1.0, 1.0, 1.0, None, 0.0, dt.datetime(2024, 3, 1)))
    rows.append((101, "T", base, "7", "FM-15", 1.0, 1.0, 1.0, 1.0, 1.0, None, 0.0, dt.datetime(2024, 2, 1)))
    df = spark.createDataFrame(rows, FACT_SCHEMA)
    want = set(range(30)) | {101}
    assert {r.id for r in first_loads(df, hot_rows=10).collect()} == want
    assert {r.id for r in first_loads(df).collect()} == want

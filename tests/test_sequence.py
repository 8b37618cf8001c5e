"""The balanced sequence operators equal plain per-station windows, including when a station is cut into blocks."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from isobar.operators.sequence import global_row_number, ordered_fill, ordered_lags


def _rows(seed: int = 7):
    """A hot station with many readings (some at equal times), a few small stations and a NULL time."""
    rnd = random.Random(seed)
    out = []
    start = dt.datetime(2019, 12, 30)
    rid = 0
    for i in range(900):
        t = start + dt.timedelta(minutes=37 * i + rnd.choice([0, 0, 5]))
        for _ in range(rnd.choice([1, 1, 1, 2])):
            rid += 1
            out.append((rid, "HOT", t, round(29.0 + rnd.random(), 2)))
    for s in ("A", "B", "C"):
        for i in range(rnd.randint(1, 40)):
            rid += 1
            out.append((rid, s, start + dt.timedelta(hours=3 * i), round(29.0 + rnd.random(), 2)))
    rid += 1
    out.append((rid, "A", None, 30.0))
    return out


@pytest.fixture(scope="module")
def seq(spark):
    return spark.createDataFrame(_rows(), "id long, station string, date timestamp_ntz, slp double")


@pytest.mark.parametrize("block_rows", [10_000_000, 50, 7])
def test_lags_match_plain_window(seq, block_rows):
    w = Window.partitionBy("station").orderBy("date", "slp", "id")
    want = seq.select("id", *[F.lag("slp", k).over(w).alias(f"slp_lag{k}") for k in (1, 3, 24)])
    got = ordered_lags(seq, "station", ["date", "slp", "id"], ["slp"], [1, 3, 24], block_rows)
    assert sorted(got.select("id", "slp_lag1", "slp_lag3", "slp_lag24").collect()) == sorted(want.collect())


@pytest.mark.parametrize("block_rows", [10_000_000, 13])
def test_global_row_number(seq, block_rows):
    w = Window.partitionBy("station").orderBy("date", "slp", "id")
    want = seq.select("id", F.row_number().over(w).cast("long").alias("n"))
    got = global_row_number(seq, "station", ["date", "slp", "id"], "n", block_rows).select("id", "n")
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("forward", [True, False])
@pytest.mark.parametrize("block_rows", [10_000_000, 11])
def test_fill_matches_plain_window(seq, forward, block_rows):
    sparse = seq.withColumn("v", F.when(F.col("id") % 17 == 0, F.col("slp")))
    order = [F.col("date"), F.col("slp"), F.col("id")]
    if not forward:
        order = [c.desc() for c in order]
    w = Window.partitionBy("station").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = sparse.select("id", F.last("v", ignorenulls=True).over(w).alias("f"))
    got = ordered_fill(sparse, "station", ["date", "slp", "id"], "v", "f", forward, block_rows).select("id", "f")
    assert sorted(got.collect()) == sorted(want.collect())


def test_blocked_plan_has_no_single_station_partition(seq):
    got = ordered_lags(seq, "station", ["date", "slp", "id"], ["slp"], [3], 50)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "_seq_blk" in plan


def test_mart_and_gaps_with_hot_station_blocks_match_plain(spark, sf001):
    """On the landed tables, cutting busy stations into small blocks changes no result."""
    from collections import Counter

    from isobar.operators import dimensions, pressure, quality
    from isobar.sources.tables import Tables

    t = Tables(spark, sf001)
    loc = dimensions.clean_locations(t.history)
    plain = Counter(pressure.pressure_mart(t.facts, loc, t.regions).collect())
    split = Counter(pressure.pressure_mart(t.facts, loc, t.regions, block_rows=300).collect())
    assert plain == split
    assert Counter(quality.station_outage_gaps(t.reports).collect()) == Counter(
        quality.station_outage_gaps(t.reports, block_rows=250).collect()
    )
    assert Counter(pressure.time_based_change(t.facts).collect()) == Counter(
        pressure.time_based_change(t.facts, block_rows=400).collect()
    )

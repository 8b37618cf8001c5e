"""Fact-table maintenance transformations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.operators.decode import OBSERVATION_COLUMNS


def first_loads(facts: DataFrame, hot_rows: int = 1_000_000) -> DataFrame:
    """Rows kept when removing rerun duplicates: the earliest load of each group of equal rows.

    Rows equal in every column except ``id`` and ``timestamp`` (NULLs equal)
    form a group; rows loaded at the group's earliest timestamp stay, later
    loads go.

    The earliest timestamp per group is a partial aggregation (one combined
    row per group per task).  Joining it back on the group columns would send
    every copy of a group to one task, so groups above ``hot_rows`` copies
    (at most ``rows / hot_rows`` of them, a bounded list) are broadcast to the
    rows instead; only the other groups take the shuffle join.
    """
    cols = list(OBSERVATION_COLUMNS)
    groups = facts.groupBy(*cols).agg(F.min("timestamp").alias("_first"), F.count(F.lit(1)).alias("_n"))
    renamed = [F.col(c).alias(f"_g_{c}") for c in cols]
    cond = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in cols]
    hot = groups.where(F.col("_n") > hot_rows).select(*renamed, F.col("_first").alias("_hot_first"))
    cold = groups.where(F.col("_n") <= hot_rows).select(*renamed, "_first")
    marked = facts.join(F.broadcast(hot), cond, "left").drop(*[f"_g_{c}" for c in cols])
    hot_kept = marked.where(F.col("_hot_first").isNotNull() & (F.col("timestamp") == F.col("_hot_first")))
    rest = marked.where(F.col("_hot_first").isNull()).drop("_hot_first")
    cold_kept = rest.join(cold, cond, "inner").where(F.col("timestamp") == F.col("_first"))
    return hot_kept.select(*facts.columns).unionByName(cold_kept.select(*facts.columns))


FIRST_LOADS_SQL = """
SELECT * FROM obs_warehouse o
WHERE o.timestamp = (SELECT min(p.timestamp) FROM obs_warehouse p
                     WHERE p.station IS NOT DISTINCT FROM o.station AND p.date IS NOT DISTINCT FROM o.date
                       AND p.source IS NOT DISTINCT FROM o.source AND p.report_type IS NOT DISTINCT FROM o.report_type
                       AND p.wnd IS NOT DISTINCT FROM o.wnd AND p.cig IS NOT DISTINCT FROM o.cig
                       AND p.vis IS NOT DISTINCT FROM o.vis AND p.tmp IS NOT DISTINCT FROM o.tmp
                       AND p.dew IS NOT DISTINCT FROM o.dew AND p.slp IS NOT DISTINCT FROM o.slp
                       AND p.prp IS NOT DISTINCT FROM o.prp)
"""


def period_slice(facts: DataFrame, year: int, month: int | None = None) -> DataFrame:
    """One year, or one month of a year, of the fact table by observation date.

    Written as a half-open range on ``date`` so the bounds reach the Parquet
    scan as pushed filters (``year(date) = y`` would not).
    """
    import datetime as dt

    from isobar.functions.times import ntz_literal

    start = dt.datetime(year, month or 1, 1)
    if month:
        end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    else:
        end = dt.datetime(year + 1, 1, 1)
    return facts.where(
        (F.col("date") >= ntz_literal(start)) & (F.col("date") < ntz_literal(end))
    )


PERIOD_SLICE_SQL = """
SELECT id, station, date, report_type, slp, timestamp FROM obs_warehouse WHERE year(date) = 2024 AND month(date) = 9
"""

EXPORT_YEAR_SNAPSHOT_SQL = "SELECT * FROM obs_warehouse WHERE year(date) = 2024"

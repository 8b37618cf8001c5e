"""Decoding of raw station lines into typed observations in US units.

The warehouse loads two report types: ``FM-15`` (hourly) and ``FM-12``
(synoptic).  The type is compared exactly, so ``'FM-15 '`` (trailing blank) and
``'SOD  '`` are not loaded.  Decoding is one projection of native expressions,
so it runs inside whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from isobar.functions.packed import number, packed_part, packed_text, precipitation_depth
from isobar.functions.times import format_obs_time, parse_obs_time
from isobar.functions.units import (
    meters_to_miles,
    tenths_c_to_fahrenheit,
    tenths_hpa_to_inhg,
    tenths_mm_to_inches,
    tenths_mps_to_mph,
)

# Report types the warehouse loads: hourly and synoptic reports.
KEPT_REPORT_TYPES = ("FM-12", "FM-15")

RAW_COLUMNS = ("STATION", "DATE", "SOURCE", "REPORT_TYPE", "WND", "CIG", "VIS", "TMP", "DEW", "SLP", "AA1")

MEASURES = ("wnd", "cig", "vis", "tmp", "dew", "slp", "prp")
OBSERVATION_COLUMNS = ("station", "date", "source", "report_type") + MEASURES
FACT_COLUMNS = ("id",) + OBSERVATION_COLUMNS + ("timestamp",)

# Required packed parts, in the order validation reports them: (field, part index).
REQUIRED_PARTS = (("WND", 3), ("CIG", 0), ("VIS", 0), ("TMP", 0), ("DEW", 0), ("SLP", 0))


def is_kept_type(report_type: str | Column = "REPORT_TYPE") -> Column:
    c = F.col(report_type) if isinstance(report_type, str) else report_type
    return c.isin(*KEPT_REPORT_TYPES)


def kept_report_types(reports: DataFrame) -> DataFrame:
    """Raw lines of the loaded report types, all columns unchanged, repeats kept."""
    return reports.where(is_kept_type("REPORT_TYPE"))


def observation_columns() -> list[Column]:
    """The decode projection from the raw text columns to the observation columns."""
    return [
        F.col("STATION").alias("station"),
        parse_obs_time("DATE").alias("date"),
        F.col("SOURCE").alias("source"),
        F.col("REPORT_TYPE").alias("report_type"),
        tenths_mps_to_mph(packed_part("WND", 3)).alias("wnd"),
        meters_to_miles(packed_part("CIG", 0)).alias("cig"),
        meters_to_miles(packed_part("VIS", 0)).alias("vis"),
        tenths_c_to_fahrenheit(packed_part("TMP", 0)).alias("tmp"),
        tenths_c_to_fahrenheit(packed_part("DEW", 0)).alias("dew"),
        tenths_hpa_to_inhg(packed_part("SLP", 0)).alias("slp"),
        tenths_mm_to_inches(precipitation_depth("AA1")).alias("prp"),
    ]


def decode_observations(reports: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Kept raw lines decoded into the observation columns.

    Missing-value codes convert as data (wind 9999 gives 2236.72, temperature
    +9999 gives 1831.82, pressure 99999 gives 295.3, depth 9999 gives 39.37);
    the plausibility filter of the analyses removes them.  A required part that
    does not parse gives NULL here; :func:`bad_lines` reports such lines and the
    loads refuse to run while any exist.  ``keep`` names extra raw columns to
    carry along (for example ``file_path`` or ``landed_at``).
    """
    extra = [F.col(c) for c in keep]
    return kept_report_types(reports).select(*observation_columns(), *extra)


def is_undecoded() -> Column:
    """Whether a decoded row comes from a line that :func:`bad_line_reason` reports: its time or a measure is missing."""
    return reduce(or_, [F.col(c).isNull() for c in ("date", *MEASURES)])


def bad_line_reason() -> Column:
    """The first failing field of a kept line, or NULL when it decodes cleanly."""
    checks: list[tuple[str, Column]] = [("DATE", parse_obs_time("DATE").isNull())]
    for field, index in REQUIRED_PARTS:
        checks.append((field, packed_part(field, index).isNull()))
    depth = packed_text("AA1", 1)
    checks.append(("AA1", depth.isNotNull() & number(depth).isNull()))
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


def bad_lines(reports: DataFrame) -> DataFrame:
    """Kept-type lines whose required packed fields cannot be decoded.

    One row per bad line (repeats kept) with ``file_path, STATION, DATE`` and
    ``reason``, the first failing field in the order DATE, WND, CIG, VIS, TMP,
    DEW, SLP, AA1.  Lines of other report types are never reported.
    """
    return (
        kept_report_types(reports)
        .select("file_path", "STATION", "DATE", bad_line_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def with_fact_row_ids(observations: DataFrame, chunk: int = 1_000_000) -> DataFrame:
    """A deterministic identifier for each decoded row, independent of load history.

    ``ordinal`` numbers the rows of one station and time 1, 2, ... ordered by
    report type, source and then the measurements; fully equal rows take
    consecutive ordinals.  ``row_id = station|yyyy-MM-ddTHH:mm:ss|ordinal``.

    Equal rows are first collapsed with their multiplicity (a partial
    aggregation, so a hot group of copies never lands in one task), the few
    distinct versions of a station-time get their starting ordinal from a
    window, and each version is expanded back to its multiplicity in chunks
    spread over the cluster.
    """
    cols = list(OBSERVATION_COLUMNS)
    versions = observations.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col("report_type"), F.col("source")] + [F.col(m).asc_nulls_first() for m in MEASURES]
    w = Window.partitionBy("station", "date").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    versions = versions.withColumn("_start", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # Versions with few copies expand where they are; only versions above one
    # chunk are cut into chunks and spread over the cluster before expanding.
    small = versions.where(F.col("_n") <= chunk).withColumn("_chunk", F.lit(0).cast("long"))
    big = versions.where(F.col("_n") > chunk).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / chunk).cast("long")))
    ).repartition("station", "date", "_chunk")
    chunks = small.unionByName(big)
    first = F.col("_start") + F.col("_chunk") * chunk + 1
    last = F.least(F.col("_start") + F.col("_n"), first + (chunk - 1))
    rows = chunks.withColumn("ordinal", F.explode(F.sequence(first, last))).withColumn(
        "ordinal", F.col("ordinal").cast("int")
    )
    row_id = F.concat_ws(
        "|", F.col("station"), format_obs_time("date"), F.col("ordinal").cast("string")
    )
    return rows.select(row_id.alias("row_id"), *[F.col(c) for c in cols], "ordinal")


KEPT_REPORT_TYPES_SQL = """
SELECT file_path, STATION, DATE, SOURCE, REPORT_TYPE, WND, CIG, VIS, TMP, DEW, SLP, AA1
FROM station_reports
WHERE REPORT_TYPE IN ('FM-12', 'FM-15')
"""

# Decoded observations: the same conversions written for DuckDB.
DECODE_OBSERVATIONS_SQL = """
SELECT STATION AS station,
       CAST(strptime(DATE, '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS date,
       SOURCE AS source,
       REPORT_TYPE AS report_type,
       round(TRY_CAST(string_split(WND, ',')[4] AS DOUBLE) / 10 * 2.23694::DOUBLE, 2) AS wnd,
       round(TRY_CAST(string_split(CIG, ',')[1] AS DOUBLE) * 0.000621371::DOUBLE, 2) AS cig,
       round(TRY_CAST(string_split(VIS, ',')[1] AS DOUBLE) * 0.000621371::DOUBLE, 2) AS vis,
       round(TRY_CAST(string_split(TMP, ',')[1] AS DOUBLE) / 10 * 1.8::DOUBLE + 32, 2) AS tmp,
       round(TRY_CAST(string_split(DEW, ',')[1] AS DOUBLE) / 10 * 1.8::DOUBLE + 32, 2) AS dew,
       round(TRY_CAST(string_split(SLP, ',')[1] AS DOUBLE) / 10 * 0.02953::DOUBLE, 2) AS slp,
       CASE WHEN AA1 IS NULL OR len(string_split(AA1, ',')) < 2 THEN 0.0::DOUBLE
            ELSE round(TRY_CAST(string_split(AA1, ',')[2] AS DOUBLE) / 10 * 0.0393701::DOUBLE, 2) END AS prp
FROM station_reports
WHERE REPORT_TYPE IN ('FM-12', 'FM-15')
"""

# Bad kept lines for DuckDB: the first field that fails to decode.
BAD_LINES_SQL = """
WITH k AS (
  SELECT file_path, STATION, DATE,
         try_strptime(DATE, '%Y-%m-%dT%H:%M:%S') IS NULL OR NOT regexp_matches(DATE, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}$') AS bad_date,
         TRY_CAST(string_split(WND, ',')[4] AS DOUBLE) IS NULL AS bad_wnd,
         TRY_CAST(string_split(CIG, ',')[1] AS DOUBLE) IS NULL AS bad_cig,
         TRY_CAST(string_split(VIS, ',')[1] AS DOUBLE) IS NULL AS bad_vis,
         TRY_CAST(string_split(TMP, ',')[1] AS DOUBLE) IS NULL AS bad_tmp,
         TRY_CAST(string_split(DEW, ',')[1] AS DOUBLE) IS NULL AS bad_dew,
         TRY_CAST(string_split(SLP, ',')[1] AS DOUBLE) IS NULL AS bad_slp,
         (len(string_split(AA1, ',')) >= 2 AND TRY_CAST(string_split(AA1, ',')[2] AS DOUBLE) IS NULL) AS bad_aa1
  FROM station_reports WHERE REPORT_TYPE IN ('FM-12', 'FM-15'))
SELECT file_path, STATION, DATE,
       CASE WHEN bad_date THEN 'DATE' WHEN bad_wnd THEN 'WND' WHEN bad_cig THEN 'CIG' WHEN bad_vis THEN 'VIS'
            WHEN bad_tmp THEN 'TMP' WHEN bad_dew THEN 'DEW' WHEN bad_slp THEN 'SLP' WHEN bad_aa1 THEN 'AA1' END AS reason
FROM k
WHERE bad_date OR bad_wnd OR bad_cig OR bad_vis OR bad_tmp OR bad_dew OR bad_slp OR coalesce(bad_aa1, false)
"""

FACT_ROW_IDS_SQL = f"""
WITH d AS ({DECODE_OBSERVATIONS_SQL}),
     o AS (SELECT station, date, report_type,
                  CAST(row_number() OVER (PARTITION BY station, date ORDER BY report_type NULLS FIRST, source NULLS FIRST,
                       wnd NULLS FIRST, cig NULLS FIRST, vis NULLS FIRST, tmp NULLS FIRST, dew NULLS FIRST,
                       slp NULLS FIRST, prp NULLS FIRST) AS INTEGER) AS ordinal FROM d)
SELECT concat_ws('|', station, strftime(date, '%Y-%m-%dT%H:%M:%S'), CAST(ordinal AS VARCHAR)) AS row_id,
       station, date, report_type, ordinal FROM o
"""
